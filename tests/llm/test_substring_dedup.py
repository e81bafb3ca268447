import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_matches_corpus_sql,
    documents,
    apply_random_edits,
    generate_text,
    collect_rows_by_key,
    split_words,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.recompression import Level, window_anchors
from tillroll.llm.substring_dedup import remove_repeated_passages
from tillroll.llm.tokens import mix64


def reference_substring_dedup(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(split_words, texts):
        windows = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, passage in enumerate(windows)
            if passage in seen
            for offset in range(window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
        seen.update(windows)
    return deduplicated


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=30),
    st.lists(st.lists(st.integers(1, 4)), min_size=2),
)
def test_window_anchor_is_independent_of_context(window, contexts):
    anchors = {
        window_anchors(
            mix64(np.array(prefix + window + suffix, dtype=np.uint64)), len(window)
        )[len(prefix)]
        for prefix in contexts[:3]
        for suffix in contexts[:3]
    }
    assert len(anchors) == 1


def test_recompression_shortens_sequence_and_preserves_word_count():
    level = Level.of_words(
        mix64(np.random.default_rng(0).integers(1, 50, 1000).astype(np.uint64))
    )
    for round_number in range(8):
        level = level.name_runs().name_pairs(round_number)
    assert level.widths.sum() == 1000 and len(level.names) < 200


@pytest.mark.parametrize("window", [2, 13])
def test_dedup_matches_brute_force(spark, many_slices, window):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    texts = [
        None,
        "",
        " \t\n",
        "short text",
        "short text",
        "ha " * 13,
        "ha " * 12,
        "ha " * 5000,
        "a b " * 40,
    ]
    texts += [
        f"{passage} twice {passage}",
        passage.replace(" ", "\n\t"),
        passage.replace(" ", "\xa0"),
        passage.upper(),
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 2000),
        long_text,
        "x a b " + "a b " * 6,
    ]
    texts += [
        f"{generate_text(rng, 20)} {' '.join(passage.split()[:size])} {generate_text(rng, 20)}"
        for size in range(10, 60)
    ]
    actual = collect_rows_by_key(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, texts)), window
        )
    )
    for doc_id, (text, expected_words) in enumerate(
        zip(texts, reference_substring_dedup(texts, window))
    ):
        assert split_words(actual[doc_id]["text"]) == expected_words
        assert (
            actual[doc_id]["n_words"]
            == len(split_words(text))
            == actual[doc_id]["n_removed"] + len(expected_words)
        )


def test_preserves_whitespace_and_handles_edge_case_ids(spark):
    docs = documents(
        spark, ["a b c", "a b c", "x\ty\na b c z", "a b c"], ids=[-1, -1, 2**62, None]
    )
    assert {
        key: row["text"]
        for key, row in collect_rows_by_key(remove_repeated_passages(docs, 3)).items()
    } == {
        -1: "a b c",
        2**62: "x\ty\nz",
    }
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        jobs.substring_dedup(spark, sample_dir), sample_dir, "substring_dedup"
    )
