"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    generate_text,
    collect_rows_by_key,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.pii import bootstrap_tagger, find_personal_data, fit_tagger
from tillroll.llm.pii_examples import generate_synthetic_examples
from tillroll.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tillroll.llm.pii_tagger import LEARNED_KINDS, PiiTagger
from tillroll.llm.skip_chain import CHAIN, SKIP, SkipChainGraph, SkipChainCrf

FILLER = " and it is the end of a day, "


def reference_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(
                sum(extract_digits(str(n * (1 + i % 2))))
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def generate_background_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    return [generate_text(rng, 100) for _ in range(200)]


@pytest.fixture(scope="module")
def tagger():
    return PiiTagger.fit(generate_synthetic_examples(generate_background_texts(0), 600))


def extract_mentions(tagger: PiiTagger, text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in tagger.spans([text])[0]]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (é0",
                "b.c",
                "@d.e",
                "1.",
                "255",
                "256",
                "+1 555",
                "4111111111111111",
            ]
        )
    )
)
def test_optimised_patterns_match_reference(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pattern_spans(
        "".join(fragments)
    )


def test_loopy_belief_propagation_matches_brute_force():
    rng = np.random.default_rng(1)
    crf = SkipChainCrf(rng.normal(size=(6, 3)) * 2, rng.normal(size=(2, 3, 3)) * 0.7)
    marginals = np.zeros((6, 3))
    for labels in map(np.array, itertools.product(range(3), repeat=6)):
        score = (
            crf.weights[range(6), labels].sum()
            + crf.transitions[CHAIN, labels[:-1], labels[1:]].sum()
        )
        marginals[range(6), labels] += np.exp(
            score + crf.transitions[SKIP, labels[0], labels[5]]
        )
    graph = SkipChainGraph(
        np.arange(6)[None], (np.array([0]), np.array([5])), np.ones((3, 6), dtype=bool)
    )
    assert crf.labels(graph).tolist() == marginals.argmax(axis=1).tolist()


def test_held_out_f1_score_drops_without_skip_edges(tagger):
    texts, gold_spans = zip(
        *generate_synthetic_examples(generate_background_texts(1), 200, seed=1)
    )
    expected = {(i, *span) for i, spans in enumerate(gold_spans) for span in spans}

    def f1_score(model: PiiTagger) -> float:
        predicted = {
            (i, *span)
            for i, spans in enumerate(model.spans(texts))
            for span in spans
            if span[0] in LEARNED_KINDS
        }
        return 2 * len(predicted & expected) / (len(predicted) + len(expected))

    chain_only_transitions = tagger.crf.transitions.copy()
    chain_only_transitions[SKIP] = 0
    assert f1_score(tagger) >= 0.9
    assert (
        f1_score(
            replace(tagger, crf=replace(tagger.crf, transitions=chain_only_transitions))
        )
        <= 0.7
    )


def test_context_cue_propagates_only_within_document(tagger):
    uncued_text = f"it is Okonkwo{FILLER}in Lisbon{FILLER}to Okonkwo in Lisbon"
    assert (
        extract_mentions(tagger, f"{uncued_text}{FILLER}Dr. Okonkwo{FILLER}")
        == [("name", "Okonkwo")] * 3
    )
    assert tagger.spans(["Dr. Okonkwo and Dr.", uncued_text])[1] == []
    assert extract_mentions(
        tagger, f"to ada at example dot org{FILLER}call 555-0142{FILLER}"
    ) == [
        ("spelled_email", "ada at example dot org"),
        ("personal_number", "555-0142"),
    ]


@pytest.mark.parametrize("before, after", [(0, 500), (500, 0), (150, 150)])
def test_single_context_cue_propagates_to_hundreds_of_mentions(tagger, before, after):
    uncued_text = f"to Okonkwo{FILLER}in Lisbon{FILLER}"
    mentions = extract_mentions(
        tagger, f"{uncued_text * before}Dr. Okonkwo{FILLER}{uncued_text * after}"
    )
    assert mentions == [("name", "Okonkwo")] * (before + 1 + after)
    assert extract_mentions(tagger, uncued_text * (before + after)) == []


@pytest.mark.parametrize(
    "name, variant", [("Okonkwo", "okonkwo"), ("Okonkwo", "Okonkwos"), ("Li", "Li")]
)
def test_context_cue_propagates_to_variants_and_short_names(tagger, name, variant):
    suffix = f"{name}{FILLER}to {variant}{FILLER}"
    assert extract_mentions(tagger, f"{FILLER}Dr. {suffix}") == [
        ("name", name),
        ("name", variant),
    ]
    assert extract_mentions(tagger, f"{FILLER}in {suffix}") == []


def test_message_passing_runs_until_convergence():
    same_label_transitions = np.stack([np.eye(2) * 12] * 2)
    crf = SkipChainCrf(np.array([[0.0, 0.0], [0.0, 10.0]]), same_label_transitions)
    no_skip_edges = (np.zeros(0, dtype=int), np.zeros(0, dtype=int))
    assert crf.labels(
        SkipChainGraph(
            np.array([[1] + [0] * 99]), no_skip_edges, np.ones((2, 100), dtype=bool)
        )
    ).all()


def test_tags_and_masks_edge_case_rows(spark, tagger):
    long_text = "a" * 300_000 + " " + "1" * 300_000
    texts = [
        None,
        "",
        "😀 é a@b.co",
        "😀 é a@b.co",
        f"{long_text} @ 10.0.0.1",
        "\x00 +4111 1111 1111 1111",
    ]
    masked_df = find_personal_data(
        with_conflicting_columns(documents(spark, texts, [0, 1, 2, 2, 3, None])), tagger
    )
    assert [
        (row["text"], list(map(tuple, row["spans"])))
        for row in masked_df.orderBy("doc_id").collect()
    ] == [
        ("\x00 +[CARD]", [("card", 3, 22)]),
        ("", []),
        ("", []),
        *[("😀 é [EMAIL]", [("email", 4, 10)])] * 2,
        (f"{long_text} @ [IP]", [("ip", 600_004, 600_012)]),
    ]
    empty_df = documents(spark, [])
    assert (
        find_personal_data(
            empty_df, bootstrap_tagger(empty_df, max_train_rows=25)
        ).count()
        == 0
    )


def test_fits_tagger_on_annotated_spans(spark):
    rows = [
        (f"agent Name{i}{FILLER}", [("name", 6, 10 + len(str(i)))]) for i in range(100)
    ]
    schema = "text string, spans array<struct<kind:string,start:int,end:int>>"
    fitted_tagger = fit_tagger(
        spark.createDataFrame([*rows, (None, None)], schema), max_train_rows=75
    )
    assert extract_mentions(fitted_tagger, f"agent Smith1{FILLER}") == [
        ("name", "Smith1")
    ]


def test_job_preserves_pattern_matches_with_few_false_positives(spark, larger_dir):
    actual = collect_rows_by_key(jobs.personal_data(spark, larger_dir))
    false_positives = 0
    for doc in pq.read_table(f"{larger_dir}/documents.parquet").to_pylist():
        row, spans = actual[doc["doc_id"]], reference_pattern_spans(doc["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(
            serialised_spans.encode()
        ).hexdigest() and row["spans"].startswith(serialised_spans)
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind) for kind in PATTERN_KINDS
        )
        false_positives += bool(row["spans"]) and not spans
    assert false_positives <= 0.005 * len(actual)
