import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    collect_rows_by_key,
    with_conflicting_columns,
)
from tillroll.llm.alignment import local_alignment_score
from tillroll.llm.decontamination import contamination_report, decontaminate


def smith_waterman(left, right) -> int:
    scores = np.zeros((len(left) + 1, len(right) + 1), dtype=int)
    for i, left_token in enumerate(left):
        for j, right_token in enumerate(right):
            diagonal = scores[i, j] + (2 if left_token == right_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def benchmark(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "item_id long, text string")


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=30)
)
def test_local_alignment_matches_smith_waterman(item, passage):
    assert local_alignment_score(np.array(item), np.array(passage)) == smith_waterman(
        item, passage
    )


def test_flags_only_contaminated_documents(spark):
    rng = random.Random(6)
    items = [generate_text(rng, 40) for _ in range(30)] + [
        generate_text(rng, 500),
        "the",
        None,
        "",
    ]

    def pad_passage(passage: str, num_words: int = 50) -> str:
        return (
            f"{generate_text(rng, num_words)} {passage} {generate_text(rng, num_words)}"
        )

    leaks = [(0, pad_passage(items[0])) for _ in range(100)]
    leaks += [
        (1, "“" + items[1].upper().replace(" ", "”,\n“")),
        (2, pad_passage(items[2], 30_000)),
    ]
    leaks += [
        (item_id, pad_passage(apply_random_edits(rng, items[item_id], 8)))
        for item_id in range(3, 30)
    ]
    leaks += [(30, pad_passage(" ".join(items[30].split()[200:240])))]
    clean_texts = [
        None,
        "",
        pad_passage(" ".join(items[3].split()[:8])),
        pad_passage(" ".join(reversed(items[4].split()))),
    ]
    clean_texts += [generate_text(rng, 200) for _ in range(100)]
    docs = documents(spark, [text for _, text in leaks] + clean_texts)
    report = collect_rows_by_key(
        contamination_report(docs, benchmark(spark, [*items, items[0]]))
    )
    assert [report[doc_id]["item_id"] for doc_id in sorted(report)] == [
        item_id for item_id, _ in leaks
    ] + [None] * len(clean_texts)
    assert all(
        row["contaminated"] == row["n_items"] == (doc_id < len(leaks))
        for doc_id, row in report.items()
    )
    assert report[100]["score"] == pytest.approx(1) and 0.5 < report[102]["score"] < 1


def test_detects_passages_shared_by_many_items_or_made_of_stopwords(spark):
    rng = random.Random(8)
    shared_text = generate_text(rng, 13)
    stopword_text = "it is in the a of to and is it the of a"
    items = [
        f"{generate_text(rng, 30)} {shared_text} {generate_text(rng, 30)}"
        for _ in range(40)
    ] + [f"{generate_text(rng, 60)} {stopword_text}"]
    texts = [
        f"{generate_text(rng, 50)} before {passage} after {generate_text(rng, 50)}"
        for passage in (shared_text, stopword_text, "")
    ]
    report = collect_rows_by_key(
        contamination_report(
            documents(spark, [*texts, generate_text(rng, 5_000)]),
            benchmark(spark, items),
        )
    )
    assert [report[doc_id]["n_items"] for doc_id in range(4)] == [40, 1, 0, 0]


def test_handles_nulls_duplicate_ids_and_empty_inputs(spark):
    item = generate_text(random.Random(7), 20)
    docs = with_conflicting_columns(
        documents(
            spark,
            [item, item, "clean", "clean", None, item],
            ids=[1, 1, 1, None, 2, None],
        )
    )
    clean_df = decontaminate(docs, with_conflicting_columns(benchmark(spark, [item])))
    assert clean_df.dtypes == docs.dtypes
    assert {
        doc_id: row["text"] for doc_id, row in collect_rows_by_key(clean_df).items()
    } == {1: "clean", None: "clean", 2: None}
    assert decontaminate(docs, benchmark(spark, [])).count() == 6
    assert decontaminate(documents(spark, []), benchmark(spark, [item])).count() == 0
