import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_text,
    collect_rows_by_key,
    reference_connected_components,
    split_words,
    with_conflicting_columns,
)
from tillroll.llm.alignment import banded_edit_distance
from tillroll.llm.components import connected_components
from tillroll.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tillroll.llm.tokens import mix64


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_token != right_token),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_duplicate_classes(texts: list[str | None]) -> dict[int, int]:
    words = [split_words((text or "").lower()) for text in texts]
    shingles = [
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        for tokens in words
    ]
    edges = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if 5 * len(shingles[i] & shingles[j]) >= 4 * len(shingles[i] | shingles[j])
        and 5 * edit_distance(words[i], words[j]) <= max(len(words[i]), len(words[j]))
    ]
    return reference_connected_components(range(len(texts)), edges)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(2, 4), max_size=25),
    st.lists(st.integers(2, 4), max_size=25),
    st.integers(0, 25),
)
def test_banded_edit_distance_matches_reference(left, right, max_distance):
    expected = edit_distance(left, right)
    actual = banded_edit_distance(
        np.array(left, dtype=np.uint64), np.array(right, dtype=np.uint64), max_distance
    )
    assert actual == (expected if expected <= max_distance else None)


def test_sketches_are_sensitive_to_order_and_repetition():
    shingles = mix64(np.arange(1, 201, dtype=np.uint64))
    sketch = SimilarityConfig(bands=200).buckets
    assert not (sketch(shingles) == sketch(shingles[::-1])).any()
    assert (sketch(shingles) == sketch(np.tile(shingles, 3))).mean() < 0.1
    assert (sketch(shingles) == sketch(shingles[:160])).mean() == pytest.approx(
        0.8**4, abs=0.1
    )


def test_clusters_match_brute_force(spark, many_slices):
    rng = random.Random(3)
    template = generate_text(rng, 100)
    passage = generate_text(rng, 70)
    base_texts = [generate_text(rng, 100) for _ in range(15)]
    texts = [None, "", " \n", "Two words", "two  WORDS", "other words", template] + [
        base_texts[0]
    ] * 40
    texts += [
        apply_random_edits(rng, text, num_edits)
        for text in base_texts
        for num_edits in (0, 1, 2, 3, 6)
    ]
    texts += [apply_random_edits(rng, template, rng.randint(1, 4)) for _ in range(60)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)]
    rng.shuffle(texts)
    actual = collect_rows_by_key(near_duplicate_classes(documents(spark, texts)))
    assert {
        doc_id: row["class_id"] for doc_id, row in actual.items()
    } == reference_duplicate_classes(texts)
    assert all(
        row["kept"] == (row["class_id"] == doc_id) for doc_id, row in actual.items()
    )


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 50_000)
    prefix = generate_text(rng, 100)
    suffix = generate_text(rng, 100)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 500),
        f"{prefix} {suffix}",
        f"{prefix} {suffix}",
        f"{suffix} {prefix}",
        "no id",
    ]
    docs = with_conflicting_columns(documents(spark, texts, ids=[7, 5, 1, 1, 2, None]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_rows_by_key(deduplicated_df)) == [1, 2, 5]
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(5).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1500, 1600)],
        (3000, 3000),
        (1500, 2000),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=40
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
