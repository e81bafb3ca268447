"""Test that large near-duplicate clusters are separated without pairwise comparison and without missing matches."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.corpora import documents, apply_random_edits, generate_text
from tillroll.llm import near_dedup
from tillroll.llm.components import with_component
from tillroll.llm.near_dedup import SimilarityConfig, near_duplicate_classes
from tillroll.llm.tokens import Words
from tillroll.sources.scratch import stage


def generate_reordered_near_duplicates(
    rng: random.Random, num_copies: int
) -> list[str]:
    """Generate near duplicates of a text, then of the same text with its halves swapped.

    The two clusters share almost all their shingles but are far apart in edit distance.
    """
    first = generate_text(rng, 120)
    second = generate_text(rng, 120)
    return [
        apply_random_edits(rng, text, 1)
        for text in (f"{first} {second}", f"{second} {first}")
        for _ in range(num_copies)
    ]


def test_near_duplicate_distance_to_centre_respects_lower_bound():
    rng = np.random.default_rng(3)
    similarity = SimilarityConfig()
    num_positive_bounds = 0

    def replace_random_span(words: np.ndarray, max_length: int) -> np.ndarray:
        start = rng.integers(len(words))
        removed = rng.integers(max_length)
        added = rng.integers(1, max_length + 1)
        return np.concatenate(
            [
                words[:start],
                rng.integers(2, 50, added, dtype=np.uint64),
                words[start + removed :],
            ]
        )

    for _ in range(600):
        centre = rng.integers(2, 50, rng.integers(1, 120), dtype=np.uint64)
        tokens = np.roll(replace_random_span(centre, 30), rng.choice([0, 0, 15, 40]))
        candidate = replace_random_span(tokens, 10)
        if similarity.holds(tokens, candidate):
            lower_bound = similarity.radii(tokens, centre)[1]
            radius = similarity.radii(candidate, centre)[0]
            assert lower_bound <= radius + 1e-9
            num_positive_bounds += lower_bound > 0
    assert num_positive_bounds > 50


def test_large_clusters_with_shared_shingles_require_few_alignments(spark, monkeypatch):
    pair_counts = []
    original_verify = near_dedup._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    rows = near_duplicate_classes(
        documents(spark, generate_reordered_near_duplicates(random.Random(5), 150))
    ).collect()
    assert {row.doc_id: row.class_id for row in rows} == {
        doc_id: doc_id // 150 * 150 for doc_id in range(300)
    }
    assert sum(pair_counts) < 10 * 300


def test_radius_pruning_keeps_all_matches_and_excludes_distant_cluster(
    spark, monkeypatch
):
    # Groups smaller than CROWD_SIZE are paired directly, so lower it to force radius pruning for all groups.
    monkeypatch.setattr(near_dedup, "CROWD_SIZE", 1)
    rng = random.Random(6)
    similarity = SimilarityConfig()
    texts = generate_reordered_near_duplicates(rng, 40)
    # Build a chain of edits from the first text, whose last entry matches only that cluster's outermost member.
    for _ in range(4):
        texts.append(
            apply_random_edits(rng, texts[-1] if len(texts) > 80 else texts[0], 4)
        )
    components = [0] * 20 + [20] * 20 + [40] * 40 + [0, 0, 0, 83]
    texts_df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    components_df = spark.createDataFrame(
        list(enumerate(components)), "id long, component long"
    )
    prefix_shingles_df = stage(
        with_component(
            near_dedup._select_prefix_shingles(texts_df, similarity), components_df
        )
    )
    candidate_pairs = {
        tuple(sorted(row))
        for row in near_dedup._find_cross_class_pairs(
            texts_df, similarity, prefix_shingles_df
        ).collect()
    }

    words = Words.caseless(pa.array(texts))
    cross_cluster_pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if components[pair[0]] != components[pair[1]]
    ]
    matching_pairs = {
        pair for pair in cross_cluster_pairs if similarity.holds(*map(words.of, pair))
    }
    assert (82, 83) in matching_pairs and matching_pairs <= candidate_pairs
    assert not any(
        left_id < 40 <= right_id < 80 for left_id, right_id in candidate_pairs
    )
