"""Near-duplicate detection with Order MinHash (Marçais et al. 2019), verified by banded alignment.

For each of several hash functions, a sketch stores a text's lowest-hashing shingles in text order. Repeated
shingles are labelled with their occurrence index. Two texts share an LSH bucket if one of these samples matches,
which requires the same shingles in the same order.

Buckets are never expanded into all pairs. Each member is first aligned with the bucket's pivot. Documents in
buckets that still span several classes are then resolved exactly, using prefix filtering on their rarest shingles
and, for large classes, pruning by distance from the class representative (its lowest-id text).
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    max_by,
    row_number,
    size,
    struct,
)

from tillroll.llm.alignment import banded_edit_distance
from tillroll.llm.components import connected_components, with_component
from tillroll.llm.corpus import (
    find_duplicates_by_digest,
    deduplicate_by_id,
    aggregate_for_skew_join,
    text_or_empty,
    text_variant_key,
    texts_by_id,
)
from tillroll.llm.tokens import (
    Words,
    combine_hashes,
    expand_counts,
    hash_ngrams,
    mix64,
    mark_run_starts,
    slice_batches,
)
from tillroll.sources.scratch import stage

# Minimum group size at which one wide alignment that may prune the whole group pays off. Affects performance only.
CROWD_SIZE = 16

_DISTANCE_BUCKET_WIDTH = 0.02
_ROUNDING_TOLERANCE = 1e-6
_RANKS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Both the shingle Jaccard similarity and the word-level edit similarity must be at least ``threshold``.
    The false negative rate for a pair exactly at the threshold is about ``(1 - threshold ** samples) ** bands``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 4
    bands: int = 24

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return shingle hashes in text order. A text shorter than ``shingle_words`` forms a single shingle."""
        return hash_ngrams(words, min(self.shingle_words, len(words)))

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band: a hash of the lowest-hashing occurrence-labelled shingles in text order."""
        if not len(shingles):
            return shingles
        order = np.argsort(shingles, kind="stable")
        occurrences = np.empty_like(order)
        occurrences[order] = expand_counts(
            np.diff(np.flatnonzero(mark_run_starts(shingles[order])), append=len(order))
        )[1]
        labelled = combine_hashes(shingles, occurrences)
        n_samples = min(self.samples, len(shingles))
        multipliers = mix64(
            np.arange(1, self.bands + n_samples + 1, dtype=np.uint64)
        ) | np.uint64(1)
        position_multipliers = multipliers[self.bands :]
        band_multipliers = multipliers[: self.bands]
        bands_per_batch = max(1, _RANKS_PER_BATCH // len(shingles))
        min_positions = [
            np.sort(
                np.argpartition(
                    band_multipliers[band : band + bands_per_batch, None] * labelled,
                    n_samples - 1,
                )[:, :n_samples]
            )
            for band in range(0, self.bands, bands_per_batch)
        ]
        return (
            shingles[np.concatenate(min_positions)] @ position_multipliers
            + band_multipliers
        )

    def holds(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two word sequences are near duplicates."""
        intersection_size, union_size = self._overlap(first, second)
        if intersection_size + _ROUNDING_TOLERANCE < self.threshold * union_size:
            return False
        max_edits = int(
            (1 - self.threshold) * max(len(first), len(second)) + _ROUNDING_TOLERANCE
        )
        return banded_edit_distance(first, second, max_edits) is not None

    def radii(self, text: np.ndarray, centre: np.ndarray) -> tuple[float, float]:
        """Bound the distance to a non-empty ``centre``: from above for ``text``, from below for its near duplicates.

        Distance is the maximum of Jaccard distance and edit distance divided by the centre's length; both are metrics.
        """
        intersection_size, union_size = self._overlap(text, centre)
        jaccard_distance = 1 - intersection_size / union_size
        max_distance = 1 - self.threshold
        edit_limit = len(centre) // 2
        edits = banded_edit_distance(text, centre, edit_limit)
        min_edits, max_edits = (
            (edit_limit + 1, max(len(text), len(centre)))
            if edits is None
            else (edits, edits)
        )
        allowed_edits = max_distance * len(text) / self.threshold
        return max(jaccard_distance, max_edits / len(centre)), max(
            jaccard_distance - max_distance, (min_edits - allowed_edits) / len(centre)
        )

    def _overlap(self, first: np.ndarray, second: np.ndarray) -> tuple[int, int]:
        """Return the intersection and union sizes of the two texts' shingle sets."""
        first_shingles = _distinct(self.shingles(first))
        second_shingles = _distinct(self.shingles(second))
        intersection_size = len(
            np.intersect1d(first_shingles, second_shingles, assume_unique=True)
        )
        return (
            intersection_size,
            len(first_shingles) + len(second_shingles) - intersection_size,
        )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its near-duplicate connected component) and a ``kept`` flag.

    Words are split on whitespace and compared case-insensitively. Texts with the same word sequence are exact
    duplicates, as are all null and blank texts. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    inputs = docs.select(
        col("doc_id").cast("bigint"), text_variant_key(), text_or_empty()
    )
    schema = "doc_id long, variant long, digest binary, size long, buckets array<long>"
    raw_sketches = inputs.mapInArrow(partial(_compute_sketches, similarity), schema)
    sketches = stage(
        deduplicate_by_id(
            raw_sketches,
            "doc_id",
            col("variant"),
            *map(col, ("digest", "size", "buckets"))
        )
    )
    exact_duplicates = stage(find_duplicates_by_digest(sketches))

    bucket_entries = sketches.join(exact_duplicates, "id", "left_anti").select(
        "id", "size", explode("buckets").alias("bucket")
    )
    pivots = aggregate_for_skew_join(
        bucket_entries,
        "bucket",
        F.min("id").alias("pivot"),
        count("*").alias("members"),
    )
    members = stage(bucket_entries.join(pivots.filter(col("members") > 1), "bucket"))
    texts = stage(texts_by_id(docs).join(members, "id", "left_semi"))

    compared_pairs = (
        members.filter(col("id") != col("pivot")).select("pivot", "id").distinct()
    )
    classes = connected_components(_verified(compared_pairs, texts, similarity))
    unresolved_texts = texts.join(
        _find_unresolved_members(members, classes), "id", "left_semi"
    )
    prefix_shingles = stage(_select_prefix_shingles(unresolved_texts, similarity))
    for find_candidates in (
        _find_hub_pairs,
        partial(_find_cross_class_pairs, texts, similarity),
    ):
        pairs = stage(
            find_candidates(with_component(prefix_shingles, classes)).subtract(
                compared_pairs
            )
        )
        if not pairs.isEmpty():
            classes = connected_components(
                classes.union(_verified(pairs, texts, similarity))
            )
            compared_pairs = compared_pairs.union(pairs)

    canonical_ids = sketches.join(exact_duplicates, "id", "left").select(
        "id", coalesce("first_id", "id").alias("first_id")
    )
    return with_component(canonical_ids, classes, "first_id").select(
        col("id").alias("doc_id"),
        col("component").alias("class_id"),
        (col("id") == col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class found by :func:`near_duplicate_classes`."""
    retained_ids = (
        near_duplicate_classes(docs, similarity)
        .filter("kept")
        .select(col("doc_id").alias("id"))
    )
    unique_docs = deduplicate_by_id(
        docs, "doc_id", text_variant_key(), struct("*").alias("row")
    )
    return unique_docs.join(retained_ids, "id").select("row.*")


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[mark_run_starts(values)]


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.caseless(batch["text"])
        texts = [words.of(row) for row in range(batch.num_rows)]
        shingles = [similarity.shingles(text) for text in texts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "variant": batch["variant"],
                "digest": [
                    hashlib.blake2b(text.tobytes(), digest_size=16).digest()
                    for text in texts
                ],
                "size": [len(_distinct(doc_shingles)) for doc_shingles in shingles],
                "buckets": pa.array(
                    [
                        similarity.buckets(doc_shingles).view(np.int64)
                        for doc_shingles in shingles
                    ],
                    pa.list_(pa.int64()),
                ),
            }
        )


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``pivot_text`` and ``text``. Joining the pivots first spreads a hot pivot's alignments over all tasks."""
    return pairs.join(texts.toDF("pivot", "pivot_text"), "pivot").join(texts, "id")


def _tokenise_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
    """Yield batches of pair ids along with each pair's tokenised text and pivot text."""
    for batch in slice_batches(slice_batches(batches), text="pivot_text"):
        doc_words, pivot_words = Words.caseless(batch["text"]), Words.caseless(
            batch["pivot_text"]
        )
        yield batch.select(["pivot", "id"]), [
            (doc_words.of(row), pivot_words.of(row)) for row in range(batch.num_rows)
        ]


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter candidate pairs to those that are near duplicates."""

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokenised_pairs in _tokenise_pairs(batches):
            yield ids.filter(
                pa.array([similarity.holds(*pair) for pair in tokenised_pairs])
            )

    return _with_texts(pairs, texts).mapInArrow(verify_pairs, "pivot long, id long")


def _find_unresolved_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the members of buckets that contain an uncompared pair of documents from different classes."""
    non_pivots = with_component(
        members.filter((col("members") > 2) & (col("id") != col("pivot"))), classes
    )
    bucket_flags = aggregate_for_skew_join(
        non_pivots,
        "bucket",
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    return members.join(bucket_flags.filter("is_mixed"), "bucket").select("id")


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply prefix filtering: keep shingles that could be the rarest a text shares with a near duplicate in ``texts``.

    The overlap is then limited to that shingle and more frequent ones, so ``reach`` is the maximum ``size`` of a match.
    """

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.caseless(batch["text"])
            shingle_sets = [
                _distinct(similarity.shingles(words.of(row))).view(np.int64)
                for row in range(batch.num_rows)
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                }
            )

    doc_shingles = texts.mapInArrow(extract_shingles, "id long, shingles array<long>")
    shingles = doc_shingles.withColumn("size", size("shingles")).select(
        "id", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = aggregate_for_skew_join(
        shingles, "shingle", count("*").alias("texts")
    ).filter(col("texts") > 1)
    frequency_window = Window.partitionBy("id").orderBy(desc("texts"), "shingle")
    max_union_size = (
        row_number().over(frequency_window) + _ROUNDING_TOLERANCE
    ) / similarity.threshold
    ranked = (
        shingles.join(shared_shingles, "shingle")
        .withColumn("overlap", max_union_size)
        .filter(col("overlap") >= col("size"))
    )
    max_partner_size = floor(col("overlap") * (1 + similarity.threshold)) - col("size")
    return ranked.select("shingle", "id", "size", max_partner_size.alias("reach"))


def _build_partner_struct() -> Column:
    return struct("id", "component", "size", "reach")


def _is_candidate_pair() -> Column:
    """Check that ``partner`` is in a different class and neither side's ``size`` exceeds the other's ``reach``."""
    passes_size_filter = (col("size") <= col("partner.reach")) & (
        col("partner.size") <= col("reach")
    )
    return passes_size_filter & (col("component") != col("partner.component"))


def _filter_candidate_pairs(joined: DataFrame) -> DataFrame:
    return joined.filter(_is_candidate_pair()).select(
        col("partner.id").alias("pivot"), "id"
    )


def _find_hub_pairs(rarest: DataFrame) -> DataFrame:
    """Pair each text with the most typical text (hub) for each of its shingles, linking most of a large group at once."""
    hub_score = struct(col("reach") / col("size"), "id")
    hubs = aggregate_for_skew_join(
        rarest, "shingle", max_by(_build_partner_struct(), hub_score).alias("partner")
    )
    return _filter_candidate_pairs(rarest.join(hubs, "shingle"))


def _find_cross_class_pairs(
    texts: DataFrame, similarity: SimilarityConfig, rarest: DataFrame
) -> DataFrame:
    """Return all remaining candidate pairs that could merge two classes.

    At least ``CROWD_SIZE`` texts of one class sharing a shingle form a large group. Each text is first checked against
    the group as a whole, so a group is never paired with itself or with a text that is too distant to match.
    """
    bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    groups = rarest.groupBy("shingle", "component").agg(
        count("*").alias("texts"), *bounds
    )
    largest_class = F.max(struct("texts", "component"))["component"]
    shingle_stats = aggregate_for_skew_join(
        groups,
        "shingle",
        largest_class.alias("largest"),
        F.min("size").alias("least_size"),
    )
    is_probe = (col("component") != col("largest")) & (
        col("reach") >= col("least_size")
    )
    probes = stage(rarest.join(shingle_stats, "shingle").filter(is_probe))
    large_groups = stage(
        groups.filter(col("texts") >= CROWD_SIZE).withColumn("id", col("component"))
    )

    small_group_members = rarest.join(
        large_groups, ["shingle", "component"], "left_anti"
    )
    candidates = probes.join(
        small_group_members.select("shingle", _build_partner_struct().alias("partner")),
        "shingle",
    )
    group_candidates = stage(
        probes.join(
            large_groups.select("shingle", _build_partner_struct().alias("partner")),
            "shingle",
        ).filter(_is_candidate_pair())
    )
    if not group_candidates.isEmpty():
        candidates = candidates.unionByName(
            _expand_group_candidates(group_candidates, rarest, texts, similarity)
        )
    is_canonical_order = (col("partner.component") == col("largest")) | (
        col("partner.id") < col("id")
    )
    return _filter_candidate_pairs(candidates.filter(is_canonical_order))


def _expand_group_candidates(
    group_candidates: DataFrame,
    rarest: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Expand each group-level ``partner`` into its members, pruning with the triangle inequality.

    Members are bucketed by distance from their class representative, and each text is joined only to the buckets
    that meet its lower distance bound.
    """

    def compute_distance_bounds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, tokenised_pairs in _tokenise_pairs(batches):
            upper_bounds, lower_bounds = (
                np.array([similarity.radii(*pair) for pair in tokenised_pairs])
                .reshape(-1, 2)
                .T
            )
            yield ids.append_column("radius", pa.array(upper_bounds)).append_column(
                "need", pa.array(lower_bounds)
            )

    probes = group_candidates.withColumn("pivot", col("partner.id")).drop("partner")
    group_keys = stage(probes.select("shingle", "pivot").distinct())
    members = rarest.withColumn("pivot", col("component")).join(
        group_keys, ["shingle", "pivot"], "left_semi"
    )
    pairs = probes.select("pivot", "id").union(members.select("pivot", "id")).distinct()
    distance_bounds = stage(
        _with_texts(pairs, texts).mapInArrow(
            compute_distance_bounds, "pivot long, id long, radius double, need double"
        )
    )

    distance_bucket = ceil(col("radius") / _DISTANCE_BUCKET_WIDTH).alias("ring")
    members_with_bounds = members.join(distance_bounds, ["pivot", "id"])
    members = stage(
        members_with_bounds.select(
            "shingle",
            "pivot",
            distance_bucket,
            _build_partner_struct().alias("partner"),
        )
    )
    bucket_keys = members.select("shingle", "pivot", "ring").distinct()
    candidate_buckets = probes.join(distance_bounds, ["pivot", "id"]).join(
        bucket_keys, ["shingle", "pivot"]
    )
    candidate_buckets = candidate_buckets.filter(
        col("ring") * _DISTANCE_BUCKET_WIDTH + _ROUNDING_TOLERANCE >= col("need")
    )
    return (
        stage(candidate_buckets)
        .join(members, ["shingle", "pivot", "ring"])
        .select(*group_candidates.columns)
    )
