"""Detect exact and near-duplicate benchmark items in training documents using seed-and-extend alignment.

Rare word n-grams from the items serve as seeds. They are joined to the n-grams of all documents, and the passage
around each hit is aligned with its item using Smith-Waterman. N-gram rarity is estimated from corpus unigram
frequencies, so an item remains detectable no matter how often it has leaked.

The benchmark can be any size. Only a size-capped Bloom filter is broadcast, to drop most misses before the join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    percent_rank,
    posexplode,
    product,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.alignment import MATCH, local_alignment_score
from tillroll.llm.corpus import ROW_KEY_TYPE, pack_rows_with_key, row_key, text_or_empty
from tillroll.llm.tokens import Words, hash_ngrams, merge_spans, slice_batches
from tillroll.sources.scratch import stage

FILTER_BYTES_PER_KEY = 64
MAX_FILTER_BYTES = 1 << 26


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    An alignment scores +1 per matching word and -1/2 per substitution, insertion or deletion. A match must score
    ``threshold`` times the item's word count, clamped between ``min_words`` and ``enough_words``: very short items
    never match, and an excerpt of ``enough_words`` words always does. An n-gram of ``seed_words`` words is a seed
    if its estimated corpus probability is at most ``max_seed_chance``, if it is in the rarer half of its item, or
    if it is the rarest in any window of ``min_words`` words. This guarantees that every matching excerpt contains
    a seed, regardless of how many items share it.
    """

    threshold: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    seed_words: int = 3
    max_seed_chance: float = 1e-8


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched, and the best ``item_id`` and ``score`` for each row.

    The score is a fraction of the maximum alignment score. Words are alphanumeric runs, compared case-insensitively.
    Items with identical words are deduplicated, keeping the smallest ``item_id``. Null and empty texts never match.
    """
    doc_keys = docs.select("doc_id", row_key().alias("row_key"))
    return doc_keys.join(
        _find_benchmark_matches(docs, benchmark, matching), "row_key", "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        "best.score",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`contamination_report` does not flag as contaminated."""
    return (
        pack_rows_with_key(docs)
        .join(
            _find_benchmark_matches(docs, benchmark, matching), "row_key", "left_anti"
        )
        .select("row.*")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    texts = docs.select(row_key().alias("row_key"), text_or_empty())
    items = stage(_prepare_benchmark_items(benchmark, matching))
    seeds = stage(_select_seed_ngrams(items, texts, matching))

    find_hits = partial(
        _find_seed_hits, _build_bloom_filter(seeds.select("gram")), matching.seed_words
    )
    hits = texts.mapInArrow(
        find_hits, f"row_key {ROW_KEY_TYPE}, gram long, place long"
    ).join(seeds, "gram")
    starts = hits.groupBy("row_key", "item").agg(
        collect_set(col("place") - col("offset")).alias("starts")
    )
    candidate = struct("item", "words", "starts")
    candidates = (
        starts.join(items, "item")
        .groupBy("row_key")
        .agg(collect_list(candidate).alias("candidates"))
    )
    schema = f"row_key {ROW_KEY_TYPE}, item long, score double"
    aligned = (
        texts.join(candidates, "row_key")
        .mapInArrow(partial(_align_candidates, matching), schema)
        .distinct()
    )
    best_match = F.min(struct(-col("score"), "item_id", "score"))
    matches = aligned.join(items.select("item", "item_id"), "item")
    return matches.groupBy("row_key").agg(
        count("*").alias("n_items"), best_match.alias("best")
    )


def _prepare_benchmark_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return deduplicated items of at least ``min_words`` words, with hashed ``words`` and ``grams``."""

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.bare(batch["text"])
            items = [words.of(row) for row in range(batch.num_rows)]
            hashes = {
                "words": items,
                "grams": [hash_ngrams(item, matching.seed_words) for item in items],
            }
            columns = {
                name: pa.array([row.view(np.int64) for row in rows])
                for name, rows in hashes.items()
            }
            yield pa.record_batch({"item_id": batch["item_id"]} | columns)

    schema = f"item_id {dict(benchmark.dtypes)['item_id']}, words array<long>, grams array<long>"
    items = benchmark.select("item_id", text_or_empty()).mapInArrow(tokenize, schema)
    distinct_items = items.groupBy("words", "grams").agg(
        F.min("item_id").alias("item_id")
    )
    return distinct_items.filter(size("words") >= matching.min_words).withColumn(
        "item", xxhash64("words")
    )


def _select_seed_ngrams(
    items: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return ``gram``, ``item`` and ``offset`` for the rare n-grams, based on corpus-wide word counts."""
    tokens = items.select(
        "item", posexplode(arrays_zip("words", "grams")).alias("offset", "at")
    )
    tokens = tokens.select(
        "item", "offset", col("at.words").alias("word"), col("at.grams").alias("gram")
    )
    count_words = partial(_count_words, _build_bloom_filter(tokens.select("word")))
    partial_counts = texts.select("text").mapInArrow(
        count_words, "word long, uses long"
    )
    word_counts = stage(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    total_words = word_counts.agg(F.sum("uses")).first()[0] or 1

    item_window = Window.partitionBy("item").orderBy("offset")
    ngram_window = item_window.rowsBetween(0, matching.seed_words - 1)
    probability = product((zeroifnull("uses") + 1) / total_words).over(ngram_window)
    ngrams = (
        tokens.join(word_counts, "word", "left")
        .withColumn("chance", probability)
        .filter(col("gram").isNotNull())
    )

    lookahead = max(matching.min_words - matching.seed_words, 0)
    excerpt_window = item_window.rowsBetween(0, lookahead)
    rarest_offset = when(
        count("*").over(excerpt_window) > lookahead,
        F.min(struct("chance", "offset")).over(excerpt_window)["offset"],
    )
    is_rarest_in_excerpt = array_contains(
        collect_list("rarest").over(item_window.rowsBetween(-lookahead, 0)),
        col("offset"),
    )
    in_rarer_half = (
        percent_rank().over(Window.partitionBy("item").orderBy("chance")) <= 0.5
    )
    is_rare = col("chance") <= matching.max_seed_chance
    flagged_ngrams = ngrams.withColumn("rarest", rarest_offset).withColumn(
        "is_seed", is_rare | in_rarer_half | is_rarest_in_excerpt
    )
    return flagged_ngrams.filter("is_seed").select("gram", "item", "offset")


def _build_bloom_filter(keys: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of at most ``MAX_FILTER_BYTES``, setting one bit per hash in single-column ``keys``."""
    num_buckets = (
        min(
            1 << (FILTER_BYTES_PER_KEY * (keys.count() + 1)).bit_length(),
            MAX_FILTER_BYTES,
        )
        // 8
    )
    key = col(keys.columns[0])
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key.bitwiseAND(63).cast("int")
    )
    bucket_index = shiftright(key, 6).bitwiseAND(num_buckets - 1).cast("int")
    buckets = (
        keys.groupBy(bucket_index.alias("cell"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_buckets, dtype=np.int64)
    bitset[buckets["cell"].to_numpy()] = buckets["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitset)


def _may_contain(bloom_filter: Broadcast, keys: np.ndarray) -> np.ndarray:
    bitset = bloom_filter.value
    return (bitset[(keys >> 6) & (len(bitset) - 1)] >> (keys & 63)) & 1 == 1


def _count_words(
    wanted: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the words that pass the ``wanted`` Bloom filter, grouping all others under hash 0."""
    for batch in slice_batches(batches, 1 << 21):
        word_hashes = Words.bare(batch["text"]).hashes.view(np.int64)
        word_hashes, counts = np.unique_counts(
            np.where(_may_contain(wanted, word_hashes), word_hashes, 0)
        )
        yield pa.record_batch({"word": word_hashes, "uses": counts})


def _find_seed_hits(
    seeds: Broadcast, seed_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.bare(batch["text"])
        ngrams = hash_ngrams(words.hashes, seed_words).view(np.int64)
        starts = np.flatnonzero(_may_contain(seeds, ngrams))
        rows = np.searchsorted(words.bounds, starts, side="right") - 1
        hits = {
            "row_key": batch["row_key"].take(rows),
            "gram": ngrams[starts],
            "place": starts - words.bounds[rows],
        }
        yield pa.record_batch(hits).filter(
            pa.array(starts + seed_words <= words.bounds[rows + 1])
        )


def _score_match(
    matching: MatchConfig, item: np.ndarray, text: np.ndarray, starts: np.ndarray
) -> float | None:
    """Return the best normalised alignment score around ``starts``, or None if it is below the match threshold."""
    min_score = MATCH * max(
        matching.min_words, min(matching.threshold * len(item), matching.enough_words)
    )
    spans = merge_spans(np.maximum(starts - len(item), 0), starts + 2 * len(item))
    passages = [text[start:end] for start, end in zip(*spans)]
    candidates = [
        passage
        for passage in passages
        if MATCH * np.isin(item, passage).sum() >= min_score
    ]
    best_score = max(
        (local_alignment_score(item, passage) for passage in candidates), default=0
    )
    return best_score / (MATCH * len(item)) if best_score >= min_score else None


def _align_candidates(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, matches = Words.bare(batch["text"]), []
        for row, candidates in enumerate(batch["candidates"]):
            for candidate in candidates:
                item = candidate["words"].values.to_numpy()
                starts = candidate["starts"].values.to_numpy()
                if score := _score_match(
                    matching, item, words.of(row).view(np.int64), starts
                ):
                    matches.append((row, candidate["item"].as_py(), score))
        if matches:
            rows, items, scores = map(list, zip(*matches))
            yield pa.record_batch(
                {"row_key": batch["row_key"].take(rows), "item": items, "score": scores}
            )
