"""Remove word passages that also appear in an earlier document, using recompression to find candidates.

1. Exclude exact duplicates from the search, since their first occurrence has the same content.
2. Recompress each text and use the highest symbol in each word window as its anchor.
3. Select the windows whose anchor appears in multiple documents as duplicate candidates.
4. Hash each candidate window and shuffle by hash to find the first document that contains it.

All steps reuse a single shuffle of the texts by id. The other shuffles carry only two numbers per row.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count

from tillroll.llm.corpus import find_exact_duplicates, texts_by_id
from tillroll.llm.recompression import window_anchors
from tillroll.llm.tokens import (
    Vocabulary,
    Words,
    expand_counts,
    hash_ngrams,
    merge_spans,
    mark_run_starts,
    slice_batches,
    remove_spans,
)

POSTINGS_PER_BATCH = 1 << 20

_POSTINGS_SCHEMA = "key long, id long, lane int"
_KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared by 64-bit hash without normalization. Matches are computed on
    the original input. The first document keeps a passage even if it repeats it, and texts shorter than a window
    are unchanged. Returns ``doc_id``, the remaining ``text`` with its original spacing, ``n_words`` and
    ``n_removed``. Null texts are treated as empty, rows with a null id are dropped, and duplicate ids count once.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = texts_by_id(docs)
    texts = texts.join(find_exact_duplicates(texts), "id", "left")
    unique_texts = texts.filter(col("first_id").isNull()).select("id", "text")
    key_window = Window.partitionBy("key", "lane")

    anchor_postings = unique_texts.mapInArrow(
        partial(_build_postings, partial(_extract_anchor_keys, window), True),
        _POSTINGS_SCHEMA,
    )
    shared_anchors = _group_repeated_keys_by_document(
        anchor_postings, count("*").over(key_window) > 1
    )
    window_postings = unique_texts.join(shared_anchors, "id").mapInArrow(
        partial(_build_postings, partial(_extract_window_keys, window), False),
        _POSTINGS_SCHEMA,
    )
    repeated_windows = _group_repeated_keys_by_document(
        window_postings, F.min("id").over(key_window) < col("id")
    )

    schema = "doc_id long, text string, n_words long, n_removed long"
    return texts.join(repeated_windows, "id", "left").mapInArrow(
        partial(_remove_repeated_windows, window), schema
    )


def _group_repeated_keys_by_document(
    postings: DataFrame, is_repeat: Column
) -> DataFrame:
    """Collect each document's ``keys`` that are duplicated within a batch or across batches."""
    repeats = postings.withColumn("is_repeat", (col("lane") > 0) | is_repeat).filter(
        "is_repeat"
    )
    return repeats.groupBy("id").agg(collect_list("key").alias("keys"))


def _extract_anchor_keys(
    window: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.exact(batch["text"])
    starts = words.gram_starts(window)
    anchors = window_anchors(words.hashes, window)[starts]
    rows = words.rows[starts]
    is_run_start = mark_run_starts(anchors, rows)
    return anchors[is_run_start], rows[is_run_start]


def _extract_window_keys(
    window: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.exact(batch["text"])
    starts = words.gram_starts(window)
    shared_anchors = Vocabulary(batch["keys"].flatten().to_numpy().view(np.uint64))
    starts = starts[
        shared_anchors.numbers(window_anchors(words.hashes, window)[starts]) > 0
    ]
    return hash_ngrams(words.hashes, window)[starts], words.rows[starts]


def _build_postings(
    keys_of: _KeyExtractor, mutual: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, doc_ids, num_buffered = [], [], 0
    for batch in slice_batches(batches):
        batch_keys, rows = keys_of(batch)
        keys.append(batch_keys.view(np.int64))
        doc_ids.append(batch["id"].to_numpy()[rows])
        num_buffered += len(batch_keys)
        if num_buffered >= POSTINGS_PER_BATCH:
            yield from _rank_postings_by_key(
                np.concatenate(keys), np.concatenate(doc_ids), mutual
            )
            keys, doc_ids, num_buffered = [], [], 0
    if num_buffered:
        yield from _rank_postings_by_key(
            np.concatenate(keys), np.concatenate(doc_ids), mutual
        )


def _rank_postings_by_key(
    keys: np.ndarray, doc_ids: np.ndarray, mutual: bool
) -> Iterator[pa.RecordBatch]:
    """Rank each key's documents within a batch and emit the rank as ``lane``.

    The rank salts hot keys: each (key, lane) pair has at most one row per batch. Ranks above 0 are known
    duplicates, so only rank 0 needs comparing across batches. If ``mutual`` is set, the first document of a
    shared key is also emitted with a rank above 0.
    """
    order = np.lexsort((doc_ids, keys))
    order = order[mark_run_starts(keys[order], doc_ids[order])]
    group_starts = np.flatnonzero(mark_run_starts(keys[order]))
    group_sizes = np.diff(group_starts, append=len(order))
    groups, ranks = expand_counts(group_sizes + (mutual & (group_sizes > 1)))
    indices = order[group_starts[groups] + ranks % group_sizes[groups]]
    table = pa.table(
        {"key": keys[indices], "id": doc_ids[indices], "lane": ranks.astype(np.int32)}
    )
    yield from table.to_batches(max_chunksize=1 << 16)


def _remove_repeated_windows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.exact(batch["text"])
        texts = batch["text"].cast(pa.binary()).to_pylist()
        word_counts = words.counts
        removed_counts = np.zeros_like(word_counts)
        for row in np.flatnonzero(
            np.asarray(batch["first_id"].is_valid()) & (word_counts >= window)
        ):
            texts[row], removed_counts[row] = b"", word_counts[row]
        for row in np.flatnonzero(batch["keys"].is_valid()):
            window_hashes = hash_ngrams(words.of(row), window).view(np.int64)
            starts = words.bounds[row] + np.flatnonzero(
                np.isin(window_hashes, batch["keys"][row].values.to_numpy())
            )
            starts, ends = merge_spans(starts, starts + window)
            offset = words.offsets[row]
            texts[row] = remove_spans(
                texts[row],
                words.starts[starts] - offset,
                words.ends[ends - 1] + 1 - offset,
            )
            removed_counts[row] = (ends - starts).sum()
        deduplicated_texts = pa.array(texts, pa.string())
        yield pa.record_batch(
            {
                "doc_id": batch["id"],
                "text": deduplicated_texts,
                "n_words": word_counts,
                "n_removed": removed_counts,
            }
        )
