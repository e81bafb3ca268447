"""Remove long byte substrings that occur more than once in the corpus, using sharded suffix arrays.

Each byte window has an anchor, the minimum hash of its short n-grams (a minimizer), so equal windows have equal
anchors. Consecutive windows with the same anchor form a segment. Segments whose anchor occurs once cannot contain
duplicates; the rest are shuffled by anchor and searched with one suffix array per size-bounded shard. Skewed
anchors, which have too many segments for one shard, are partitioned by full window hash instead. All steps reuse
a single shuffle of the texts by id.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, struct, when

from tillroll.llm.corpus import (
    find_exact_duplicates,
    aggregate_for_skew_join,
    texts_by_id,
)
from tillroll.llm.suffix_array import find_repeated_spans
from tillroll.llm.tokens import (
    hash_byte_ngrams,
    expand_counts,
    concat_text_bytes,
    merge_spans,
    mark_run_starts,
    slice_batches,
    sliding_minimum,
    remove_spans,
)

ANCHOR_BYTES = 32
WINDOWS_PER_SEGMENT = 512
SHARD_BYTES = 1 << 19

_SPAN_SCHEMA = "id long, start int, end int"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, segments_per_anchor: int = 4096
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones. Matches are computed on the original input and never
    cross document boundaries. Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans, the ``kept`` bytes,
    and those bytes decoded as ``text`` with partial characters dropped. ``segments_per_anchor`` bounds task memory
    and does not affect the result. Null texts are treated as empty, rows with a null id are dropped, and duplicate
    ids count once.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    texts = texts_by_id(docs)
    exact_duplicates = find_exact_duplicates(texts)
    first_occurrences = exact_duplicates.select(
        col("first_id").alias("id"), "first_id"
    ).distinct()
    texts = texts.join(exact_duplicates.unionByName(first_occurrences), "id", "left")
    unique_texts = texts.filter(coalesce("first_id", "id") == col("id")).select(
        "id", "text"
    )

    segments = unique_texts.mapInArrow(
        partial(_extract_segments, length), f"anchor long, weight byte, {_SPAN_SCHEMA}"
    )
    repeated_anchors = aggregate_for_skew_join(
        segments, "anchor", F.sum("weight").alias("total")
    ).filter(col("total") > 1)
    location = struct(
        "anchor",
        "start",
        "end",
        (col("total") > segments_per_anchor).alias("is_crowded"),
    )
    locations = (
        segments.join(repeated_anchors, "anchor")
        .groupBy("id")
        .agg(collect_list(location).alias("places"))
    )
    candidates = unique_texts.join(locations, "id")

    def extract_segment_bytes(crowded: bool) -> DataFrame:
        return candidates.mapInArrow(
            partial(_pieces, crowded), "anchor long, id long, start int, text binary"
        )

    shards = (
        extract_segment_bytes(crowded=False)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    spans = shards.mapInArrow(partial(_find_shard_duplicates, length), _SPAN_SCHEMA)
    spans = spans.unionByName(
        _find_skewed_anchor_duplicates(extract_segment_bytes(crowded=True), length)
    )
    spans_by_doc = spans.groupBy("id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary, text string"
    return texts.join(spans_by_doc, "id", "left").mapInArrow(
        partial(_remove_duplicate_spans, length), schema
    )


def _extract_segments(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments. A segment that contains its anchor twice may match itself, so it has weight 2."""
    ngram_size = min(ANCHOR_BYTES, (length + 1) // 2)
    for batch in slice_batches(batches, 1 << 16):
        data, offsets = concat_text_bytes(batch["text"])
        hashes = hash_byte_ngrams(data, ngram_size)
        anchors = sliding_minimum(hashes, length - ngram_size + 1)[: offsets[-1]]
        is_run_start = mark_run_starts(anchors)
        repeat_positions = np.flatnonzero(
            (hashes[: len(anchors)] == anchors)[:-1] & ~is_run_start[1:]
        )
        is_run_start[offsets[offsets < len(is_run_start)]] = True
        starts = np.flatnonzero(is_run_start)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(anchors)), offsets[rows + 1] - length
        )
        run_indices, chunk_indices = expand_counts(
            -(-np.maximum(stops - starts, 0) // WINDOWS_PER_SEGMENT)
        )
        starts = starts[run_indices] + chunk_indices * WINDOWS_PER_SEGMENT
        rows = rows[run_indices]
        stops = np.minimum(stops[run_indices], starts + WINDOWS_PER_SEGMENT)
        has_repeated_anchor = np.searchsorted(
            repeat_positions, stops
        ) > np.searchsorted(repeat_positions, starts)
        columns = {
            "anchor": anchors[starts].view(np.int64),
            "weight": (1 + has_repeated_anchor).astype(np.int8),
        }
        doc_ids = batch["id"].to_numpy()[rows]
        doc_offsets = offsets[rows]
        yield pa.record_batch(
            columns
            | _span_columns(
                doc_ids, starts - doc_offsets, stops + length - 1 - doc_offsets
            )
        )


def _span_columns(ids, starts, ends) -> dict[str, pa.Array]:
    return {
        "id": pa.array(ids, pa.int64()),
        "start": pa.array(starts, pa.int32()),
        "end": pa.array(ends, pa.int32()),
    }


def _pieces(
    crowded: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract segment bytes for skewed anchors if ``crowded`` is true, otherwise for non-skewed anchors."""
    for batch in slice_batches(batches):
        locations = batch["places"].flatten()
        indices = np.flatnonzero(np.asarray(locations.field("is_crowded")) == crowded)
        if len(indices):
            anchors, starts, ends, _ = locations.take(indices).flatten()
            rows = expand_counts(batch["places"].value_lengths().to_numpy())[0][indices]
            texts = batch["text"].cast(pa.binary()).to_pylist()
            segments = [
                texts[row][start:end]
                for row, start, end in zip(rows, starts.to_numpy(), ends.to_numpy())
            ]
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "id": batch["id"].take(rows),
                    "start": starts,
                    "text": segments,
                }
            )


def _group_into_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[dict[bytes, list[tuple[int, int]]]]:
    """Group segments sorted by anchor into shards, never splitting an anchor across shards.

    Each shard maps the bytes of a distinct segment to its ``(doc_id, start)`` locations.
    """
    shard, shard_size, current_anchor = {}, 0, None
    for batch in batches:
        columns = (
            batch[name].to_numpy().tolist() for name in ("anchor", "id", "start")
        )
        for anchor, doc_id, start, text in zip(*columns, batch["text"].to_pylist()):
            if anchor != current_anchor and shard_size >= SHARD_BYTES:
                yield shard
                shard, shard_size = {}, 0
            shard.setdefault(text, []).append((doc_id, start))
            shard_size = shard_size + len(text)
            current_anchor = anchor
    if shard:
        yield shard


def _find_shard_duplicates(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _group_into_shards(batches):
        texts, locations = list(shard), list(shard.values())
        matches = zip(
            *(column.tolist() for column in find_repeated_spans(texts, length))
        )
        repeats = [span for span in matches if len(locations[span[0]]) == 1]
        repeats += [
            (row, 0, len(text))
            for row, text in enumerate(texts)
            if len(locations[row]) > 1
        ]
        spans = [
            (doc_id, offset + start, offset + end)
            for row, start, end in repeats
            for doc_id, offset in locations[row]
        ]
        if spans:
            yield pa.record_batch(_span_columns(*zip(*spans)))


def _find_skewed_anchor_duplicates(segments: DataFrame, length: int) -> DataFrame:
    """Find duplicate spans for skewed anchors, partitioning by window hash to spread the load across tasks."""
    windows = segments.mapInArrow(
        partial(_deduplicate_batch_windows, length),
        f"anchor long, key long, is_settled boolean, {_SPAN_SCHEMA}",
    )
    key_window = Window.partitionBy("anchor", "key", when(col("is_settled"), col("id")))
    is_repeat = col("is_settled") | (count("*").over(key_window) > 1)
    return (
        windows.withColumn("is_repeat", is_repeat)
        .filter("is_repeat")
        .select("id", "start", "end")
    )


def _deduplicate_batch_windows(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit in-batch duplicates as ``is_settled`` spans, plus one row per distinct window for cross-batch matching."""
    for batch in slice_batches(batches, 2 * SHARD_BYTES):
        data, offsets = concat_text_bytes(batch["text"])
        hashes = hash_byte_ngrams(data, length).view(np.int64)
        segment_indices, window_offsets = expand_counts(np.diff(offsets) - length)
        starts = offsets[segment_indices] + window_offsets
        _, first_indices, inverse_indices, counts = np.unique_all(hashes[starts])
        repeat_starts = starts[counts[inverse_indices] > 1]
        spans_by_status = {
            False: (starts[first_indices], starts[first_indices] + length),
            True: merge_spans(repeat_starts, repeat_starts + length),
        }
        for is_known_duplicate, (span_starts, span_ends) in spans_by_status.items():
            rows = np.searchsorted(offsets, span_starts, side="right") - 1
            shift = batch["start"].to_numpy()[rows] - offsets[rows]
            flags = np.full(len(rows), is_known_duplicate)
            columns = {
                "anchor": batch["anchor"].take(rows),
                "key": hashes[span_starts],
                "is_settled": flags,
            }
            yield pa.record_batch(
                columns
                | _span_columns(
                    batch["id"].to_numpy()[rows], span_starts + shift, span_ends + shift
                )
            )


def _remove_duplicate_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 1 << 20):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        sizes = np.array([len(text) for text in texts])
        removed_spans = [[] for _ in texts]
        for row in np.flatnonzero(batch["spans"].is_valid()):
            starts, ends = merge_spans(
                *(field.to_numpy() for field in batch["spans"][row].values.flatten())
            )
            texts[row], removed_spans[row] = remove_spans(
                texts[row], starts, ends
            ), list(zip(starts, ends))
        for row in np.flatnonzero(
            np.asarray(batch["first_id"].is_valid()) & (sizes >= length)
        ):
            texts[row], removed_spans[row] = b"", [(0, sizes[row])]
        columns = {
            "doc_id": batch["id"],
            "n_bytes": sizes,
            "removed": pa.array(removed_spans, _SPAN_LIST_TYPE),
            "kept": texts,
        }
        yield pa.record_batch(
            columns | {"text": [text.decode(errors="ignore") for text in texts]}
        )
