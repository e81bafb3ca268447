"""Batch-partitioned tables for streaming and incremental loads.

Each batch writes to its own ``batch_id=<n>`` partition and reads only earlier ones. Retrying a failed batch
is therefore idempotent, since it overwrites only that partition, and the amount written depends only on
the size of the batch.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from tillroll.functions.bloom import flag_candidates
from tillroll.sources import files
from tillroll.sources.outputs import OutputFolder

# Streaming batch IDs start at 0, so the initial load uses an ID that sorts before them.
INITIAL_BATCH_ID = -1

# At 8 bytes per hashed key, a broadcast stays within tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000

# After a million batches, a lookup lists at most 125 folders, and a row has been compacted three times.
PACK_FAN_IN = 32


class BatchTable:
    """An append-only Parquet table.

    ``partition_by`` subpartitions each batch and ``sort_by`` sorts its files; both enable data skipping.
    The initial batch is large, so it is also range-partitioned on ``sort_by``. With ``partition_by`` it is
    written without a shuffle, so each of its tasks should hold few distinct partition values.
    """

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = folder.spark
        self.path = folder.path(name)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by
        self._sort_by = sort_by
        files.make_folder(self.spark, self.path)

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def _with_batch_ids(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema]).add("batch_id", "long")
        )
        return reader.option("basePath", self.path).parquet(*paths)

    def _is_large(self, batch_id: int) -> bool:
        return batch_id == INITIAL_BATCH_ID

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return files.is_complete(self.spark, self._batch_path(batch_id))

    def next_batch_id(self) -> int:
        """Return the first uncommitted batch ID: either a new batch or one left by an interrupted run.

        Batches are committed in order, so an exponential search finds it in a logarithmic number of checks.
        """
        upper_bound = 0
        while self.has(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda batch_id: not self.has(batch_id),
        )

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch and return a DataFrame that reads it back."""
        return self._store(rows, self._batch_path(batch_id), self._is_large(batch_id))

    def _store(self, rows: DataFrame, path: str, is_large: bool) -> DataFrame:
        rows = rows.select(*self.schema.names)
        if self._partition_by and not is_large:
            # Rebalancing coalesces small partitions into few files and still splits a skewed one across tasks.
            rows = rows.hint("rebalance", *self._partition_by)
        elif self._sort_by and is_large and not self._partition_by:
            rows = rows.repartitionByRange(*self._sort_by)
        if self._sort_by:
            rows = rows.sortWithinPartitions(*self._partition_by, *self._sort_by)
        files.replacing(rows, path).partitionBy(*self._partition_by).save()
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than ``before``."""
        rows = self._with_batch_ids(self.path)
        return (
            rows if before is None else rows.filter(col("batch_id") < before)
        ).select(*self.schema.names)


class CompactedTable(BatchTable):
    """An append-only table with tiered compaction, for workloads where every batch reads earlier batches.

    Every ``PACK_FAN_IN`` consecutive committed batches are compacted into one sorted copy (a pack), every
    ``PACK_FAN_IN`` packs into a larger one, and so on. The number of folders to list therefore grows logarithmically
    with the batch count, at the cost of one extra copy of each row per level. Plain Parquet readers ignore the packs.
    """

    @property
    def _packs_folder(self) -> str:
        return f"{self.path}/_packs"

    def _pack_path(self, first: int, end: int) -> str:
        return f"{self._packs_folder}/batches={first}_to_{end - 1}"

    @staticmethod
    def _pack_starts(end: int) -> list[int]:
        """Return the first batch ID of each pack that ends at ``end`` (exclusive), smallest pack first."""
        sizes = (PACK_FAN_IN**level for level in count(1))
        return [
            end - size
            for size in takewhile(lambda size: end >= size and end % size == 0, sizes)
        ]

    def _between(self, first: int, end: int) -> DataFrame:
        """Read the batches in ``range(first, end)``, using the largest committed packs available."""
        pack_paths, batch_paths = [], []
        while end > first:
            starts = [
                start for start in reversed(self._pack_starts(end)) if start >= first
            ]
            start = next(
                (
                    s
                    for s in starts
                    if files.is_complete(self.spark, self._pack_path(s, end))
                ),
                end - 1,
            )
            if start < end - 1:
                pack_paths.append(self._pack_path(start, end))
            elif self.has(start):
                batch_paths.append(self._batch_path(start))
            end = start
        rows = self._with_batch_ids(*batch_paths).select(*self.schema.names)
        if not pack_paths:
            return rows
        compacted = (
            self.spark.read.schema(self.schema)
            .option("basePath", self._packs_folder)
            .parquet(*pack_paths)
        )
        return rows.union(compacted.select(*self.schema.names))

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch. Only earlier batches are compacted, since this one may still be retried."""
        for first in self._pack_starts(batch_id):
            path = self._pack_path(first, batch_id)
            if not files.is_complete(self.spark, path):
                self._store(self._between(first, batch_id), path, is_large=True)
        return super().write(batch_id, rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than ``before``."""
        return (
            super().read()
            if before is None
            else self._between(INITIAL_BATCH_ID, before)
        )


class VersionedTable(BatchTable):
    """A table with a full snapshot per batch. Readers see the last committed version while the next is written."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the last committed version, or the one preceding batch ``before``; empty if there is none."""
        version = (self.next_batch_id() if before is None else before) - 1
        paths = [self._batch_path(version)] if self.has(version) else []
        return self._with_batch_ids(*paths).select(*self.schema.names)


class UpsertTable(BatchTable):
    """A merge-on-read table that stores each batch's changes and returns the latest row for each key.

    Every ``whole_every`` batches, a full snapshot is written, range-partitioned by key. Readers never list or
    open files older than that snapshot.
    """

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        whole_every: int = 100,
    ):
        super().__init__(folder, name, schema, sort_by=keys)
        self.keys = tuple(keys)
        self._whole_every = whole_every

    def _versions(self, before: int) -> DataFrame:
        last_snapshot_id = before - before % self._whole_every - 1
        first = (
            0
            if last_snapshot_id == INITIAL_BATCH_ID and not self.has(INITIAL_BATCH_ID)
            else last_snapshot_id
        )
        return self._with_batch_ids(*map(self._batch_path, range(first, before)))

    def _is_large(self, batch_id: int) -> bool:
        return (batch_id + 1) % self._whole_every == 0

    def _latest(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .select(*self.schema.names)
        )

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Insert or replace ``rows`` by key. Must be called for every batch, even an empty one."""
        if batch_id != INITIAL_BATCH_ID and self._is_large(batch_id):
            changes = rows.select(*self.schema.names, lit(batch_id).alias("batch_id"))
            rows = self._latest(self._versions(batch_id).unionByName(changes))
        self.write(batch_id, rows)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table as of the last committed batch, or as of the batch preceding ``before``."""
        return self._latest(
            self._versions(self.next_batch_id() if before is None else before)
        )

    def lookup(self, batch: DataFrame, before: int) -> DataFrame:
        """Like ``read``, but restricted to the keys present in ``batch``."""
        return self._latest(semi_join_batch(self._versions(before), batch, self.keys))


def _narrow_down(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop stored rows that cannot match the batch before they are shuffled for the exact join.

    A range filter on the first join key is pushed down to the scan to skip files. The batch's key hashes are
    also broadcast (as a Bloom filter for a large batch), which leaves few false positives.
    """
    first_key = col(keys[0])
    # Collect the bounds as strings, since a round trip through a Python datetime would apply a time zone shift.
    n_rows, *bounds = batch.agg(
        F.count("*"), F.min(first_key).cast("string"), F.max(first_key).cast("string")
    ).first()
    min_key, max_key = (
        lit(bound).cast(stored.schema[keys[0]].dataType) for bound in bounds
    )
    stored = stored.filter(first_key.isNull() | first_key.between(min_key, max_key))
    digest = xxhash64(*keys).alias("_digest")
    if n_rows > MAX_BROADCAST_KEYS:
        return (
            flag_candidates(stored, digest, batch.select(digest), n_rows)
            .filter("is_candidate")
            .drop("is_candidate")
        )
    return (
        stored.select("*", digest)
        .join(broadcast(batch.select(digest)), "_digest", "left_semi")
        .drop("_digest")
    )


def _null_safe_filter_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Compare the join keys in place, since a copy of them would be shuffled and sorted with every row.
    right_keys = right.select(*[col(key).alias(f"_{key}") for key in keys]).distinct()
    return rows.join(
        right_keys, [col(key).eqNullSafe(col(f"_{key}")) for key in keys], how
    )


def semi_join_batch(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``stored`` rows whose keys occur in a cached or materialised ``batch`` (null-safe semi join)."""
    return _null_safe_filter_join(
        _narrow_down(stored, batch, keys), batch, keys, "left_semi"
    )


def unseen(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a cached or materialised ``batch`` whose keys are not in ``stored`` (null-safe anti join)."""
    return _null_safe_filter_join(
        batch, _narrow_down(stored, batch, keys), keys, "left_anti"
    )
