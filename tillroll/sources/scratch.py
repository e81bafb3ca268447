"""Materialise intermediate results in the cluster's shared storage, where they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_lock = threading.Lock()
_session_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
    with _lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tillroll-")
            )
    return configured_dir or context.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage; data written there is deleted when the application exits."""
    parent = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if key not in _session_folders:
            _session_folders[key] = files.make_session_folder(spark, parent)
    return f"{_session_folders[key]}/{uuid.uuid4().hex}"


def stage(table: DataFrame) -> DataFrame:
    """Materialise ``table`` as temporary Parquet files and read it back.

    Intended for large or wide results: readers get column pruning and predicate pushdown, and Spark knows the
    actual size when deciding whether to use a broadcast join.
    """
    spark = table.sparkSession
    path = scratch_path(spark)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Materialise ``table`` as a reliable checkpoint, preserving its partitioning and row order."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block and unpersist on exit, so long-running streams do not leak cached data."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
