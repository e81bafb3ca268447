"""File system operations that DataFrame readers and writers do not provide, for any Hadoop file system."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the entries left by a completed or interrupted write of a table or an MLlib model.
_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,part-*,*=*,metadata}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` unless ``path`` is missing, an empty folder or the output of an earlier write."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)):
        if not file_system.globStatus(hadoop_path.suffix(f"/{_SPARK_OUTPUT_GLOB}")):
            raise FileExistsError(
                f"{path} holds something other than an earlier output; choose another folder"
            )


def replacing(
    table: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrameWriter:
    """Return a writer whose ``save()`` overwrites any earlier output at ``path`` and writes a ``_SUCCESS`` marker."""
    require_replaceable(table.sparkSession, path)
    options = {"path": path, "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    return table.write.format(file_format).mode("overwrite").options(**options)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/tillroll-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path
