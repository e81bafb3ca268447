"""Restore archived CSV exports, stored as one table row per text line, to files that can be reloaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, sha2

from tillroll.sources import files
from tillroll.sources.batches import BatchTable
from tillroll.sources.csv_exports import Reader
from tillroll.sources.outputs import OutputFolder


class Landing:
    """A landing folder for restored exports, with a log of each export's high-water mark.

    Each export's sub-folder is named by a hash of its file name, which is short and safe on every file system; the
    log records the original name. There is no shuffle, so a large export is restored as several part files.
    """

    def __init__(self, out: OutputFolder):
        self._folder = out.path("restored_exports")
        self._log = BatchTable(
            out, "restore_log", "export string, file_name string, last_record long"
        )

    def _exports(self, before: int | None = None) -> DataFrame:
        return (
            self._log.read(before)
            .groupBy("export", "file_name")
            .agg(F.max("last_record").alias("last_record"))
        )

    def restore(self, archive: DataFrame) -> "Landing":
        """Write the archived lines not yet restored. The log is written last, so an interrupted run is retried."""
        batch_id = self._log.next_batch_id()
        is_new = coalesce(col("record_id") > col("last_record"), lit(True))
        lines = (
            archive.join(self._exports(batch_id), "file_name", "left").filter(is_new)
            if batch_id
            else archive
        )
        lines = lines.withColumn("export", sha2("file_name", 256))
        path = f"{self._folder}/delivery-{batch_id}"
        files.replacing(lines.select("export", "line_text"), path, "text").partitionBy(
            "export"
        ).save()
        self._log.write(
            batch_id,
            lines.groupBy("export", "file_name").agg(
                F.max("record_id").alias("last_record")
            ),
        )
        return self

    def lines(self, reader: Reader) -> DataFrame:
        """Read all restored lines as ``file_name`` and ``line_text``, preserving carriage returns."""
        text = reader.text(self._folder, lineSep="\n", recursiveFileLookup=True)
        export_hash = regexp_extract(
            "_metadata.file_path", "/export=([0-9a-f]+)/[^/]+$", 1
        )
        lines = text.select(
            export_hash.alias("export"), col("value").alias("line_text")
        )
        return lines.join(self._exports(), "export", "left").select(
            "file_name", "line_text"
        )
