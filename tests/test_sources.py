"""Tests for schema validation, scratch storage and batch tables."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import Line, ledger, get_file_mtimes, table_path
from tillroll.sources import batches, scratch
from tillroll.sources.batches import (
    INITIAL_BATCH_ID,
    UpsertTable,
    CompactedTable,
    unseen,
)
from tillroll.sources.outputs import OutputFolder
from tillroll.sources.schema import LINE_SCHEMA, SchemaError
from tillroll.sources.tables import collect_bounded, read_table, create_small_dataframe


def test_reports_all_schema_errors(spark, tmp_path):
    lines_df = ledger(spark, [Line()]).drop("country")
    lines_df = lines_df.withColumn("quantity", lines_df.quantity.cast("string"))
    lines_df.write.parquet(table_path(str(tmp_path), "invoice_lines"))
    with pytest.raises(
        SchemaError, match="quantity is string, expected bigint; country is missing"
    ):
        read_table(spark, str(tmp_path), "invoice_lines")


def test_narrow_types_are_widened_and_extra_columns_ignored(spark, tmp_path):
    lines_df = ledger(spark, [Line()])
    lines_df = lines_df.withColumns(
        {"quantity": lines_df.quantity.cast("int"), "till": lines_df.country}
    )
    lines_df.write.parquet(table_path(str(tmp_path), "invoice_lines"))
    result_df = read_table(spark, str(tmp_path), "invoice_lines")
    assert (result_df.schema, result_df.collect()) == (LINE_SCHEMA, [Line()])


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    staged_df = scratch.stage(spark.range(5))
    assert staged_df.inputFiles()
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_write_overwrites_partial_output_but_not_unrelated_files(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    (tmp_path / "interrupted/_temporary/0").mkdir(parents=True)
    (tmp_path / "folder").mkdir()
    unrelated_files = [tmp_path / "folder/minutes.txt", tmp_path / "file"]
    for path in unrelated_files:
        path.write_text("not ours")

    assert output.write("interrupted", spark.range(3)).count() == 3
    for name in ("folder", "file"):
        with pytest.raises(FileExistsError):
            output.write(name, spark.range(3))
    assert all(path.read_text() == "not ours" for path in unrelated_files)


def test_upsert_merges_by_key_and_overwrites_retried_batch(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(OutputFolder(spark, str(tmp_path)), "table", schema, ["key"])
    assert (table.read().count(), table.next_batch_id()) == (0, 0)

    table.upsert(
        INITIAL_BATCH_ID, create_small_dataframe(spark, [("a", 1), (None, 2)], schema)
    )
    table.upsert(0, create_small_dataframe(spark, [("half written", 0)], schema))
    table.upsert(0, create_small_dataframe(spark, [(None, 3), ("b", 4)], schema))

    assert dict(table.read().collect()) == {"a": 1, None: 3, "b": 4}
    assert table.lookup(
        create_small_dataframe(spark, [(None, 0)], schema), before=0
    ).collect() == [(None, 2)]
    assert table.next_batch_id() == 1


def test_upsert_table_read_skips_batches_before_latest_snapshot(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(
        OutputFolder(spark, str(tmp_path)), "table", schema, ["key"], whole_every=2
    )
    for batch_id in range(5):
        table.upsert(
            batch_id,
            create_small_dataframe(spark, [(batch_id, 0), (9, batch_id)], schema),
        )
    # Corrupt the batches before the latest full snapshot so that reading them would fail.
    for path in get_file_mtimes(tmp_path / "table"):
        if path.parent.name < "batch_id=3":
            path.write_text("unreadable")
    assert dict(table.read().collect()) == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 9: 4}


def get_input_dirs(df) -> set[str]:
    return {path.split("/")[-2] for path in df.inputFiles()}


def test_compaction_reduces_input_dirs_without_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "PACK_FAN_IN", 2)
    table = CompactedTable(
        OutputFolder(spark, str(tmp_path)), "table", "id long", sort_by=["id"]
    )
    assert table.read(before=0).count() == 0
    batch_ids = [INITIAL_BATCH_ID, 0, 1, 3, 4, 5, 6]
    for batch_id in batch_ids:
        if batch_id in (3, 4):
            table.write(batch_id, spark.range(100, 102))
        table.write(batch_id, spark.range(batch_id, batch_id + 1))

    for before in (1, 3, 4, 7):
        assert sorted(row.id for row in table.read(before).collect()) == [
            n for n in batch_ids if n < before
        ]
    assert get_input_dirs(table.read(before=7)) == {
        "batch_id=-1",
        "batches=0_to_3",
        "batches=4_to_5",
        "batch_id=6",
    }
    assert (
        sorted(row.id for row in spark.read.parquet(table.path).collect()) == batch_ids
    )


def test_incomplete_compaction_is_ignored_then_retried(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "PACK_FAN_IN", 2)
    table = CompactedTable(
        OutputFolder(spark, str(tmp_path)), "table", "id long", sort_by=["id"]
    )
    for batch_id in range(3):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    (tmp_path / "table/_packs/batches=0_to_1/_SUCCESS").unlink()
    assert get_input_dirs(table.read(before=2)) == {"batch_id=0", "batch_id=1"}

    table.write(2, spark.range(2, 3))
    assert get_input_dirs(table.read(before=2)) == {"batches=0_to_1"}
    assert sorted(row.id for row in table.read(before=3).collect()) == [0, 1, 2]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_unseen_is_null_safe_with_and_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(batches, "MAX_BROADCAST_KEYS", broadcast_limit)
    incoming_df = ledger(
        spark, [Line(country=None), Line(description=None), Line(country="")]
    )
    existing_df = ledger(spark, [Line(country=None)] * 3)
    assert set(unseen(incoming_df, existing_df, incoming_df.columns).collect()) == {
        Line(description=None),
        Line(country=""),
    }


def test_key_lookup_skips_files_using_min_max_statistics(spark, tmp_path, many_slices):
    table = UpsertTable(OutputFolder(spark, str(tmp_path)), "table", "id long", ["id"])
    table.upsert(INITIAL_BATCH_ID, spark.range(3000).repartition(3))
    files_without_key = [
        path
        for path in get_file_mtimes(tmp_path)
        if 7 not in pq.ParquetFile(path).read()["id"].to_pylist()
    ]
    # Corrupt the row data so that reading it would fail, leaving the Parquet footer statistics intact.
    for path in files_without_key:
        path.write_bytes(bytes(200) + path.read_bytes()[200:])
        path.with_name(f".{path.name}.crc").unlink()
    assert len(files_without_key) == 2 and table.lookup(
        spark.range(7, 8), before=0
    ).collect() == [(7,)]
