"""Batch writes to tables are idempotent and atomic, and scratch space is cleaned up."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, timestamp_seconds

from girowatch.errors import BatchConflictError
from girowatch.sources import tables
from girowatch.sources.folders import Folder
from girowatch.sources.hours import Hours
from girowatch.sources.scratch import scratch_scope, store
from girowatch.sources.tables import AppendTable, HistoryTable, KeyedTable, Label
from tests.support import assert_rows, timestamp_at

KEY_VALUE_SCHEMA = "key string, value int"


def create_key_value_df(spark, **values):
    return spark.createDataFrame(list(values.items()), KEY_VALUE_SCHEMA).coalesce(1)


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(0, create_key_value_df(spark, a=1))
    table.append(0, create_key_value_df(spark, a=2))
    with pytest.raises(PySparkException):
        table.append(
            1, create_key_value_df(spark, b=0).withColumn("value", 1 / col("value"))
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["batch=0"]
    assert_rows(table.read(), [("a", 1)])


def test_keyed_table_versions_remain_readable_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    change_batches = [
        {"a": 1, "b": 1},
        {"a": None},
        {"b": 2, "c": 2},
        {"a": 3},
        {"c": None},
        {"d": 5},
        {"d": None},
    ]
    for batch_id, changes in enumerate(change_batches):
        table.upsert(
            batch_id, create_key_value_df(spark, **changes), delete_if=isnull("value")
        )
    scanned_dirs = {
        "/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()
    }
    assert scanned_dirs == {"merges/batch=3", "merges/batch=5", "changes/batch=6"}
    assert_rows(table.merges.read([5]).select("key"), [("c",), ("d",)])
    expected_state = {}
    for version, changes in enumerate(change_batches):
        expected_state.update(changes)
        assert_rows(
            table.read(version),
            [
                (key, value)
                for key, value in expected_state.items()
                if value is not None
            ],
        )


def test_obsolete_files_are_vacuumed_only_by_their_writer(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_EVERY", 2)
    monkeypatch.setattr(tables, "READABLE_VERSIONS", 2)
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"]).upsert(
        0, create_key_value_df(spark, first=0)
    )
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    for batch_id in range(1, 6):
        table.upsert(batch_id, create_key_value_df(spark, a=batch_id))
    non_empty_batches = {
        str(file.parent.relative_to(tmp_path)).replace("/batch=", " ")
        for file in tmp_path.rglob("*.parquet")
    }
    assert non_empty_batches == {
        "changes 0",
        "merges 3",
        "changes 4",
        "changes 5",
        "merges 5",
    }
    assert_rows(table.read(4), [("first", 0), ("a", 4)])
    with pytest.raises(ValueError, match="only the last 2 versions"):
        table.read(3)


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    table.upsert(0, create_key_value_df(spark, same=1, changed=1, gone=1, outside=1))
    table.replace(
        1,
        table.read().where("key != 'outside'"),
        create_key_value_df(spark, same=1, changed=2, added=2),
    )
    assert_rows(
        table.read(), [("same", 1), ("changed", 2), ("added", 2), ("outside", 1)]
    )
    assert table.changes.read([1]).count() == 3


def test_history_read_prunes_batches_by_hour(spark, tmp_path):
    for batch_id, hours in enumerate([(0, 10), (5, 20), (), (1, 30)]):
        batch_df = spark.createDataFrame(
            [(timestamp_at(3600 * hour),) for hour in hours], "ts timestamp"
        )
        HistoryTable(spark, str(tmp_path), "ts timestamp").append(batch_id, batch_df)
    epoch_hour = int(timestamp_at(3600 * 20).timestamp()) // 3600
    result_df = HistoryTable(spark, str(tmp_path), "ts timestamp").during(
        Hours([[epoch_hour, epoch_hour]])
    )
    assert_rows(result_df, [(timestamp_at(3600 * 20),)])
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {"batch=1"}


def test_hour_filter_with_many_ranges_merges_across_smallest_gaps_only(spark):
    hours = Hours([hour, hour] for hour in [*range(0, 100, 2), 500])
    filtered_df = (
        spark.range(600)
        .withColumn("ts", timestamp_seconds(col("id") * 3600))
        .where(hours.touch("ts", "ts"))
    )
    assert (
        {start for start, _ in hours.ranges}
        <= {row.id for row in filtered_df.collect()}
        < {*range(99), 500}
    )


def test_second_writer_of_same_batch_raises_conflict(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(0, create_key_value_df(spark, a=1), Label("first"))
    with pytest.raises(BatchConflictError):
        table.append(0, create_key_value_df(spark, a=2), Label("second"))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        scratch_table = store(spark.range(5), highest=F.max("id"))
        assert Path(scratch_table.folder.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert (scratch_table.rows.count(), scratch_table.figures) == (
            5,
            {"highest": 4},
        )
    assert not Path(scratch_table.folder.path).exists()


def test_folder_lists_names_with_commas_and_spaces(spark, tmp_path):
    base_dir = tmp_path / "a, b"
    for name in ("batch=-1", "batch=10", "batch=2", "x,y {z}"):
        (base_dir / name).mkdir(parents=True)
    assert sorted(Folder(spark, str(base_dir)).names()) == sorted(
        entry.name for entry in base_dir.iterdir()
    )
    assert Folder(spark, str(base_dir)).numbers("batch=") == [-1, 2, 10]
