"""Tests for ingesting files into logs and balances, and for the log validation and compaction jobs."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from girowatch.errors import BadRecordsError
from girowatch.jobs.file_balances import merge_transfer_files
from girowatch.jobs.intake import read_loaded_files, read_quarantined_lines
from girowatch.jobs.maintenance import check_logs, compact_log
from girowatch.jobs.publishing import (
    load_strictly,
    publish_transfer_files,
    publish_user_files,
)
from girowatch.jobs.system import run_pipeline
from girowatch.operators.lines import TRANSFER_LINES, USER_LINES, TimeField
from girowatch.plans.balances import split_operations
from girowatch.plans.ingestion import (
    READ_TRANSFERS_DELIMITED_SQL,
    publish_transfers,
    publish_users,
)
from girowatch.schemas import TRANSFER_LOG, USER_LOG
from girowatch.sources.logs import PublishedLog
from girowatch.sources.tables import KeyedTable
from girowatch.sources.text_files import read_lines
from tests.support import (
    assert_rows,
    append_table_file,
    assign_log_offsets,
    rows,
    select,
    settings,
    make_transfer,
    make_user,
    write_files,
)


def test_line_numbers_follow_file_name_order_across_input_splits(spark, tmp_path):
    files = {
        "b+é 1": [f"line {index}" for index in range(300)],
        "a": ["first", "", "third"],
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = read_lines(spark, write_files(tmp_path, **files))
    ordered_lines = [
        (f"{name}.csv", line) for name in sorted(files) for line in files[name]
    ]
    assert_rows(
        lines, [(line_no, *line) for line_no, line in enumerate(ordered_lines, 1)]
    )


def test_malformed_line_fails_load_before_publishing(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", day=["Bob;Ann;5;Lyon", "Bob;Ann;five;Lyon"]
    )
    with pytest.raises(BadRecordsError, match="bad_amount"):
        publish_transfer_files(spark, input_dir, str(tmp_path / "log"))
    assert not (tmp_path / "log").exists()


def test_incremental_load_assigns_higher_offsets_and_skips_loaded_files(
    spark, tmp_path
):
    for files in ({"z": ["Bob;Lyon", "Ann;Metz"]}, {"a": ["Bob;Nice"]}):
        input_dir = write_files(tmp_path / "in", **files)
        log = publish_user_files(
            spark, input_dir, str(tmp_path / "log"), partitions=1, new_only=True
        )
    assert rows(log.read().orderBy("log_offset").select("payload.city")) == [
        ("Lyon",),
        ("Metz",),
        ("Nice",),
    ]


@pytest.mark.parametrize(
    ("line_format", "before_failure"), [(USER_LINES, 0), (TRANSFER_LINES, 1)]
)
def test_strict_load_isolates_failures_per_file_and_is_idempotent(
    spark, tmp_path, line_format, before_failure
):
    valid_line = "Bob;Ann;5;Lyon"
    input_dir = write_files(
        tmp_path / "in",
        broken=[valid_line, "short", valid_line],
        clean=[valid_line, valid_line],
    )
    load_strictly(spark, input_dir, line_format, str(tmp_path / "log"))
    report = load_strictly(spark, input_dir, line_format, str(tmp_path / "log")).drop(
        "source"
    )
    assert_rows(
        report, [("broken.csv", 3, before_failure, 2), ("clean.csv", 2, 2, None)]
    )
    assert spark.read.parquet(str(tmp_path / "log")).count() == before_failure + 2


def test_merge_transfer_files_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def fail_upsert(*_):
        raise OSError("made up for the test")

    def merge():
        return merge_transfer_files(
            spark, lines, str(tmp_path / "balances"), str(tmp_path / "quarantine")
        )

    lines = read_lines(
        spark,
        write_files(
            tmp_path / "in", a=["Bob;Ann;1.005;Lyon"] * 2, b=["Bob;Ann;NaN;Lyon"]
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        merge()
    merge()
    table = merge()
    assert_rows(
        table.read(), [("Bob", Decimal("2.02"), 1), ("Ann", Decimal("-2.02"), 1)]
    )
    assert_rows(read_loaded_files(table.changes), [("a.csv", 2), ("b.csv", 1)])
    assert (
        spark.read.parquet(str(tmp_path / "quarantine" / "transfer_lines")).count() == 1
    )


def test_files_with_same_name_in_different_directories_are_distinct(spark, tmp_path):
    for day, amounts in (("day=1", (1, 10)), ("day=2", (2, 500))):
        write_files(
            tmp_path / "in" / day, t=[f"Bob;Ann;{amount};Lyon" for amount in amounts]
        )
        table = merge_transfer_files(
            spark, str(tmp_path / "in"), str(tmp_path / "balances")
        )
    assert_rows(
        table.read(), [("Bob", Decimal("513.00"), 2), ("Ann", Decimal("-513.00"), 2)]
    )
    lines = read_lines(spark, str(tmp_path / "in")).drop("raw_line")
    assert_rows(
        lines,
        [
            (1, "day=1/t.csv"),
            (2, "day=1/t.csv"),
            (3, "day=2/t.csv"),
            (4, "day=2/t.csv"),
        ],
    )


def test_every_line_is_published_or_quarantined_across_loads(spark, tmp_path):
    for lines in (["Bob;Lyon", "bad"], ["Ann;Metz", "bad", "bad"]):
        input_dir = write_files(tmp_path / "in", users=lines)
        log = publish_user_files(
            spark, input_dir, str(tmp_path / "log"), str(tmp_path / "quarantine")
        )
    assert (
        log.read().count(),
        read_quarantined_lines(spark, str(tmp_path / "quarantine"), USER_LINES).count(),
    ) == (2, 3)


def test_concurrent_publishers_do_not_lose_or_duplicate_lines(
    spark, tmp_path, monkeypatch
):
    def publish(dir_name: str, **files: list[str]):
        paths = (
            write_files(tmp_path / dir_name, **files),
            str(tmp_path / "log"),
            str(tmp_path / "quarantine"),
        )
        return publish_user_files(spark, *paths, partitions=1, new_only=True)

    def write_with_concurrent_publish(log, *args):
        monkeypatch.undo()
        log._write(*args)
        publish("quick", shared=["Ann;Metz", "bad"])

    monkeypatch.setattr(PublishedLog, "_write", write_with_concurrent_publish)
    log = publish("slow", shared=["Ann;Metz", "bad"], own=["Bob;Lyon", "worse"])
    assert_rows(log.read().select("log_offset", "rec_key"), [(0, "Ann"), (1, "Bob")])
    quarantined = read_quarantined_lines(
        spark, str(tmp_path / "quarantine"), USER_LINES
    )
    assert_rows(quarantined.select("raw_line"), [("bad",), ("worse",)])


def run_on_files(
    spark, base_dir, users: dict, transfers: dict, time_field: TimeField | None = None
):
    input_dirs = write_files(base_dir / "users", **users), write_files(
        base_dir / "transfers", **transfers
    )
    return run_pipeline(
        spark,
        *input_dirs,
        *(str(base_dir / name) for name in ("output", "progress", "quarantine")),
        time_field,
    )


def test_pipeline_resumes_from_checkpoint(spark, tmp_path):
    monday = [
        "0;Bob;Ann;16000;Lyon",
        "2999;Bob;Ann;1;Metz",
        "short",
        "noon;Bob;Ann;7;Lyon",
        "5999;Ann;Bob;0;Nice",
    ]
    tuesday = ["6000;Ann;Bob;0.5;Lyon", "6000;Eve;Eve;Infinity;Lyon"]
    run_on_files(spark, tmp_path, {"mon": ["Bob;Lyon"]}, {"mon": monday}, TimeField())
    summary = run_on_files(
        spark, tmp_path, {"tue": ["Ann;Nice"]}, {"tue": tuesday}, TimeField()
    )
    assert_rows(
        summary,
        [("Bob", 1, 1, 1, 16000.5), ("Ann", 0, 0, 1, -16000.5), ("Eve", 1, 0, 0, 0.0)],
    )


def test_pipeline_skips_burst_detection_and_warns_without_event_time(
    spark, tmp_path, caplog
):
    summary = run_on_files(
        spark, tmp_path, {"mon": ["Bob;Lyon"]}, {"mon": ["Bob;Ann;1;Lyon"] * 3}
    )
    assert_rows(summary, [("Bob", 0, None, 0, 3.0), ("Ann", 0, None, 0, -3.0)])
    assert "bursts among them cannot be judged" in caplog.text
    assert (
        spark.read.parquet(str(tmp_path / "output" / "transfer_log"))
        .select("ts")
        .distinct()
        .count()
        == 3
    )


def test_strict_check_allows_null_keys_but_rejects_missing_fields(spark, tmp_path):
    logs = {
        "transfers": (
            append_table_file(
                tmp_path,
                "transfer_log",
                assign_log_offsets([make_transfer(rec_key=None)]),
            ),
            TRANSFER_LOG,
        )
    }
    assert check_logs(spark, logs, strict=True).agg(F.sum("missing")).first()[0] == 1
    append_table_file(
        tmp_path, "transfer_log", assign_log_offsets([make_transfer(date=None)], 1)
    )
    with pytest.raises(BadRecordsError, match="date"):
        check_logs(spark, logs, strict=True)


def test_log_compaction_is_idempotent(spark, tmp_path):
    records = [
        make_user("Bob", "Lyon"),
        make_user("Ann", "Pau"),
        make_user("Bob", "Metz"),
        make_user("Ann", None),
        make_user(None, "Nice"),
    ]
    compacted = compact_log(
        spark,
        append_table_file(tmp_path, "user_log", assign_log_offsets(records)),
        str(tmp_path / "once"),
        USER_LOG,
    )
    recompacted = compact_log(
        spark, str(tmp_path / "once"), str(tmp_path / "twice"), USER_LOG
    )
    assert_rows(
        compacted.select("log_offset", "payload.city", "removed"), [(2, "Metz", 1)]
    )
    assert_rows(
        recompacted.select("log_offset", "payload.city", "removed"), [(2, "Metz", 0)]
    )
