"""Each file of a log is judged by its own schema. The deviating files are made up for the test."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from girowatch.errors import SchemaMismatchError
from girowatch.jobs.maintenance import check_logs
from girowatch.schemas import TRANSFER_LOG
from girowatch.sources.schema_check import find_schema_mismatches, read_rejected_files
from girowatch.streaming.alerts import watch_big_amounts, watch_bursts
from girowatch.streaming.balances import keep_balances
from girowatch.streaming.run import StreamRun
from tests.support import (
    assert_rows,
    append_table_file,
    create_df,
    assign_log_offsets,
    rows,
    make_transfer,
)

SCHEMA_VIOLATIONS = {
    "lacking": (["payload.location"], [], []),
    "renamed": (["rec_key"], ["msg_key"], []),
    "retyped": ([], [], ["payload.amount"]),
    "widened": ([], ["payload.currency"], []),
}


@pytest.fixture
def log(tmp_path) -> str:
    return append_table_file(
        tmp_path / "a b+é",
        "transfer_log",
        assign_log_offsets([make_transfer(amount=16000.0)]),
    )


def inject_schema_violation(spark, log_path: str, violation: str) -> None:
    records_df = create_df(
        spark, "transfer_log", assign_log_offsets([make_transfer(amount=17000.0)], 1)
    )
    payload = col("payload")
    variants = {
        "lacking": records_df.withColumn("payload", payload.dropFields("location")),
        "renamed": records_df.withColumnRenamed("rec_key", "msg_key"),
        "retyped": records_df.withColumn(
            "payload", payload.withField("amount", lit("17000"))
        ),
        "widened": records_df.withColumn(
            "payload", payload.withField("currency", lit("EUR"))
        ),
    }
    variants[violation].coalesce(1).write.mode("append").parquet(log_path)


@pytest.mark.parametrize("fault", SCHEMA_VIOLATIONS)
def test_single_mismatched_file_fails_log_validation(spark, log, fault):
    inject_schema_violation(spark, log, fault)
    with pytest.raises(SchemaMismatchError, match=max(SCHEMA_VIOLATIONS[fault])[0]):
        check_logs(spark, {"transfers": (log, TRANSFER_LOG)})


def test_parquet_footers_of_many_files_are_checked_on_executors(
    spark, log, monkeypatch
):
    monkeypatch.setattr("girowatch.sources.schema_check._FEW_FILES", 2)
    for violation in [*SCHEMA_VIOLATIONS, "lacking"]:
        inject_schema_violation(spark, log, violation)
    mismatches = find_schema_mismatches(
        spark, spark.read.parquet(log).inputFiles(), TRANSFER_LOG
    )
    assert sorted(mismatch[1:] for mismatch in mismatches) == sorted(
        [*SCHEMA_VIOLATIONS.values(), SCHEMA_VIOLATIONS["lacking"]]
    )


@pytest.mark.parametrize("job", [watch_bursts, keep_balances])
def test_schema_mismatch_fails_stream_before_writing_output(spark, log, tmp_path, job):
    inject_schema_violation(spark, log, "renamed")
    with pytest.raises(StreamingQueryException, match="missing rec_key; extra msg_key"):
        with StreamRun(
            spark, str(tmp_path / "progress"), str(tmp_path / "quarantine")
        ) as run:
            job(run, log, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_aggregation_skips_mismatched_files_when_schema_report_is_enabled(
    spark, log, tmp_path
):
    inject_schema_violation(spark, log, "retyped")
    inject_schema_violation(spark, log, "widened")
    with StreamRun(
        spark, str(tmp_path / "progress"), schema_report=str(tmp_path / "report")
    ) as run:
        view = keep_balances(run, log, str(tmp_path / "view"))
    assert_rows(
        view.read().select("client", "amount"), [("Ann", -16000), ("Bob", 16000)]
    )
    assert read_rejected_files(spark, run.schema_report).count() == 2


def test_running_stream_reports_and_skips_new_mismatched_file(spark, log, tmp_path):
    report_path = str(tmp_path / "report")
    trigger_interval = timedelta(seconds=0.2)
    with StreamRun(
        spark,
        str(tmp_path / "progress"),
        every=trigger_interval,
        schema_report=report_path,
    ) as run:
        alerts = watch_big_amounts(run, log, str(tmp_path / "alerts"))
        run.catch_up("big_amounts")
        inject_schema_violation(spark, log, "retyped")
        append_table_file(
            tmp_path / "a b+é",
            "transfer_log",
            assign_log_offsets([make_transfer(amount=18000.0)], 2),
        )
        run.catch_up("big_amounts")
        run.stop()
    assert_rows(alerts.read().select("amount"), [(16000.0,), (18000.0,)])
    assert rows(
        read_rejected_files(spark, report_path).select("missing", "extra", "retyped")
    ) == [SCHEMA_VIOLATIONS["retyped"]]
