"""Tests for how streaming jobs handle invalid records, mismatched checkpoints, late data and duplicates."""

import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from girowatch.errors import CheckpointMismatchError
from girowatch.plans.ingestion import stream_drop_resends
from girowatch.streaming.alerts import watch_big_amounts, watch_locations, watch_rules
from girowatch.streaming.behaviour import keep_sessions, watch_new_payees
from girowatch.streaming.run import STREAM_DEFAULTS, StreamRun
from tests.support import (
    assert_rows,
    timestamp_at,
    append_table_file,
    assign_log_offsets,
    rows,
    select,
    make_transfer,
    make_user,
)


class StreamHarness:
    """Test harness that appends to a transfer log and runs a streaming job on it, resuming from its checkpoint."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.log = str(base_dir / "transfer_log.parquet")
        self.out = str(base_dir / "out")
        self.sent = 0

    def send(self, *records) -> None:
        append_table_file(
            self.folder, "transfer_log", assign_log_offsets(records, self.sent)
        )
        self.sent += len(records)

    def run(self, job, *records, progress="progress", quarantine_path=None, **options):
        self.send(*records)
        with StreamRun(self.spark, str(self.folder / progress), quarantine_path) as run:
            return job(run, self.log, self.out, **options)

    def folders(self) -> list[str]:
        return sorted(
            partition_dir.name for partition_dir in self.folder.glob("out/batch=*/*=*")
        )


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_invalid_record_fails_job_even_below_alert_threshold(feed):
    with pytest.raises(
        StreamingQueryException, match="bad record at offset 1 of partition 0"
    ):
        feed.run(
            watch_big_amounts,
            make_transfer(amount=16000.0),
            make_transfer(amount=1.0, location=None),
        )


def test_alerts_are_partitioned_by_rule_name(feed):
    rules = {"small": col("amount") < 5, "in Lyon": col("location") == "Lyon"}
    feed.run(watch_rules, make_transfer(amount=1.0), rules=rules)
    assert feed.folders() == ["rule_name=in Lyon", "rule_name=small"]


def test_resuming_output_with_different_checkpoint_fails(feed):
    feed.run(watch_big_amounts, make_transfer(amount=16000.0))
    with pytest.raises(CheckpointMismatchError):
        feed.run(watch_big_amounts, make_transfer(amount=17000.0), progress="other")


def test_run_leaves_session_config_unchanged(spark, feed):
    feed.run(watch_big_amounts, make_transfer())
    assert [spark.conf.get(key, None) for key in STREAM_DEFAULTS] == [None] * len(
        STREAM_DEFAULTS
    )


def test_running_stream_joins_transfers_to_user_state_at_processing_time(
    spark, feed, tmp_path
):
    feed.send(make_transfer(location="Metz"))
    user_log_path = append_table_file(
        tmp_path, "user_log", assign_log_offsets([make_user("Bob", "Lyon")])
    )
    with StreamRun(
        spark, str(tmp_path / "progress"), every=timedelta(seconds=0.2)
    ) as run:
        alerts = watch_locations(
            run, feed.log, user_log_path, str(tmp_path / "enriched"), feed.out
        )
        run.catch_up("enriched")
        append_table_file(
            tmp_path, "user_log", assign_log_offsets([make_user("Bob", "Metz")], 1)
        )
        run.catch_up("user_table")
        feed.send(make_transfer(location="Metz"), make_transfer(location="Lyon"))
        run.catch_up("enriched")
        run.stop()
    assert_rows(
        alerts.read().select("log_offset", "user_city"), [(0, "Lyon"), (2, "Metz")]
    )


def test_jobs_share_quarantine_and_run_one_query_each(spark, feed, tmp_path):
    feed.send(make_transfer(amount=16000.0), make_transfer(debtor=None))
    for job_name in ("one", "other"):
        with StreamRun(
            spark, str(tmp_path / job_name), str(tmp_path / "quarantine")
        ) as run:
            watch_big_amounts(run, feed.log, str(tmp_path / f"{job_name}_alerts"))
        assert list(run.queries) == ["big_amounts"]
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine" / "transfer_log")).select(
            "log_offset"
        ),
        [(1,), (1,)],
    )


def test_backlog_is_processed_in_bounded_batches(feed, monkeypatch):
    monkeypatch.setattr("girowatch.sources.logs.BATCH_BYTES_PER_TASK", 1)
    feed.send(make_transfer(amount=16000.0))
    assert feed.run(watch_big_amounts, make_transfer(amount=17000.0)).batches() == [
        0,
        1,
    ]


def test_late_transfer_merges_two_sessions(feed):
    assert (
        feed.run(keep_sessions, make_transfer(second=0), make_transfer(second=600))
        .read()
        .count()
        == 2
    )
    sessions = feed.run(keep_sessions, make_transfer(credit="Kim", second=300))
    assert_rows(sessions.read(), [("Ann", timestamp_at(0), timestamp_at(600), 3, 2)])


def test_late_small_transfer_retracts_new_payee_alert(feed):
    assert (
        feed.run(watch_new_payees, make_transfer(amount=16000.0, second=9))
        .read()
        .count()
        == 1
    )
    assert (
        feed.run(watch_new_payees, make_transfer(amount=1.0, second=0)).read().isEmpty()
    )
