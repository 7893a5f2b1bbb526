"""Compaction and expiration of active logs do not affect producers, consumers or balances."""

from pathlib import Path

import pytest

from girowatch.jobs.publishing import publish_user_files
from girowatch.jobs.retention import compact_in_place
from girowatch.operators.changelog import compact
from girowatch.sources.logs import PublishedLog
from girowatch.streaming.balances import (
    balance_changelog,
    keep_balances,
    restore_balances,
)
from girowatch.streaming.run import StreamRun
from tests.support import (
    assert_rows,
    timestamp_at,
    append_table_file,
    create_df,
    assign_log_offsets,
    make_transfer,
    write_files,
)


def publish(log: PublishedLog, table_name: str, *records: dict) -> None:
    records_df = create_df(log.spark, table_name, assign_log_offsets(records)).coalesce(
        1
    )
    log.publish(log.next_batch(), records_df, records_df["log_offset"])


def read_stored_offsets(log: PublishedLog):
    return log.spark.read.parquet(log.path).select("log_offset")


def test_compaction_preserves_earlier_batches_and_tracks_ingested_files(
    spark, tmp_path
):
    def ingest_files(**files: list[str]) -> PublishedLog:
        return publish_user_files(
            spark,
            write_files(tmp_path / "in", **files),
            str(tmp_path / "log"),
            new_only=True,
        )

    ingest_files(monday=["Bob;Lyon"])
    obsolete_dirs = compact_in_place(
        ingest_files(tuesday=["Bob;Metz"]), now=timestamp_at(0)
    )
    assert [Path(batch_dir).name for batch_dir in obsolete_dirs] == [
        "batch=0",
        "batch=1",
    ]
    for batch_dir in map(Path, obsolete_dirs):
        batch_dir.rename(tmp_path / f"archived_{batch_dir.name}")
    assert_rows(ingest_files().read().select("payload.city"), [("Metz",)])


@pytest.mark.parametrize("compact_every", [None, 1])
def test_balance_job_recovers_from_logs_after_losing_view_and_checkpoint(
    spark, tmp_path, compact_every
):
    changelog_path = str(tmp_path / "balance_log")
    next_offset = 0
    amounts_by_run = [[9e15, 9e15, 0.01], [10.0]], [[100.0]], [[1000.0]]
    for run_index, amounts_by_file in enumerate(amounts_by_run):
        for amounts in amounts_by_file:
            log_path = append_table_file(
                tmp_path,
                "transfer_log",
                assign_log_offsets(
                    [make_transfer(amount=amount) for amount in amounts], next_offset
                ),
            )
            next_offset += len(amounts)
        if run_index:
            restore_balances(spark, changelog_path, str(tmp_path / f"view_{run_index}"))
        with StreamRun(
            spark,
            str(tmp_path / f"progress_{run_index}"),
            files_per_batch=None if run_index else 1,
        ) as run:
            view = keep_balances(
                run,
                log_path,
                str(tmp_path / f"view_{run_index}"),
                changelog_path,
                compact_every=compact_every,
            )
    expected = [("Ann", "-18000000000001110.01"), ("Bob", "18000000000001110.01")]
    assert_rows(view.read().selectExpr("client", "string(amount)"), expected)
    changelog_df = balance_changelog(spark, changelog_path).read()
    assert_rows(
        compact(changelog_df).selectExpr("rec_key", "string(exact_amount)"), expected
    )
    assert (
        changelog_df.count()
        == changelog_df.select("log_offset").distinct().count()
        == (2 if compact_every else 8)
    )
