"""With quarantine enabled, streaming jobs scan each micro-batch's source files instead of a much larger cached copy."""

import pytest

from girowatch.plans.catalog import QUERIES
from girowatch.streaming.run import StreamRun
from tests.support import (
    assign_log_offsets,
    get_physical_plan,
    make_transfer,
    make_user,
    write_bank_tables,
)

STREAMING_QUERIES = [
    "alert_too_many_operations",
    "stream_daily_alert_digest",
    "window_count_with_grace",
    "stream_alert_throttle",
    "stream_returned_transfers",
    "stream_location_hops",
    "archive_transfers",
    "stream_location_alert_as_of",
    "alert_different_location",
    "stream_drop_resends",
    "stream_enrich_transfer_user",
    "stream_heavy_keys",
    "stream_hourly_spend_alerts",
    "stream_temporal_join",
    "custom_rule_alerts",
    "stream_activity_sessions",
    "alert_big_amount",
]


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_micro_batch_uses_file_scan_instead_of_cache(
    spark, tmp_path, monkeypatch, name
):
    assert_batches_use_file_scans(spark, tmp_path, monkeypatch, QUERIES[name])


def assert_batches_use_file_scans(spark, base_dir, monkeypatch, query) -> None:
    original_method = StreamRun._setting_aside
    plans = []

    def capture_plan(run, name, batch_id, log, batch_df):
        plans.append(get_physical_plan(batch_df.where(log.valid)))
        return original_method(run, name, batch_id, log, batch_df)

    monkeypatch.setattr(StreamRun, "_setting_aside", capture_plan)
    transfers = assign_log_offsets(
        [make_transfer(amount=16000.0), make_transfer(debtor=None)]
    )
    query(
        spark,
        write_bank_tables(
            base_dir,
            transfer_log=transfers,
            user_log=assign_log_offsets([make_user("Bob", "Metz")]),
        ),
    )
    assert plans
    assert all("FileScan" in plan and "InMemoryRelation" not in plan for plan in plans)
