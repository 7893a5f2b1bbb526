"""Streaming jobs scale shuffle parallelism with the size of the micro-batch and of the history it reads."""

import pytest

from girowatch.operators.activity import sessionize
from girowatch.plans.bank import BankDataset
from girowatch.plans.catalog import QUERIES, get_query_sql
from girowatch.session import INITIAL_PARTITIONS, shuffles_sized_for
from girowatch.sources.tables import KeyedTable
from girowatch.streaming.grace import watch_closing_windows
from girowatch.streaming.run import StreamRun
from tests.support import (
    assert_matches_sql,
    append_table_file,
    assign_log_offsets,
    settings,
    collect_task_metrics,
    make_transfer,
    make_user,
    write_bank_tables,
)

TRANSFERS, CLIENTS = 1200, 150

BATCH_SHUFFLE_QUERIES = [
    "stream_daily_alert_digest",
    "window_count_with_grace",
    "stream_alert_throttle",
    "stream_returned_transfers",
    "stream_location_hops",
    "stream_location_alert_as_of",
    "alert_different_location",
    "stream_drop_resends",
    "stream_enrich_transfer_user",
    "stream_hourly_spend_alerts",
    "stream_temporal_join",
    "stream_activity_sessions",
]

HISTORY_SHUFFLE_QUERIES = [
    "stream_returned_transfers",
    "stream_drop_resends",
    "stream_temporal_join",
    "stream_activity_sessions",
]


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Use two shuffle partitions and lower the size thresholds so a few kilobytes count as a large input."""
    monkeypatch.setattr("girowatch.session.FILE_BYTES_PER_PARTITION", 2048)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with settings(spark, small_partition_conf):
        yield


@pytest.fixture
def busy_dir(tmp_path) -> str:
    transfers = [
        make_transfer(
            f"payer {n}",
            f"payee {n % CLIENTS}",
            16000.0 + n,
            second=n,
            log_partition=n % CLIENTS,
        )
        for n in range(TRANSFERS)
    ]
    users = [make_user(f"payee {n}", "Metz") for n in range(CLIENTS)]
    return write_bank_tables(
        tmp_path,
        transfer_log=assign_log_offsets(transfers),
        user_log=assign_log_offsets(users),
    )


def assert_shuffle_balanced(spark, query_name: str, data_dir: str) -> None:
    """Run a query and assert that its shuffle reads are balanced across tasks.

    With only the session's two shuffle partitions, one task would read at least half of the transfers.
    """
    results = []
    task_metrics = collect_task_metrics(
        spark,
        lambda: results.append(QUERIES[query_name](spark, data_dir, f"{data_dir}/out")),
    )
    assert (
        0
        < max(task.shuffleReadMetrics().recordsRead() for task in task_metrics)
        < TRANSFERS / 3
    )
    assert spark.conf.get(INITIAL_PARTITIONS, None) is None
    if get_query_sql(query_name):
        assert_matches_sql(results[0], data_dir, get_query_sql(query_name))


@pytest.mark.parametrize("name", BATCH_SHUFFLE_QUERIES)
def test_shuffle_scales_with_batch_size(spark, busy_dir, name):
    assert_shuffle_balanced(spark, name, busy_dir)


@pytest.mark.parametrize("name", HISTORY_SHUFFLE_QUERIES)
def test_shuffle_scales_with_history_size_for_single_late_record(
    spark, tmp_path, busy_dir, name
):
    QUERIES[name](spark, busy_dir, f"{busy_dir}/out")
    append_table_file(
        tmp_path,
        "transfer_log",
        assign_log_offsets(
            [make_transfer("payee 7", "payer 7", 16007.0, second=8)], TRANSFERS
        ),
    )
    assert_shuffle_balanced(spark, name, busy_dir)


def test_merge_on_read_shuffle_scales_with_table_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, version int", keys=["id"])
    latest_rows = []
    for batch_id in range(2):
        table.upsert(
            batch_id,
            spark.range(TRANSFERS, numPartitions=8).selectExpr(
                "id", f"{batch_id} AS version"
            ),
        )
    task_metrics = collect_task_metrics(
        spark, lambda: latest_rows.extend(table.read().collect())
    )
    assert (
        0
        < max(task.shuffleReadMetrics().recordsRead() for task in task_metrics)
        < TRANSFERS / 3
    )
    assert sorted(latest_rows) == [(key, 1) for key in range(TRANSFERS)]


def test_largest_active_scope_sets_partition_count_regardless_of_exit_order(spark):
    small_scope = shuffles_sized_for(spark.range(1200))
    large_scope = shuffles_sized_for(spark.range(5000))
    large_scope.__enter__()
    with pytest.raises(LookupError), small_scope:
        assert spark.conf.get(INITIAL_PARTITIONS) == "20"
        large_scope.__exit__(None, None, None)
        assert spark.conf.get(INITIAL_PARTITIONS) == "6"
        raise LookupError
    assert spark.conf.get(INITIAL_PARTITIONS, None) is None


def test_shuffle_sizing_is_skipped_for_small_input_or_explicit_partition_count(spark):
    with shuffles_sized_for(spark.range(10)):
        assert spark.conf.get(INITIAL_PARTITIONS, None) is None
    with settings(spark, {INITIAL_PARTITIONS: "3"}):
        with shuffles_sized_for(spark.range(5000)):
            assert spark.conf.get(INITIAL_PARTITIONS) == "3"
        assert spark.conf.get(INITIAL_PARTITIONS) == "3"


@pytest.fixture
def small_slices(split_keys, monkeypatch):
    """Split small keys using a reduced sample size, since the default would sample nearly every test row."""
    monkeypatch.setattr("girowatch.operators.ordered.SAMPLES_PER_TASK", 32)


def test_shuffle_scales_with_records_from_pending_files(spark, tmp_path, small_slices):
    records = assign_log_offsets(
        [
            make_transfer(f"payer {n}", f"payee {n // 2}", second=n // 2)
            for n in range(TRANSFERS)
        ]
    )
    data_dir = write_bank_tables(tmp_path, transfer_log=records[-1:])
    append_table_file(tmp_path, "transfer_log", records[:-1])
    paths = [
        f"{data_dir}/{name}" for name in ("transfer_log.parquet", "alerts", "lateness")
    ]
    jobs = []

    def run_stream() -> None:
        with StreamRun(spark, f"{data_dir}/progress", files_per_batch=1) as run:
            jobs.append(watch_closing_windows(run, *paths))

    assert (
        0
        < max(
            task.shuffleReadMetrics().recordsRead()
            for task in collect_task_metrics(spark, run_stream)
        )
        < TRANSFERS / 5
    )
    assert (
        assert_matches_sql(
            jobs[0].alerts.read(), data_dir, get_query_sql("window_count_with_grace")
        )
        == TRANSFERS / 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "window_count_with_grace",
        "alert_too_many_operations",
        "stream_daily_alert_digest",
    ],
)
def test_shuffle_scales_with_stored_counts_for_single_late_record(
    spark, tmp_path, busy_dir, name
):
    QUERIES[name](spark, busy_dir, f"{busy_dir}/out")
    append_table_file(
        tmp_path,
        "transfer_log",
        assign_log_offsets([make_transfer("payer 7", "payee 7", second=8)], TRANSFERS),
    )
    assert_shuffle_balanced(spark, name, busy_dir)


def test_throttle_gap_search_scales_with_alert_history(spark, tmp_path, busy_dir):
    QUERIES["stream_alert_throttle"](spark, busy_dir, f"{busy_dir}/out")
    append_table_file(
        tmp_path,
        "transfer_log",
        assign_log_offsets(
            [make_transfer("payer 7", "payee 7", 16007.0, second=2)], TRANSFERS
        ),
    )
    assert_shuffle_balanced(spark, "stream_alert_throttle", busy_dir)


@pytest.fixture
def lopsided_dir(tmp_path) -> str:
    """Write a skewed dataset in which one payer-payee pair has 45% of the transfers.

    That is below the average partition size with two partitions, but far above it with many.
    """
    client_ids = [0 if n % 20 < 9 else 1 + n % (CLIENTS - 1) for n in range(TRANSFERS)]
    records = assign_log_offsets(
        [
            make_transfer(
                f"payer {client_id}",
                f"payee {client_id}",
                16000.0 + n,
                location=f"town {n}",
                second=n,
            )
            for n, client_id in enumerate(client_ids)
        ]
    )
    data_dir = write_bank_tables(
        tmp_path,
        user_log=assign_log_offsets(
            [make_user(f"payee {n}", "Metz") for n in range(CLIENTS)]
        ),
    )
    for start in range(0, TRANSFERS, CLIENTS):
        append_table_file(tmp_path, "transfer_log", records[start : start + CLIENTS])
    return data_dir


def test_location_hops_split_hot_key_across_tasks_in_large_batch(
    spark, lopsided_dir, small_slices
):
    assert_shuffle_balanced(spark, "stream_location_hops", lopsided_dir)


def assert_user_shuffle_balanced(spark, base_dir, query_name: str) -> None:
    """Run a query on a large user log, then assert balanced shuffles when it resumes with one new transfer."""
    users = assign_log_offsets(
        [make_user(f"payee {n}", "Metz") for n in range(3 * TRANSFERS)]
    )
    data_dir = write_bank_tables(
        base_dir,
        transfer_log=assign_log_offsets(
            [make_transfer("payer 1", "payee 1", second=1)]
        ),
        user_log=users,
    )
    QUERIES[query_name](spark, data_dir, f"{data_dir}/out")
    append_table_file(
        base_dir,
        "transfer_log",
        assign_log_offsets([make_transfer("payer 7", "payee 7", second=8)], TRANSFERS),
    )
    assert_shuffle_balanced(spark, query_name, data_dir)


def test_as_of_join_scales_with_user_history_for_single_transfer(spark, tmp_path):
    assert_user_shuffle_balanced(spark, tmp_path, "stream_location_alert_as_of")


def test_user_join_splits_hot_key_across_tasks(spark, lopsided_dir):
    original_conf = spark.conf.getAll
    assert_shuffle_balanced(spark, "alert_different_location", lopsided_dir)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name", ["stream_enrich_transfer_user", "stream_daily_alert_digest"]
)
def test_user_join_scales_with_user_table_for_single_transfer(spark, tmp_path, name):
    assert_user_shuffle_balanced(spark, tmp_path, name)


def test_sessionization_splits_hot_key_across_tasks_in_large_batch(
    spark, lopsided_dir, small_slices
):
    assert_shuffle_balanced(spark, "stream_activity_sessions", lopsided_dir)


@pytest.fixture
def small_session_tasks(monkeypatch):
    monkeypatch.setattr(
        "girowatch.operators.activity._SESSION_BYTES_PER_TASK", 2048, raising=False
    )


def test_session_aggregation_partitions_are_not_coalesced(
    spark, busy_dir, small_session_tasks
):
    aggressive_coalesce_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with settings(spark, aggressive_coalesce_conf):
        assert_shuffle_balanced(spark, "stream_activity_sessions", busy_dir)


def test_sessionization_reshuffles_only_hot_keys(
    spark, tmp_path, small_slices, small_session_tasks
):
    query_name = "stream_activity_sessions"
    regular_payer_count = TRANSFERS * 5 // 6
    payers = [f"payer {n}" if n % 6 else "busy payer" for n in range(TRANSFERS)]
    records = [
        make_transfer(payer, f"payee {n % 7}", second=n + n // 600 * 400)
        for n, payer in enumerate(payers)
    ]
    data_dir = write_bank_tables(tmp_path, transfer_log=assign_log_offsets(records))
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        sessions_df = sessionize(BankDataset(spark, data_dir).transfers())
        task_metrics = collect_task_metrics(spark, sessions_df.collect)
    assert (
        TRANSFERS
        < sum(task.shuffleWriteMetrics().recordsWritten() for task in task_metrics)
        < 2 * TRANSFERS
    )
    assert (
        assert_matches_sql(sessions_df, data_dir, get_query_sql(query_name))
        == regular_payer_count + 2
    )

    QUERIES[query_name](spark, data_dir, f"{data_dir}/out")
    append_table_file(
        tmp_path,
        "transfer_log",
        assign_log_offsets(
            [make_transfer("busy payer", "payee 7", second=800)], TRANSFERS
        ),
    )
    assert (
        assert_matches_sql(
            QUERIES[query_name](spark, data_dir, f"{data_dir}/out"),
            data_dir,
            get_query_sql(query_name),
        )
        == regular_payer_count + 1
    )
