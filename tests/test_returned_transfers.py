"""Returned transfer detection prunes one-way transfers without missing any returns."""

import pytest

from girowatch.operators.ordered import MIN_SPLIT_SETTING
from girowatch.operators.patterns import detect_returned_transfers
from girowatch.plans.patterns import (
    STREAM_RETURNED_TRANSFERS_SQL,
    stream_returned_transfers,
)
from tests.support import (
    SPLIT_SMALL_KEYS_CONF,
    assert_matches_sql,
    assert_rows,
    create_transfers_df,
    assign_log_offsets,
    settings,
    collect_task_metrics,
    make_transfer,
    write_bank_tables,
)


def test_one_way_transfers_are_not_rescanned_as_return_candidates(spark, tmp_path):
    outgoing = [
        make_transfer(f"payer {n}", f"payee {n % 50}", 1.0 + n, second=n)
        for n in range(1000)
    ]
    returns = [
        make_transfer(f"payee {n % 50}", f"payer {n}", 1.0 + n, second=n + 60)
        for n in range(10)
    ]
    data_dir = write_bank_tables(
        tmp_path, transfer_log=assign_log_offsets(outgoing + returns)
    )
    results = []
    # Lower the split threshold so the history is sampled, as it would be at scale.
    with settings(spark, {MIN_SPLIT_SETTING: "200"}):
        task_metrics = collect_task_metrics(
            spark, lambda: results.append(stream_returned_transfers(spark, data_dir))
        )
    assert assert_matches_sql(
        results[0], data_dir, STREAM_RETURNED_TRANSFERS_SQL
    ) == len(returns)
    assert (
        0
        < sum(task.inputMetrics().recordsRead() for task in task_metrics)
        < 4.5 * len(outgoing)
    )


@pytest.mark.parametrize("layout", [{}, SPLIT_SMALL_KEYS_CONF], ids=["whole", "split"])
def test_single_return_matches_all_earlier_transfers_of_hot_pair(spark, layout):
    records = [
        *(make_transfer("Ann", "Bob", second=n // 100) for n in range(300)),
        make_transfer("Bob", "Ann", second=2),
    ]
    with settings(spark, layout):
        matches_df = detect_returned_transfers(create_transfers_df(spark, records))
        assert_rows(
            matches_df.select("log_offset", "return_offset"),
            [(offset, 300) for offset in range(200)],
        )


def test_matching_handles_ties_duplicates_and_malformed_records(spark):
    # All records are synthetic, including the malformed ones.
    records = [
        make_transfer("Ann", "Bob", rec_key=None),
        make_transfer("Bob", "Ann"),
        make_transfer("Bob", "Ann", second=3600),
        make_transfer("Bob", "Ann", second=3600),
        make_transfer("Ann", "Bob", second=7200.001),
        make_transfer("Ann", "Bob", rec_key=None, log_offset=0),
        make_transfer("Bob", "Ann", 10.001, second=1),
        make_transfer("Bob", "Ann", ts=None),
        make_transfer("Bob", None, second=1),
        make_transfer(payload=None),
        *(make_transfer("Cy", "Cy", second=second) for second in (1, 2)),
        make_transfer("Ann", "Cy", float("nan")),
        make_transfer("Cy", "Ann", float("nan"), second=1),
    ]
    matches_df = detect_returned_transfers(create_transfers_df(spark, records))
    assert_rows(matches_df.select("log_offset", "return_offset"), [(0, 2), (0, 2)])


@pytest.mark.parametrize(
    "records", [[], [make_transfer()]], ids=["no payments", "one way only"]
)
def test_no_matches_without_returns(spark, records):
    assert_rows(detect_returned_transfers(create_transfers_df(spark, records)), [])
