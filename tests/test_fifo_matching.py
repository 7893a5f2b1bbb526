"""Tests that FIFO fund matching rereads only hot accounts."""

import pytest

from girowatch.operators.ordered import MIN_SPLIT_SETTING
from girowatch.plans.reports import FIFO_FUND_MATCHING_SQL, fifo_fund_matching
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assign_log_offsets,
    rows,
    settings,
    collect_task_metrics,
    make_transfer,
    write_bank_tables,
)

NUM_TRANSFERS = 2000

SPLIT_HOT_ACCOUNTS_CONF = {
    MIN_SPLIT_SETTING: "200",
    "spark.sql.shuffle.partitions": "16",
}


def make_skewed_transfers() -> list[dict]:
    """Build transfers in which one hot account is the payer or payee in 20% of the records."""

    def get_parties(index: int) -> tuple[str, str]:
        debtor = f"client {index % 97}"
        credit = f"client {index % 89}"
        return {0: ("Busy", credit), 5: (debtor, "Busy")}.get(
            index % 10, (debtor, credit)
        )

    return assign_log_offsets(
        make_transfer(*get_parties(index), 1 + index % 37 / 4, second=index // 7)
        for index in range(NUM_TRANSFERS)
    )


def test_splitting_hot_account_does_not_materialize_or_reread_other_accounts(
    spark, tmp_path
):
    data_dir = write_bank_tables(tmp_path, transfer_log=make_skewed_transfers())

    def run_and_verify_matching() -> None:
        assert_matches_sql(
            fifo_fund_matching(spark, data_dir), data_dir, FIFO_FUND_MATCHING_SQL
        )

    with settings(spark, SPLIT_HOT_ACCOUNTS_CONF):
        task_metrics = collect_task_metrics(spark, run_and_verify_matching)
    assert (
        0
        < sum(task.outputMetrics().recordsWritten() for task in task_metrics)
        < NUM_TRANSFERS / 2
    )
    assert (
        sum(task.inputMetrics().recordsRead() for task in task_metrics)
        < 5 * NUM_TRANSFERS
    )


@pytest.mark.parametrize(
    "others", [True, False], ids=["some accounts busy", "all accounts busy"]
)
def test_splitting_hot_accounts_preserves_matches_for_edge_case_records(
    spark, tmp_path, others
):
    bidirectional_transfers = [
        make_transfer("Busy", "Ann", 3.0),
        make_transfer("Ann", "Busy", 5.0),
    ] * (NUM_TRANSFERS // 2)
    valid_records = (
        make_skewed_transfers()
        if others
        else assign_log_offsets(bidirectional_transfers)
    )
    # Synthetic malformed and edge-case records.
    edge_cases = [
        make_transfer(None, "Busy"),
        make_transfer("Busy", "Busy"),
        make_transfer(payload=None),
        make_transfer("Ann", "Busy", ts=None, rec_key=None),
        make_transfer("Busy", "Ann", log_partition=None),
        *(
            make_transfer("Ann", "Busy", amount)
            for amount in (None, float("nan"), -1.0, 0.004, 1.005, 9e15)
        ),
    ]
    data_dir = write_bank_tables(
        tmp_path,
        transfer_log=[
            *valid_records,
            *valid_records[:20],
            *assign_log_offsets(edge_cases, NUM_TRANSFERS),
        ],
    )
    unsplit_rows = rows(fifo_fund_matching(spark, data_dir))
    with settings(spark, SPLIT_HOT_ACCOUNTS_CONF):
        assert_rows(fifo_fund_matching(spark, data_dir), unsplit_rows)
