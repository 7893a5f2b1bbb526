"""Tests for streaming balances: exact sums, the published log, lookups, restores and persisted state."""

import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from girowatch.operators.balances import balances, find_overdrafts, running_balances
from girowatch.operators.changelog import compact
from girowatch.plans.balances import state_report
from girowatch.schemas import BALANCE_LOG
from girowatch.sources.logs import read_log
from girowatch.streaming.balances import (
    get_client_balance,
    balance_view,
    keep_balances,
    restore_balances,
)
from girowatch.streaming.run import StreamRun
from tests.support import (
    assert_rows,
    timestamp_at,
    append_table_file,
    create_transfers_df,
    assign_log_offsets,
    get_physical_plan,
    rows,
    select,
    make_transfer,
)

TRANSFERS = [
    make_transfer("A", "B", 10.10, 0),
    make_transfer("B", "C", 0.20, 1),
    make_transfer("C", "C", 5.00, 2),
]
EXPECTED_BALANCES = [("A", -10.10), ("B", 9.90), ("C", 0.20)]


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """Run the balance job with one transfer per micro-batch and return its directory."""
    job_dir = tmp_path_factory.mktemp("balances")
    for record in assign_log_offsets(TRANSFERS):
        log_path = append_table_file(job_dir, "transfer_log", [record])
    with StreamRun(spark, str(job_dir / "progress"), files_per_batch=1) as run:
        keep_balances(
            run, log_path, str(job_dir / "view"), str(job_dir / "balance_log")
        )
    return job_dir


def test_every_view_version_sums_to_zero(spark, kept):
    view = balance_view(spark, str(kept / "view"))
    assert view.versions() == [0, 1, 2]
    assert [
        sum(row.amount for row in view.read(version).collect()) for version in range(3)
    ] == [0, 0, 0]


def test_latest_published_record_matches_each_client_balance(spark, kept):
    log = read_log(spark, str(kept / "balance_log"), BALANCE_LOG)
    assert log.select("log_offset", "log_partition").distinct().count() == 5
    assert_rows(compact(log).select("payload.*"), EXPECTED_BALANCES)


def test_lookup_reads_only_view_and_returns_empty_for_unknown_client(spark, kept):
    result = get_client_balance(spark, str(kept / "view"), "B")
    assert_rows(result, [("B", 9.90)])
    assert all("/view/" in file for file in result.inputFiles())
    assert get_client_balance(spark, str(kept / "view"), "b").isEmpty()


def test_lookup_prunes_partitions_to_one_bucket(spark, kept):
    assert (
        len({bucket_dir.name for bucket_dir in kept.glob("view/changes/*/bucket=*")})
        > 1
    )
    plan = get_physical_plan(get_client_balance(spark, str(kept / "view"), "B"))
    assert re.search(r"PartitionFilters: \[[^]]*\(bucket#\d+ = \d+\)", plan)


def test_restore_from_published_log_is_idempotent(spark, kept, tmp_path):
    assert [
        restore_balances(spark, str(kept / "balance_log"), str(tmp_path))
        for _ in range(2)
    ] == [3, 3]
    assert_rows(
        balance_view(spark, str(tmp_path))
        .read()
        .selectExpr("client", "double(amount)"),
        EXPECTED_BALANCES,
    )


def test_restore_rejects_view_in_use(spark, kept):
    with pytest.raises(ValueError, match="already holds balances"):
        restore_balances(spark, str(kept / "balance_log"), str(kept / "view"))


def test_self_transfer_applies_debit_before_credit(spark):
    balance_history = running_balances(create_transfers_df(spark, TRANSFERS)).where(
        "client = 'C'"
    )
    expected = [(1, "credit", 0.2), (2, "debtor", -4.8), (2, "credit", 0.2)]
    assert_rows(balance_history.select("log_offset", "leg", "balance"), expected)


def test_overdraft_limit_is_configurable(spark):
    records = [
        make_transfer("A", "B", 100.0, 0),
        make_transfer("A", "B", 0.01, 1),
        make_transfer("B", "A", 0.01, 2),
    ]
    assert_rows(
        find_overdrafts(create_transfers_df(spark, records), Decimal(-100)),
        [("A", timestamp_at(1), timestamp_at(2), -100.01)],
    )


def test_sums_stay_exact_when_cents_exceed_long_range(spark):
    transfers = create_transfers_df(
        spark, [*[make_transfer(amount=9e15)] * 20, make_transfer(amount=0.01)]
    )
    expected_total = Decimal("180000000000000000.01")
    assert_rows(
        balances(transfers).select("client", "amount"),
        [("Bob", expected_total), ("Ann", -expected_total)],
    )


PARTIES = st.sampled_from(["A", "a", "", "李"])


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(PARTIES, PARTIES, st.decimals(-(10**9), 10**9, places=3)),
        min_size=20,
        max_size=40,
    )
)
def test_balances_match_decimal_reference(spark, payments):
    expected_balances = Counter()
    for debtor, credit, amount in payments:
        rounded_amount = amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        expected_balances[debtor] -= rounded_amount
        expected_balances[credit] += rounded_amount
    transfers = create_transfers_df(
        spark,
        [
            make_transfer(debtor, credit, float(amount))
            for debtor, credit, amount in payments
        ],
    )
    assert_rows(
        balances(transfers).select("client", "amount"), expected_balances.items()
    )
