"""Tests for the three alert rules and the user table, using small hand-checkable examples."""

import math

from pyspark.sql.functions import col, concat_ws

from girowatch.operators.alerts import (
    filter_location_mismatches,
    big_amounts,
    compute_burst_updates,
    detect_bursts,
    rule_matches,
)
from girowatch.operators.changelog import get_current_users
from girowatch.operators.enrich import enrich, enrich_as_of, find_unmatched_transfers
from tests.support import (
    assert_rows,
    timestamp_at,
    create_transfers_df,
    create_user_records_df,
    make_transfer,
    make_user,
)

USER_CITY_UPDATES = [
    make_user("Bob", "Lyon", 0),
    make_user("Bob", "Béziers", 10),
    make_user("Kim", "Metz", 0),
    make_user("Kim", None, 10),
]


def test_big_amount_alert_returns_only_large_transfers_unchanged(spark):
    transfers = create_transfers_df(
        spark, [make_transfer(amount=16000.0), make_transfer(amount=12.0)]
    )
    assert_rows(
        big_amounts(transfers),
        [(0, 0, timestamp_at(0), "Bob", 16000.0, "Ann", "Bob", "today", "Lyon")],
    )


def test_big_amount_threshold_is_exclusive_and_configurable(spark):
    amounts = [15000.0, 15000.01, -16000.0, math.nan, math.inf]
    transfers = create_transfers_df(
        spark, [make_transfer(amount=amount) for amount in amounts]
    )
    assert_rows(big_amounts(transfers).select("amount"), [(15000.01,), (math.inf,)])
    assert big_amounts(transfers, threshold=100).count() == 3


def test_burst_windows_include_start_and_exclude_end(spark):
    records = [make_transfer(second=second) for second in (0, 1, 2.999, 3)]
    transfers = create_transfers_df(
        spark,
        [
            *records,
            make_transfer(credit="Kim", second=1),
            *[make_transfer(rec_key=None)] * 2,
        ],
    )
    assert_rows(
        detect_bursts(transfers), [("Bob", timestamp_at(0), timestamp_at(3), 3)]
    )
    assert_rows(
        compute_burst_updates(transfers).select("ts", "operations"),
        [(timestamp_at(1), 2), (timestamp_at(2.999), 3)],
    )
    assert detect_bursts(transfers, minimum=4).isEmpty()


def test_current_users_use_highest_offset_and_allow_reinsert_after_delete(spark):
    records = [
        *USER_CITY_UPDATES,
        make_user("Zoé", "Nice", 50),
        make_user("Zoé", None, 60),
        make_user("Zoé", "Pau", 1),
    ]
    assert_rows(
        get_current_users(create_user_records_df(spark, records)),
        [("Bob", "Bob", "Béziers"), ("Zoé", "Zoé", "Pau")],
    )


def test_enrich_joins_current_user_once_and_location_check_is_case_sensitive(spark):
    records = [make_transfer(location=city) for city in ("Béziers", "Lyon", "béziers")]
    records += [
        make_transfer(credit="Kim"),
        make_transfer(credit="Eve"),
        make_transfer(rec_key=None),
    ]
    joined = enrich(
        create_transfers_df(spark, records),
        get_current_users(create_user_records_df(spark, USER_CITY_UPDATES)),
    )
    assert_rows(
        joined.select("log_offset", "user_city"),
        [(offset, "Béziers") for offset in range(3)],
    )
    assert_rows(
        filter_location_mismatches(joined).select("banktransfer_location"),
        [("Lyon",), ("béziers",)],
    )


def test_enrich_accepts_custom_output_columns(spark):
    route = concat_ws(" to ", "user_city", "location")
    joined = enrich(
        create_transfers_df(spark, [make_transfer()]),
        get_current_users(create_user_records_df(spark, USER_CITY_UPDATES)),
        [route],
    )
    assert_rows(joined, [(0, 0, "Bob", "Béziers to Lyon")])


def test_every_transfer_has_as_of_match_or_unmatched_reason(spark):
    records = [make_transfer(second=second) for second in (-1, 0, 9.999, 10)]
    records += [
        make_transfer(credit="Kim", second=10),
        make_transfer(credit="Eve"),
        make_transfer(rec_key=None),
    ]
    tables = create_transfers_df(spark, records), create_user_records_df(
        spark, USER_CITY_UPDATES
    )
    assert_rows(
        enrich_as_of(*tables).select("log_offset", "user_city"),
        [(1, "Lyon"), (2, "Lyon"), (3, "Béziers")],
    )
    expected_reasons = [
        (0, "not_yet_known"),
        (4, "deleted"),
        (5, "unknown"),
        (6, "no_key"),
    ]
    assert_rows(
        find_unmatched_transfers(*tables).select("log_offset", "reason"),
        expected_reasons,
    )


def test_rule_matches_returns_one_row_per_transfer_and_matching_rule(spark):
    rules = {"small": col("amount") < 5, "to_bob": col("rec_key") == "Bob"}
    transfers = create_transfers_df(
        spark,
        [
            make_transfer(amount=1.0),
            make_transfer(amount=9.0),
            make_transfer(rec_key=None),
        ],
    )
    matches = rule_matches(transfers, rules).select("log_offset", "rule_name")
    assert_rows(matches, [(0, "small"), (0, "to_bob"), (1, "to_bob")])
