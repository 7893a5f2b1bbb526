"""Tests for column functions: amounts, delimited text, text normalization and timestamps."""

import math
import re
import unicodedata
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from girowatch.functions.date_stamp import format_timestamp, parse_timestamp
from girowatch.functions.money import exceeds_threshold, is_valid_amount, round_to_cents
from girowatch.functions.text import normalize_text, parse_amount, split_fields
from girowatch.functions.times import SECOND, period_start, utc_day
from tests.support import timestamp_at, evaluate_expression


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def test_round_to_cents_rounds_decimal_representation_half_away_from_zero(spark):
    cases = {
        1.005: "1.01",
        -1.005: "-1.01",
        2.675: "2.68",
        0.004: "0.00",
        9999999999999998.0: "9999999999999998",
    }
    assert_expression_results(
        spark,
        round_to_cents("value"),
        {amount: Decimal(rounded) for amount, rounded in cases.items()},
    )


def test_only_finite_amounts_below_limit_are_valid(spark):
    invalid_cases = dict.fromkeys([math.nan, math.inf, -math.inf, 1e16, -1e16], False)
    assert_expression_results(
        spark,
        is_valid_amount("value"),
        {0.0: True, -5.0: True, 9.9e15: True, **invalid_cases},
    )


def test_exceeds_threshold_is_false_for_nan_and_true_for_infinity(spark):
    assert_expression_results(
        spark,
        exceeds_threshold(15000, "value"),
        {15000.0: False, 15000.001: True, math.nan: False, math.inf: True},
    )


def test_split_fields_ignores_quoting_and_drops_trailing_empty_fields(spark):
    cases = {
        'a;"b;c"': ["a", '"b', 'c"'],
        " a ; b ": [" a ", " b "],
        ";b;;d;;": ["", "b", "", "d"],
        "a,b": ["a,b"],
    }
    assert_expression_results(spark, split_fields("value"), cases)


def test_parse_amount_follows_java_double_syntax(spark):
    valid_cases = {
        "+120": 120.0,
        " 1e3\t": 1000.0,
        "12d": 12.0,
        "1.5F": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "0x1.8p1": 3.0,
    }
    invalid_cases = dict.fromkeys(
        [
            "1,5",
            "1_000",
            "nan",
            "inf",
            "",
            " ",
            ".",
            "1e",
            "0x10",
            "120 €",
            "١٢",
            "NaNd",
            "1 2",
        ]
    )
    assert_expression_results(
        spark,
        parse_amount(col("value")),
        {**valid_cases, "-Infinity": -math.inf, "1e999": math.inf, **invalid_cases},
    )
    assert all(
        map(
            math.isnan,
            evaluate_expression(
                spark, parse_amount(col("value")), ["NaN", "-NaN", " +NaN "]
            ),
        )
    )


def test_normalize_text_matches_unicode_decomposition_for_every_character(spark):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    texts = [
        characters[start : start + 512] for start in range(0, len(characters), 512)
    ]
    expected = {
        text: re.sub("[^a-z]", "", unicodedata.normalize("NFD", text).lower())
        for text in texts
    }
    assert_expression_results(spark, normalize_text("value"), expected)


def test_timestamps_are_formatted_in_utc_across_session_dst_transitions(spark):
    timestamps = [timestamp_at(1799.999 * step) for step in range(100)] + [
        timestamp_at(86400 * 11 * step) for step in range(-40, 40)
    ]
    assert_expression_results(
        spark,
        format_timestamp("value"),
        {ts: ts.strftime("%a %b %d %H:%M:%S UTC %Y") for ts in timestamps},
    )
    assert_expression_results(
        spark,
        parse_timestamp(format_timestamp("value")),
        {ts: ts.replace(microsecond=0) for ts in timestamps},
    )


def test_parse_timestamp_applies_zone_offset_and_ignores_weekday(spark):
    expected = datetime(2021, 6, 8, 12, 3, 11, tzinfo=UTC)
    valid_inputs = [
        "Tue Jun 08 12:03:11 GMT 2021",
        "Tue Jun 08 13:03:11 CET 2021",
        "Sun Jun 08 14:03:11 CEST 2021",
    ]
    invalid_inputs = [
        "Tue Jun 31 12:03:11 UTC 2021",
        "Tue Jun 8 12:03:11 UTC 2021",
        "Tue Jun 08 12:03:11 EST 2021",
        "",
    ]
    assert_expression_results(
        spark,
        parse_timestamp(col("value")),
        {**dict.fromkeys(valid_inputs, expected), **dict.fromkeys(invalid_inputs)},
    )


def test_periods_are_epoch_aligned_before_and_after_epoch(spark):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    before_epoch = epoch - timedelta(microseconds=1)
    assert_expression_results(
        spark,
        period_start("value", 3 * SECOND),
        {before_epoch: epoch - 3 * SECOND, epoch + 2.999 * SECOND: epoch},
    )
    assert_expression_results(
        spark,
        utc_day("value"),
        {before_epoch: date(1969, 12, 31), epoch: date(1970, 1, 1)},
    )
