"""Order-dependent operators match a sequential reference implementation, with and without skewed key splitting."""

import random
from datetime import timedelta
from functools import reduce

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from girowatch.operators.fold import Fold, exponential_smoothing, fold_by_key
from girowatch.operators.joins import aggregate_as_of, with_range_sums
from girowatch.operators.ordered import (
    Slices,
    following,
    highest,
    latest,
    previous,
    running_count,
    running,
    total,
)
from girowatch.operators.patterns import (
    detect_high_spending,
    aggregate_spending_by_step,
    detect_amount_outliers,
)
from girowatch.operators.throttle import throttle
from tests.support import (
    assert_rows,
    timestamp_at,
    create_transfers_df,
    rows,
    make_transfer,
)

EVENT_SCHEMA = "key string, ts timestamp, log_offset bigint, value bigint"
ORDER_COLUMNS = ["ts", "log_offset"]


def make_skewed_events(
    seconds: int, count: int = 400, filled: float = 0.3
) -> list[tuple]:
    """Generate sorted events with two hot keys (one null) and many rare keys. By default, most values are null."""
    rng = random.Random(seconds)
    events = [
        (
            rng.choice(["busy", "busy", None, f"quiet {rng.randrange(30)}"]),
            timestamp_at(rng.randrange(seconds)),
            offset,
            rng.randint(-9, 9) if rng.random() < filled else None,
        )
        for offset in range(count)
    ]
    return sorted(events, key=lambda event: event[1:3])


def get_non_null_values(events: list[tuple]) -> list[int]:
    return [event[3] for event in events if event[3] is not None]


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    if request.param == "split":
        request.getfixturevalue("split_keys")


@pytest.mark.parametrize(
    ("keys", "seconds"), [(["key"], 100_000), (["key"], 2), ([], 100_000)]
)
def test_running_aggregates_match_reference(spark, either_way, keys, seconds):
    events, expected = make_skewed_events(seconds), []
    for event in events:
        group = [other for other in events if not keys or other[0] == event[0]]
        row_number = group.index(event) + 1
        before = get_non_null_values(group[: row_number - 1])
        cumulative = get_non_null_values(group[:row_number])
        after = get_non_null_values(group[row_number:])
        running_values = (
            (sum(cumulative), max(cumulative), cumulative[-1])
            if cumulative
            else (None, None, None)
        )
        expected.append(
            (
                *event,
                row_number,
                *running_values,
                before[-1] if before else None,
                after[0] if after else None,
            )
        )
    aggregates = {
        agg_func.__name__: agg_func("value")
        for agg_func in (total, highest, latest, previous, following)
    }
    assert_rows(
        running(
            spark.createDataFrame(events, EVENT_SCHEMA),
            keys,
            ORDER_COLUMNS,
            place=running_count(),
            **aggregates,
        ),
        expected,
    )


@pytest.mark.parametrize(
    "second", ["id", "0"], ids=["spread over time", "all at one instant"]
)
def test_hot_key_is_split_into_slices_well_below_average_task_size(spark, second):
    row_count = 1_800_000
    skewed_df = spark.range(row_count).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", f"{second} AS second", "id"
    )
    slices = Slices(skewed_df, ["key"], ["second", "id"])
    slice_sizes_df = slices.tag(skewed_df).groupBy(*slices.columns).count()
    max_slice_size, tagged_count = slice_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert tagged_count == row_count
    assert max_slice_size < row_count / 8 / 3


def test_aggregate_as_of_includes_events_at_or_before_lookup_time(spark, either_way):
    events = make_skewed_events(40)
    lookups = [
        (key, timestamp_at(second))
        for key in ("busy", "quiet 1", "nobody")
        for second in range(-1, 42)
    ]
    histories = [
        get_non_null_values(
            [event for event in events if event[0] == key and event[1] <= ts]
        )
        for key, ts in lookups
    ]
    input_dfs = spark.createDataFrame(
        lookups, "key string, ts timestamp"
    ), spark.createDataFrame(events, EVENT_SCHEMA)
    result_df = aggregate_as_of(
        *input_dfs, ["key"], ["log_offset"], last=latest("value")
    )
    assert_rows(
        result_df,
        [
            (*lookup, history[-1] if history else None)
            for lookup, history in zip(lookups, histories)
        ],
    )


@pytest.mark.parametrize(
    ("after", "until", "seconds"),
    [(-3, 0, 5), (-300, 0, 5000), (0, 4, 30), (-6, -2, 30)],
)
def test_range_sums_match_reference(spark, either_way, after, until, seconds):
    events = make_skewed_events(seconds)
    bounds = (timedelta(seconds=after), timedelta(seconds=until))

    def get_events_in_range(event: tuple) -> list[tuple]:
        return [
            other
            for other in events
            if other[0] == event[0] and bounds[0] < other[1] - event[1] <= bounds[1]
        ]

    result_df = with_range_sums(
        spark.createDataFrame(events, EVENT_SCHEMA),
        ["key"],
        *bounds,
        {"n": lit(1), "sum": col("value")},
    )
    assert_rows(
        result_df,
        [
            (
                *event,
                len(get_events_in_range(event)),
                sum(get_non_null_values(get_events_in_range(event))),
            )
            for event in events
        ],
    )


def fold_by_key_locally(events: list[tuple], initial_state, update) -> dict:
    values_by_key = {
        key: get_non_null_values([event for event in events if event[0] == key])
        for key, *_ in events
        if key is not None
    }
    return {
        key: reduce(update, values, initial_state)
        for key, values in values_by_key.items()
    }


def test_fold_without_merge_function_processes_blocks_sequentially(spark):
    def update_checksum(state, value):
        return (state * 31 + value + 9) % 1_000_003

    events = make_skewed_events(1000, count=120, filled=1)
    fold = Fold(lit(7).cast("long"), update_checksum)
    folded_df = fold_by_key(
        spark.createDataFrame(events, EVENT_SCHEMA),
        ["key"],
        col("value"),
        fold,
        ORDER_COLUMNS,
        block_rows=25,
    )
    assert dict(rows(folded_df.select("key", "state"))) == fold_by_key_locally(
        events, 7, update_checksum
    )


def test_parallel_fold_with_merge_function_matches_sequential_fold(spark, split_keys):
    events = make_skewed_events(1000, filled=1)
    fold = exponential_smoothing(0.99, 0.01, start=50)
    folded_df = fold_by_key(
        spark.createDataFrame(events, EVENT_SCHEMA),
        ["key"],
        col("value"),
        fold,
        ORDER_COLUMNS,
        block_rows=4,
    )
    assert dict(rows(folded_df.select("key", "state"))) == pytest.approx(
        fold_by_key_locally(events, 50, fold.update)
    )


def test_outliers_are_independent_of_block_boundaries(spark):
    rng = random.Random(3)
    transfers_df = create_transfers_df(
        spark,
        [
            make_transfer(amount=rng.lognormvariate(3, 2), second=step)
            for step in range(300)
        ],
    )
    single_block_outliers = rows(detect_amount_outliers(transfers_df))
    assert len(single_block_outliers) > 10
    assert_rows(
        detect_amount_outliers(transfers_df, block_rows=50), single_block_outliers
    )


def test_throttle_limits_continuously_active_user_to_one_alert_per_hour(spark):
    alerts_df = create_transfers_df(
        spark, [make_transfer(amount=20000.0, second=1000 * step) for step in range(42)]
    )
    expected = [(step, min(3, 41 - step)) for step in range(0, 42, 4)]
    assert_rows(throttle(alerts_df).select("log_offset", "held_back"), expected)


def test_spending_windows_support_custom_duration_and_step(spark):
    transfers_df = create_transfers_df(
        spark,
        [
            make_transfer(amount=6.0, second=second)
            for second in (0, 599, 600, 1799, 1800)
        ],
    )
    step = timedelta(minutes=10)
    windows_df = detect_high_spending(
        aggregate_spending_by_step(transfers_df, step),
        threshold=12,
        window=3 * step,
        step=step,
    )
    assert_rows(
        windows_df,
        [
            ("Ann", timestamp_at(-600), 3, 18.0),
            ("Ann", timestamp_at(0), 4, 24.0),
            ("Ann", timestamp_at(600), 3, 18.0),
        ],
    )
    with pytest.raises(ValueError, match="whole number of steps"):
        detect_high_spending(
            aggregate_spending_by_step(transfers_df, step), window=2.5 * step, step=step
        )
