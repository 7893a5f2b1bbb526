"""Skew-tolerant key, as-of and time-range joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from girowatch.functions.times import to_micros
from girowatch.operators.ordered import SPLIT_KEY, RunningAggregate, Slices, total
from girowatch.schemas import POSITION_COLUMNS

IS_POINT = "_is_point"

# Event roles in ``with_range_sums`` (range entry, range exit, query), in processing order for equal timestamps.
_ENTERS, _LEAVES, _ASKS = range(3)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits the skewed
    partitions of ``df``. It skips the split when the join shares its partitioning with an upstream or downstream
    aggregation, which is the usual case. Adding the key hash to the join keys forces separate shuffles.
    Keys of different types are first cast to a common type, or equal values would hash differently.
    """
    if any(df.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        common_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
        cast_keys = {key: col(key).cast(common_schema[key].dataType) for key in keys}
        df, lookup_df = df.withColumns(cast_keys), lookup_df.withColumns(cast_keys)
    key_hash = F.hash(*keys)
    joined_df = df.withColumn("_digest", key_hash).join(
        lookup_df.withColumn("_digest", key_hash), ["_digest", *keys], how
    )
    return joined_df.drop("_digest")


def union_points_and_events(points: DataFrame, events: DataFrame) -> DataFrame:
    """Union query points and events, flagging the points with ``IS_POINT``."""
    events = events.withColumn(IS_POINT, lit(False))
    points = points.withColumn(IS_POINT, lit(True))
    return events.unionByName(points, allowMissingColumns=True)


def aggregate_as_of(
    points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ties: Sequence[str] = POSITION_COLUMNS,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to each query point, over the events with the same key as of the point's ``ts``.

    Events with the same timestamp sort before the point, with ``ties`` as tie-breakers. The aggregates must use
    columns that exist only in ``events``. The inputs are unioned into one timeline to avoid join fan-out.
    """
    timeline_df = union_points_and_events(points, events)
    slices = Slices(timeline_df, keys, ["ts", IS_POINT, *ties])
    aggregated_df = slices.running(
        timeline_df, timeline_df.where(~col(IS_POINT)), **aggregates
    )
    return aggregated_df.where(IS_POINT).select(*points.columns, *aggregates)


def with_range_sums(
    df: DataFrame,
    keys: Sequence[str],
    start_offset: timedelta,
    end_offset: timedelta,
    values: dict[str, Column],
    *,
    asking: Column | bool = True,
    asked_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Add per-key sums of ``values`` over the range ``(ts + start_offset, ts + end_offset]`` to each row.

    A row's values are added to a running total when it enters the range and subtracted when it exits, so the
    cost does not grow with the number of rows in a range. Only rows matching the ``asking`` predicate are
    returned. ``asked_keys`` optionally names the columns to use as the lookup key instead of the row's own key.
    """
    query_keys = {f"_key{index}": name for index, name in enumerate(asked_keys or keys)}
    role = col("_role")
    events_df = _explode_range_events(
        df, keys, query_keys, start_offset, end_offset
    ).where((role != _ASKS) | asking)
    slices = Slices(events_df, list(query_keys), ["_at", "_role", "log_offset"])

    # For unsplit keys, the entry event also serves as the exit event, and as the query event if the two coincide.
    is_unsplit = isnull(SPLIT_KEY) if slices.is_split else lit(True)
    queries_on_entry = is_unsplit & (not end_offset and not asked_keys)
    is_query = (role == _ASKS) | (queries_on_entry & asking)
    is_redundant = ((role == _LEAVES) & is_unsplit) | (
        (role == _ASKS) & queries_on_entry
    )
    signed_values = {
        name: when(role == _ENTERS, value).when(role == _LEAVES, -value)
        for name, value in values.items()
    }
    deltas_df = (
        slices.tag(events_df)
        .where(~is_redundant)
        .select(
            *slices.columns,
            "_at",
            is_query.alias(IS_POINT),
            *(
                when(is_query, col(name)).alias(name)
                for name in df.columns
                if name not in query_keys.values()
            ),
            *(delta.alias(f"_{name}") for name, delta in signed_values.items()),
        )
    )

    def sum_up_to(delta: Column, offset: timedelta) -> Column:
        window = Window.partitionBy(*slices.columns).orderBy("_at")
        return zeroifnull(
            F.sum(delta).over(
                window.rangeBetween(Window.unboundedPreceding, to_micros(offset))
            )
        )

    deltas = {name: col(f"_{name}") for name in values}
    slice_sums = {
        name: sum_up_to(delta, timedelta(0))
        - sum_up_to(when(is_unsplit, delta), start_offset - end_offset)
        for name, delta in deltas.items()
    }
    totals = {name: total(delta) for name, delta in deltas.items()}
    result_df = slices.carry_over(
        deltas_df.withColumns(slice_sums).where(IS_POINT), deltas_df, totals
    )
    return result_df.withColumnsRenamed(query_keys).select(*df.columns, *values)


def _explode_range_events(
    df: DataFrame,
    keys: Sequence[str],
    query_keys: dict[str, str],
    start_offset: timedelta,
    end_offset: timedelta,
) -> DataFrame:
    """Explode each row into one event per ``_role``, with the event time ``_at`` and the key for that role."""
    role = col("_role")
    offset_micros = (
        when(role == _ENTERS, to_micros(end_offset))
        .when(role == _LEAVES, to_micros(start_offset))
        .otherwise(0)
    )
    event_keys = {
        name: when(role == _ASKS, col(query_key)).otherwise(col(row_key))
        for row_key, (name, query_key) in zip(keys, query_keys.items())
    }
    events_df = df.withColumn("_role", explode(lit([_ENTERS, _LEAVES, _ASKS])))
    return events_df.withColumns(
        {"_at": unix_micros("ts") - offset_micros, **event_keys}
    )
