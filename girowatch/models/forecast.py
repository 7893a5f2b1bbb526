"""Forecast daily transfer counts per location.

Counts are square-root transformed to dampen bursts of bot traffic. On that scale, a location's forecast is its
level times the bank-wide weekday factor, blended with the location's own mean for that weekday.
Recent weeks are weighted more heavily.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
)

from girowatch.functions.times import utc_day
from girowatch.sources.scratch import materialize

WEEKLY_DECAY = 0.8
SAME_WEEKDAY_WEIGHT = 0.25

_WEEKDAYS = range(7)


def daily_volumes(transfers: DataFrame) -> DataFrame:
    """Count transfers per location and UTC day, as ``actual``."""
    return transfers.groupBy("location", utc_day().alias("event_day")).agg(
        count("*").alias("actual")
    )


def forecast_volumes(
    volumes: DataFrame, first_day: date, days: int = 14, min_transfers: int = 42
) -> DataFrame:
    """Forecast volumes starting at ``first_day``, for locations with at least ``min_transfers`` earlier transfers.

    ``last_week`` is the seasonal naive baseline: the count on the same weekday in the week before ``first_day``.
    """
    day_offset = datediff("event_day", lit(first_day))
    history = volumes.where(day_offset < 0).withColumns(
        {"weekday": pmod(day_offset, 7), "weeks_ago": floor((-day_offset - 1) / 7)}
    )

    def sum_by_weekday(value: Column) -> Column:
        return array(
            *(
                F.sum(when(col("weekday") == day, value).otherwise(0))
                for day in _WEEKDAYS
            )
        )

    weighted_sqrt_sums = sum_by_weekday(
        sqrt("actual") * F.pow(WEEKLY_DECAY, "weeks_ago")
    )
    global_sqrt_sums, history_days = history.agg(
        weighted_sqrt_sums, F.max(-day_offset)
    ).first()
    # Days without transfers have no row, so derive the weighted-mean denominators from the calendar.
    weights = [
        sum(WEEKLY_DECAY**week for week in range(((history_days or 0) + day) // 7))
        for day in _WEEKDAYS
    ]
    weekday_factors = [
        sqrt_sum / weight if weight else 0.0
        for sqrt_sum, weight in zip(global_sqrt_sums, weights)
    ]
    mean_factor = sum(weekday_factors) / max(1, sum(weight > 0 for weight in weights))

    location_stats = history.groupBy("location").agg(
        F.sum("actual").alias("seen"),
        weighted_sqrt_sums.alias("roots"),
        sum_by_weekday(when(col("weeks_ago") == 0, col("actual")).otherwise(0)).alias(
            "latest"
        ),
    )
    weekday = col("ahead") % 7
    level = try_divide(
        sum(col("roots")[day] for day in _WEEKDAYS),
        lit(sum(sqrt_sum or 0.0 for sqrt_sum in global_sqrt_sums)),
    )
    pooled_estimate = (
        level
        * lit(
            [
                factor if weight else mean_factor
                for factor, weight in zip(weekday_factors, weights)
            ]
        )[weekday]
    )
    local_estimate = coalesce(
        try_divide(col("roots")[weekday], lit(list(map(float, weights)))[weekday]),
        pooled_estimate,
    )
    return (
        location_stats.where(col("seen") >= min_transfers)
        .withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .select(
            "location",
            date_add(lit(first_day), "ahead").alias("event_day"),
            F.pow(
                pooled_estimate
                + SAME_WEEKDAY_WEIGHT * (local_estimate - pooled_estimate),
                2,
            ).alias("forecast"),
            col("latest")[weekday].alias("last_week"),
        )
    )


def forecast_errors(forecast_with_actuals: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors, on the square-root scale, of the forecast and the baseline."""

    def sum_squared_errors(prediction_col: str) -> Column:
        return F.sum(F.pow(sqrt(prediction_col) - sqrt("actual"), 2))

    return forecast_with_actuals.agg(
        sum_squared_errors("forecast").alias("forecast_error"),
        sum_squared_errors("last_week").alias("repeated_week_error"),
    )


def backtest_forecast(
    transfers: DataFrame, first_day: date, errors_path: str, days: int = 14
) -> DataFrame:
    """Join the forecast to actual volumes, and write the forecast and baseline errors to ``errors_path``."""
    volumes = materialize(daily_volumes(transfers))
    forecast_with_actuals = forecast_volumes(volumes, first_day, days).join(
        volumes, ["location", "event_day"], "left"
    )
    forecast_with_actuals = materialize(forecast_with_actuals.fillna(0, "actual"))
    forecast_errors(forecast_with_actuals).write.parquet(errors_path)
    return forecast_with_actuals.select("location", "event_day", "actual", "forecast")
