"""Unsupervised anomaly scoring of each transfer against its payer's typical behaviour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from girowatch.functions.money import is_payment
from girowatch.functions.times import DAY, period_number, utc_day, utc_hour
from girowatch.models.features import log_amount
from girowatch.operators.enrich import with_user
from girowatch.operators.joins import lookup_join
from girowatch.schemas import POSITION_COLUMNS
from girowatch.sources.scratch import store

# Weight of the bank-wide prior in each payer's amount statistics, as a pseudo-count of transfers.
PRIOR_TRANSFERS = 5
# Cap on the amount surprise, in nats. Amounts that are not valid payments are assigned this value.
MAX_AMOUNT_SURPRISE = 8.0
# The total surprise that maps to a score of 0.5.
SURPRISE_MIDPOINT = 6.0

_DAYPARTS = range(4)


def score_anomalies(transfers: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each transfer's amount, hour, place and payee surprise, a ``score`` in [0, 1) and the ``main_reason``.

    Frequencies are measured as a fraction of the payer's active days rather than transfers, so that a one-night
    burst of fraud does not skew its own baseline. The payer's home city always has zero place surprise.
    """
    payment_log_amount = when(is_payment(), log_amount()).alias("size")
    daypart = (utc_hour() * len(_DAYPARTS) / 24).cast("int").alias("daypart")
    # A payer's payees and locations are only compared for equality, so use 64-bit hashes to reduce shuffle size.
    hashed_keys = [
        xxhash64("debtor", "credit").alias("payee"),
        xxhash64("debtor", "location").alias("place"),
    ]
    features = store(
        transfers.select(
            *POSITION_COLUMNS, "ts", "debtor", *hashed_keys, payment_log_amount, daypart
        ),
        mean=avg("size"),
        variance=var_pop("size"),
    )
    payer_profiles = with_user(
        _build_payer_profiles(features.rows, **features.figures),
        users,
        party="debtor",
        how="left",
    )
    is_home = isnotnull("user_city") & (col("place") == xxhash64("debtor", "user_city"))
    location_profiles = lookup_join(
        _count_active_days_by(features.rows, "place"), payer_profiles, ["debtor"]
    ).withColumn("is_home", is_home)
    with_payee_days = lookup_join(
        features.rows,
        _count_active_days_by(features.rows, "payee"),
        ["debtor", "payee"],
    )
    surprises = _build_surprise_columns()
    total_surprise = sum(surprises.values())
    reason_structs = [
        struct(surprise.alias("surprise"), lit(name).alias("name"))
        for name, surprise in surprises.items()
    ]
    return lookup_join(with_payee_days, location_profiles, ["debtor", "place"]).select(
        *POSITION_COLUMNS,
        "ts",
        "debtor",
        *(surprise.alias(f"{name}_surprise") for name, surprise in surprises.items()),
        (total_surprise / (total_surprise + SURPRISE_MIDPOINT)).alias("score"),
        greatest(*reason_structs)["name"].alias("main_reason"),
    )


def _build_surprise_columns() -> dict[str, Column]:
    def log_inverse_frequency(days_seen: Column) -> Column:
        return log((col("days") + 1) / days_seen)

    deviation = F.pow(col("size") - col("usual_size"), 2) / (2 * col("size_variance"))
    return {
        "amount": least(deviation, lit(MAX_AMOUNT_SURPRISE)),
        "hour": log_inverse_frequency(get("daypart_days", "daypart")),
        "place": when(col("is_home"), 0.0).otherwise(
            log_inverse_frequency(col("place_days"))
        ),
        "payee": log_inverse_frequency(col("payee_days")),
    }


def _with_day_bits(features: DataFrame) -> DataFrame:
    """Encode each transfer's day as a 64-day bucket (``season``) and a bit, so day bitmaps merge with bitwise OR."""
    return features.withColumns(
        {
            "season": period_number("ts", 64 * DAY),
            "day_bit": call_function(
                "shiftleft", lit(1).cast("long"), pmod(unix_date(utc_day()), 64)
            ),
        }
    )


def _count_days(bitmap_col: str) -> Column:
    return F.sum(bit_count(bitmap_col))


def _count_active_days_by(features: DataFrame, key_col: str) -> DataFrame:
    day_bitmaps = (
        _with_day_bits(features)
        .groupBy("debtor", key_col, "season")
        .agg(bit_or("day_bit").alias("days"))
    )
    return day_bitmaps.groupBy("debtor", key_col).agg(
        _count_days("days").alias(f"{key_col}_days")
    )


def _build_payer_profiles(
    features: DataFrame, mean: float | None, variance: float | None
) -> DataFrame:
    """Compute each payer's active days, overall and by daypart, and the mean and variance of log amounts.

    The mean and variance are shrunk towards the bank-wide values for payers with few transfers.
    """
    bucket_stats = (
        _with_day_bits(features)
        .groupBy("debtor", "season")
        .agg(
            bit_or("day_bit").alias("days"),
            F.count("size").alias("count"),
            F.sum("size").alias("sizes"),
            F.sum(col("size") ** 2).alias("squares"),
            *(
                expr(f"bit_or(IF(daypart = {daypart}, day_bit, 0)) AS days_{daypart}")
                for daypart in _DAYPARTS
            ),
        )
    )
    count = F.sum("count")
    payer_mean = try_divide(F.sum("sizes"), count)
    payer_variance = greatest(
        try_divide(F.sum("squares"), count) - payer_mean**2, lit(0.0)
    )

    def shrink_to_prior(estimate: Column, prior: float) -> Column:
        return (count * zeroifnull(estimate) + PRIOR_TRANSFERS * prior) / (
            count + PRIOR_TRANSFERS
        )

    return bucket_stats.groupBy("debtor").agg(
        _count_days("days").alias("days"),
        array(*(_count_days(f"days_{daypart}") for daypart in _DAYPARTS)).alias(
            "daypart_days"
        ),
        shrink_to_prior(payer_mean, mean or 0.0).alias("usual_size"),
        shrink_to_prior(payer_variance, variance or 1.0).alias("size_variance"),
    )
