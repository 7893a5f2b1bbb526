"""Detectors for suspicious or notable transfer patterns that the three standard rules miss."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
    zip_with,
)

from girowatch.functions.money import (
    cast_to_doubles,
    exceeds_threshold,
    is_payment,
    round_to_cents,
)
from girowatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_interval_string,
    to_micros,
    period_start,
    add_duration,
    utc_day,
)
from girowatch.operators.alerts import (
    BIG_AMOUNT_THRESHOLD,
    BURST_MIN_OPERATIONS,
    BURST_WINDOW,
)
from girowatch.operators.joins import aggregate_as_of, with_range_sums
from girowatch.operators.ordered import (
    SPLIT_KEY,
    Slices,
    following,
    previous,
    running_count,
    running,
)
from girowatch.operators.records import drop_self_transfers, drop_null_keys
from girowatch.schemas import EVENT_ORDER, POSITION_COLUMNS
from girowatch.sources.scratch import materialize

SPENDING_STEP = 15 * MINUTE

_ZERO_OFFSET = timedelta(0)
_OUTLIER_BLOCK_ROWS = 20_000


def detect_sliding_bursts(
    transfers: DataFrame,
    span: timedelta = BURST_WINDOW,
    min_operations: int = BURST_MIN_OPERATIONS,
) -> DataFrame:
    """Return transfers whose debtor made at least ``min_operations`` transfers in the trailing ``span``."""
    payments_df = transfers.select(*POSITION_COLUMNS, "ts", "debtor")
    counts_df = with_range_sums(
        payments_df, ["debtor"], -span, _ZERO_OFFSET, {"operations": lit(1)}
    )
    return counts_df.where(col("operations") >= min_operations)


def detect_split_payments(
    transfers: DataFrame, threshold: float = BIG_AMOUNT_THRESHOLD, span: timedelta = DAY
) -> DataFrame:
    """Return payments at or below the threshold whose payer-payee total over the trailing ``span`` exceeds it."""
    small_payments_df = drop_self_transfers(transfers).where(
        is_payment() & (col("amount") <= threshold)
    )
    amounts_df = small_payments_df.select(
        *POSITION_COLUMNS, "ts", "debtor", "credit", round_to_cents().alias("cents")
    )
    totals_df = with_range_sums(
        amounts_df,
        ["debtor", "credit"],
        -span,
        _ZERO_OFFSET,
        {"pieces": lit(1), "total": col("cents")},
    )
    over_threshold_df = totals_df.where(col("total") > Decimal(str(threshold)))
    return over_threshold_df.select(
        *POSITION_COLUMNS, "ts", "debtor", "credit", "pieces", *cast_to_doubles("total")
    )


def pass_throughs(
    transfers: DataFrame,
    threshold: float = BIG_AMOUNT_THRESHOLD,
    span: timedelta = DAY,
    share: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Return large transfers whose payee paid out at least ``share`` of the amount within the following ``span``."""
    payments_df = drop_self_transfers(transfers).where(is_payment())
    outflows_df = with_range_sums(
        payments_df.select(
            *POSITION_COLUMNS,
            "ts",
            "debtor",
            "credit",
            "amount",
            round_to_cents().alias("received"),
        ),
        ["debtor"],
        _ZERO_OFFSET,
        span,
        {"sent_on": col("received"), "sent_count": lit(1)},
        asking=exceeds_threshold(threshold),
        asked_keys=["credit"],
    )
    pass_throughs_df = outflows_df.where(
        col("sent_on") >= col("received") * share
    ).withColumnRenamed("credit", "client")
    return pass_throughs_df.select(
        *POSITION_COLUMNS,
        "ts",
        "client",
        *cast_to_doubles("received", "sent_on"),
        "sent_count",
    )


def detect_standing_orders(
    transfers: DataFrame, min_days: int = 4, regularity: float = 0.75
) -> DataFrame:
    """Find recurring equal payments per payer and payee where at least ``regularity`` of the day gaps are the same."""
    if regularity <= 0.5 or min_days < 2:
        raise ValueError(
            "a rhythm needs two days or more, and a gap that holds the majority"
        )
    series_df = (
        transfers.where(is_payment())
        .groupBy("debtor", "credit", "amount")
        .agg(sort_array(collect_set(utc_day())).alias("days"))
        .where(size("days") >= min_days)
    )
    days = col("days")
    gap_count = size("days") - 1
    gaps = zip_with(F.slice(days, 2, gap_count), F.slice(days, 1, gap_count), datediff)
    # A value that accounts for more than half of the gaps is also their median.
    median_gap = get("gaps", (gap_count / 2).cast("int"))
    with_period_df = series_df.withColumn("gaps", sort_array(gaps)).withColumn(
        "period_days", median_gap
    )
    regular_gap_count = size(F.filter("gaps", lambda gap: gap == col("period_days")))
    return with_period_df.where(regular_gap_count >= regularity * gap_count).select(
        "debtor",
        "credit",
        "amount",
        size(days).cast("long").alias("payment_days"),
        "period_days",
        array_min(days).alias("first_day"),
        array_max(days).alias("last_day"),
        date_add(array_max(days), "period_days").alias("next_day"),
    )


def detect_amount_outliers(
    transfers: DataFrame,
    factor: float = 16,
    lookback_rows: int = 50,
    min_prior_payments: int = 10,
    block_rows: int = _OUTLIER_BLOCK_ROWS,
) -> DataFrame:
    """Return payments above ``factor`` times the lower median of their debtor's previous ``lookback_rows`` payments.

    Each debtor's payments are numbered and partitioned into blocks. The last ``lookback_rows`` rows of a block
    are copied into the next, so each block can be evaluated independently.
    """
    block_rows = max(block_rows, lookback_rows)
    payments_df = transfers.where(is_payment()).select(
        *POSITION_COLUMNS, "ts", "debtor", "amount"
    )
    numbered_df = running(payments_df, ["debtor"], EVENT_ORDER, place=running_count())
    primary_block, last_block = (
        floor((col("place") + offset) / block_rows) for offset in (0, lookback_rows)
    )
    lookback_window = (
        Window.partitionBy("debtor", "block")
        .orderBy("place")
        .rowsBetween(-lookback_rows, -1)
    )
    candidates_df = (
        numbered_df.withColumn("block", explode(sequence(primary_block, last_block)))
        .withColumn("earlier", collect_list("amount").over(lookback_window))
        .where((col("block") == primary_block) & (col("place") > min_prior_payments))
        .where(col("amount") > factor * array_min("earlier"))
        .withColumn(
            "usual_amount",
            get(sort_array("earlier"), ((size("earlier") - 1) / 2).cast("int")),
        )
    )
    return candidates_df.where(col("amount") > factor * col("usual_amount")).select(
        *payments_df.columns, "usual_amount"
    )


def aggregate_spending_by_step(
    transfers: DataFrame, step: timedelta = SPENDING_STEP
) -> DataFrame:
    """Compute each debtor's ``operations`` count and exact ``total`` per ``step``-long bucket starting at ``ts``."""
    return (
        transfers.where(is_payment())
        .groupBy("debtor", period_start("ts", step).alias("ts"))
        .agg(count("*").alias("operations"), F.sum(round_to_cents()).alias("total"))
    )


def detect_high_spending(
    step_totals: DataFrame,
    threshold: float = BIG_AMOUNT_THRESHOLD,
    window: timedelta = HOUR,
    step: timedelta = SPENDING_STEP,
) -> DataFrame:
    """Return sliding windows where a debtor paid more than the threshold, from ``aggregate_spending_by_step`` output."""
    if window % step:
        raise ValueError("the window must be a whole number of steps")
    decimal_threshold = Decimal(str(threshold))
    range_micros = to_micros(window - step)
    # The date range bounds the steps per debtor. Prefilter on nearby totals so that few steps expand into windows.
    surrounding_window = (
        Window.partitionBy("debtor")
        .orderBy(unix_micros("ts"))
        .rangeBetween(-range_micros, range_micros)
    )
    return (
        step_totals.withColumn("nearby", F.sum("total").over(surrounding_window))
        .where(col("nearby") > decimal_threshold)
        .groupBy(
            "debtor",
            F.window("ts", to_interval_string(window), to_interval_string(step)),
        )
        .agg(F.sum("operations").alias("operations"), F.sum("total").alias("total"))
        .where(col("total") > decimal_threshold)
        .select(
            "debtor",
            col("window.start").alias("window_start"),
            "operations",
            *cast_to_doubles("total"),
        )
    )


def first_payments(
    transfers: DataFrame, threshold: float = BIG_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return the first transfer of each payer-payee pair with any large transfer, flagged ``is_big`` if large itself.

    Supports batch and streaming input. On a stream, a late record can reset ``is_big`` to false.
    """
    pairs_df = (
        drop_self_transfers(transfers)
        .groupBy("debtor", "credit")
        .agg(
            F.min(struct(*EVENT_ORDER, "amount")).alias("first"),
            bool_or(exceeds_threshold(threshold)).alias("any_big"),
        )
    )
    return (
        pairs_df.where("any_big")
        .select("debtor", "credit", "first.*")
        .withColumn("is_big", exceeds_threshold(threshold))
    )


def detect_location_hops(
    transfers: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return transfers made within ``max_gap`` of their key's previous transfer but in a different location."""
    locations_df = drop_null_keys(transfers).select(
        *POSITION_COLUMNS, "rec_key", "ts", "location"
    )
    lag_aggregates = {
        "previous_ts": previous("ts"),
        "previous_location": previous("location"),
    }
    changes_df = running(
        locations_df, ["rec_key"], EVENT_ORDER, **lag_aggregates
    ).where(col("location") != col("previous_location"))
    return changes_df.where(col("ts") <= add_duration("previous_ts", max_gap))


def detect_returned_transfers(
    transfers: DataFrame, max_gap: timedelta = HOUR
) -> DataFrame:
    """Find payments whose exact amount was sent back within ``max_gap``, each with its first return transfer.

    Matching reads each payment several times, so those whose amount was only sent one way are filtered out first.
    """
    payments_df = (
        drop_self_transfers(transfers)
        .where(is_payment())
        .select(*POSITION_COLUMNS, "ts", "debtor", "credit", "amount")
    )
    payments_df = materialize(_filter_return_candidates(payments_df))
    reversed_df = payments_df.select(
        *EVENT_ORDER,
        col("credit").alias("debtor"),
        col("debtor").alias("credit"),
        "amount",
        lit(True).alias("is_reversed"),
    )
    next_return = following(when(col("is_reversed"), struct(*EVENT_ORDER)))
    matched_df = aggregate_as_of(
        payments_df, reversed_df, ["debtor", "credit", "amount"], back=next_return
    )
    return matched_df.where(col("back.ts") <= add_duration("ts", max_gap)).select(
        *payments_df.columns,
        col("back.log_offset").alias("return_offset"),
        col("back.log_partition").alias("return_partition"),
        col("back.ts").alias("return_ts"),
    )


def _filter_return_candidates(payments: DataFrame) -> DataFrame:
    """Return a superset of the payments whose amount was also sent in the opposite direction at any time.

    Groups with colliding hashes are evaluated together, and groups too large for one task are kept unfiltered.
    """
    parties = least("debtor", "credit"), greatest("debtor", "credit")
    hashed_df = payments.withColumn("_group", xxhash64(*parties, "amount"))
    slices = Slices(hashed_df, ["_group"], EVENT_ORDER)
    group_window = Window.partitionBy(*slices.columns)
    is_candidate = F.min("debtor").over(group_window) != F.max("debtor").over(
        group_window
    )
    if slices.is_split:
        is_candidate |= isnotnull(SPLIT_KEY)
    return (
        slices.tag(hashed_df)
        .withColumn("_is_kept", is_candidate)
        .where("_is_kept")
        .select(*payments.columns)
    )
