"""Analysis of money flows between clients, between cities and through accounts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    row_number,
    struct,
    when,
)

from girowatch.functions.money import (
    cast_to_doubles,
    exceeds_threshold,
    is_valid_amount,
    is_payment,
    round_to_cents,
)
from girowatch.functions.times import floor_div, utc_day
from girowatch.operators.alerts import BIG_AMOUNT_THRESHOLD
from girowatch.operators.balances import with_decimal_amount, is_credit, explode_legs
from girowatch.operators.enrich import with_user_as_of
from girowatch.operators.ordered import Slices, latest, running, total
from girowatch.operators.records import drop_self_transfers
from girowatch.schemas import EVENT_ORDER, POSITION_COLUMNS
from girowatch.session import (
    FILE_BYTES_PER_PARTITION,
    initial_partitions,
    estimate_task_count,
)
from girowatch.sources.scratch import materialize

# Grouping transfers by debtor takes over 10x their on-disk size in memory.
_ROLLUP_BYTES_PER_TASK = 16 * 2**20


def compute_net_positions(transfers: DataFrame) -> DataFrame:
    """Compute the net position per client pair from the perspective of ``client_a``, whose name sorts first."""
    is_a_to_b = col("debtor") < col("credit")
    pairs = (
        with_decimal_amount(drop_self_transfers(transfers))
        .groupBy(
            least("debtor", "credit").alias("client_a"),
            greatest("debtor", "credit").alias("client_b"),
        )
        .agg(
            F.sum(when(is_a_to_b, col("amount")).otherwise(0)).alias("a_to_b"),
            F.sum(when(is_a_to_b, 0).otherwise(col("amount"))).alias("b_to_a"),
            F.count("*").alias("transfers"),
        )
        .withColumn("net", col("a_to_b") - col("b_to_a"))
    )
    return pairs.select(
        "client_a", "client_b", *cast_to_doubles("a_to_b", "b_to_a", "net"), "transfers"
    )


def get_top_payees(transfers: DataFrame, count: int = 3) -> DataFrame:
    """Return each debtor's top ``count`` payees by amount paid, along with the debtor's total across all payees."""
    pairs = materialize(
        with_decimal_amount(drop_self_transfers(transfers).where(is_payment()))
        .groupBy("debtor", "credit")
        .agg(F.sum("amount").alias("total"), F.count("*").alias("transfers"))
    )
    # Spark also applies the rank limit before the shuffle, so a debtor with millions of payees does not cause skew.
    rank = row_number().over(
        Window.partitionBy("debtor").orderBy(desc("total"), "credit")
    )
    top_payees = pairs.withColumn("payee_rank", rank).where(col("payee_rank") <= count)
    debtor_totals = pairs.groupBy("debtor").agg(F.sum("total").alias("debtor_total"))
    return top_payees.join(debtor_totals, "debtor").select(
        "debtor",
        "payee_rank",
        "credit",
        *cast_to_doubles("total"),
        "transfers",
        *cast_to_doubles("debtor_total"),
    )


def match_funds_fifo(transfers: DataFrame) -> DataFrame:
    """Allocate each account's incoming amounts to its outgoing transfers in FIFO order.

    Each transfer maps to an interval of the cumulative incoming or outgoing amount. Two intervals overlap if and
    only if one starts inside the other, so each is compared only with the most recently started interval on the
    opposite side. This avoids a pairwise join.

    Regular accounts need a single shuffle. Only hot accounts too large for one task are materialized and reread.
    """
    payments = with_decimal_amount(
        drop_self_transfers(transfers).where(is_payment())
    ).where(col("amount") > 0)
    legs = explode_legs(payments.withColumn("size", col("amount")))
    postings = legs.select(
        "client", *EVENT_ORDER, is_credit().alias("incoming"), "size"
    )
    time_slices = Slices(postings, ["client"], EVENT_ORDER)
    if not time_slices.is_split:
        return _match_overlapping_intervals(postings, time_slices)
    unsplit_slices, regular_postings, hot_postings = time_slices.apart(postings)
    # Each task sorts its unsplit accounts twice, by time and by cumulative amount, so halve the rows per task.
    num_partitions = 2 * max(
        estimate_task_count(postings, FILE_BYTES_PER_PARTITION),
        initial_partitions(postings.sparkSession),
    )
    return _match_overlapping_intervals(
        regular_postings.repartition(num_partitions, "client"), unsplit_slices
    ).union(_match_overlapping_intervals(materialize(hot_postings), time_slices))


def _match_overlapping_intervals(postings: DataFrame, time_slices: Slices) -> DataFrame:
    """Compute FIFO matches for a set of accounts. ``postings`` must contain all postings of those accounts."""
    is_incoming = col("incoming")
    amount = col("size")
    running_totals = time_slices.running(
        postings,
        received=total(when(is_incoming, amount)),
        spent=total(when(~is_incoming, amount)),
    )
    end = when(is_incoming, col("received")).otherwise(col("spent"))
    intervals = running_totals.select(
        "client",
        "incoming",
        (end - amount).alias("start"),
        end.alias("end"),
        *POSITION_COLUMNS,
    )
    if time_slices.is_split:
        intervals = materialize(intervals)
    interval = struct("end", *POSITION_COLUMNS)
    candidates = time_slices.reordered(intervals, ["start", "incoming"]).running(
        intervals,
        source=latest(when(is_incoming, interval)),
        use=latest(when(~is_incoming, interval)),
    )
    overlapping = candidates.where(
        (col("source.end") > col("start")) & (col("use.end") > col("start"))
    )
    return overlapping.select(
        "client",
        col("source.log_offset").alias("in_offset"),
        col("source.log_partition").alias("in_partition"),
        col("use.log_offset").alias("out_offset"),
        col("use.log_partition").alias("out_partition"),
        (least("source.end", "use.end") - col("start")).cast("double").alias("matched"),
    )


def aggregate_city_flows(transfers: DataFrame, user_records: DataFrame) -> DataFrame:
    """Aggregate transfers by both parties' home cities as of the event time. Unknown cities are null."""
    flows = with_decimal_amount(transfers).select(
        *EVENT_ORDER, "debtor", "credit", "amount"
    )
    for party, city_col in (("debtor", "from_city"), ("credit", "to_city")):
        enriched = with_user_as_of(flows, user_records, party)
        flows = enriched.select(*flows.columns, col("user_city").alias(city_col))
    return flows.groupBy("from_city", "to_city").agg(
        F.count("*").alias("transfers"), F.sum("amount").cast("double").alias("total")
    )


def volume_by_location_and_day(
    transfers: DataFrame, threshold: float = BIG_AMOUNT_THRESHOLD
) -> DataFrame:
    """Aggregate volume, distinct debtors and big transfers by location and day, with subtotals and a grand total.

    A distinct count inside a cube would keep four copies of every debtor in a task. Only the sums are cubed;
    distinct debtors are counted separately for each grain, with the partition count scaled to the input size.
    """
    num_partitions = estimate_task_count(transfers, _ROLLUP_BYTES_PER_TASK)
    dimensions = ["location", "event_day"]
    sums = [F.sum(name).alias(name) for name in ("transfers", "total", "big_transfers")]

    def deduplicate_debtors(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.select(*keys, "debtor")
            .repartition(num_partitions, *keys, "debtor")
            .distinct()
        )

    def count_debtors(df: DataFrame, grain: str, *keys: str) -> DataFrame:
        return df.groupBy(lit(grain).alias("grain"), *keys).agg(
            F.count("debtor").alias("debtors")
        )

    valid_transfers = transfers.where(is_valid_amount()).select(
        "location", utc_day().alias("event_day"), "debtor", "amount"
    )
    per_debtor = materialize(
        valid_transfers.repartition(num_partitions, *dimensions, "debtor")
        .groupBy(*dimensions, "debtor")
        .agg(
            F.count("*").alias("transfers"),
            F.sum(round_to_cents()).alias("total"),
            count_if(exceeds_threshold(threshold)).alias("big_transfers"),
        )
    )
    per_location_day = per_debtor.groupBy(*dimensions).agg(
        *sums, F.count("debtor").alias("debtors")
    )
    cube = per_location_day.cube(*dimensions).agg(
        get(
            lit(["location_day", "location", "day", "total"]), grouping_id().cast("int")
        ).alias("grain"),
        *sums,
        when(grouping_id() == 0, F.sum("debtors")).alias("debtors"),
    )
    daily_debtors = deduplicate_debtors(per_debtor, "event_day")
    for counts in (
        count_debtors(
            deduplicate_debtors(per_debtor, "location"), "location", "location"
        ),
        count_debtors(daily_debtors, "day", "event_day"),
        count_debtors(deduplicate_debtors(daily_debtors), "total"),
    ):
        cube = cube.unionByName(counts, allowMissingColumns=True)
    report = cube.groupBy("grain", *dimensions).agg(
        *sums, F.sum("debtors").alias("debtors")
    )
    return report.select(
        "grain",
        *dimensions,
        "transfers",
        *cast_to_doubles("total"),
        "debtors",
        "big_transfers",
    )


def monetary_unit_sample(
    transfers: DataFrame,
    start: Decimal = Decimal(50_000),
    interval: Decimal = Decimal(100_000),
) -> DataFrame:
    """Select the payments at which the running total, in event order, reaches a point ``start + n * interval``."""
    if min(start, interval) <= 0 or (100 * start) % 1 or (100 * interval) % 1:
        raise ValueError("start and interval must be positive amounts in whole cents")

    def count_sample_points(cumulative_amount: Column) -> Column:
        offset_cents = 100 * (cumulative_amount - start)
        interval_cents = int(100 * interval)
        # Decimal division is slow, so use it only as a fallback for totals that overflow a long.
        num_intervals = coalesce(
            floor_div(offset_cents.try_cast("long"), interval_cents),
            floor_div(offset_cents, interval_cents),
        )
        return greatest(num_intervals + 1, lit(0))

    payments = with_decimal_amount(transfers.where(is_payment())).select(
        *EVENT_ORDER, "amount"
    )
    running_totals = running(payments, [], EVENT_ORDER, running_total=total("amount"))
    end = col("running_total")
    sampled = running_totals.withColumn(
        "hits", count_sample_points(end) - count_sample_points(end - col("amount"))
    ).where(col("hits") > 0)
    return sampled.select(
        *POSITION_COLUMNS, *cast_to_doubles("amount", "running_total"), "hits"
    )
