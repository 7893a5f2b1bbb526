"""Double-entry bookkeeping: every transfer debits its debtor and credits its credit party."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from girowatch.functions.money import cast_to_doubles, is_valid_amount, round_to_cents
from girowatch.functions.times import utc_day
from girowatch.operators.changelog import compact
from girowatch.operators.joins import aggregate_as_of
from girowatch.operators.ordered import Slices, highest, latest, running, total
from girowatch.schemas import EVENT_ORDER, POSITION_COLUMNS, TRANSFER
from girowatch.sources.scratch import materialize


def explode_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a debit and a credit row, each with a ``leg``, ``client`` and signed ``amount``.

    Both rows are produced in a single pass, so in streaming they always land in the same micro-batch.
    """
    is_credit_leg = col("_receives")
    return transfers.withColumn("_receives", explode(lit([False, True]))).select(
        *(
            name
            for name in transfers.columns
            if name not in ("debtor", "credit", "amount")
        ),
        when(is_credit_leg, "credit").otherwise("debtor").alias("leg"),
        when(is_credit_leg, col("credit")).otherwise(col("debtor")).alias("client"),
        when(is_credit_leg, col("amount")).otherwise(-col("amount")).alias("amount"),
    )


def with_decimal_amount(transfers: DataFrame) -> DataFrame:
    """Keep transfers with a valid ``amount`` and convert it to a decimal rounded to cents."""
    return transfers.where(is_valid_amount()).withColumn("amount", round_to_cents())


def to_postings(transfers: DataFrame) -> DataFrame:
    """Convert transfers with a valid amount into debit and credit postings with exact decimal amounts."""
    return explode_legs(with_decimal_amount(transfers))


def is_credit() -> Column:
    """Check whether a row is the credit leg of its transfer."""
    return col("leg") == "credit"


def _turnover_aggregates() -> list[Column]:
    return [
        F.sum(when(is_credit(), col("amount")).otherwise(0)).alias("credited"),
        F.sum(when(is_credit(), 0).otherwise(-col("amount"))).alias("debited"),
    ]


def balances(
    transfers: DataFrame, opening_balances: DataFrame | None = None
) -> DataFrame:
    """Compute each client's exact balance as ``opening``, if any, plus ``movement``.

    Supports batch and streaming input.
    """
    postings = to_postings(transfers).select(
        "client", "ts", "amount", lit(None).cast("decimal(38,2)").alias("opening")
    )
    if opening_balances is not None:
        postings = postings.unionByName(
            opening_balances.select("client", "opening"), allowMissingColumns=True
        )
    totals = postings.groupBy("client").agg(
        F.max("opening").alias("opening"),
        zeroifnull(F.sum("amount")).alias("movement"),
        count("amount").alias("operations"),
        F.max("ts").alias("last_ts"),
    )
    return totals.withColumn("amount", zeroifnull("opening") + col("movement"))


def get_opening_balances(balance_log: DataFrame) -> DataFrame:
    """Return each client's latest published balance, unless it was deleted or its amount is invalid.

    A record's ``exact_amount``, when present, takes precedence over the payload amount.
    """
    latest_balances = compact(balance_log).select(
        col("rec_key").alias("client"), "payload.amount", "exact_amount"
    )
    opening = coalesce("exact_amount", when(is_valid_amount(), round_to_cents()))
    return latest_balances.select("client", opening.alias("opening")).where(
        isnotnull("opening")
    )


def compute_balance_totals(transfers: DataFrame) -> DataFrame:
    """Compute each client's balance along with credit and debit totals and counts."""
    totals = (
        to_postings(transfers)
        .groupBy("client")
        .agg(
            *_turnover_aggregates(),
            count_if(is_credit()).alias("credit_count"),
            count_if(~is_credit()).alias("debit_count"),
            F.max("ts").alias("last_ts"),
        )
    )
    return totals.withColumn("balance", col("credited") - col("debited")).select(
        "client",
        *cast_to_doubles("credited", "debited"),
        "credit_count",
        "debit_count",
        *cast_to_doubles("balance"),
        "last_ts",
    )


def running_balances(transfers: DataFrame) -> DataFrame:
    """Compute the client's balance after each posting. A self-transfer is debited before it is credited."""
    delta = col("amount").alias("delta")
    postings = to_postings(transfers).select(
        *EVENT_ORDER, "client", delta, is_credit().alias("is_credit")
    )
    with_balance = running(
        postings, ["client"], [*EVENT_ORDER, "is_credit"], balance=total("delta")
    )
    leg = when(col("is_credit"), "credit").otherwise("debtor").alias("leg")
    return with_balance.select(
        *POSITION_COLUMNS, leg, "ts", "client", *cast_to_doubles("delta", "balance")
    )


def get_balances_as_of(requests: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the balance as of each request's ``ts``, omitting requests before the client's first transfer."""
    postings = to_postings(transfers).select(
        "client", "ts", "log_offset", col("amount").alias("delta")
    )
    request_balances = aggregate_as_of(
        requests.where(isnotnull("client"))
        .select("request_id", "client", "ts")
        .distinct(),
        postings,
        ["client"],
        ties=["log_offset", "request_id"],
        amount=total("delta"),
        last_transfer_ts=highest(when(isnotnull("delta"), col("ts"))),
    )
    matched = request_balances.where(isnotnull("last_transfer_ts"))
    return matched.select(
        "request_id", "client", "ts", *cast_to_doubles("amount"), "last_transfer_ts"
    )


def build_daily_statements(transfers: DataFrame) -> DataFrame:
    """Build one statement line per client and day, from the client's first transfer to the bank's last posting day."""
    # A client has at most one row per calendar day here, so window partitions stay small even for hot keys.
    daily_totals = materialize(
        to_postings(transfers)
        .groupBy("client", utc_day().alias("day"))
        .agg(*_turnover_aggregates())
    )
    client_window = Window.partitionBy("client").orderBy("day")
    last_day = daily_totals.agg(F.max("day")).first()[0]
    closing_balances = daily_totals.select(
        "*",
        F.sum(col("credited") - col("debited")).over(client_window).alias("closing"),
        coalesce(date_sub(lead("day").over(client_window), 1), lit(last_day)).alias(
            "carried_to"
        ),
    )
    statement_lines = closing_balances.withColumn(
        "idle_days", explode(sequence(lit(0), datediff("carried_to", "day")))
    )
    turnover_columns = {
        name: when(col("idle_days") == 0, col(name)).otherwise(0)
        for name in ("credited", "debited")
    }
    return (
        statement_lines.withColumns(turnover_columns)
        .withColumn("opening", col("closing") - col("credited") + col("debited"))
        .select(
            "client",
            date_add("day", "idle_days").alias("event_day"),
            *cast_to_doubles("opening", "credited", "debited", "closing"),
        )
    )


def find_overdrafts(transfers: DataFrame, limit: Decimal = Decimal(0)) -> DataFrame:
    """Return the periods in which a client's balance stayed below ``limit``.

    Transfers with the same timestamp are applied together.
    """
    if limit > 0:
        raise ValueError("accounts open at 0, so the limit must not be positive")
    postings = to_postings(transfers).select("client", "ts", "amount")
    slices = Slices(postings, ["client"], ["ts"])
    net_changes = (
        slices.gather(postings)
        .groupBy(*slices.columns, "ts")
        .agg(F.sum("amount").alias("change"))
    )
    with_balance = slices.running(net_changes, balance=total("change"))
    is_overdrawn = col("balance") < limit
    was_overdrawn = col("balance") - col("change") < limit
    overdraft_events = slices.running(
        with_balance.where(is_overdrawn | was_overdrawn),
        started_at=latest(when(~was_overdrawn, col("ts"))),
    )
    return overdraft_events.groupBy("client", "started_at").agg(
        F.max(when(~is_overdrawn, col("ts"))).alias("ended_at"),
        F.min("balance").cast("double").alias("lowest"),
    )


def compute_duplicate_balance_errors(transfers: DataFrame) -> DataFrame:
    """Compute the balance error caused by duplicate transfers for each affected client."""
    deduplicated = (
        transfers.where(is_valid_amount())
        .groupBy("rec_key", "ts", *TRANSFER.names)
        .count()
    )
    occurrences = col("count")
    totals = (
        to_postings(deduplicated)
        .groupBy("client")
        .agg(
            F.sum(occurrences - 1).alias("surplus_operations"),
            F.sum(col("amount") * occurrences.cast("decimal(19,0)")).alias("booked"),
            F.sum("amount").alias("corrected"),
        )
    )
    affected = totals.where(col("surplus_operations") > 0).withColumn(
        "excess", col("booked") - col("corrected")
    )
    return affected.select(
        "client",
        "surplus_operations",
        *cast_to_doubles("booked", "corrected", "excess"),
    )
