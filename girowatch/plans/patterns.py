"""Behavioural pattern detection beyond the three standard alert rules."""

from pyspark.sql import DataFrame, SparkSession

from girowatch.operators.patterns import (
    pass_throughs,
    detect_sliding_bursts,
    detect_split_payments,
    detect_standing_orders,
    detect_amount_outliers,
)
from girowatch.plans.bank import BankDataset
from girowatch.plans.sql_views import with_shared_ctes
from girowatch.streaming.behaviour import (
    keep_sessions,
    watch_dormancy,
    watch_location_hops,
    watch_new_payees,
    watch_returns,
    watch_spending,
)


def sliding_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts per payer in a 3-second sliding window, including those that span tumbling windows."""
    return detect_sliding_bursts(BankDataset(spark, data_dir).transfers())


SLIDING_BURST_ALERTS_SQL = with_shared_ctes("""
    SELECT log_offset, log_partition, ts, debtor,
           count(*) OVER (PARTITION BY debtor ORDER BY epoch_us(ts) RANGE 2999999 PRECEDING) AS operations
    FROM transfers QUALIFY operations >= 2
""")


def split_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: large sums split into smaller transfers within 24 hours to stay under the threshold."""
    return detect_split_payments(BankDataset(spark, data_dir).transfers())


SPLIT_PAYMENT_ALERTS_SQL = with_shared_ctes("""
    SELECT log_offset, log_partition, ts, debtor, credit,
           count(*) OVER w AS pieces, (sum(cents) OVER w)::DOUBLE AS total
    FROM payments WHERE amount <= 15000 AND debtor <> credit
    WINDOW w AS (PARTITION BY debtor, credit ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)
    QUALIFY total > 15000
""")


def pass_through_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that receive a large transfer and forward at least 90% of it within 24 hours."""
    return pass_throughs(BankDataset(spark, data_dir).transfers())


PASS_THROUGH_ALERTS_SQL = with_shared_ctes("""
    SELECT i.log_offset, i.log_partition, i.ts, i.credit AS client, i.cents::DOUBLE AS received,
           sum(o.cents)::DOUBLE AS sent_on, count(*) AS sent_count
    FROM payments i JOIN payments o ON o.debtor = i.credit AND o.ts > i.ts AND o.ts <= i.ts + INTERVAL 24 HOUR
    WHERE i.is_big AND i.debtor <> i.credit AND o.debtor <> o.credit
    GROUP BY i.log_offset, i.log_partition, i.ts, i.credit, i.cents
    HAVING 10 * sum(o.cents) >= 9 * i.cents::DECIMAL(28, 2)
""")


def recurring_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect standing orders by their regular payment intervals to distinguish them from bots."""
    return detect_standing_orders(BankDataset(spark, data_dir).transfers())


RECURRING_TRANSFERS_SQL = with_shared_ctes("""
    WITH gaps AS (
        SELECT *, event_day - lag(event_day) OVER (w ORDER BY event_day) AS gap, count(*) OVER w AS payment_days,
               min(event_day) OVER w AS first_day, max(event_day) OVER w AS last_day
        FROM (SELECT DISTINCT debtor, credit, amount, event_day FROM payments)
        WINDOW w AS (PARTITION BY debtor, credit, amount))
    SELECT debtor, credit, amount, payment_days, gap::INT AS period_days, first_day, last_day,
           last_day + gap::INT AS next_day
    FROM gaps WHERE payment_days >= 4 GROUP BY debtor, credit, amount, payment_days, gap, first_day, last_day
    HAVING 4 * count(gap) >= 3 * (payment_days - 1)
""")


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unusually large amounts relative to each debtor's history instead of a global threshold."""
    return detect_amount_outliers(BankDataset(spark, data_dir).transfers())


AMOUNT_OUTLIERS_SQL = with_shared_ctes("""
    WITH histories AS (
        SELECT *, list_sort(list(amount) OVER (
            PARTITION BY debtor ORDER BY ts, log_offset, log_partition ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING
        )) AS earlier
        FROM payments)
    SELECT log_offset, log_partition, ts, debtor, amount, earlier[(len(earlier) + 1) // 2] AS usual_amount
    FROM histories WHERE len(earlier) >= 10 AND amount > 16 * usual_amount
""")


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each payer's transfers to measure entire bot runs instead of 3-second windows."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        sessions = keep_sessions(run, bank.transfer_log, bank.out("sessions"))
    return sessions.read()


STREAM_ACTIVITY_SESSIONS_SQL = with_shared_ctes("""
    WITH marked AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY debtor ORDER BY ts) + INTERVAL 5 MINUTE AS opens FROM transfers
    ), numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY debtor ORDER BY ts) AS session FROM marked)
    SELECT debtor, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS operations, count(DISTINCT credit) AS payees
    FROM numbered GROUP BY debtor, session
""")


def stream_hourly_spend_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a payer spends more than 15000 in a 1-hour window that slides every 15 minutes."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        alerts = watch_spending(run, bank.transfer_log, bank.out("spending_alerts"))
    return alerts.read()


STREAM_HOURLY_SPEND_ALERTS_SQL = with_shared_ctes("""
    SELECT debtor, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(earlier) AS window_start,
           count(*) AS operations, sum(cents)::DOUBLE AS total
    FROM (SELECT debtor, ts, cents, unnest([0, 15, 30, 45]) AS earlier FROM payments)
    GROUP BY 1, 2 HAVING total > 15000
""")


def stream_location_hops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a user's consecutive transfers occur in different locations within 10 minutes."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        alerts = watch_location_hops(run, bank.transfer_log, bank.out("hop_alerts"))
    return alerts.read()


STREAM_LOCATION_HOPS_SQL = with_shared_ctes("""
    SELECT log_offset, log_partition, rec_key, ts, location,
           lag(ts) OVER w AS previous_ts, lag(location) OVER w AS previous_location
    FROM keyed WINDOW w AS (PARTITION BY rec_key ORDER BY ts, log_offset, log_partition)
    QUALIFY location <> previous_location AND ts <= previous_ts + INTERVAL 10 MINUTE
""")


def stream_returned_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each streamed transfer to the first reverse transfer of the same amount within an hour."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        matches = watch_returns(run, bank.transfer_log, bank.out("returns"))
    return matches.read()


STREAM_RETURNED_TRANSFERS_SQL = with_shared_ctes("""
    SELECT t.log_offset, t.log_partition, t.ts, t.debtor, t.credit, t.amount,
           r.log_offset AS return_offset, r.log_partition AS return_partition, r.ts AS return_ts
    FROM payments t JOIN payments r ON r.debtor = t.credit AND r.credit = t.debtor AND r.amount = t.amount
    WHERE t.debtor <> t.credit AND r.ts > t.ts AND r.ts <= t.ts + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY t.log_offset, t.log_partition ORDER BY r.ts, r.log_offset, r.log_partition) = 1
""")


def stream_new_payee_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a payer's first transfer to a payee exceeds the large-amount threshold."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        alerts = watch_new_payees(run, bank.transfer_log, bank.out("new_payee_alerts"))
    return alerts.read()


STREAM_NEW_PAYEE_ALERTS_SQL = with_shared_ctes("""
    SELECT debtor, credit, log_offset, log_partition, ts, amount FROM described WHERE debtor <> credit
    QUALIFY row_number() OVER (PARTITION BY debtor, credit ORDER BY ts, log_offset, log_partition) = 1 AND is_big
""")


def stream_dormant_payers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect payers inactive for more than two weeks and record when they become active again."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        periods = watch_dormancy(run, bank.transfer_log, bank.out("dormant_periods"))
    return periods.read()


STREAM_DORMANT_PAYERS_SQL = with_shared_ctes("""
    SELECT debtor, ts AS last_active, ts + INTERVAL 336 HOUR AS dormant_from,
           lead(ts) OVER (PARTITION BY debtor ORDER BY ts) AS woke_at
    FROM (SELECT DISTINCT debtor, ts FROM transfers) QUALIFY coalesce(woke_at, max(ts) OVER ()) > dormant_from
""")
