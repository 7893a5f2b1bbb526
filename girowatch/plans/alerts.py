"""Streaming, batch and evaluation queries for the three alert rules."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from girowatch.functions.times import utc_day
from girowatch.operators.alerts import (
    BIG_AMOUNT_THRESHOLD,
    BURST_MIN_OPERATIONS,
    BURST_WINDOW,
    filter_location_mismatches,
    big_amounts,
    compute_burst_updates,
    detect_bursts,
    detect_debtor_location_mismatches,
    find_late_transfers,
    validation_rules,
    detect_multi_rule_transfers,
)
from girowatch.operators.enrich import enrich
from girowatch.operators.tuning import (
    sweep_grace_periods,
    evaluate_rules,
    sweep_thresholds,
)
from girowatch.plans.bank import BankDataset
from girowatch.plans.sql_views import with_shared_ctes
from girowatch.plans.users import ENRICH_TRANSFER_USER_SQL
from girowatch.streaming.alerts import (
    maintain_daily_digests,
    watch_big_amounts,
    watch_bursts,
    watch_locations,
    watch_locations_as_of,
    watch_rules,
)
from girowatch.streaming.behaviour import notify_of_big_amounts
from girowatch.streaming.grace import watch_closing_windows


def alert_big_amount(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the transfer stream and alert on every transfer above 15000."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        alerts = watch_big_amounts(
            run, bank.transfer_log, bank.out("big_amount_alerts")
        )
    return alerts.read()


ALERT_BIG_AMOUNT_SQL = with_shared_ctes(
    "SELECT * FROM transfers WHERE amount > 15000 AND NOT isnan(amount)"
)


def alert_too_many_operations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the transfer stream and alert on users with two or more operations in a 3-second window."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        alerts = watch_bursts(run, bank.transfer_log, bank.out("burst_alerts"))
    return alerts.read()


ALERT_TOO_MANY_OPERATIONS_SQL = with_shared_ctes("""
    SELECT rec_key, window_start, window_start + INTERVAL 3 SECOND AS window_end, count(*) AS operations
    FROM keyed GROUP BY rec_key, window_start HAVING operations >= 2
""")


def alert_different_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the transfer stream to the user table and alert on transfers made outside the user's city."""
    bank = BankDataset(spark, data_dir, out_dir)
    output_paths = bank.out("enriched_transfers"), bank.out("location_alerts")
    with bank.stream_run() as run:
        alerts = watch_locations(run, bank.transfer_log, bank.user_log, *output_paths)
    return alerts.read()


ALERT_DIFFERENT_LOCATION_SQL = (
    f"{ENRICH_TRANSFER_USER_SQL} WHERE banktransfer_location <> user_city"
)


def filter_big_amount(
    spark: SparkSession, data_dir: str, threshold: float = BIG_AMOUNT_THRESHOLD
) -> DataFrame:
    """Apply the big-amount rule to historical transfers in batch, to backfill or audit the streaming alerts."""
    return big_amounts(BankDataset(spark, data_dir).transfers(), threshold)


FILTER_BIG_AMOUNT_SQL = ALERT_BIG_AMOUNT_SQL


def window_count_ops(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = BURST_WINDOW,
    minimum: int = BURST_MIN_OPERATIONS,
) -> DataFrame:
    """Apply the too-many-operations rule to historical transfers as a stateless batch query."""
    return detect_bursts(BankDataset(spark, data_dir).transfers(), window, minimum)


WINDOW_COUNT_OPS_SQL = ALERT_TOO_MANY_OPERATIONS_SQL


def filter_different_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the location rule to historical transfers in batch, using the current user snapshot."""
    bank = BankDataset(spark, data_dir)
    return filter_location_mismatches(enrich(bank.transfers(), bank.users()))


FILTER_DIFFERENT_LOCATION_SQL = ALERT_DIFFERENT_LOCATION_SQL


def stream_location_alert_as_of(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the transfer and user logs and alert on transfers made outside the user's city as of event time."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        alerts = watch_locations_as_of(
            run, bank.transfer_log, bank.user_log, bank.out("location_alerts_as_of")
        )
    return alerts.read()


STREAM_LOCATION_ALERT_AS_OF_SQL = with_shared_ctes("""
    SELECT t.log_offset, t.log_partition, t.ts, t.rec_key, amount, location, city AS user_city
    FROM transfers t ASOF JOIN user_versions u ON t.rec_key = u.rec_key AND t.ts >= u.ts WHERE city <> location
""")


def debtor_location_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the location rule to the debtor instead of the creditor."""
    bank = BankDataset(spark, data_dir)
    return detect_debtor_location_mismatches(bank.transfers(), bank.users())


DEBTOR_LOCATION_ALERTS_SQL = with_shared_ctes("""
    SELECT t.log_offset, t.log_partition, t.ts, debtor, amount, location, city AS debtor_city
    FROM transfers t JOIN users u ON u.rec_key = debtor WHERE city <> location
""")


def window_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of too-many-operations alerts, with one row per triggering operation."""
    return compute_burst_updates(BankDataset(spark, data_dir).transfers())


WINDOW_COUNT_CHANGELOG_SQL = with_shared_ctes("""
    SELECT log_offset, log_partition, ts, rec_key, window_start,
           row_number() OVER (PARTITION BY rec_key, window_start ORDER BY ts, log_offset, log_partition) AS operations
    FROM keyed QUALIFY operations >= 2
""")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers that arrived after their window's 24-hour grace period expired."""
    return find_late_transfers(BankDataset(spark, data_dir).transfers())


LATE_EVENTS_SQL = with_shared_ctes("""
    SELECT log_offset, log_partition, ts, rec_key, window_start + INTERVAL 3 SECOND AS window_end,
           max(ts) OVER (PARTITION BY log_partition ORDER BY log_offset) AS stream_time
    FROM keyed QUALIFY window_end + INTERVAL 24 HOUR <= stream_time
""")


def grace_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers that each candidate grace period would drop, to help choose when windows close."""
    return sweep_grace_periods(BankDataset(spark, data_dir).transfers())


GRACE_SETTING_SWEEP_SQL = with_shared_ctes("""
    WITH delays AS (
        SELECT epoch_us(max(ts) OVER (PARTITION BY log_partition ORDER BY log_offset)) - epoch_us(window_start) AS delay
        FROM keyed)
    SELECT grace_seconds, count(delay) AS transfers,
           count(*) FILTER (delay >= (grace_seconds + 3) * 1000000::BIGINT) AS dropped,
           dropped / nullif(count(delay), 0) AS dropped_share
    FROM (VALUES (0), (60), (3600), (21600), (86400), (259200), (604800)) g(grace_seconds)
    LEFT JOIN delays ON true GROUP BY grace_seconds
""")


def window_count_with_grace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the too-many-operations alert with windows that are finalized after a 24-hour grace period."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        windows = watch_closing_windows(
            run,
            bank.transfer_log,
            bank.out("timely_burst_alerts"),
            bank.out("lateness"),
        )
    return windows.alerts.read()


WINDOW_COUNT_WITH_GRACE_SQL = with_shared_ctes("""
    WITH accepted AS (
        SELECT * FROM keyed
        QUALIFY window_start + INTERVAL 86403 SECOND > max(ts) OVER (PARTITION BY log_partition ORDER BY log_offset))
    SELECT rec_key, window_start, count(*) AS operations FROM accepted GROUP BY ALL HAVING operations >= 2
""")


def multi_alert_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers that trigger at least two of the three rules."""
    bank = BankDataset(spark, data_dir)
    return detect_multi_rule_transfers(bank.transfers(), bank.users())


MULTI_ALERT_TRANSFERS_SQL = with_shared_ctes("""
    SELECT log_offset, log_partition, rec_key, ts, amount, is_big, is_burst, is_away
    FROM flagged WHERE is_big::INT + is_burst::INT + is_away::INT >= 2
""")


def custom_rule_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply named rules to the transfer stream, in this case the validation rules that flag invalid transfers."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        alerts = watch_rules(
            run, bank.transfer_log, bank.out("rule_alerts"), validation_rules()
        )
    return alerts.read()


CUSTOM_RULE_ALERTS_SQL = with_shared_ctes("""
    SELECT log_offset, log_partition, rule_name, debtor, credit, amount FROM (
        SELECT *, 'self_transfer' AS rule_name FROM transfers WHERE debtor = credit
        UNION ALL SELECT *, 'not_positive' FROM transfers WHERE amount <= 0
        UNION ALL SELECT *, 'not_finite' FROM transfers WHERE NOT isfinite(amount)
        UNION ALL SELECT *, 'wrong_key' FROM transfers WHERE rec_key IS DISTINCT FROM credit)
""")


def stream_daily_alert_digest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all three rules on one stream and maintain one digest per user and day."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        digests = maintain_daily_digests(
            run, bank.transfer_log, bank.user_log, bank.out("digests")
        )
    return (
        digests.read()
        .withColumn("day_start", utc_day("day_start"))
        .withColumnRenamed("day_start", "event_day")
    )


STREAM_DAILY_ALERT_DIGEST_SQL = with_shared_ctes("""
    SELECT rec_key, event_day, count(*) FILTER (is_big) AS big_alerts,
           count(DISTINCT window_start) FILTER (is_burst) AS burst_alerts, count(*) FILTER (is_away) AS location_alerts
    FROM flagged WHERE rec_key IS NOT NULL AND (is_big OR is_burst OR is_away) GROUP BY rec_key, event_day
""")


def stream_alert_throttle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Notify each user of big amounts at most once an hour, counting the suppressed alerts."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        notifications = notify_of_big_amounts(
            run, bank.transfer_log, bank.out("notifications")
        )
    return notifications.read()


STREAM_ALERT_THROTTLE_SQL = with_shared_ctes("""
    WITH RECURSIVE alerts AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY ts, log_offset, log_partition) AS n,
               count(*) OVER (PARTITION BY rec_key) AS of_key
        FROM keyed WHERE is_big
    ), sent AS (
        SELECT rec_key, n, ts FROM alerts WHERE n = 1
        UNION ALL
        SELECT a.rec_key, min(a.n), min(a.ts)
        FROM sent s JOIN alerts a ON a.rec_key = s.rec_key AND a.ts >= s.ts + INTERVAL 1 HOUR GROUP BY a.rec_key)
    SELECT log_offset, log_partition, rec_key, alerts.ts, amount,
           coalesce(lead(n) OVER (PARTITION BY rec_key ORDER BY n), of_key + 1) - n - 1 AS held_back
    FROM sent JOIN alerts USING (rec_key, n)
""")


def alert_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest candidate thresholds and window sizes, counting the alerts and alerted users for each."""
    return sweep_thresholds(BankDataset(spark, data_dir).transfers())


ALERT_SETTING_SWEEP_SQL = with_shared_ctes("""
    WITH lengths(seconds) AS (VALUES (1), (3), (10), (60)),
    windows AS (
        SELECT seconds, rec_key, count(*) AS n FROM keyed, lengths
        GROUP BY seconds, rec_key, floor(epoch_ms(ts) / (1000 * seconds)))
    SELECT 'big_amount' AS rule_name, 0 AS window_seconds, threshold,
           count(amount) AS alerts, count(DISTINCT rec_key) AS user_count
    FROM (VALUES (5000), (10000), (15000), (25000), (50000)) s(threshold)
    LEFT JOIN transfers ON amount > threshold AND NOT isnan(amount) GROUP BY threshold
    UNION ALL
    SELECT 'too_many_operations', l.seconds, threshold, count(n), count(DISTINCT rec_key)
    FROM lengths l JOIN (VALUES (2), (3), (5)) s(threshold) ON true
    LEFT JOIN windows w ON w.seconds = l.seconds AND n >= threshold GROUP BY l.seconds, threshold
""")


def alert_rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three rules against the analysts' fraud labels."""
    bank = BankDataset(spark, data_dir)
    return evaluate_rules(
        bank.transfers(), bank.users(), bank.table("transfer_reviews")
    )


ALERT_RULE_PRECISION_SQL = with_shared_ctes("""
    WITH outcomes AS (
        SELECT is_fraud, [is_big, is_burst, is_away, is_big OR is_burst OR is_away] AS flags
        FROM flagged JOIN verdicts USING (log_offset, log_partition))
    SELECT rule_name, count(*) FILTER (flags[i] AND is_fraud) AS hits,
           count(*) FILTER (flags[i] AND NOT is_fraud) AS false_alarms,
           count(*) FILTER (NOT flags[i] AND is_fraud) AS misses,
           hits / nullif(hits + false_alarms, 0) AS alert_precision, hits / nullif(hits + misses, 0) AS alert_recall
    FROM (VALUES ('big_amount', 1), ('too_many_operations', 2), ('different_location', 3), ('any', 4)) r(rule_name, i)
    LEFT JOIN outcomes ON true GROUP BY rule_name
""")
