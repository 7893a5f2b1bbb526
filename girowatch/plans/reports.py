"""Exact and approximate reports on money flows and transfer volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from girowatch.functions.money import is_valid_amount, is_payment
from girowatch.operators.flows import (
    aggregate_city_flows,
    match_funds_fifo,
    get_top_payees,
    monetary_unit_sample,
    compute_net_positions,
    volume_by_location_and_day,
)
from girowatch.operators.fold import exponential_smoothing, fold_by_key
from girowatch.operators.sketches import (
    estimate_amount_quantiles,
    estimate_distinct_payers,
    estimate_rolling_active_clients,
)
from girowatch.plans.bank import BankDataset
from girowatch.plans.sql_views import with_shared_ctes
from girowatch.streaming.heavy_keys import track_heavy_hitters


def bilateral_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net all transfers between each pair of clients into one position."""
    return compute_net_positions(BankDataset(spark, data_dir).transfers())


BILATERAL_NETTING_SQL = with_shared_ctes("""
    SELECT least(debtor, credit) AS client_a, greatest(debtor, credit) AS client_b,
           coalesce(sum(cents) FILTER (debtor < credit), 0)::DOUBLE AS a_to_b,
           coalesce(sum(cents) FILTER (debtor > credit), 0)::DOUBLE AS b_to_a,
           sum(CASE WHEN debtor < credit THEN cents ELSE -cents END)::DOUBLE AS net, count(*) AS transfers
    FROM bookable WHERE debtor <> credit GROUP BY client_a, client_b
""")


def top_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each debtor's top three payees by total amount."""
    return get_top_payees(BankDataset(spark, data_dir).transfers())


TOP_PAYEES_SQL = with_shared_ctes("""
    SELECT debtor, (row_number() OVER (PARTITION BY debtor ORDER BY sum(cents) DESC, credit))::INT AS payee_rank,
           credit, sum(cents)::DOUBLE AS total, count(*) AS transfers,
           (sum(sum(cents)) OVER (PARTITION BY debtor))::DOUBLE AS debtor_total
    FROM payments WHERE debtor <> credit GROUP BY debtor, credit QUALIFY payee_rank <= 3
""")


def fifo_fund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each account's incoming transfers to its outgoing transfers in FIFO order."""
    return match_funds_fifo(BankDataset(spark, data_dir).transfers())


FIFO_FUND_MATCHING_SQL = with_shared_ctes("""
    WITH stretches AS (
        SELECT *, sum(cents) OVER (PARTITION BY credit ORDER BY ts, log_offset, log_partition) AS in_end,
               sum(cents) OVER (PARTITION BY debtor ORDER BY ts, log_offset, log_partition) AS out_end
        FROM payments WHERE debtor <> credit AND cents > 0)
    SELECT i.credit AS client, i.log_offset AS in_offset, i.log_partition AS in_partition,
           o.log_offset AS out_offset, o.log_partition AS out_partition,
           (least(i.in_end, o.out_end) - greatest(i.in_end - i.cents, o.out_end - o.cents))::DOUBLE AS matched
    FROM stretches i JOIN stretches o
      ON i.credit = o.debtor AND i.in_end - i.cents < o.out_end AND o.out_end - o.cents < i.in_end
""")


def custom_keyed_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each debtor's exponentially smoothed spending with an order-dependent fold over payments."""
    payments = BankDataset(spark, data_dir).transfers().where(is_payment())
    spend_levels = fold_by_key(
        payments, ["debtor"], col("amount"), exponential_smoothing()
    )
    return spend_levels.select(
        "debtor", col("state").alias("spend_level"), col("count").alias("transfers")
    )


CUSTOM_KEYED_AGGREGATE_SQL = with_shared_ctes("""
    SELECT debtor,
           list_reduce(list(amount ORDER BY ts, log_offset, log_partition),
                       lambda level, paid: 0.9::DOUBLE * level + 0.1::DOUBLE * paid, 0::DOUBLE) AS spend_level,
           count(*) AS transfers
    FROM payments GROUP BY debtor
""")


def location_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and large transfers by location and day, with subtotals and a grand total."""
    return volume_by_location_and_day(BankDataset(spark, data_dir).transfers())


LOCATION_DAY_ROLLUP_SQL = with_shared_ctes("""
    SELECT ['location_day', 'location', 'day', 'total'][grouping(location, event_day) + 1] AS grain,
           location, event_day, count(*) AS transfers, sum(cents)::DOUBLE AS total,
           count(DISTINCT debtor) AS debtors, count(*) FILTER (is_big) AS big_transfers
    FROM bookable GROUP BY CUBE (location, event_day) HAVING count(*) > 0
""")


def city_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum transfer amounts between home cities, using each party's city as of the transfer time."""
    bank = BankDataset(spark, data_dir)
    return aggregate_city_flows(bank.transfers(), bank.user_records())


CITY_FLOW_MATRIX_SQL = with_shared_ctes("""
    SELECT d.city AS from_city, c.city AS to_city, count(*) AS transfers, sum(cents)::DOUBLE AS total
    FROM bookable t
    ASOF LEFT JOIN user_versions d ON d.rec_key = t.debtor AND t.ts >= d.ts
    ASOF LEFT JOIN user_versions c ON c.rec_key = t.credit AND t.ts >= c.ts
    GROUP BY d.city, c.city
""")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary-unit audit sample, with selection probability weighted by transfer amount."""
    return monetary_unit_sample(BankDataset(spark, data_dir).transfers())


AUDIT_SAMPLE_SQL = with_shared_ctes("""
    WITH laid_out AS (SELECT *, sum(cents) OVER (ORDER BY ts, log_offset, log_partition) AS reach FROM payments)
    SELECT log_offset, log_partition, cents::DOUBLE AS amount, reach::DOUBLE AS running_total,
           (((reach + 50000) * 100)::HUGEINT // 10000000
            - ((reach - cents + 50000) * 100)::HUGEINT // 10000000)::BIGINT AS hits
    FROM laid_out WHERE hits > 0
""")


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payers per client to detect accounts with high fan-in."""
    return estimate_distinct_payers(BankDataset(spark, data_dir).transfers())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per location to calibrate the large-amount threshold."""
    return estimate_amount_quantiles(
        BankDataset(spark, data_dir).transfers().where(is_valid_amount())
    )


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active client counts per day and over trailing 7-day and 28-day windows."""
    return estimate_rolling_active_clients(BankDataset(spark, data_dir).transfers())


def stream_heavy_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track heavy hitters in the transfer stream, with state size independent of the number of users."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        reports = track_heavy_hitters(run, bank.transfer_log, bank.out("heavy_keys"))
    return reports.read_last()
