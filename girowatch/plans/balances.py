"""Balance queries: streaming updates, state recovery, lookups and batch recomputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from girowatch.functions.money import cast_to_doubles
from girowatch.jobs.file_balances import merge_transfer_files
from girowatch.jobs.maintenance import compact_log
from girowatch.operators.balances import (
    compute_balance_totals,
    get_balances_as_of,
    build_daily_statements,
    explode_legs,
    find_overdrafts,
    compute_duplicate_balance_errors,
    running_balances,
)
from girowatch.plans.bank import BankDataset
from girowatch.plans.sql_views import with_shared_ctes
from girowatch.schemas import BALANCE_LOG, OPERATION, POSITION_COLUMNS
from girowatch.sources.logs import partition_for_key
from girowatch.sources.tables import write_table
from girowatch.streaming.balances import (
    lookup_requested_balances,
    keep_balances,
    restore_balances,
)
from girowatch.streaming.drill import simulate_crash_recovery
from girowatch.streaming.state import report_state
from girowatch.streaming.users import maintain_user_table


def split_operations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write two signed operations per transfer, one for each party, partitioned by client."""
    bank = BankDataset(spark, data_dir, out_dir)
    operations = explode_legs(bank.transfers()).select(
        *POSITION_COLUMNS, "leg", "ts", *OPERATION.names
    )
    output_df = operations.withColumn("client_partition", partition_for_key("client"))
    return write_table(
        output_df, bank.out("operations"), partition_by=["client_partition"]
    ).drop("client_partition")


SPLIT_OPERATIONS_SQL = with_shared_ctes("""
    SELECT log_offset, log_partition, 'debtor' AS leg, ts, debtor AS client, -amount AS amount FROM transfers
    UNION ALL SELECT log_offset, log_partition, 'credit', ts, credit, amount FROM transfers
""")


def live_user_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream transfers into a materialized view of client balances, publish its changelog, and return the view."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        view = keep_balances(
            run, bank.transfer_log, bank.out("balance_view"), bank.out("balance_log")
        )
    return view.read().select("client", *cast_to_doubles("amount"))


LIVE_USER_BALANCE_SQL = with_shared_ctes(
    "SELECT client, sum(delta)::DOUBLE AS amount FROM postings GROUP BY client"
)


def exactly_once_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Crash the balance job mid-batch and restart it; the resulting balances match an uninterrupted run."""
    bank = BankDataset(spark, data_dir, out_dir)
    output_paths = (
        bank.out("balance_view"),
        bank.out("progress"),
        bank.out("quarantine"),
    )
    view = simulate_crash_recovery(spark, bank.transfer_log, *output_paths)
    return view.read().select("client", *cast_to_doubles("amount"), "operations")


EXACTLY_ONCE_BALANCE_SQL = with_shared_ctes("""
    SELECT client, sum(delta)::DOUBLE AS amount, count(*) AS operations FROM postings GROUP BY client
""")


def balance_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve the logged balance requests from the balance job's materialized view."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        keep_balances(run, bank.transfer_log, bank.out("balance_view"))
    requests = bank.table("balance_requests").select("request_id", "client").distinct()
    return lookup_requested_balances(spark, bank.out("balance_view"), requests)


BALANCE_LOOKUP_SQL = f"""
    SELECT DISTINCT request_id, client, amount FROM balance_requests JOIN ({LIVE_USER_BALANCE_SQL}) USING (client)
"""


def restore_and_resume_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore balances from their published changelog, then apply subsequent transfers."""
    bank = BankDataset(spark, data_dir, out_dir)
    restore_balances(spark, bank.path("prior_balance_log"), bank.out("balance_view"))
    with bank.stream_run() as run:
        view = keep_balances(run, bank.transfer_log, bank.out("balance_view"))
    return view.read().select(
        "client", *cast_to_doubles("opening", "movement", "amount")
    )


RESTORE_AND_RESUME_BALANCE_SQL = with_shared_ctes("""
    WITH openings AS (
        SELECT rec_key AS client, TRY_CAST(payload.amount::VARCHAR AS DECIMAL(18, 2)) AS cents FROM prior_balance_log
        WHERE rec_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY log_offset DESC, log_partition DESC) = 1
            AND abs(payload.amount) < 1e16)
    SELECT client, cents::DOUBLE AS opening, coalesce(sum(delta), 0)::DOUBLE AS movement,
           (coalesce(cents, 0) + coalesce(sum(delta), 0))::DOUBLE AS amount
    FROM openings FULL JOIN postings USING (client) GROUP BY client, cents
""")


def compact_balance_changelog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the balance changelog to the latest value per key, dropping deleted keys."""
    bank = BankDataset(spark, data_dir, out_dir)
    compacted = compact_log(
        spark,
        bank.path("prior_balance_log"),
        bank.out("compacted_balance_log"),
        BALANCE_LOG,
    )
    return compacted.select("rec_key", *POSITION_COLUMNS, "ts", "payload.*", "removed")


COMPACT_BALANCE_CHANGELOG_SQL = """
    SELECT rec_key, log_offset, log_partition, ts, payload.*, count(*) OVER (PARTITION BY rec_key) - 1 AS removed
    FROM prior_balance_log WHERE rec_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY log_offset DESC, log_partition DESC) = 1
        AND payload IS NOT NULL
"""


def state_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the balance and user jobs, then count the entries in their persisted state."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        keep_balances(run, bank.transfer_log, bank.out("balance_view"))
        maintain_user_table(run, bank.user_log, bank.out("users"))
    return report_state(spark, run.progress, bank.out("state_entries"))


def merge_files_into_balances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the transfer files into a balance table in two batches: all but the latest file, then all files."""
    bank = BankDataset(spark, data_dir, out_dir)
    lines = bank.table("transfer_lines")
    latest_file = (
        lines.select("file_name").distinct().agg(F.max("file_name")).first()[0]
    )
    for batch_df in (lines.where(col("file_name") < latest_file), lines):
        table = merge_transfer_files(
            spark, batch_df, bank.out("file_balances"), bank.out("quarantine")
        )
    return table.read().select("client", *cast_to_doubles("amount"), "file_count")


MERGE_FILES_INTO_BALANCES_SQL = with_shared_ctes("""
    SELECT client, sum(delta)::DOUBLE AS amount, count(DISTINCT file_name) AS file_count
    FROM line_postings WHERE delta IS NOT NULL GROUP BY client
""")


def user_balance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each client's balance and credit and debit totals from the full transfer history."""
    return compute_balance_totals(BankDataset(spark, data_dir).transfers())


USER_BALANCE_TOTALS_SQL = with_shared_ctes("""
    SELECT client, coalesce(sum(delta) FILTER (leg = 'credit'), 0)::DOUBLE AS credited,
           coalesce(-sum(delta) FILTER (leg = 'debtor'), 0)::DOUBLE AS debited,
           count(*) FILTER (leg = 'credit') AS credit_count, count(*) FILTER (leg = 'debtor') AS debit_count,
           sum(delta)::DOUBLE AS balance, max(ts) AS last_ts
    FROM postings GROUP BY client
""")


def balance_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's running balance after every operation."""
    return running_balances(BankDataset(spark, data_dir).transfers())


BALANCE_CHANGELOG_SQL = with_shared_ctes("""
    SELECT log_offset, log_partition, leg, ts, client, delta::DOUBLE AS delta,
           (sum(postings.delta) OVER (PARTITION BY client ORDER BY ts, log_offset, log_partition, leg DESC))::DOUBLE
               AS balance
    FROM postings
""")


def balance_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's balance as of each request's timestamp."""
    bank = BankDataset(spark, data_dir)
    return get_balances_as_of(bank.table("balance_requests"), bank.transfers())


BALANCE_AT_REQUEST_TIME_SQL = with_shared_ctes("""
    SELECT request_id, r.client, r.ts, sum(delta)::DOUBLE AS amount, max(p.ts) AS last_transfer_ts
    FROM (SELECT DISTINCT * FROM balance_requests) r JOIN postings p ON p.client = r.client AND p.ts <= r.ts
    GROUP BY request_id, r.client, r.ts
""")


def daily_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one statement row per client and day, carrying the balance forward on days with no activity."""
    return build_daily_statements(BankDataset(spark, data_dir).transfers())


DAILY_STATEMENT_SQL = with_shared_ctes("""
    WITH calendar AS (
        SELECT client, unnest(generate_series(
            min(event_day), (SELECT max(event_day) FROM postings), INTERVAL 1 DAY))::DATE AS event_day
        FROM postings GROUP BY client
    ), days AS (
        SELECT client, event_day, coalesce(sum(delta) FILTER (leg = 'credit'), 0) AS paid_in,
               coalesce(-sum(delta) FILTER (leg = 'debtor'), 0) AS paid_out,
               sum(coalesce(sum(delta), 0)) OVER (PARTITION BY client ORDER BY event_day) AS balance
        FROM calendar LEFT JOIN postings USING (client, event_day) GROUP BY client, event_day)
    SELECT client, event_day, (balance - paid_in + paid_out)::DOUBLE AS opening, paid_in::DOUBLE AS credited,
           paid_out::DOUBLE AS debited, balance::DOUBLE AS closing
    FROM days
""")


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period during which a client's balance stayed below zero."""
    return find_overdrafts(BankDataset(spark, data_dir).transfers())


OVERDRAFT_EPISODES_SQL = with_shared_ctes("""
    WITH instants AS (
        SELECT client, ts, sum(sum(delta)) OVER w AS balance, lead(ts) OVER w AS next_ts
        FROM postings GROUP BY client, ts WINDOW w AS (PARTITION BY client ORDER BY ts)
    ), runs AS (SELECT *, count(*) FILTER (balance >= 0) OVER (PARTITION BY client ORDER BY ts) AS run FROM instants)
    SELECT client, min(ts) AS started_at, last(next_ts ORDER BY ts) AS ended_at, min(balance)::DOUBLE AS lowest
    FROM runs WHERE balance < 0 GROUP BY client, run
""")


def resend_balance_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error in each client's balance caused by duplicate transfers."""
    return compute_duplicate_balance_errors(BankDataset(spark, data_dir).transfers())


RESEND_BALANCE_ERROR_SQL = with_shared_ctes("""
    WITH copies AS (
        SELECT log_offset, log_partition,
               row_number() OVER (PARTITION BY rec_key, ts, amount, debtor, credit, date, location) > 1 AS surplus
        FROM bookable)
    SELECT client, count(*) FILTER (surplus) AS surplus_operations, sum(delta)::DOUBLE AS booked,
           (sum(delta) FILTER (NOT surplus))::DOUBLE AS corrected, (sum(delta) FILTER (surplus))::DOUBLE AS excess
    FROM postings JOIN copies USING (log_offset, log_partition) GROUP BY client HAVING surplus_operations > 0
""")
