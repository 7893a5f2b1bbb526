"""Queries for user tables, transfer enrichment and user data quality."""

from pyspark.sql import DataFrame, SparkSession

from girowatch.jobs.maintenance import compact_log
from girowatch.operators.changelog import build_city_history
from girowatch.operators.enrich import enrich, enrich_as_of, find_unmatched_transfers
from girowatch.operators.quality import (
    find_stale_cities,
    find_spelling_mismatches,
    suggest_typo_corrections,
)
from girowatch.plans.bank import BankDataset
from girowatch.plans.sql_views import with_shared_ctes
from girowatch.schemas import POSITION_COLUMNS, USER_LOG
from girowatch.sources.tables import write_table
from girowatch.streaming.alerts import maintain_enriched, maintain_enriched_as_of
from girowatch.streaming.users import maintain_user_table


def users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user, treating null payloads as tombstones."""
    return BankDataset(spark, data_dir).users()


USERS_LATEST_SQL = with_shared_ctes("SELECT rec_key, name, city FROM users")


def stream_user_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the user stream into a materialized table and return its rows."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        users = maintain_user_table(run, bank.user_log, bank.out("users"))
    return users.read()


STREAM_USER_TABLE_SQL = with_shared_ctes(
    "SELECT rec_key, name, city, log_offset, ts AS updated_at FROM users"
)


def compact_user_changelog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the user changelog to the latest record per key so new consumers have less to replay."""
    bank = BankDataset(spark, data_dir, out_dir)
    compacted = compact_log(
        spark, bank.user_log, bank.out("compacted_user_log"), USER_LOG
    )
    return compacted.select("rec_key", *POSITION_COLUMNS, "ts", "payload.*", "removed")


COMPACT_USER_CHANGELOG_SQL = """
    SELECT rec_key, log_offset, log_partition, ts, payload.*, count(*) OVER (PARTITION BY rec_key) - 1 AS removed
    FROM user_log WHERE rec_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY log_offset DESC, log_partition DESC) = 1
        AND payload IS NOT NULL
"""


def user_city_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each user's city history with validity intervals (SCD Type 2)."""
    bank = BankDataset(spark, data_dir, out_dir)
    return write_table(build_city_history(bank.user_records()), bank.out("residences"))


USER_CITY_HISTORY_SQL = with_shared_ctes("""
    WITH changes AS (
        SELECT * FROM user_versions QUALIFY city IS DISTINCT FROM lag(city) OVER (PARTITION BY rec_key ORDER BY ts))
    SELECT rec_key, ts AS valid_from, lead(ts) OVER w AS valid_to, city,
           CASE WHEN lead(city) OVER w IS NOT NULL THEN 'move' WHEN valid_to IS NOT NULL THEN 'deletion' END AS ended_by
    FROM changes WINDOW w AS (PARTITION BY rec_key ORDER BY ts) QUALIFY city IS NOT NULL
""")


def enrich_transfer_user(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the enriched transfer table by joining transfers to current users on the record key."""
    bank = BankDataset(spark, data_dir, out_dir)
    return write_table(
        enrich(bank.transfers(), bank.users()), bank.out("enriched_transfers")
    )


ENRICH_TRANSFER_USER_SQL = with_shared_ctes("""
    SELECT t.log_offset, t.log_partition, rec_key, amount AS banktransfer_amount, debtor AS banktransfer_debtor,
           credit AS banktransfer_credit, date AS banktransfer_date, location AS banktransfer_location,
           name AS user_name, city AS user_city
    FROM transfers t JOIN users USING (rec_key)
""")


def stream_enrich_transfer_user(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load the enriched transfer table from the transfer stream and return its rows."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        enriched = maintain_enriched(
            run, bank.transfer_log, bank.user_log, bank.out("enriched_transfers")
        )
    return enriched.read()


STREAM_ENRICH_TRANSFER_USER_SQL = ENRICH_TRANSFER_USER_SQL


def temporal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transfer to its user record as of the transfer time."""
    bank = BankDataset(spark, data_dir)
    return enrich_as_of(bank.transfers(), bank.user_records())


TEMPORAL_JOIN_SQL = with_shared_ctes("""
    SELECT t.log_offset, t.log_partition, t.ts, t.rec_key, amount AS banktransfer_amount, debtor AS banktransfer_debtor,
           credit AS banktransfer_credit, date AS banktransfer_date, location AS banktransfer_location,
           name AS user_name, city AS user_city, u.ts AS user_ts
    FROM transfers t ASOF JOIN user_versions u ON t.rec_key = u.rec_key AND t.ts >= u.ts WHERE city IS NOT NULL
""")


def stream_temporal_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain an as-of join of the transfer and user streams, handling late data on either side."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        enriched = maintain_enriched_as_of(
            run, bank.transfer_log, bank.user_log, bank.out("enriched_transfers_as_of")
        )
    return enriched.read()


STREAM_TEMPORAL_JOIN_SQL = TEMPORAL_JOIN_SQL


def unmatched_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers that bypass the location alert because no user matched at event time, with the reason."""
    bank = BankDataset(spark, data_dir)
    return find_unmatched_transfers(bank.transfers(), bank.user_records())


UNMATCHED_TRANSFERS_SQL = with_shared_ctes("""
    SELECT t.log_offset, t.log_partition, t.ts, t.rec_key,
           CASE WHEN t.rec_key IS NULL THEN 'no_key'
                WHEN t.rec_key NOT IN (SELECT rec_key FROM user_records) THEN 'unknown'
                WHEN u.ts IS NULL THEN 'not_yet_known' ELSE 'deleted' END AS reason
    FROM transfers t ASOF LEFT JOIN user_versions u ON t.rec_key = u.rec_key AND t.ts >= u.ts WHERE city IS NULL
""")


def spelling_only_location_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false-positive location alerts caused by different spellings of the same city."""
    bank = BankDataset(spark, data_dir)
    return find_spelling_mismatches(bank.transfers(), bank.users())


SPELLING_ONLY_LOCATION_ALERTS_SQL = with_shared_ctes("""
    SELECT location, city AS user_city, regexp_replace(lower(strip_accents(location)), '[^a-z]', '', 'g') AS folded,
           count(*) AS alerts, count(DISTINCT rec_key) AS user_count
    FROM transfers JOIN users USING (rec_key)
    WHERE location <> city AND folded <> '' AND folded = regexp_replace(lower(strip_accents(city)), '[^a-z]', '', 'g')
    GROUP BY location, city
""")


def suggest_user_for_unknown_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a user within edit distance 1 of each unmatched transfer key."""
    bank = BankDataset(spark, data_dir)
    return suggest_typo_corrections(bank.transfers(), bank.users())


SUGGEST_USER_FOR_UNKNOWN_KEY_SQL = with_shared_ctes("""
    WITH unknown AS (SELECT rec_key, count(*) AS transfers FROM keyed ANTI JOIN users USING (rec_key) GROUP BY rec_key),
    pairs AS (
        SELECT x.rec_key AS a, u.rec_key AS b, greatest(length(a), length(b)) AS n FROM unknown x, users u
        WHERE abs(length(a) - length(b)) <= 1 AND (n < 9 OR left(a, 4) = left(b, 4) OR right(a, 4) = right(b, 4))
    ), near AS (
        SELECT DISTINCT a, b FROM (SELECT *, unnest(range(n)) AS i FROM pairs)
        WHERE left(a, i) = left(b, i) AND right(a, n - i - 1) = right(b, n - i - 1))
    SELECT rec_key, transfers, count(b) AS candidates, min(b) AS suggestion
    FROM unknown LEFT JOIN near ON a = rec_key GROUP BY rec_key, transfers
""")


def stale_user_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who repeatedly trigger alerts because most of their transfers occur in a single non-home city."""
    bank = BankDataset(spark, data_dir)
    return find_stale_cities(bank.transfers(), bank.users())


STALE_USER_CITIES_SQL = with_shared_ctes("""
    SELECT rec_key, city AS user_city, location AS usual_location,
           (sum(count(*)) OVER (PARTITION BY rec_key))::BIGINT AS transfers, count(*) AS usual_transfers
    FROM keyed JOIN users USING (rec_key) GROUP BY rec_key, city, location
    QUALIFY transfers >= 5 AND 2 * usual_transfers > transfers AND location <> city
""")
