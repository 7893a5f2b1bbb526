"""Data ingestion and validation queries."""

from pyspark.sql import DataFrame, SparkSession

from girowatch.jobs.maintenance import check_logs, decode_frame_log, peek
from girowatch.jobs.publishing import (
    load_strictly,
    publish_transfer_files,
    publish_user_files,
    validate_files,
)
from girowatch.jobs.system import run_pipeline
from girowatch.operators.changelog import find_multi_partition_keys
from girowatch.operators.frames import encode_frames
from girowatch.operators.lines import TRANSFER_LINES, USER_LINES, filter_valid_lines
from girowatch.operators.quality import compute_clock_drift
from girowatch.operators.records import flatten, is_transfer
from girowatch.plans.bank import TABLES, BankDataset
from girowatch.plans.sql_views import with_shared_ctes
from girowatch.schemas import POSITION_COLUMNS
from girowatch.streaming.alerts import archive_by_day
from girowatch.streaming.resends import deduplicate_transfers
from girowatch.streaming.wire import decode_frames_to_log


def scan_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete records of the transfer log as a flat table for ad hoc analysis."""
    return BankDataset(spark, data_dir).transfers()


SCAN_TRANSFERS_SQL = with_shared_ctes("SELECT * FROM transfers")


def read_users_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by parsing the user input files without publishing them."""
    parsed = USER_LINES.parse(BankDataset(spark, data_dir).table("user_lines"))
    return filter_valid_lines(parsed).select("line_no", "file_name", "payload.*")


READ_USERS_DELIMITED_SQL = with_shared_ctes("""
    SELECT line_no, file_name, name, city FROM parsed_user_lines WHERE reason IS NULL
""")


def read_transfers_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by parsing and timestamping the input transfers without publishing them."""
    parsed = TRANSFER_LINES.parse(BankDataset(spark, data_dir).table("transfer_lines"))
    return filter_valid_lines(parsed).select("line_no", "file_name", "payload.*")


READ_TRANSFERS_DELIMITED_SQL = with_shared_ctes("""
    SELECT line_no, file_name, amount, debtor, credit,
           strftime(make_timestamp(epoch_us(read_at)), '%a %b %d %H:%M:%S UTC %Y') AS date, location
    FROM parsed_transfer_lines WHERE reason IS NULL
""")


def publish_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the input users to a log keyed by name and return its records."""
    bank = BankDataset(spark, data_dir, out_dir)
    log = publish_user_files(
        spark, bank.table("user_lines"), bank.out("user_log"), bank.out("quarantine")
    )
    return log.read().select("line_no", "rec_key", "payload.*", *POSITION_COLUMNS)


def publish_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Timestamp the input transfers, publish them to a log keyed by credit party, and return its records."""
    bank = BankDataset(spark, data_dir, out_dir)
    log = publish_transfer_files(
        spark,
        bank.table("transfer_lines"),
        bank.out("transfer_log"),
        bank.out("quarantine"),
    )
    return log.read().select("line_no", "ts", "rec_key", "payload.*", *POSITION_COLUMNS)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid input lines with their rejection reason so they can be corrected."""
    bank = BankDataset(spark, data_dir, out_dir)
    invalid_users = validate_files(
        spark, bank.table("user_lines"), USER_LINES, bank.out("quarantine")
    )
    invalid_transfers = validate_files(
        spark, bank.table("transfer_lines"), TRANSFER_LINES, bank.out("quarantine")
    )
    return invalid_users.unionByName(invalid_transfers)


QUARANTINE_BAD_LINES_SQL = with_shared_ctes("""
    SELECT 'user_lines' AS source, line_no, file_name, raw_line, reason FROM parsed_user_lines WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'transfer_lines', line_no, file_name, raw_line, reason FROM parsed_transfer_lines WHERE reason IS NOT NULL
""")


def strict_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the input files, failing each file on its first invalid line, and report per-file progress."""
    bank = BankDataset(spark, data_dir, out_dir)
    user_report = load_strictly(
        spark, bank.table("user_lines"), USER_LINES, bank.out("user_log")
    )
    transfer_report = load_strictly(
        spark, bank.table("transfer_lines"), TRANSFER_LINES, bank.out("transfer_log")
    )
    return user_report.unionByName(transfer_report)


STRICT_FILE_LOAD_SQL = with_shared_ctes("""
    WITH lines AS (
        SELECT *, min(line_no) FILTER (reason IS NOT NULL) OVER (PARTITION BY source, file_name) AS first_bad_line
        FROM (SELECT 'user_lines' AS source, file_name, line_no, reason FROM parsed_user_lines
              UNION ALL SELECT 'transfer_lines', file_name, line_no, reason FROM parsed_transfer_lines))
    SELECT source, file_name, count(*) AS line_count,
           count(*) FILTER (first_bad_line IS NULL OR (source = 'transfer_lines' AND line_no < first_bad_line))
               AS published,
           first_bad_line
    FROM lines GROUP BY source, file_name, first_bad_line
""")


def decode_transfer_frames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode transfers from their wire format and report the failure reason for each undecodable frame."""
    bank = BankDataset(spark, data_dir, out_dir)
    decoded = decode_frame_log(
        spark, bank.path("transfer_frames"), bank.out("quarantine")
    )
    return decoded.select(*POSITION_COLUMNS, "status", "payload.*")


def stream_decode_frames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the stream of wire frames into a transfer log for downstream jobs and return its records."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        log = decode_frames_to_log(
            run, bank.path("transfer_frames"), bank.out("decoded_transfer_log")
        )
    return flatten(log.read())


def encode_transfer_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize complete transfer records to their wire format for message broker consumers."""
    return encode_frames(
        BankDataset(spark, data_dir).table("transfer_log").where(is_transfer())
    )


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and schema violations per field in the transfer, user and prior balance logs."""
    bank = BankDataset(spark, data_dir)
    log_names = ("transfer_log", "user_log", "prior_balance_log")
    return check_logs(
        spark, {name: (bank.path(name), TABLES[name]) for name in log_names}
    )


SCHEMA_CONTRACT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, '{column.removeprefix("payload.")}' AS field, count(*) AS checked,
               count(*) - count({column}) AS missing, {"0::BIGINT" if column == optional else "missing"} AS violations
        FROM {source} {"WHERE payload IS NOT NULL" if "." in column else ""}"""
    for source, optional in (
        ("transfer_log", "rec_key"),
        ("user_log", "payload"),
        ("prior_balance_log", "payload"),
    )
    for column in (
        "rec_key",
        "payload",
        *(f"payload.{name}" for name in TABLES[source]["payload"].dataType.names),
    )
)


def parse_date_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transfer's date string and compute the sender's clock drift from event time."""
    return compute_clock_drift(BankDataset(spark, data_dir).transfers())


PARSE_DATE_STAMP_SQL = with_shared_ctes(r"""
    WITH stamps AS (
        SELECT *, CASE WHEN regexp_full_match(date,
                '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d\d '
                || '([01]\d|2[0-3]):[0-5]\d:[0-5]\d (UTC|GMT|CET|CEST) \d{4}') AND right(date, 4) >= '1970'
            THEN epoch(try_strptime(date[5:20] || right(date, 4), '%b %d %H:%M:%S %Y'))::BIGINT
                 - CASE date[21:23] WHEN 'CET' THEN 3600 WHEN 'CES' THEN 7200 ELSE 0 END END AS seconds
        FROM transfers)
    SELECT log_offset, log_partition, date, to_timestamp(seconds) AS stamped_at,
           seconds - floor(epoch(ts))::BIGINT AS drift_seconds
    FROM stamps
""")


def peek_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw records of the transfer log for debugging."""
    return peek(spark, BankDataset(spark, data_dir).transfer_log)


PEEK_TRANSFERS_SQL = """
    SELECT (row_number() OVER (ORDER BY ts, log_offset, log_partition))::INT AS seq,
           log_offset, log_partition, ts, rec_key, payload.*
    FROM transfer_log QUALIFY seq <= 20
"""


def copartition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that appear in more than one partition across the transfer and user logs."""
    bank = BankDataset(spark, data_dir)
    return find_multi_partition_keys(bank.table("transfer_log"), bank.table("user_log"))


COPARTITION_CHECK_SQL = """
    SELECT rec_key, count(DISTINCT log_partition) AS partition_count,
           count(DISTINCT log_partition) FILTER (is_transfer) AS transfer_partitions,
           count(DISTINCT log_partition) FILTER (NOT is_transfer) AS user_partitions,
           count(*) FILTER (is_transfer) AS transfer_records, count(*) FILTER (NOT is_transfer) AS user_records
    FROM (SELECT rec_key, log_partition, true AS is_transfer FROM transfer_log
          UNION ALL SELECT rec_key, log_partition, false FROM user_log)
    WHERE rec_key IS NOT NULL GROUP BY rec_key HAVING partition_count > 1
"""


def archive_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream valid transfers into a flat table partitioned by day and return its rows."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        archive = archive_by_day(run, bank.transfer_log, bank.out("archive"))
    return archive.read()


ARCHIVE_TRANSFERS_SQL = with_shared_ctes("""
    SELECT log_offset, log_partition, ts, event_day, rec_key, amount, debtor, credit, date, location FROM described
""")


def stream_drop_resends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the transfer stream into a new log and return its records."""
    bank = BankDataset(spark, data_dir, out_dir)
    with bank.stream_run() as run:
        deduplicated_log = deduplicate_transfers(
            run, bank.transfer_log, bank.out("clean_transfer_log")
        )
    return deduplicated_log.read().select(
        "rec_key", "ts", "payload.*", *POSITION_COLUMNS
    )


def files_to_alerts_and_balances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline on the input files and return each client's alert counts and balance."""
    bank = BankDataset(spark, data_dir, out_dir)
    input_tables = bank.table("user_lines"), bank.table("transfer_lines")
    return run_pipeline(
        spark, *input_tables, bank.out_dir, bank.out("progress"), bank.out("quarantine")
    )


FILES_TO_ALERTS_AND_BALANCES_SQL = with_shared_ctes("""
    WITH homes AS (
        SELECT name, arg_max(city, line_no) AS city FROM parsed_user_lines WHERE reason IS NULL GROUP BY name
    ), windows AS (
        SELECT credit AS client, count(*) AS n, count(*) FILTER (amount > 15000 AND NOT isnan(amount)) AS big,
               count(*) FILTER (location <> city) AS away
        FROM parsed_transfer_lines LEFT JOIN homes ON name = credit WHERE reason IS NULL
        GROUP BY credit, time_bucket(INTERVAL 3 SECOND, read_at)
    ), balances AS (SELECT client, coalesce(sum(delta), 0)::DOUBLE AS balance FROM line_postings GROUP BY client)
    SELECT client, coalesce(sum(big), 0)::BIGINT AS big_alerts, count(*) FILTER (n > 1) AS burst_alerts,
           coalesce(sum(away), 0)::BIGINT AS location_alerts, balance
    FROM balances LEFT JOIN windows USING (client) GROUP BY client, balance
""")
