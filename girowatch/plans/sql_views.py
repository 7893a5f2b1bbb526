"""Common table expressions (CTEs) shared by the SQL queries."""

_VIEWS = r"""
WITH RECURSIVE transfers AS (
    SELECT log_offset, log_partition, ts, rec_key, payload.* FROM transfer_log
    WHERE payload.amount IS NOT NULL AND payload.debtor IS NOT NULL AND payload.credit IS NOT NULL
      AND payload.date IS NOT NULL AND payload.location IS NOT NULL
), described AS (
    SELECT *, amount > 15000 AND NOT isnan(amount) AS is_big,
           time_bucket(INTERVAL 3 SECOND, ts) AS window_start, make_timestamp(epoch_us(ts))::DATE AS event_day
    FROM transfers
), keyed AS (
    SELECT * FROM described WHERE rec_key IS NOT NULL
), bookable AS (
    SELECT *, CASE WHEN abs(amount) < 1e16 THEN amount::VARCHAR::DECIMAL(18, 2) END AS cents
    FROM described WHERE abs(amount) < 1e16
), payments AS (
    SELECT * FROM bookable WHERE amount > 0
), postings AS (
    SELECT log_offset, log_partition, ts, event_day, 'debtor' AS leg, debtor AS client, -cents AS delta FROM bookable
    UNION ALL SELECT log_offset, log_partition, ts, event_day, 'credit', credit, cents FROM bookable
), user_records AS (
    SELECT log_offset, log_partition, ts, rec_key, payload.name, payload.city FROM user_log
    WHERE rec_key IS NOT NULL AND (payload IS NULL OR (payload.name IS NOT NULL AND payload.city IS NOT NULL))
), users AS (
    SELECT * FROM user_records
    QUALIFY row_number() OVER (PARTITION BY rec_key ORDER BY log_offset DESC, log_partition DESC) = 1
        AND city IS NOT NULL
), user_versions AS (
    SELECT * FROM user_records
    QUALIFY row_number() OVER (PARTITION BY rec_key, ts ORDER BY log_offset DESC, log_partition DESC) = 1
), flagged AS (
    SELECT t.*, coalesce(t.location <> u.city, false) AS is_away,
           t.rec_key IS NOT NULL AND count(*) OVER (PARTITION BY t.rec_key, t.window_start) > 1 AS is_burst
    FROM described t LEFT JOIN users u ON u.rec_key = t.rec_key
), verdicts AS (
    SELECT log_offset, log_partition, is_fraud FROM transfer_reviews WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_offset, log_partition ORDER BY reviewed_at DESC, is_fraud DESC) = 1
), parsed_user_lines AS (
    SELECT *, f[1] AS name, f[2] AS city, CASE WHEN len(f) < 2 THEN 'missing_field' END AS reason
    FROM (SELECT *, string_split(rtrim(raw_line, ';'), ';') AS f FROM user_lines)
), parsed_transfer_lines AS (
    SELECT *, f[1] AS credit, f[2] AS debtor, f[4] AS location,
           TRY_CAST(regexp_replace(regexp_extract(
               f[3], '^[\x00-\x20]*([+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?))[\x00-\x20]*$', 1
           ), '[fFdD]$', '') AS DOUBLE) AS amount,
           CASE WHEN len(f) < 4 THEN 'missing_field' WHEN amount IS NULL THEN 'bad_amount' END AS reason
    FROM (SELECT *, string_split(rtrim(raw_line, ';'), ';') AS f FROM transfer_lines)
), line_postings AS (
    SELECT file_name, unnest([credit, debtor]) AS client,
           unnest([1, -1]) * CASE WHEN abs(amount) < 1e16 THEN amount::VARCHAR::DECIMAL(28, 2) END AS delta
    FROM parsed_transfer_lines WHERE reason IS NULL
)"""


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement to make it self-contained."""
    return f"{_VIEWS}\nSELECT * FROM ({statement})"
