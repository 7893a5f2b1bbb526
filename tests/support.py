"""Helpers for building small test tables and comparing results."""

import math
import os
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from girowatch.operators.ordered import MIN_SPLIT_SETTING
from girowatch.operators.records import extract_transfers, extract_user_records
from girowatch.plans.sql_views import with_shared_ctes

START = datetime(2024, 3, 9, tzinfo=UTC)

# Lower the split threshold so keys with a few dozen rows exercise hot key splitting.
SPLIT_SMALL_KEYS_CONF = {MIN_SPLIT_SETTING: "16"}

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STRING_TYPE = pa.string()
_POSITION_FIELDS = [("log_offset", pa.int64()), ("log_partition", pa.int32())]
_ENVELOPE_FIELDS = [
    *_POSITION_FIELDS,
    ("ts", _TIMESTAMP_TYPE),
    ("rec_key", _STRING_TYPE),
]
_LINE_FIELDS = [
    ("line_no", pa.int64()),
    ("file_name", _STRING_TYPE),
    ("raw_line", _STRING_TYPE),
]
_TRANSFER_FIELDS = [
    ("amount", pa.float64()),
    *((name, _STRING_TYPE) for name in ("debtor", "credit", "date", "location")),
]

TABLE_SCHEMAS = {
    "transfer_log": [*_ENVELOPE_FIELDS, ("payload", pa.struct(_TRANSFER_FIELDS))],
    "user_log": [
        *_ENVELOPE_FIELDS,
        ("payload", pa.struct([("name", _STRING_TYPE), ("city", _STRING_TYPE)])),
    ],
    "prior_balance_log": [
        *_ENVELOPE_FIELDS,
        ("payload", pa.struct([("client", _STRING_TYPE), ("amount", pa.float64())])),
    ],
    "transfer_frames": [*_ENVELOPE_FIELDS, ("frame", pa.binary())],
    "transfer_lines": [*_LINE_FIELDS, ("read_at", _TIMESTAMP_TYPE)],
    "user_lines": _LINE_FIELDS,
    "balance_requests": [
        ("request_id", pa.int64()),
        ("ts", _TIMESTAMP_TYPE),
        ("client", _STRING_TYPE),
    ],
    "transfer_reviews": [
        *_POSITION_FIELDS,
        ("is_fraud", pa.bool_()),
        ("reviewed_at", _TIMESTAMP_TYPE),
    ],
    "user_reviews": [
        ("user_name", _STRING_TYPE),
        ("is_bot", pa.bool_()),
        ("reviewed_at", _TIMESTAMP_TYPE),
    ],
}


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_transfer(
    debtor="Ann",
    credit="Bob",
    amount=10.0,
    second=0.0,
    location="Lyon",
    date="today",
    **envelope,
) -> dict:
    payload = {
        "amount": amount,
        "debtor": debtor,
        "credit": credit,
        "date": date,
        "location": location,
    }
    return {
        "ts": timestamp_at(second),
        "rec_key": credit,
        "payload": payload,
        **envelope,
    }


def make_user(name, city, second=0.0, **envelope) -> dict:
    """Build a user record, or a tombstone if ``city`` is None."""
    payload = None if city is None else {"name": name, "city": city}
    return {"ts": timestamp_at(second), "rec_key": name, "payload": payload, **envelope}


def assign_log_offsets(records, first_offset=0) -> list[dict]:
    """Assign sequential offsets in partition 0, preserving any offset or partition already set."""
    return [
        {"log_offset": offset, "log_partition": 0, **record}
        for offset, record in enumerate(records, first_offset)
    ]


def create_arrow_table(table_name: str, records) -> pa.Table:
    return pa.Table.from_pylist(list(records), pa.schema(TABLE_SCHEMAS[table_name]))


def create_df(spark, table_name: str, records):
    return spark.createDataFrame(create_arrow_table(table_name, records))


def create_transfers_df(spark, records):
    return extract_transfers(
        create_df(spark, "transfer_log", assign_log_offsets(records))
    )


def create_user_records_df(spark, records):
    return extract_user_records(
        create_df(spark, "user_log", assign_log_offsets(records))
    )


def append_table_file(data_dir: Path, table_name: str, records) -> str:
    """Append one Parquet file to a table and return the table's directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, records), table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )
    return str(table_dir)


def write_bank_tables(data_dir: Path, **tables) -> str:
    """Write every bank table, leaving it empty unless records are provided."""
    for name in TABLE_SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_files(directory: Path, **files: list[str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables and shared CTEs and return its rows."""
    return rows(run_sql(data_dir, with_shared_ctes(query)))


def _as_arrow(result) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def to_multiset(tuples) -> Counter:
    """Convert rows to a multiset in which NaN values compare equal."""
    return Counter(
        tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)
        for row in tuples
    )


def assert_rows(result, expected_rows) -> None:
    actual = to_multiset(rows(result))
    expected = to_multiset(expected_rows)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def assert_matches_sql(result, data_dir: str, query: str) -> int:
    """Assert that column names, types and rows exactly match the SQL result, and return the row count."""
    actual = _as_arrow(result)
    expected = run_sql(data_dir, query)
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows(actual, rows(expected))
    return actual.num_rows


@contextmanager
def settings(spark, changed: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(request, func) -> dict[str, Future]:
    """Call ``func`` concurrently for each distinct ``name`` parameter of the selected tests that use the fixture.

    A single query on small tables leaves most cores idle. Exceptions are raised in the test that reads the result.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(func, name)
            for name in dict.fromkeys(item.callspec.params["name"] for item in tests)
        }


def evaluate_expression(spark, expression, values, data_type=None) -> list:
    """Evaluate an expression over the ``value`` column for each input value."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return [row[0] for row in rows(df.select(expression))]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    """Execute the query and return its final physical plan after adaptive execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def collect_task_metrics(spark, func) -> list:
    """Call ``func`` and return the metrics of tasks run during the call, for stages that Spark still retains."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    func()
    context.listenerBus().waitUntilEmpty()
    metrics = []
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        tasks = context.statusStore().taskList(stage_id, 0, 2**31 - 1)
        optional_metrics = (
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        )
        metrics += [option.get() for option in optional_metrics if option.isDefined()]
    return metrics


def delete_last_commits(checkpoint_dir: Path) -> None:
    """Delete each query's latest checkpoint commit to simulate a crash after writing the last batch."""
    commit_dirs = list(checkpoint_dir.glob("queries/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(file.name) for file in commit_dir.iterdir() if file.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
