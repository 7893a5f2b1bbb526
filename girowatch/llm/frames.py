"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from girowatch.llm.arrays import CHUNK_BYTES, iter_text_chunks
from girowatch.session import set_if_unset
from girowatch.sources.scratch import MaterializedTable, store

# Row limit for broadcast joins. A table with this many small rows takes tens of megabytes when broadcast.
MAX_BROADCAST_ENTRIES_KEY = "spark.girowatch.llm.maxBroadcastEntries"
DEFAULT_MAX_BROADCAST_ENTRIES = 500_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# By default Spark sends Python batches of up to 64 MB, and the JVM and the worker each hold about two copies per task.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1000000"}

Columns = Mapping[str, Any] | pa.RecordBatch


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and the given columns, avoiding name collisions with an operator's columns."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays keyed by column name."""

    def to_arrow_array(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.record_batch([to_arrow_array(field) for field in schema], schema=schema)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 1 MB unless a limit is already set, and return ``df`` unchanged."""
    set_if_unset(df.sparkSession, _ARROW_BATCH_CONF)
    return df


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield the columns of ``schema`` keyed by name."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield to_record_batch(columns, arrow_schema)
            # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation across tasks.
            pa.default_memory_pool().release_unused()

    return limit_arrow_batch_size(df).mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to all rows, in chunks whose ``text`` has a bounded size."""
    return map_batches(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(func(group.combine_chunks().to_batches()[0]), arrow_schema)
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def materialize_with_size(
    df: DataFrame, replacing: MaterializedTable | None = None, **figures: Column
) -> MaterializedTable:
    """Materialize an intermediate table in the shared directory, recording its row count as the ``size`` metric.

    The upstream shuffle files are no longer needed once the table is written, so they are cleaned up immediately.
    """
    spark = df.sparkSession
    changed_keys = set_if_unset(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        return store(df, replacing, **{"size": count("*"), **figures})
    finally:
        for key in changed_keys:
            spark.conf.unset(key)


def broadcast_if_small(table: MaterializedTable) -> DataFrame:
    """Return the table's rows, with a broadcast hint if its ``size`` is within the limit, to avoid shuffling text."""
    limit = int(
        table.rows.sparkSession.conf.get(
            MAX_BROADCAST_ENTRIES_KEY, str(DEFAULT_MAX_BROADCAST_ENTRIES)
        )
    )
    return (
        broadcast(table.rows) if (table.figures["size"] or 0) <= limit else table.rows
    )


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes different texts with the same ``doc_id``."""
    return F.hash("text").alias("text_key")


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the documents whose ``doc_id`` and ``text_key`` are in ``keys_df``, preserving all columns."""
    return _join_on_doc_keys(docs, keys_df, "semi")


def anti_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Remove the documents whose ``doc_id`` and ``text_key`` are in ``keys_df``, preserving all columns."""
    return _join_on_doc_keys(docs, keys_df, "anti")


def _join_on_doc_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    lookup_df = broadcast_if_small(
        materialize_with_size(keys_df.select("doc_id", "text_key"))
    )
    join_condition = docs["doc_id"].eqNullSafe(lookup_df["doc_id"]) & (
        F.hash(docs["text"]) == lookup_df["text_key"]
    )
    return docs.join(lookup_df, join_condition, how)
