"""Start a group of streaming queries and await their termination."""

from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import timedelta
from functools import reduce
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from girowatch.errors import CheckpointMismatchError
from girowatch.functions.times import to_interval_string
from girowatch.operators.records import require_valid_records
from girowatch.session import skew_join_defaults, set_if_unset, shuffles_sized_for
from girowatch.sources.logs import stream_log
from girowatch.sources.scratch import materialize, scratch_scope
from girowatch.sources.tables import (
    AppendTable,
    KeyedTable,
    Output,
    Transform,
    empty_dataframe,
)
from girowatch.streaming.gate import FileSchemaValidator
from girowatch.streaming.inputs import Input
from girowatch.streaming.progress import QueryCheckpoint

# Write timestamps in a format with statistics for page skipping. Applied during a run unless set in the session.
TABLE_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Applied unless set in the session: keep state on local disk rather than on the heap, use changelog
# checkpointing, and skip the extra read on each write that tracking row counts requires.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    **TABLE_DEFAULTS,
}

_POLL_SECONDS = 1

_query_start_lock = Lock()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query copies its config on start, so the session can be restored."""
    with _query_start_lock:
        applied_keys = set_if_unset(spark, STREAM_DEFAULTS)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


class StreamRun:
    """Context manager that runs one or more streaming jobs and waits for them on exit.

    A later run with the same ``progress`` checkpoint directory resumes where this one stopped. Without ``every``,
    the run processes the available data and terminates; with it, the run polls for new files at that interval
    until stopped. A backlog is processed in batches of bounded size, or of ``files_per_batch`` files.

    An invalid record fails the run unless a ``quarantine`` directory is set to receive it. A file whose schema
    differs from its log's fails the run before any of its records are processed, unless a ``schema_report``
    directory is set to report it in. Both directories can be shared by any number of jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        progress: str,
        quarantine: str | None = None,
        files_per_batch: int | None = None,
        every: timedelta | None = None,
        schema_report: str | None = None,
    ):
        self.spark = spark
        self.progress = progress
        self.quarantine = quarantine
        self.files_per_batch = files_per_batch
        self.every = every
        self.schema_report = schema_report
        self.queries: dict[str, StreamingQuery] = {}
        self.tables: dict[str, KeyedTable] = {}
        self._defaulted: list[str] = []

    def __enter__(self) -> "StreamRun":
        with _query_start_lock:
            self._defaulted = set_if_unset(
                self.spark, {**TABLE_DEFAULTS, **skew_join_defaults(self.spark)}
            )
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            if error is None:
                self.wait()
        finally:
            self.stop()
            for key in self._defaulted:
                self.spark.conf.unset(key)

    def wait(self) -> None:
        """Block until all queries terminate, raising any query failure as soon as it is detected."""
        active_queries = list(self.queries.values())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def catch_up(self, name: str) -> None:
        """Block until the named query has processed all available data."""
        if self.every is None:
            self.queries[name].awaitTermination()
        else:
            self.queries[name].processAllAvailable()

    def memory(self, name: str) -> str:
        """Return the path of an internal state table, which a job needs to resume but does not expose as output."""
        return f"{self.progress}/tables/{name}"

    def progress_of(self, name: str) -> QueryCheckpoint:
        return QueryCheckpoint(self.spark, self.progress, name)

    def gate(self, name: str, log: Input, source_index: int = 0) -> FileSchemaValidator:
        """Return the schema validator for one of the named query's input logs."""
        return FileSchemaValidator(
            self.spark, log, self.progress_of(name), source_index, self.schema_report
        )

    def schema_after(self, log: Input, transform: Transform) -> StructType:
        """Return the output schema of ``transform`` when applied to a log's valid records."""
        return transform(
            log.shape(log.decode(empty_dataframe(self.spark, log.schema)))
        ).schema

    def append(
        self,
        name: str,
        log: Input,
        transform: Transform,
        path: str,
        partition_by: Sequence[str] = (),
    ) -> AppendTable:
        """Transform each batch and append the result to a Parquet directory, exactly once."""
        table = AppendTable(
            self.spark, path, self.schema_after(log, transform), partition_by
        )
        self.each_batch(
            name,
            [log],
            lambda batch_id, batch_df: table.append(batch_id, transform(batch_df)),
            [table],
        )
        return table

    def each_batch(
        self,
        name: str,
        logs: Sequence[Input],
        handler: Callable[..., None],
        outputs: Sequence[Output] = (),
    ) -> None:
        """Call ``handler`` with each batch's ID and valid records from each log. A batch may be replayed after a crash.

        The stream selects the batch's files, and those that pass schema validation are then read. ``outputs`` are
        the tables that ``handler`` writes to under the batch ID. Shuffle parallelism scales with the batch size.
        """

        def process_batch(_: DataFrame, batch_id: int) -> None:
            with ExitStack() as stack:
                input_dfs = [
                    self.gate(name, log, source_index).admit(batch_id)
                    for source_index, log in enumerate(logs)
                ]
                for df in input_dfs:
                    stack.enter_context(shuffles_sized_for(df))
                validation_contexts = (
                    self.screened(name, batch_id, log, df)
                    for log, df in zip(logs, input_dfs)
                )
                handler(batch_id, *map(stack.enter_context, validation_contexts))

        offsets_df = reduce(
            DataFrame.union, (self._stream(log).select("log_offset") for log in logs)
        )
        self.start(name, offsets_df, process_batch, outputs)

    def upsert(
        self,
        name: str,
        log: Input,
        aggregate: Transform,
        table: KeyedTable,
        delete_if: Column | None = None,
        then: Callable[[int], None] | None = None,
        outputs: Sequence[Output] = (),
    ) -> KeyedTable:
        """Upsert a streaming aggregation of a log's valid records into a table, using Spark's state store.

        ``then`` is called after each batch is written to the table, and may write additional ``outputs``. This query
        reads its files directly, so it can skip only those already rejected at startup. A rejected file that arrives
        later is also reported, but fails the run; the next run skips it.
        """
        validator = self.gate(name, log)
        rejected_files = validator.to_report()
        decoded_df = log.decode(
            self._stream(log, leaving_out={*log.done, *rejected_files})
        )
        valid_df = (
            decoded_df.where(log.valid)
            if self.quarantine
            else require_valid_records(decoded_df, log.valid)
        )

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            with self._setting_aside(
                name, batch_id, log, validator.admit(batch_id, avoidable=rejected_files)
            ):
                if table.has(batch_id):
                    # The table skips a replayed batch, but the batch must still be computed to advance the state store.
                    updates_df.write.format("noop").mode("append").save()
                table.upsert(batch_id, updates_df, delete_if)
            if then is not None:
                then(batch_id)

        self.start(
            name, aggregate(log.shape(valid_df)), upsert_batch, [table, *outputs]
        )
        self.tables[name] = table
        return table

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        outputs: Sequence[Output],
    ) -> None:
        """Start a query on any streaming DataFrame, calling ``handler`` with each batch and its ID."""
        if name in self.queries:
            raise ValueError(f"this run already has a query named {name}")
        checkpoint = self.progress_of(name)
        next_batch_id = checkpoint.next_batch()
        for output in outputs:
            # Outputs skip batch IDs they have already written, so a mismatched checkpoint would drop new rows.
            next_output_id = output.next_batch()
            if next_output_id > next_batch_id + checkpoint.is_begun(next_batch_id) or (
                next_batch_id and not next_output_id
            ):
                raise CheckpointMismatchError(
                    f"{output.path} is at batch {next_output_id}, but {checkpoint.path} is at batch {next_batch_id}"
                )

        def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            handle_with_cleanup
        )
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": to_interval_string(self.every)}
        )
        with _stream_defaults(self.spark):
            self.queries[name] = (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(**trigger)
                .start()
            )

    @contextmanager
    def screened(
        self, name: str, batch_id: int, log: Input, batch_df: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the valid records of a decoded batch. Invalid records fail the run or are quarantined concurrently.

        The job and the quarantine write each scan the files, since a cache would be several times larger and would
        prevent data skipping. Records that are expensive to reread, or whose files may be deleted, are materialized first.
        """
        if self.quarantine is None:
            yield log.shape(require_valid_records(batch_df, log.valid))
            return
        if log.is_costly or log.may_shrink:
            batch_df = materialize(batch_df)
        with self._setting_aside(name, batch_id, log, batch_df):
            yield log.shape(batch_df.where(log.valid))

    def _stream(self, log: Input, leaving_out: Collection[str] = ()) -> DataFrame:
        return stream_log(
            self.spark,
            log.path,
            log.schema,
            self.files_per_batch,
            leaving_out,
            log.may_shrink,
        )

    @contextmanager
    def _setting_aside(
        self, name: str, batch_id: int, log: Input, batch_df: DataFrame
    ) -> Iterator[None]:
        """Write a batch's invalid records to the job's quarantine partition, if configured, while the block runs."""
        if self.quarantine is None:
            yield
            return

        @inheritable_thread_target(self.spark)
        def write_invalid_records() -> None:
            path = f"{self.quarantine}/{log.name}/job={self.progress_of(name).job_id()}"
            AppendTable(self.spark, path, batch_df.schema).append(
                batch_id, batch_df.where(~log.valid)
            )

        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(write_invalid_records)
            yield
            future.result()
