"""Batch reads, streaming reads and publishing for keyed logs stored as Parquet."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from girowatch.session import shuffle_partitions
from girowatch.sources.folders import Folder, literal_path
from girowatch.sources.tables import BATCH, AppendTable, Label, empty_dataframe

PARTITIONS = 3

# Default micro-batch size limit, in bytes per shuffle partition, when a stream processes a backlog.
BATCH_BYTES_PER_TASK = 128 * 2**20

# monotonically_increasing_id stores the row number within a partition in its lowest 33 bits.
_ROW_NUMBER_MASK = 2**33 - 1
_MAX_TASKS = 2**20


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a log from a file or folder using its declared schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_log_files(
    spark: SparkSession, path: str, files: Sequence[str], schema: StructType
) -> DataFrame:
    """Read only the given file URIs from a log."""
    if not files:
        return empty_dataframe(spark, schema)
    if Folder(spark, path).is_file():
        return read_log(spark, path, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*map(literal_path, files))
        .select(*schema.names)
    )


def stream_log(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    excluded_files: Collection[str] = (),
    ignore_missing_files: bool = False,
) -> DataFrame:
    """Read a log as a stream in bounded micro-batches, oldest files first.

    ``excluded_files``, given relative to the log, are never opened. With ``ignore_missing_files``, files deleted
    before they are read are skipped instead of raising an error.
    """
    # Potential partition columns go last, where Spark will put them once partition folders appear.
    data_fields = [field for field in schema if field.name != "log_partition"]
    reader = spark.readStream.schema(
        StructType([*data_fields, BATCH, schema["log_partition"]])
    )
    # By default, Spark silently ignores a file that arrives with a timestamp over a week old.
    reader = reader.options(
        maxFileAge="36500d", ignoreMissingFiles=ignore_missing_files
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * shuffle_partitions(spark)
        )
    folder = Folder(spark, path)
    if folder.is_file():
        # The file source only accepts folders and globs, so pass a single file as a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    records = reader.parquet(path)
    if excluded_files:
        records = records.where(~folder.relative_file_name().isin(*excluded_files))
    return records.select(*schema.names)


def partition_for_key(key: Column | str, partitions: int = PARTITIONS) -> Column:
    """Return the hash partition of a key. All logs use this partitioner, so they are co-partitioned."""
    return pmod(xxhash64(key), partitions).cast("int")


def unique_row_id() -> Column:
    """Generate row IDs that are unique within one write, without a shuffle. They do not preserve row order."""
    return (
        monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK) * _MAX_TASKS
        + spark_partition_id()
    )


def is_before_offsets(offsets: Mapping[int, int]) -> Column:
    """Return whether a record precedes the offset given for its partition; false for unlisted partitions."""
    terms = [
        f"(log_partition = {partition} AND log_offset < {offset})"
        for partition, offset in offsets.items()
    ]
    return expr(" OR ".join(terms) or "false")


class PublishedLog(AppendTable):
    """A log written by this library. A log partition is a folder that all tasks write to, not a Spark partition.

    Each batch's metadata holds the state of the whole log: the ``next_offset``, the compacted ``base`` batch that
    supersedes all earlier ones, and the current start offset of each partition (``starts``).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitions: int = PARTITIONS,
    ):
        super().__init__(spark, path, schema, partition_by=["log_partition"])
        self.partitions = partitions

    def publish(
        self,
        batch_id: int,
        records: DataFrame,
        sequence: Column,
        label: Label = Label(),
    ) -> None:
        """Append keyed records to the end of the log, ordered by a unique, non-negative ``sequence``."""
        position_columns = {
            "log_partition": partition_for_key("rec_key", self.partitions),
            "log_offset": sequence + self._state()["next_offset"],
        }
        self.append(batch_id, records.withColumns(position_columns), label)

    def append(self, batch_id: int, df: DataFrame, label: Label = Label()) -> None:
        """Append records whose partitions and offsets are already assigned."""
        state = self._state()
        next_offset = greatest(F.max("log_offset") + 1, lit(state["next_offset"]))
        super().append(
            batch_id,
            df,
            replace(label, notes={**state, **label.notes, "next_offset": next_offset}),
        )

    def live_batches(self) -> list[int]:
        """Return the IDs of batches not superseded by compaction."""
        batches = self.batches()
        base = self.notes(batches[-1]).get("base", batches[0]) if batches else 0
        return [batch for batch in batches if batch >= base]

    def starts(self) -> dict[int, int]:
        """Return the first retained offset of each partition that has expired records."""
        return dict(self.last_notes().get("starts", []))

    def read(
        self, batches: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches or, by default, all records that are neither superseded nor expired."""
        if batches is not None:
            return super().read(batches, numbered)
        return (
            super()
            .read(self.live_batches(), numbered)
            .where(~is_before_offsets(self.starts()))
        )

    def _state(self) -> dict:
        metadata = self.last_notes()
        if "next_offset" not in metadata:
            max_offset = (
                self.read().agg(F.max("log_offset")).first()[0]
                if self.batches()
                else None
            )
            return {"next_offset": 0 if max_offset is None else max_offset + 1}
        return {
            name: metadata[name]
            for name in ("next_offset", "base", "starts")
            if name in metadata
        }
