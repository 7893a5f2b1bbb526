"""Parquet tables with exactly-once batch writes.

A batch is written to a hidden staging folder and then renamed to ``batch=N``. Commits are therefore atomic, a
batch replayed after a crash is detected and skipped, and only one concurrent writer can commit a given batch ID.
Like Spark's own streaming checkpoints, this requires a file system with atomic renames.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from girowatch.errors import BatchConflictError
from girowatch.session import estimate_shuffle_partitions, shuffle_partitions
from girowatch.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder, ManagedFolder
from girowatch.sources.hours import Hours

BATCH = StructField("batch", LongType())
MERGE_EVERY = 8
READABLE_VERSIONS = 100

# Start and end columns for point-in-time events.
AT_TS = ("ts", "ts")

_DELETED = "is_deleted"
_BUCKET = "bucket"
_NOTES = "_notes.json"
_ATTACHED = "_attached"

Transform = Callable[[DataFrame], DataFrame]


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = (
        f"CAST(NULL AS {col.dataType.simpleString()}) AS `{col.name}`"
        for col in _as_struct(schema)
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not exist yet."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@dataclass(frozen=True)
class Label:
    """Metadata and attachments committed with a batch.

    ``writer`` distinguishes a replay from another writer's batch. ``notes`` holds small metadata values or aggregates
    over the batch's rows, and ``attached`` holds additional tables by name.
    """

    writer: str | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    attached: Mapping[str, DataFrame] = field(default_factory=dict)

    def noting(self, **notes: Any) -> "Label":
        return replace(self, notes={**self.notes, **notes})


class AppendTable:
    """An append-only table whose folder can be read by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = _as_struct(schema)
        self.partition_by = partition_by
        self._notes: dict[int, dict[str, Any]] = {}
        self._own: dict[int, ManagedFolder] = {}

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH.name}={batch_id}"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return Folder(self.spark, self.path).numbers(f"{BATCH.name}=")

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        return Folder(self.spark, self.batch_path(batch_id)).exists()

    def append(self, batch_id: int, df: DataFrame, label: Label = Label()) -> None:
        """Append ``df``, cast to the table schema, as one batch. Skip replays; raise if another writer owns the ID."""
        if not self.has(batch_id):
            staging = ManagedFolder(self.spark, self.path, "_staging")
            try:
                self._write(df, label, staging.path)
                if staging.move_to(self.batch_path(batch_id)):
                    self._own[batch_id] = staging
                    return
            finally:
                if self._own.get(batch_id) is not staging:
                    staging.remove()
        elif self.notes(batch_id).get("writer") == label.writer:
            return
        raise BatchConflictError(
            f"{self.batch_path(batch_id)} was written by someone else"
        )

    def _write(self, df: DataFrame, label: Label, folder: str) -> None:
        df = df.selectExpr(
            *(
                f"CAST(`{col.name}` AS {col.dataType.simpleString()})"
                for col in self.schema
            )
        )
        metrics = [
            value.alias(name)
            for name, value in label.notes.items()
            if isinstance(value, Column)
        ]
        observation = Observation()
        if metrics:
            df = df.observe(observation, *metrics)
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            *self.partition_by
        ).parquet(folder)
        for name, table in label.attached.items():
            table.write.parquet(f"{folder}/{_ATTACHED}/{name}")
        if label.writer or label.notes or label.attached:
            metadata = {**label.notes, **(observation.get if metrics else {})}
            text = json.dumps(
                {**metadata, "writer": label.writer, "attached": list(label.attached)}
            )
            Folder(self.spark, f"{folder}/{_NOTES}").write_text(text)

    def notes(self, batch_id: int) -> dict[str, Any]:
        """Return the metadata committed with a batch."""
        if batch_id not in self._notes:
            file = Folder(self.spark, f"{self.batch_path(batch_id)}/{_NOTES}")
            self._notes[batch_id] = (
                json.loads(file.read_text()) if file.exists() else {}
            )
        return self._notes[batch_id]

    def last_notes(self) -> dict[str, Any]:
        batches = self.batches()
        return self.notes(batches[-1]) if batches else {}

    def noted(self, name: str, batches: Iterable[int]) -> list:
        """Concatenate the lists stored under ``name`` in the metadata of the given batches."""
        return [entry for batch in batches for entry in self.notes(batch).get(name, [])]

    def attachment(self, name: str, schema: str) -> DataFrame:
        """Read the named attachment across all batches."""
        batches = [
            batch for batch in self.batches() if name in self.noted("attached", [batch])
        ]
        paths = [f"{self.batch_path(batch)}/{_ATTACHED}/{name}" for batch in batches]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def free(self, batch_id: int, part: str = "") -> bool:
        """Delete an obsolete batch or one of its partitions if this instance wrote it. Return False otherwise."""
        if batch_id not in self._own:
            return False
        (self._own[batch_id] if part else self._own.pop(batch_id)).remove(part)
        return True

    def empty(self, batch_id: int) -> None:
        """Delete a batch's data if this instance wrote it, keeping its folder and metadata."""
        folder = self._own.pop(batch_id, None)
        for name in folder.names() if folder else []:
            if not name.startswith("_"):
                folder.remove(name)

    def read(
        self, batches: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches, or all by default. Include the ``batch`` column if ``numbered`` is set."""
        batches = self.batches() if batches is None else batches
        schema = StructType([*self.schema, BATCH])
        if batches:
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = reader.parquet(*map(self.batch_path, batches))
        else:
            df = empty_dataframe(self.spark, schema)
        return df.select(*(schema if numbered else self.schema).names)

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, or the latest with an ID below ``before``."""
        return self.read(
            [batch for batch in self.batches() if before is None or batch < before][-1:]
        )


class HistoryTable(AppendTable):
    """An append-only table for time range queries. ``dated_by`` names the start and end timestamp columns.

    Each batch records the hours it covers, so non-overlapping batches are pruned. Rows are sorted by time, so Parquet
    can also skip pages within the remaining batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        dated_by: Sequence[str] = AT_TS,
    ):
        super().__init__(spark, path, schema)
        self.dated_by = dated_by

    def _write(self, df: DataFrame, label: Label, folder: str) -> None:
        hours = Hours.covered(*self.dated_by)
        super()._write(
            df.sortWithinPartitions(self.dated_by[1]), label.noting(hours=hours), folder
        )

    def hours(self, batches: Iterable[int]) -> Hours:
        return Hours(self.noted("hours", batches))

    def during(self, hours: Hours, before: int | None = None) -> DataFrame:
        """Read a superset of the rows overlapping ``hours``, from all batches or those with IDs below ``before``."""
        batches = [
            batch for batch in self.batches() if before is None or batch < before
        ]
        return self.read_during(batches, hours).drop(BATCH.name)

    def read_during(self, batches: Sequence[int], hours: Hours) -> DataFrame:
        """Read a superset of the rows overlapping ``hours`` from the given batches, with the ``batch`` column."""
        matched = [
            batch
            for batch in batches
            if "hours" not in self.notes(batch) or hours.overlaps(self.hours([batch]))
        ]
        return self.read(matched, numbered=True).where(hours.touch(*self.dated_by))


class KeyedTable:
    """A merge-on-read table with one row per key, modified by batches of inserts, updates and deletes.

    A batch writes only its changed rows, and readers take the latest row per key. Every ``MERGE_EVERY`` batches are
    compacted into one segment, and that many segments into a larger one, so read and write amplification grow only
    logarithmically with the number of batches.
    The last ``READABLE_VERSIONS`` versions can be read; a writer purges data it wrote that only older versions need.

    A table can either set ``dated_by`` to start and end key columns for time range queries, or set ``is_bucketed`` to
    bucket by key hash for point lookups, or neither.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        dated_by: Sequence[str] = (),
        is_bucketed: bool = False,
    ):
        self.path = path
        self.keys = list(keys)
        self.columns = _as_struct(schema).names
        self.dated_by = dated_by
        self._folders = [_BUCKET] if is_bucketed else []
        storage_schema = StructType(list(_as_struct(schema))).add(_DELETED, "boolean")
        if is_bucketed:
            storage_schema.add(_BUCKET, "integer")
        self.changes, self.merges = (
            (
                HistoryTable(spark, folder, storage_schema, dated_by)
                if dated_by
                else AppendTable(spark, folder, storage_schema, self._folders)
            )
            for folder in (f"{path}/changes", f"{path}/merges")
        )

    def versions(self, up_to: int | None = None) -> list[int]:
        """Return the applied batch IDs. Recent ones can be passed to ``read`` for time travel."""
        return [
            batch for batch in self.changes.batches() if up_to is None or batch <= up_to
        ]

    def next_batch(self) -> int:
        return self.changes.next_batch()

    def has(self, batch_id: int) -> bool:
        return self.changes.has(batch_id)

    def upsert(
        self,
        batch_id: int,
        df: DataFrame,
        delete_if: Column | None = None,
        label: Label = Label(),
    ) -> None:
        """Idempotently upsert one row per changed key. Rows matching ``delete_if`` delete their key."""
        changes_df = df.withColumn(
            _DELETED, lit(False) if delete_if is None else delete_if
        )
        if self._folders:
            buckets = self._bucket_count()
            changes_df = changes_df.withColumn(_BUCKET, _bucket(self.keys, buckets))
            label = label.noting(buckets=buckets)
        self.changes.append(
            batch_id, changes_df.sortWithinPartitions(*self._folders, *self.keys), label
        )
        versions = self.versions(batch_id)
        merge_size = _num_batches_to_merge(len(versions))
        if merge_size > 1:
            self.merges.append(
                batch_id, self._newest(versions, skipping=len(versions) - merge_size)
            )
            oldest_versions = versions[: max(len(versions) - READABLE_VERSIONS + 1, 0)]
            for table, retained in zip(
                (self.merges, self.changes), self._parts(oldest_versions, skipping=0)
            ):
                for batch in set(oldest_versions) - set(retained):
                    table.empty(batch)

    def add(
        self,
        batch_id: int,
        deltas_df: DataFrame,
        label: Label = Label(),
        during: Hours | None = None,
    ) -> None:
        """Add one row of deltas per key, starting new keys at zero. If given, ``during`` must cover all deltas."""
        value_columns = [name for name in self.columns if name not in self.keys]
        current_df = self.read(during=during).select(
            *self.keys, struct(*value_columns).alias("_known")
        )
        sums = {
            name: F.col(name) + zeroifnull(F.col("_known")[name])
            for name in value_columns
        }
        self.upsert(
            batch_id,
            deltas_df.join(current_df, self.keys, "left").withColumns(sums),
            None,
            label,
        )

    def replace(
        self,
        batch_id: int,
        old_df: DataFrame,
        new_df: DataFrame,
        label: Label = Label(),
    ) -> None:
        """Replace ``old_df``, a subset of this table, with ``new_df``, writing only the differences."""

        def pack_rows(df: DataFrame, alias: str) -> DataFrame:
            return df.select(*self.keys, struct(*self.columns).alias(alias))

        joined_df = pack_rows(old_df, "old").join(
            pack_rows(new_df, "new"), self.keys, "full"
        )
        diff_df = joined_df.where(~F.col("old").eqNullSafe(F.col("new")))
        changes_df = diff_df.select(
            coalesce("new", "old").alias("row"), isnull("new").alias(_DELETED)
        )
        self.upsert(
            batch_id, changes_df.select("row.*", _DELETED), F.col(_DELETED), label
        )

    def read(
        self,
        version: int | None = None,
        during: Hours | None = None,
        only: Transform | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot as of batch ``version``.

        ``during`` filters a table with ``dated_by`` by time. ``only`` filters rows by key before segments are merged.
        """
        versions = self.versions(version)
        if (
            version is not None
            and len(self.versions()) - len(versions) >= READABLE_VERSIONS
        ):
            raise ValueError(
                f"only the last {READABLE_VERSIONS} versions of {self.path} can be read"
            )
        return (
            self._newest(versions, 0, during, only)
            .where(~F.col(_DELETED))
            .select(*self.columns)
        )

    def get(self, *key: Column) -> DataFrame:
        """Look up the row for a key given as literals. For a bucketed table, only that key's bucket is scanned."""
        predicates = [
            F.col(name) == value for name, value in zip(self.keys, key, strict=True)
        ]
        if self._folders:
            predicates.append(F.col(_BUCKET) == _bucket(key, self._bucket_count()))
        return self.read(only=lambda df: df.where(reduce(and_, predicates)))

    def _bucket_count(self) -> int:
        """Return the first batch's shuffle partition count, used so that each aggregation task writes one file."""
        return self.changes.last_notes().get("buckets") or shuffle_partitions(
            self.changes.spark
        )

    def _parts(self, versions: list[int], skipping: int) -> tuple[list[int], list[int]]:
        """Return the compacted and delta batch IDs covering the first ``versions``, minus the oldest ``skipping``."""
        available = set(self.merges.batches())
        compacted_ids = []
        delta_ids = []
        remaining = len(versions)
        while remaining > skipping:
            batch = versions[remaining - 1]
            if batch in available:
                compacted_ids.append(batch)
                remaining -= _num_batches_to_merge(remaining)
            else:
                delta_ids.append(batch)
                remaining -= 1
        return compacted_ids, delta_ids

    def _newest(
        self,
        versions: list[int],
        skipping: int,
        during: Hours | None = None,
        only: Transform | None = None,
    ) -> DataFrame:
        """Return the latest row or tombstone per key from the segments selected by ``_parts``."""
        compacted_ids, delta_ids = self._parts(versions, skipping)

        def read_segments(table: AppendTable, batches: list[int]) -> DataFrame:
            return (
                table.read(batches, numbered=True)
                if during is None
                else table.read_during(batches, during)
            )

        df = read_segments(self.changes, delta_ids)
        if compacted_ids:
            df = df.unionByName(read_segments(self.merges, compacted_ids))
        if only is not None:
            df = only(df)
        if len(compacted_ids) + len(delta_ids) < 2:
            return df
        if (
            during is None
            and only is None
            and (partitions := estimate_shuffle_partitions(df))
        ):
            df = df.repartition(partitions, *self.keys)
        newest_first = Window.partitionBy(*self.keys).orderBy(desc(BATCH.name))
        return df.withColumn("_age", row_number().over(newest_first)).where(
            F.col("_age") == 1
        )


def _bucket(key: Sequence[Column | str], buckets: int) -> Column:
    return pmod(F.hash(*key), buckets)


def _num_batches_to_merge(batch_count: int) -> int:
    """Return the number of batches to compact: the largest power of ``MERGE_EVERY`` that divides ``batch_count``."""
    merge_size = 1
    while batch_count % (merge_size * MERGE_EVERY) == 0:
        merge_size *= MERGE_EVERY
    return merge_size


Output = AppendTable | KeyedTable
