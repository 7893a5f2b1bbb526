"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and gives the planner accurate size statistics, so
small intermediate results are broadcast and large ones are not.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from girowatch.sources.folders import NO_SUCCESS_MARKER_OPTIONS, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may only be left unset in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="girowatch-")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for persistent output."""
    return ManagedFolder(spark, get_shared_folder(spark), prefix).path


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    figures: dict[str, Any]
    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the table's files early; ``rows`` cannot be read afterwards."""
        self.folder.remove()


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty folder that is deleted when the enclosing ``scratch_scope``, or else the application, exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "scratch")
    folder.create()
    scope = _scope.get()
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


def store(
    rows: DataFrame, replacing: MaterializedTable | None = None, **figures: Column
) -> MaterializedTable:
    """Write rows to a new intermediate table, computing the aggregate metrics in ``figures`` in the same pass.

    Iterative jobs can pass their previous table as ``replacing`` to delete it once the write succeeds.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    observation = Observation()
    if figures:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        )
    rows.write.mode("append").options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder.path)
    if replacing is not None:
        replacing.discard()
    return MaterializedTable(
        spark.read.schema(rows.schema).parquet(folder.path),
        observation.get if figures else {},
        folder,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch space and read them back, so a plan can reuse them without recomputation."""
    return store(rows).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this context's intermediate tables on exit, so long-running jobs do not accumulate them."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()
