"""Skew-tolerant running aggregates over each key's ordered rows.

A plain window sorts all rows of a key in one task, and one client may account for a third of the bank's
transfers. This module samples the input to find hot keys that exceed a task's share of the rows, then
range-partitions them into much smaller slices. The window runs per slice. The carry-over from other slices is
computed from one summary row per slice and joined back. Other keys are not split, so the rows are shuffled once,
as for a plain window. Sampling affects only load balancing, never the result.
"""

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from girowatch.functions.evaluation import prevent_filter_pushdown
from girowatch.session import (
    initial_partitions,
    input_bytes,
    shuffle_partitions,
    estimate_task_count,
)
from girowatch.sources.scratch import MaterializedTable, store

# A task sorts this many rows in about a second, so smaller keys are never split. The setting overrides the default.
MIN_SPLIT_SETTING = "spark.girowatch.minSplitRows"
MIN_SPLIT_ROWS = 400_000
# A low estimate of a stored row's size. Sampling is skipped for inputs too small to contain a hot key.
_BYTES_PER_ROW = 16

SAMPLES_PER_TASK = 128
SLICES_PER_TASK = 16
# Adaptive query execution (AQE) coalesces about this many partitions per task for a shuffle sized for a large input.
_PARTITIONS_PER_TASK = 4
# Caps the size of the sorted sample and both broadcasts. The pilot sample, which stays on the executors, is a fixed
# fraction of the input: ``SAMPLES_PER_TASK / MIN_SPLIT_ROWS``.
MAX_SLICE_BOUNDARIES = 160_000

# A slice is identified by its key's ID (null unless the key is split) and its index within that key.
SPLIT_KEY = "_split_key"
_SLICE_KEYS = [SPLIT_KEY, "_slice"]


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value`` that can be computed slice by slice.

    ``accumulate`` is the window function. ``summarize(value, position)`` reduces a whole slice to one value,
    and ``combine(own, inherited)`` merges a row's result within its slice with the carry-over from other slices.
    """

    value: Column | str
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    skips_own_row: bool = False
    looks_ahead: bool = False

    @property
    def column(self) -> Column:
        return col(self.value) if isinstance(self.value, str) else self.value

    def frame(
        self, keys: Sequence[str], order_by: Sequence[str], skip_own_row: bool
    ) -> WindowSpec:
        window = Window.partitionBy(*keys).orderBy(
            *(map(desc, order_by) if self.looks_ahead else order_by)
        )
        return window.rowsBetween(
            Window.unboundedPreceding, -1 if skip_own_row else Window.currentRow
        )


def _null_safe_add(own: Column, inherited: Column) -> Column:
    return coalesce(own + inherited, own, inherited)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _last_of_slice(value: Column, position: Column) -> Column:
    return max_by(value, when(value.isNotNull(), position))


def _first_of_slice(value: Column, position: Column) -> Column:
    return min_by(value, when(value.isNotNull(), position))


def total(value: Column | str) -> RunningAggregate:
    """Build a running sum that includes the current row."""
    return RunningAggregate(
        value, F.sum, lambda column, _: F.sum(column), _null_safe_add
    )


def running_count() -> RunningAggregate:
    """Build a running count, which is the one-based row number within each key."""
    return total(lit(1))


def highest(value: Column | str) -> RunningAggregate:
    """Build a running maximum that includes the current row."""
    return RunningAggregate(value, F.max, lambda column, _: F.max(column), greatest)


def latest(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the last non-null value up to and including the current row."""
    return RunningAggregate(value, _last_non_null, _last_of_slice, coalesce)


def previous(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(
        value, _last_non_null, _last_of_slice, coalesce, skips_own_row=True
    )


def following(value: Column | str) -> RunningAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    return RunningAggregate(
        value,
        _last_non_null,
        _first_of_slice,
        coalesce,
        skips_own_row=True,
        looks_ahead=True,
    )


class Slices:
    """A range partitioning of each key's rows into slices that are small enough for one task.

    Successive ``running`` calls on one instance share a single shuffle. With no keys, rows are ordered
    globally. Rows that tie on ``order_by`` stay in one slice. Memory-intensive operations can set
    ``bytes_per_task`` to the input file size one task can handle, and call ``spread`` to repartition accordingly.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        bytes_per_task: int | None = None,
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self._tasks = (
            estimate_task_count(df, bytes_per_task)
            if bytes_per_task and input_bytes(df) > bytes_per_task
            else 0
        )
        self._cuts = _compute_slice_boundaries(df, self.keys, self.order, self._tasks)
        self.is_split = self._cuts is not None
        self.columns = [*keys, *_SLICE_KEYS] if self.is_split else self.keys

    def reordered(self, df: DataFrame, order_by: Sequence[str]) -> "Slices":
        """Slice the same rows by another sort order. If no key was split, this needs no new sample or shuffle."""
        if self.is_split:
            return Slices(df, self.keys, order_by)
        unsplit_slices = copy(self)
        unsplit_slices.order = list(order_by)
        return unsplit_slices

    def apart(self, df: DataFrame) -> tuple["Slices", DataFrame, DataFrame]:
        """Return unsplit slices, the rows of unsplit keys and the tagged rows of split keys. Requires ``is_split``."""
        unsplit_slices = copy(self)
        unsplit_slices._cuts, unsplit_slices.is_split, unsplit_slices.columns = (
            None,
            False,
            self.keys,
        )
        flagged_df = self._with_cuts(df, self._cuts.rows.drop("_cuts"))
        is_unsplit = isnull(SPLIT_KEY)
        return (
            unsplit_slices,
            flagged_df.where(is_unsplit).select(*df.columns),
            self.tag(df).where(~is_unsplit),
        )

    def tag(self, df: DataFrame) -> DataFrame:
        """Add the slice ID columns if needed, so that ``columns`` identifies each row's slice."""
        if not self.is_split or SPLIT_KEY in df.columns:
            return df
        # Struct comparison is slow, so use it only when boundaries tie on the first sort column.
        if self._cuts.figures["tied"]:
            boundaries_df = self._cuts.rows
            position = struct(*self.order).cast(
                boundaries_df.schema["_cuts"].dataType.elementType
            )
        else:
            boundaries_df = self._cuts.rows.withColumn(
                "_cuts", col("_cuts")[self.order[0]]
            )
            position = col(self.order[0])
        tagged_df = self._with_cuts(df, boundaries_df).withColumns(
            {"_position": position, "_slice": lit(0)}
        )
        # Binary search for the last boundary at or before the row, using one small projection per bit.
        for bit in reversed(range((self._cuts.figures["most"] - 1).bit_length())):
            candidate_index = f"_slice | {2**bit}"
            tagged_df = tagged_df.withColumn(
                "_slice",
                expr(
                    f"IF(get(_cuts, {candidate_index}) <= _position, {candidate_index}, _slice)"
                ),
            )
        # Stop the optimizer from tracing join keys through these projections; the cost would triple with each bit.
        return tagged_df.select(
            *df.columns,
            SPLIT_KEY,
            prevent_filter_pushdown(col("_slice")).alias("_slice"),
        )

    def _with_cuts(self, df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
        if not self.keys:
            return df.withColumns(
                {
                    name: boundaries_df.select(name).scalar()
                    for name in boundaries_df.columns
                }
            )
        key_aliases = {name: f"_cut_{name}" for name in self.keys}
        join_condition = [
            col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
        ]
        return df.join(
            broadcast(boundaries_df.withColumnsRenamed(key_aliases)),
            join_condition,
            "left",
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Tag and repartition rows ahead of a group-by on ``columns`` and ``order`` that merges ties.

        The group-by shares its shuffle with ``running``, unless there are so many ties that they need pre-aggregating.
        """
        if self.is_split and self._cuts.figures["tied"]:
            return self.tag(df)
        return self.tag(df).repartition(*self.columns)

    def spread(self, df: DataFrame) -> DataFrame:
        """Tag rows, repartitioning inputs above ``bytes_per_task`` to a fixed count that AQE will not coalesce.

        ``running`` reuses that shuffle.
        """
        return (
            self.tag(df).repartition(self._tasks, *self.columns)
            if self._tasks
            else self.tag(df)
        )

    def running(
        self,
        df: DataFrame,
        source_df: DataFrame | None = None,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add one column per named aggregate, keeping the slice ID columns for later calls.

        Pass only the rows with values to aggregate as ``source_df`` if they are cheaper to read than all of ``df``.
        """
        df = self.tag(df)
        slice_results = {
            name: agg.accumulate(agg.column).over(
                agg.frame(self.columns, self.order, agg.skips_own_row)
            )
            for name, agg in aggregates.items()
        }
        return self.carry_over(
            df.withColumns(slice_results),
            df if source_df is None else source_df,
            aggregates,
        )

    def carry_over(
        self,
        df: DataFrame,
        source_df: DataFrame,
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Merge per-slice partial results with the carry-over from the key's other slices."""
        if not self.is_split:
            return df
        carry_over_df = self._inheritances(self.tag(source_df), aggregates)
        combined_columns = {
            name: agg.combine(col(name), col(f"_inherited_{name}"))
            for name, agg in aggregates.items()
        }
        return (
            df.join(broadcast(carry_over_df), _SLICE_KEYS, "left")
            .withColumns(combined_columns)
            .select(*df.columns)
        )

    def _inheritances(
        self, source_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one carry-over row per slice, aggregating the preceding slices (or following, for look-ahead)."""
        position = struct(*self.order)
        summaries_df = (
            source_df.where(isnotnull(SPLIT_KEY))
            .groupBy(*_SLICE_KEYS)
            .agg(
                *(
                    agg.summarize(agg.column, position).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        # Enumerate every slice, since those without source rows also need a carry-over.
        slices_df = self._cuts.rows.selectExpr(
            SPLIT_KEY, "explode(sequence(0, size(_cuts) - 1)) AS _slice"
        )
        carry_over_columns = [
            agg.accumulate(col(name))
            .over(agg.frame([SPLIT_KEY], ["_slice"], skip_own_row=True))
            .alias(f"_inherited_{name}")
            for name, agg in aggregates.items()
        ]
        return (
            slices_df.join(broadcast(summaries_df), _SLICE_KEYS, "left")
            .coalesce(1)
            .select(*_SLICE_KEYS, *carry_over_columns)
        )


def _compute_slice_boundaries(
    df: DataFrame, keys: list[str], order_by: list[str], min_tasks: int
) -> MaterializedTable | None:
    """Return each hot key with its ID and slice lower bounds (``_cuts``), or None if there are no hot keys."""
    spark = df.sparkSession
    shuffle_tasks = max(
        shuffle_partitions(spark),
        initial_partitions(spark) // _PARTITIONS_PER_TASK,
        min_tasks,
    )
    num_tasks = min(shuffle_tasks, MAX_SLICE_BOUNDARIES // SLICES_PER_TASK)
    min_rows = int(spark.conf.get(MIN_SPLIT_SETTING, str(MIN_SPLIT_ROWS)))
    if input_bytes(df) < min_rows * _BYTES_PER_ROW:
        return None
    pilot_fraction = min(1.0, SAMPLES_PER_TASK / min_rows)
    pilot_df = df.select(*keys, *order_by).sample(pilot_fraction, seed=1).persist()
    try:
        sample_size, max_key_size = (
            pilot_df.groupBy(*keys)
            .count()
            .selectExpr("sum(count)", "max(count)")
            .first()
        )
        skew_threshold = max(min_rows * pilot_fraction, (sample_size or 0) / num_tasks)
        if not sample_size or max_key_size <= skew_threshold:
            return None
        subsample_fraction = min(1.0, SAMPLES_PER_TASK / skew_threshold)
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        is_hot_key = (
            count("*").over(Window.partitionBy(*keys))
            > skew_threshold * subsample_fraction
        )
        is_slice_start = (row_number().over(key_window) - 1) % ceil(
            skew_threshold * subsample_fraction / SLICES_PER_TASK
        ) == 0
        boundaries_df = (
            pilot_df.sample(subsample_fraction, seed=2)
            .withColumn("_is_cut", is_hot_key & is_slice_start)
            .where("_is_cut")
        )
        downsampled_df = boundaries_df.orderBy(xxhash64(*keys, *order_by)).limit(
            MAX_SLICE_BOUNDARIES
        )
        per_key_df = downsampled_df.groupBy(*keys).agg(
            sort_array(collect_list(struct(*order_by))).alias("_cuts")
        )
        boundary_table = store(
            per_key_df.coalesce(1).withColumn(
                SPLIT_KEY, monotonically_increasing_id().cast("int")
            ),
            most=F.max(size("_cuts")),
            tied=bool_or(
                size(array_distinct(col("_cuts")[order_by[0]])) < size("_cuts")
            ),
        )
        return boundary_table if boundary_table.figures["most"] else None
    finally:
        pilot_df.unpersist()


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows, sorted ascending by ``order_by``.

    The input is read up to three times, so materialize it first if it is expensive to compute.
    """
    return Slices(df, keys, order_by).running(df, **aggregates).drop(*_SLICE_KEYS)
