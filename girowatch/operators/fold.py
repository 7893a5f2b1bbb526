"""Ordered aggregation with a custom key, initial state and update function."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    isnotnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
)

from girowatch.operators.ordered import Slices, running_count
from girowatch.schemas import EVENT_ORDER
from girowatch.sources.folders import Folder
from girowatch.sources.scratch import scratch_folder

# Maximum number of values or states in one array. Two merge levels then cover 10^15 rows per key.
BLOCK_ROWS = 100_000


@dataclass(frozen=True)
class Fold:
    """An aggregation that reduces a key's values, in order, to a single state.

    ``update(state, value)`` returns the next state. The optional ``merge(left, right, count)`` combines two
    consecutive partial states: ``left`` is the state so far, and ``right`` is the result of folding the next
    ``count`` values from ``start``. With ``merge``, the blocks of a hot key are folded in parallel; without it,
    they are folded sequentially.
    """

    start: Column
    update: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column, Column], Column] | None = None


def exponential_smoothing(
    decay: float = 0.9, weight: float = 0.1, start: float = 0.0
) -> Fold:
    """Return a fold that computes ``level = decay * level + weight * value``."""
    return Fold(
        start=lit(float(start)),
        update=lambda level, value: decay * level + weight * value,
        merge=lambda left, right, count: right + F.pow(decay, count) * (left - start),
    )


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    fold: Fold,
    order_by: Sequence[str] = EVENT_ORDER,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per non-null key with the final ``state`` and the ``count`` of values folded."""
    values = df.select(*keys, *order_by, value.alias("_value"))
    for key in keys:
        values = values.where(isnotnull(key))
    slices = Slices(values, keys, order_by)
    numbered = slices.running(values, _place=running_count())
    block_index = floor((col("_place") - 1) / block_rows).alias("turn")
    blocks = (
        numbered.groupBy(*(slices.columns if fold.merge else keys), block_index)
        .agg(sort_array(collect_list(struct("_place", "_value"))).alias("block"))
        .withColumns(
            {"skipped": col("block")[0]["_place"] - 1, "values": col("block._value")}
        )
    )
    if fold.merge is None:
        return _fold_sequentially(
            blocks.select(*keys, "values", "turn"), list(keys), fold
        )
    return _fold_in_parallel(blocks, keys, fold, block_rows)


def _fold_in_parallel(
    blocks: DataFrame, keys: Sequence[str], fold: Fold, block_rows: int
) -> DataFrame:
    partial_states = blocks.select(
        *keys,
        "skipped",
        aggregate("values", fold.start, fold.update).alias("state"),
        size("values").alias("count"),
    )
    sorted_states = sort_array(collect_list(struct("skipped", "state", "count")))
    state = aggregate(
        sorted_states,
        fold.start,
        lambda acc, partial: fold.merge(acc, partial["state"], partial["count"]),
    )
    merge_aggregates = [
        F.min("skipped").alias("skipped"),
        state.alias("state"),
        F.sum("count").alias("count"),
    ]
    intermediate_states = partial_states.groupBy(
        *keys, floor(col("skipped") / block_rows**2).alias("run")
    ).agg(*merge_aggregates)
    return intermediate_states.groupBy(*keys).agg(*merge_aggregates).drop("skipped")


def _fold_sequentially(blocks: DataFrame, keys: list[str], fold: Fold) -> DataFrame:
    """Fold one block per key in each iteration. A key's final state is the one with the highest count.

    Blocks and states are partitioned on disk by block index (``turn``), so each iteration reads only its own
    blocks and the previous iteration's states.
    """
    spark = blocks.sparkSession
    scratch_path = scratch_folder(blocks.sparkSession).path
    blocks.write.partitionBy("turn").parquet(f"{scratch_path}/blocks")

    def fold_blocks(current_blocks: DataFrame) -> DataFrame:
        state = aggregate("values", col("state"), fold.update)
        count = col("count") + size("values")
        return current_blocks.select(*keys, state.alias("state"), count.alias("count"))

    initial_state = {"state": fold.start, "count": lit(0).cast("long")}
    state_reader = spark.read.schema(
        fold_blocks(blocks.withColumns(initial_state)).schema
    )
    Folder(spark, f"{scratch_path}/states").create()
    for block_index in Folder(spark, f"{scratch_path}/blocks").numbers("turn="):
        current_blocks = spark.read.schema(blocks.drop("turn").schema).parquet(
            f"{scratch_path}/blocks/turn={block_index}"
        )
        current_blocks = (
            current_blocks.join(
                state_reader.parquet(f"{scratch_path}/states/turn={block_index - 1}"),
                keys,
            )
            if block_index
            else current_blocks.withColumns(initial_state)
        )
        fold_blocks(current_blocks).write.parquet(
            f"{scratch_path}/states/turn={block_index}"
        )
    all_states = state_reader.parquet(f"{scratch_path}/states")
    return all_states.groupBy(*keys).agg(
        max_by("state", "count").alias("state"), F.max("count").alias("count")
    )
