"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql.functions import col

from girowatch.operators import flows
from girowatch.operators.balances import running_balances
from girowatch.operators.joins import lookup_join
from girowatch.operators.patterns import pass_throughs
from girowatch.plans.bank import BankDataset
from girowatch.session import input_bytes
from girowatch.streaming.run import StreamRun
from tests.support import (
    assert_rows,
    timestamp_at,
    get_final_plan,
    assign_log_offsets,
    settings,
    collect_task_metrics,
    make_transfer,
    write_bank_tables,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def get_max_method_size(df) -> int:
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(
        stages.apply(index)._3().maxMethodCodeSize() for index in range(stages.size())
    )


def test_rollup_scales_debtor_partitions_with_input_size(spark, tmp_path, monkeypatch):
    records = assign_log_offsets(make_transfer(f"payer {n}") for n in range(2000))
    transfers_df = BankDataset(
        spark, write_bank_tables(tmp_path, transfer_log=records)
    ).transfers()
    monkeypatch.setattr(
        flows, "_ROLLUP_BYTES_PER_TASK", input_bytes(transfers_df) // 10, raising=False
    )
    day = timestamp_at(0).date()
    groups = [
        ("location_day", "Lyon", day),
        ("location", "Lyon", None),
        ("day", None, day),
        ("total", None, None),
    ]
    expected = [(*group, 2000, 20000.0, 2000, 0) for group in groups]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        task_metrics = collect_task_metrics(
            spark,
            lambda: assert_rows(
                flows.volume_by_location_and_day(transfers_df), expected
            ),
        )
    assert (
        0 < max(task.shuffleReadMetrics().recordsRead() for task in task_metrics) < 400
    )


def get_skewed_lookup_plan(ids_df) -> str:
    facts_df = ids_df.selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS value"
    )
    lookup_df = (
        ids_df.sparkSession.range(5000).groupBy((col("id") % 500).alias("key")).count()
    )
    return get_final_plan(
        lookup_join(facts_df, lookup_df, ["key"]).groupBy("key").max("value", "count")
    )


def test_non_broadcast_lookup_uses_skew_join_in_batch_and_streaming(spark, tmp_path):
    spark.range(60_000, numPartitions=8).write.parquet(str(tmp_path / "numbers"))
    with settings(spark, LARGE_TABLE_CONF), StreamRun(
        spark, str(tmp_path / "progress")
    ) as run:
        plans = [get_skewed_lookup_plan(spark.read.parquet(str(tmp_path / "numbers")))]
        stream_df = spark.readStream.schema("id bigint").parquet(
            str(tmp_path / "numbers")
        )
        run.start(
            "lookup",
            stream_df,
            lambda batch_df, _: plans.append(get_skewed_lookup_plan(batch_df)),
            outputs=[],
        )
    assert ["skew=true" in plan for plan in plans] == [True, True]


def test_lookup_join_matches_keys_of_different_types(spark):
    int_keys_df = spark.range(5).selectExpr("int(id) AS key")
    long_keys_df = spark.range(5).toDF("key")
    assert lookup_join(int_keys_df, long_keys_df, ["key"]).count() == 5


@pytest.mark.parametrize("operator", [running_balances, pass_throughs])
def test_search_over_many_slice_boundaries_stays_below_jit_limit(
    spark, split_keys, operator
):
    transfers_df = spark.range(40_000).selectExpr(
        "id AS log_offset",
        "0 AS log_partition",
        "timestamp_millis(id * 7919) AS ts",
        "double(id) AS amount",
        "string(id % 2) AS debtor",
        "string(id % 3) AS credit",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        result_df = operator(transfers_df)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_method_size(result_df) < JIT_METHOD_SIZE_LIMIT
