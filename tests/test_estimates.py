"""Tests that sketch estimates stay within their stated error bounds."""

import random
from collections import Counter

from girowatch.operators.sketches import estimate_distinct_payers
from girowatch.plans.reports import (
    approx_amount_quantiles,
    approx_distinct_payers,
    approx_rolling_active_users,
    stream_heavy_keys,
)
from girowatch.streaming.heavy_keys import track_heavy_hitters
from girowatch.streaming.run import StreamRun
from tests.support import (
    append_table_file,
    delete_last_commits,
    assign_log_offsets,
    rows,
    select,
    make_transfer,
)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_heavy_hitters(report, counts: Counter, share: float, error: float) -> None:
    total = counts.total()
    estimates = {key: estimate for key, estimate, _ in rows(report)}
    assert {row[2] for row in rows(report)} == {total}
    assert {
        key for key, count in counts.items() if count >= share * total
    } <= estimates.keys()
    assert all(counts[key] >= (share - error) * total for key in estimates)
    assert all(
        0 <= counts[key] - estimate <= error * total
        for key, estimate in estimates.items()
    )


def test_distinct_payer_estimate_is_within_tolerance_at_high_cardinality(spark):
    transfers = spark.range(600_000).selectExpr(
        "'Shop' AS credit", "string(id % 200000) AS debtor"
    )
    assert is_within_tolerance(
        estimate_distinct_payers(transfers).first().payers, 200_000
    )


def test_heavy_hitter_error_bounds_hold_with_far_more_keys_than_counters(
    spark, tmp_path
):
    rng, counts = random.Random(5), Counter()
    for batch_id, hot_keys in enumerate(
        (["early", "steady"], ["steady", "middle"], ["steady", "late"])
    ):
        keys = [
            rng.choice([*hot_keys, *(f"{rng.randrange(80)}" for _ in range(3))])
            for _ in range(400)
        ]
        log_path = append_table_file(
            tmp_path,
            "transfer_log",
            assign_log_offsets(
                (make_transfer(credit=key) for key in keys), counts.total()
            ),
        )
        counts.update(keys)
        if batch_id == 2:
            delete_last_commits(tmp_path / "progress")
        with StreamRun(spark, str(tmp_path / "progress")) as run:
            reports = track_heavy_hitters(
                run, log_path, str(tmp_path / "reports"), share=0.1, error=0.05
            )
        assert_heavy_hitters(reports.read_last(), counts, share=0.1, error=0.05)
    assert (
        max(
            len(state.counters)
            for state in spark.read.parquet(run.memory("heavy_keys")).collect()
        )
        <= 20
    )
