"""Tests that evaluate the models on held-out data."""

import math
from datetime import timedelta

import pytest
from girowatch.models.forecast import forecast_volumes
from girowatch.plans import models
from tests.brute_force import roc_auc
from tests.support import rows, select


def scores_by_position(scores) -> dict[tuple, float]:
    return {
        row[:2]: row[2]
        for row in rows(scores.select("log_offset", "log_partition", "score"))
    }


def fraud_auc(scores: dict[tuple, float], data_dir: str) -> float:
    labels = select(data_dir, "SELECT * FROM verdicts")
    return roc_auc([(scores[row[:2]], row[2]) for row in labels if row[:2] in scores])


def test_fraud_model_meets_holdout_auc_threshold_and_reports_auc(
    spark, large_dir, tmp_path
):
    scores = scores_by_position(
        models.fraud_score_model(spark, large_dir, str(tmp_path))
    )
    holdout_positions = select(
        large_dir,
        f"SELECT log_offset, log_partition FROM transfers WHERE ts >= '{models.FRAUD_CUTOFF}'",
    )
    assert scores.keys() == set(holdout_positions)
    assert fraud_auc(scores, large_dir) >= 0.8
    reported_auc = (
        spark.read.parquet(str(tmp_path / "fraud" / "quality")).first().roc_auc
    )
    assert reported_auc == pytest.approx(fraud_auc(scores, large_dir))


def test_bot_model_meets_holdout_auc_threshold_and_reports_auc(
    spark, large_dir, tmp_path
):
    scores = dict(rows(models.bot_score_model(spark, large_dir, str(tmp_path))))
    holdout_sql = f"""
        SELECT user_name, last(is_bot ORDER BY reviewed_at, is_bot) FILTER (is_bot IS NOT NULL) AS verdict
        FROM user_reviews GROUP BY user_name
        HAVING min(reviewed_at) >= '{models.BOT_REVIEW_CUTOFF}' AND verdict IS NOT NULL
    """
    auc = roc_auc(
        [
            (scores[name], label)
            for name, label in select(large_dir, holdout_sql)
            if name in scores
        ]
    )
    assert auc >= 0.8
    assert spark.read.parquet(
        str(tmp_path / "bots" / "quality")
    ).first().roc_auc == pytest.approx(auc)


def test_forecast_beats_seasonal_naive_baseline_and_reports_both_errors(
    spark, large_dir, tmp_path
):
    daily_volumes = select(
        large_dir, "SELECT location, event_day, count(*) FROM described GROUP BY ALL"
    )
    counts = {row[:2]: row[2] for row in daily_volumes}
    model_error = baseline_error = 0.0
    for location, day, actual, forecast in rows(
        models.location_volume_forecast(spark, large_dir, str(tmp_path))
    ):
        assert actual == counts.get((location, day), 0)
        baseline_day = day - timedelta(
            weeks=(day - models.FIRST_FORECAST_DAY).days // 7 + 1
        )
        model_error += (math.sqrt(forecast) - math.sqrt(actual)) ** 2
        baseline_error += (
            math.sqrt(counts.get((location, baseline_day), 0)) - math.sqrt(actual)
        ) ** 2
    assert model_error < baseline_error
    assert tuple(
        spark.read.parquet(str(tmp_path / "forecast_errors")).first()
    ) == pytest.approx((model_error, baseline_error))


def test_forecast_repeats_stable_weekly_pattern_without_data_leakage(spark):
    first_day = models.FIRST_FORECAST_DAY
    weekly_pattern = [9, 9, 9, 9, 16, 4, 0]
    training_rows = [
        ("Lyon", first_day + timedelta(day), weekly_pattern[day % 7])
        for day in range(-17, 0)
        if weekly_pattern[day % 7]
    ]
    holdout_rows = [("Lyon", first_day, 5000), ("Metz", first_day, 5000)]
    volumes = spark.createDataFrame(
        training_rows + holdout_rows, "location string, event_day date, actual bigint"
    )
    forecast = sorted(
        rows(forecast_volumes(volumes, first_day).select("event_day", "forecast"))
    )
    assert [value for _, value in forecast] == pytest.approx(weekly_pattern * 2)


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    scores = scores_by_position(models.transfer_anomaly_score(spark, sample_dir))
    assert scores.keys() == set(
        select(sample_dir, "SELECT log_offset, log_partition FROM transfers")
    )
    assert all(0 <= score < 1 for score in scores.values())
    assert fraud_auc(scores, sample_dir) >= 0.7
