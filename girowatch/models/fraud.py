"""Score transfers for fraud using point-in-time features of the payer and payee."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    log1p,
    nullif,
    rint,
    try_divide,
    unix_millis,
    when,
    xxhash64,
)

from girowatch.functions.money import exceeds_threshold
from girowatch.models import classifier
from girowatch.models.features import as_feature, is_at_night, log_amount
from girowatch.operators.alerts import BIG_AMOUNT_THRESHOLD
from girowatch.operators.balances import is_credit, explode_legs
from girowatch.operators.joins import IS_POINT, union_points_and_events
from girowatch.operators.ordered import latest, previous, running, total
from girowatch.operators.tuning import get_fraud_labels
from girowatch.schemas import EVENT_ORDER, POSITION_COLUMNS
from girowatch.sources.scratch import materialize

REG_PARAM = 0.001

# Log amounts are summed as fixed-point integers, so running sums do not depend on how a client's rows are partitioned.
_LOG_AMOUNT_SCALE = 10_000
# Sentinel city for tombstones. A deletion must override earlier cities, and a null would be skipped.
_NO_CITY = 0


def _seconds_since(timestamp_col: str) -> Column:
    return (unix_millis("ts") - unix_millis(timestamp_col)) / 1000


def _is_away() -> Column:
    return col("place") != col("home")


def _payer_features() -> dict[str, Column]:
    return {
        "above_payer_habit": col("magnitude")
        - try_divide("sent_magnitudes", "sent") / _LOG_AMOUNT_SCALE,
        "payer_experience": log1p("sent"),
        "paid_seconds_ago": _seconds_since("last_sent_at") < 10,
        "paid_minutes_ago": _seconds_since("last_sent_at") < 600,
        "changed_place": col("place") != col("last_place"),
        "forwards_receipt": (_seconds_since("last_received_at") < 86400)
        & (F.abs(col("magnitude") - col("last_receipt")) < 0.2),
        "payer_away": _is_away(),
        "payer_unknown": isnull("home"),
    }


def _payee_features() -> dict[str, Column]:
    """Build the payee features, plus transfer-level features because the credit leg keeps the original amount."""
    return {
        "size": col("magnitude"),
        **{
            f"above_{threshold:.0f}": exceeds_threshold(threshold)
            for threshold in (10, 1000, 5000, BIG_AMOUNT_THRESHOLD)
        },
        "whole_euros": col("amount") == rint("amount"),
        "at_night": is_at_night(),
        "payee_experience": log1p("received"),
        "payee_away": _is_away(),
        "payee_unknown": isnull("home"),
    }


def build_legs_with_history(transfers: DataFrame, user_records: DataFrame) -> DataFrame:
    """Return both legs of each transfer, enriched with the client's history as of the transfer time.

    A client's locations are only compared for equality, so they are shuffled as 64-bit hashes.
    """
    location_hash = xxhash64("location").alias("place")
    legs = explode_legs(
        transfers.select(
            *EVENT_ORDER,
            "debtor",
            "credit",
            "amount",
            location_hash,
            log_amount().alias("magnitude"),
        )
    )
    legs = legs.withColumn("pays", ~is_credit()).drop("leg")
    city_hash = when(isnull("city"), _NO_CITY).otherwise(xxhash64("city")).alias("city")
    is_debit = col("pays")
    with_history = running(
        union_points_and_events(
            legs,
            user_records.select(
                col("rec_key").alias("client"), *EVENT_ORDER, city_hash
            ),
        ),
        ["client"],
        ["ts", IS_POINT, *POSITION_COLUMNS, "pays"],
        home=latest("city"),
        sent=total(is_debit.cast("int")),
        received=total((~is_debit).cast("int")),
        sent_magnitudes=total(
            when(is_debit, (col("magnitude") * _LOG_AMOUNT_SCALE).cast("long"))
        ),
        last_sent_at=previous(when(is_debit, col("ts"))),
        last_place=previous(when(is_debit, col("place"))),
        last_received_at=previous(when(~is_debit, col("ts"))),
        last_receipt=previous(when(~is_debit, col("magnitude"))),
    )
    return with_history.where(IS_POINT).withColumn(
        "home", nullif("home", lit(_NO_CITY))
    )


def build_fraud_features(legs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Aggregate ``build_legs_with_history`` output into one feature row per transfer, keeping ``passthrough_cols``."""
    features_by_leg = (
        (col("pays"), _payer_features()),
        (~col("pays"), _payee_features()),
    )
    return legs.groupBy(*EVENT_ORDER, *passthrough_cols).agg(
        *(
            F.max(when(leg_condition, as_feature(expr))).alias(name)
            for leg_condition, features in features_by_leg
            for name, expr in features.items()
        )
    )


def _feature_names(features: DataFrame) -> list[str]:
    return [name for name in features.columns if name not in (*EVENT_ORDER, "is_fraud")]


def _scores(features: DataFrame, model_path: str) -> DataFrame:
    return classifier.apply(features, _feature_names(features), model_path).select(
        *POSITION_COLUMNS, "score"
    )


def score_fraud(
    transfers: DataFrame, user_records: DataFrame, model_path: str, since: datetime
) -> DataFrame:
    """Score transfers at or after ``since`` with a saved model; a higher score means fraud is more likely."""
    return _scores(
        build_fraud_features(
            build_legs_with_history(transfers, user_records).where(col("ts") >= since)
        ),
        model_path,
    )


def backtest_fraud_model(
    transfers: DataFrame,
    user_records: DataFrame,
    transfer_reviews: DataFrame,
    cutoff: datetime,
    output: str,
) -> DataFrame:
    """Train on the transfers and labels before the cutoff, and score every transfer at or after it.

    Writes ``model``, and ``quality`` with metrics evaluated against the labels of the scored transfers.
    """
    in_test_period = col("ts") >= cutoff
    training_labels = get_fraud_labels(
        transfer_reviews.where(col("reviewed_at") < cutoff)
    )
    legs = build_legs_with_history(transfers, user_records).join(
        training_labels, list(POSITION_COLUMNS), "left"
    )
    features = materialize(
        build_fraud_features(
            legs.where(in_test_period | isnotnull("is_fraud")), "is_fraud"
        )
    )
    classifier.train(
        features.where(~in_test_period),
        _feature_names(features),
        "is_fraud",
        f"{output}/model",
        REG_PARAM,
    )
    scores = materialize(_scores(features.where(in_test_period), f"{output}/model"))
    held_out = scores.join(get_fraud_labels(transfer_reviews), list(POSITION_COLUMNS))
    classifier.evaluate_scores(held_out, "is_fraud").write.parquet(f"{output}/quality")
    return scores
