"""Bot detection based on clients' payment behaviour."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    log,
    log1p,
    try_divide,
    unix_millis,
    when,
)

from girowatch.functions.times import MINUTE, period_start
from girowatch.models import classifier
from girowatch.models.features import as_feature, is_at_night, log_amount
from girowatch.operators.balances import is_credit, explode_legs
from girowatch.operators.joins import lookup_join
from girowatch.operators.tuning import get_latest_labels
from girowatch.sources.scratch import materialize

REG_PARAM = 0.002

# Small payments are about 10 euros or less; rapid payments are under 3 seconds apart on average.
_SMALL_AMOUNT_MAGNITUDE = 2.4
_RAPID_MILLIS_PER_PAYMENT = 3000


def _build_feature_aggregates() -> dict[str, Column]:
    """Build the feature expressions that aggregate a client's per-minute activity."""
    sent, span_millis = col("sent"), col("spread")
    total_sent = F.sum(sent)
    # Resent duplicates share a timestamp, so their time span is zero and they do not count as rapid.
    rapid_count = F.sum(
        when((span_millis > 0) & (span_millis < _RAPID_MILLIS_PER_PAYMENT * sent), sent)
    )
    return {
        "activity": log1p(total_sent),
        "popularity": log1p(F.sum("received")),
        "payments_per_minute": log(try_divide(total_sent, count_if(sent > 0))),
        "busiest_minute": log1p(F.max(sent)),
        "rapid_payments": log1p(rapid_count),
        "rapid_share": try_divide(rapid_count, total_sent),
        "night_share": try_divide(F.sum(when(is_at_night(), sent)), total_sent),
        "petty_share": try_divide(F.sum("petty"), total_sent),
        "usual_size": try_divide(F.sum("magnitudes"), total_sent),
    }


def extract_bot_features(transfers: DataFrame) -> DataFrame:
    """Return one feature row per client that sent or received a transfer."""
    legs = explode_legs(
        transfers.select(
            "ts", "debtor", "credit", "amount", log_amount().alias("magnitude")
        )
    )
    is_debit = ~is_credit()
    minute_stats = legs.groupBy(
        "client", when(is_debit, period_start("ts", MINUTE)).alias("ts")
    ).agg(
        count_if(is_debit).alias("sent"),
        count_if(~is_debit).alias("received"),
        count_if(is_debit & (col("magnitude") < _SMALL_AMOUNT_MAGNITUDE)).alias(
            "petty"
        ),
        F.sum(when(is_debit, col("magnitude"))).alias("magnitudes"),
        (F.max(unix_millis("ts")) - F.min(unix_millis("ts"))).alias("spread"),
    )
    return minute_stats.groupBy("client").agg(
        *(
            as_feature(expr).alias(name)
            for name, expr in _build_feature_aggregates().items()
        )
    )


def _get_bot_labels(user_reviews: DataFrame) -> DataFrame:
    return get_latest_labels(user_reviews, ["user_name"], "is_bot").withColumnRenamed(
        "user_name", "client"
    )


def train_bot_model(
    features: DataFrame, user_reviews: DataFrame, model_path: str
) -> None:
    """Train on the reviewed clients and save the model."""
    training_df = features.join(_get_bot_labels(user_reviews), "client")
    classifier.train(
        materialize(training_df),
        features.drop("client").columns,
        "is_bot",
        model_path,
        REG_PARAM,
    )


def score_bots(features: DataFrame, model_path: str) -> DataFrame:
    """Score each client with a saved model; a higher ``score`` means the client is more likely a bot."""
    return classifier.apply(
        features, features.drop("client").columns, model_path
    ).select("client", "score")


def backtest_bot_model(
    transfers: DataFrame, user_reviews: DataFrame, cutoff: datetime, output: str
) -> DataFrame:
    """Train on the reviews before the cutoff and score every client. Writes ``model`` and ``quality``.

    The model is evaluated on clients first reviewed at or after the cutoff.
    """
    features = materialize(extract_bot_features(transfers))
    training_reviews = user_reviews.where(col("reviewed_at") < cutoff)
    train_bot_model(features, training_reviews, f"{output}/model")
    scores = materialize(score_bots(features, f"{output}/model"))
    held_out_reviews = lookup_join(
        user_reviews,
        training_reviews.select("user_name").distinct(),
        ["user_name"],
        "anti",
    )
    held_out = scores.join(_get_bot_labels(held_out_reviews), "client")
    classifier.evaluate_scores(held_out, "is_bot").write.parquet(f"{output}/quality")
    return scores
