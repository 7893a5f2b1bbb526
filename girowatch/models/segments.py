"""Segment clients by their outgoing and incoming payment activity."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, log1p, when

from girowatch.errors import ConvergenceError
from girowatch.functions.money import is_payment
from girowatch.operators.balances import is_credit, explode_legs
from girowatch.sources.scratch import store

TURNOVER_COLUMNS = ("sent_count", "sent_total", "received_count", "received_total")

MAX_ITERATIONS = 1000


def compute_turnover(transfers: DataFrame) -> DataFrame:
    """Compute the count and total amount of payments sent and received by each client."""
    amount = col("amount")
    return (
        explode_legs(transfers.where(is_payment()))
        .groupBy("client")
        .agg(
            count_if(~is_credit()).alias("sent_count"),
            F.sum(when(is_credit(), 0.0).otherwise(-amount)).alias("sent_total"),
            count_if(is_credit()).alias("received_count"),
            F.sum(when(is_credit(), amount).otherwise(0.0)).alias("received_total"),
        )
    )


def _with_feature_vector(turnover: DataFrame) -> DataFrame:
    return turnover.withColumn(
        "point", array_to_vector(array(*map(log1p, TURNOVER_COLUMNS)))
    )


def assign_segments(turnover: DataFrame, model: PipelineModel) -> DataFrame:
    """Assign each row from ``compute_turnover`` to the ``segment`` with the nearest centroid."""
    return model.transform(_with_feature_vector(turnover)).select(
        *turnover.columns, "segment"
    )


def segment_clients(
    transfers: DataFrame, model_path: str, num_segments: int = 8
) -> DataFrame:
    """Cluster clients with k-means on standardized log turnover, and save the fitted scaler and centroids."""
    turnover = store(compute_turnover(transfers), size=count("*"))
    if not turnover.figures["size"]:
        return turnover.rows.withColumn("segment", lit(0))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=num_segments,
        predictionCol="segment",
        maxIter=MAX_ITERATIONS,
        tol=0.01,
        seed=1,
    )
    pipeline_model = Pipeline(stages=[scaler, kmeans]).fit(
        _with_feature_vector(turnover.rows)
    )
    if pipeline_model.stages[-1].summary.numIter >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the centres were still moving after {MAX_ITERATIONS} iterations"
        )
    pipeline_model.save(model_path)
    return assign_segments(turnover.rows, pipeline_model)
