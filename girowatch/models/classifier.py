"""Train, save, apply and evaluate a binary classifier."""

from collections.abc import Sequence

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, try_divide, zeroifnull

from girowatch.errors import ConvergenceError
from girowatch.operators.ordered import running, total
from girowatch.sources.scratch import materialize

# Scores are rounded to this many decimals to mask floating-point noise from nondeterministic summation order.
SCORE_DECIMALS = 6

MAX_ITERATIONS = 2000

_NEWTON_MAX_ITER = 25
_PRIOR_WEIGHT = 0.001


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(array(*feature_cols).cast("array<double>"))
    )


def train(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    model_path: str,
    reg_param: float,
) -> None:
    """Fit a logistic regression on a boolean label and save it to ``model_path``, which must not exist yet.

    Low-weight synthetic examples of both classes are added, so training works before analysts have labelled both.
    """
    weighted_df = training_df.select(
        *feature_cols,
        col(label_col).cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    prior_df = training_df.sparkSession.range(4, numPartitions=1).selectExpr(
        *(f"id div 2 AS {name}" for name in feature_cols),
        "id % 2 AS label",
        f"{_PRIOR_WEIGHT}D AS weight",
    )
    PipelineModel(
        [
            _fit(
                _with_feature_vector(weighted_df.unionByName(prior_df), feature_cols),
                reg_param,
            )
        ]
    ).save(model_path)


def _fit(training_df: DataFrame, reg_param: float) -> Model:
    """Try Newton's method (few passes, but may oscillate on small data), then fall back to L-BFGS (always descends)."""
    newton_max_iter = min(_NEWTON_MAX_ITER, MAX_ITERATIONS)
    params = {"regParam": reg_param, "weightCol": "weight"}
    newton_model = GeneralizedLinearRegression(
        family="binomial", maxIter=newton_max_iter, **params
    ).fit(training_df)
    if newton_model.summary.numIterations < newton_max_iter:
        return newton_model
    lbfgs_model = LogisticRegression(
        standardization=False, maxIter=MAX_ITERATIONS, **params
    ).fit(training_df)
    if lbfgs_model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the weights were still changing after {MAX_ITERATIONS} iterations"
        )
    return lbfgs_model


def apply(df: DataFrame, feature_cols: Sequence[str], model_path: str) -> DataFrame:
    """Load a saved model and add its predicted ``score``, between 0 and 1."""
    predictions = PipelineModel.load(model_path).transform(
        _with_feature_vector(df, feature_cols)
    )
    score = (
        vector_to_array(col("probability"))[1]
        if "probability" in predictions.columns
        else col("prediction")
    )
    return predictions.select(
        *df.columns, F.round(score, SCORE_DECIMALS).alias("score")
    )


def evaluate_scores(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with ``positives``, ``negatives`` and ``roc_auc``. The AUC is null unless both classes occur."""
    positives = col("positives")
    negatives = col("negatives")
    counts_by_score = scored_df.groupBy("score").agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    totals = running(
        materialize(counts_by_score), [], ["score"], negatives_so_far=total("negatives")
    ).agg(
        zeroifnull(F.sum(positives)).alias("positives"),
        zeroifnull(F.sum(negatives)).alias("negatives"),
        F.sum(positives * (col("negatives_so_far") - negatives / 2)).alias("wins"),
    )
    roc_auc = try_divide("wins", positives.cast("double") * negatives)
    return totals.select(positives, negatives, roc_auc.alias("roc_auc"))
