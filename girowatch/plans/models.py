"""Models trained on earlier data and evaluated on later data."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from girowatch.models.anomaly import score_anomalies
from girowatch.models.bots import backtest_bot_model
from girowatch.models.forecast import backtest_forecast
from girowatch.models.fraud import backtest_fraud_model
from girowatch.models.segments import segment_clients
from girowatch.plans.bank import BankDataset

FRAUD_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)
BOT_REVIEW_CUTOFF = datetime(2024, 4, 29, tzinfo=UTC)
FIRST_FORECAST_DAY = date(2024, 4, 1)


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = FRAUD_CUTOFF,
) -> DataFrame:
    """Train a fraud model on analyst labels from before the cutoff and score each later transfer."""
    bank = BankDataset(spark, data_dir, out_dir)
    reviews = bank.table("transfer_reviews")
    return backtest_fraud_model(
        bank.transfers(), bank.user_records(), reviews, cutoff, bank.out("fraud")
    )


def bot_score_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = BOT_REVIEW_CUTOFF,
) -> DataFrame:
    """Train a bot detection model on users reviewed before the cutoff and score every client."""
    bank = BankDataset(spark, data_dir, out_dir)
    return backtest_bot_model(
        bank.transfers(), bank.table("user_reviews"), cutoff, bank.out("bots")
    )


def user_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster clients by incoming and outgoing payment behaviour so alerts can be tuned per segment."""
    bank = BankDataset(spark, data_dir, out_dir)
    return segment_clients(bank.transfers(), bank.out("segment_model"))


def location_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = FIRST_FORECAST_DAY,
) -> DataFrame:
    """Forecast two weeks of daily transfer counts per location as a baseline for spike detection."""
    bank = BankDataset(spark, data_dir, out_dir)
    return backtest_forecast(bank.transfers(), first_day, bank.out("forecast_errors"))


def transfer_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score per transfer from its payer's amounts, hours, locations and payees."""
    bank = BankDataset(spark, data_dir)
    return score_anomalies(bank.transfers(), bank.users())
