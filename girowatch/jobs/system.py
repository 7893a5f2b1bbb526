"""End-to-end pipeline that publishes input files to the logs and computes alerts and balances."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    nullifzero,
    zeroifnull,
)

from girowatch.jobs.publishing import publish_transfer_files, publish_user_files
from girowatch.operators.lines import TimeField, has_event_time
from girowatch.sources.text_files import as_lines
from girowatch.streaming.alerts import watch_big_amounts, watch_bursts, watch_locations
from girowatch.streaming.balances import keep_balances
from girowatch.streaming.run import StreamRun


def run_pipeline(
    spark: SparkSession,
    user_files: DataFrame | str,
    transfer_files: DataFrame | str,
    output_path: str,
    checkpoint_path: str,
    quarantine_path: str | None = None,
    time: TimeField | None = None,
) -> DataFrame:
    """Publish new files, update all alerts and balances, and return one summary row per client.

    Safe to rerun after a failure or with additional files; no file is applied twice. Burst detection requires
    event time (see ``time`` in ``publish_transfer_files``). If the input has none, ``burst_alerts`` is null for
    clients without earlier bursts.
    """
    users = publish_user_files(
        spark, user_files, f"{output_path}/user_log", quarantine_path, new_only=True
    )
    lines = as_lines(spark, transfer_files)
    transfers = publish_transfer_files(
        spark,
        lines,
        f"{output_path}/transfer_log",
        quarantine_path,
        new_only=True,
        time=time,
    )
    # Published records have no missing fields, so only the balance job may still need to quarantine any.
    with StreamRun(spark, checkpoint_path) as alert_run, StreamRun(
        spark, checkpoint_path, quarantine_path
    ) as balance_run:
        balance_view = keep_balances(
            balance_run,
            transfers.path,
            f"{output_path}/balance_view",
            f"{output_path}/balance_log",
        )
        alerts = {
            "big_alerts": watch_big_amounts(
                alert_run, transfers.path, f"{output_path}/big_amount_alerts"
            ),
            "burst_alerts": watch_bursts(
                alert_run, transfers.path, f"{output_path}/burst_alerts"
            ),
            "location_alerts": watch_locations(
                alert_run,
                transfers.path,
                users.path,
                f"{output_path}/enriched_transfers",
                f"{output_path}/location_alerts",
            ),
        }
    summary = _summarize_clients(
        transfers.read(),
        balance_view.read(),
        {name: table.read() for name, table in alerts.items()},
    )
    return (
        summary
        if has_event_time(lines, time)
        else summary.withColumn("burst_alerts", nullifzero("burst_alerts"))
    )


def _summarize_clients(
    transfer_log: DataFrame, balances: DataFrame, alerts: dict[str, DataFrame]
) -> DataFrame:
    """Aggregate alert counts by type and the balance for every party to a transfer, in a single shuffle."""
    fact_dfs = [
        transfer_log.select(
            explode(array("payload.debtor", "payload.credit")).alias("client")
        ),
        balances.select("client", "amount"),
        *(
            df.select(col("rec_key").alias("client"), lit(True).alias(name))
            for name, df in alerts.items()
        ),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), fact_dfs
    )
    return combined.groupBy("client").agg(
        *(count(name).alias(name) for name in alerts),
        zeroifnull(F.sum("amount")).cast("double").alias("balance"),
    )
