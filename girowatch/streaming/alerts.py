"""Streaming jobs for the alert rules. Each takes a run, input paths and output paths, and returns its output table."""

from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from girowatch.functions.money import exceeds_threshold
from girowatch.functions.times import DAY, HOUR, to_micros, period_start, utc_day
from girowatch.operators.alerts import (
    BIG_AMOUNT_THRESHOLD,
    BURST_MIN_OPERATIONS,
    BURST_WINDOW,
    filter_location_mismatches,
    big_amounts,
    is_location_mismatch,
    rule_matches,
)
from girowatch.operators.enrich import enrich, enrich_as_of, with_user, with_user_as_of
from girowatch.operators.joins import lookup_join
from girowatch.operators.records import drop_null_keys
from girowatch.schemas import (
    ENVELOPE,
    EVENT_ORDER,
    FLAT_TRANSFER,
    POSITION_COLUMNS,
    TRANSFER,
    TRANSFER_WITH_USER,
    USER,
)
from girowatch.session import shuffles_sized_for
from girowatch.sources.hours import Hours
from girowatch.sources.scratch import materialize
from girowatch.sources.tables import AT_TS, AppendTable, HistoryTable, KeyedTable
from girowatch.streaming.inputs import (
    timed_transfer_input,
    transfer_input,
    user_record_input,
)
from girowatch.streaming.revision import RecomputeSpec, Stretches, spans
from girowatch.streaming.run import StreamRun
from girowatch.streaming.users import await_user_table
from girowatch.streaming.window_counts import (
    WINDOW_COUNTS_SCHEMA,
    count_per_window,
    upsert_burst_alerts,
    with_previous_counts,
)


def enriched_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a table of transfers joined to their users, used for both enriched transfers and location alerts."""
    id_fields = [ENVELOPE[name] for name in (*POSITION_COLUMNS, "rec_key")]
    return AppendTable(spark, path, StructType([*id_fields, *TRANSFER_WITH_USER]))


def archive_by_day(run: StreamRun, transfer_log: str, archive_path: str) -> AppendTable:
    """Archive valid transfers to a flat table, partitioning each batch by UTC event date."""

    def with_event_day(transfers: DataFrame) -> DataFrame:
        return transfers.select(
            *POSITION_COLUMNS,
            "ts",
            utc_day().alias("event_day"),
            "rec_key",
            *TRANSFER.names,
        )

    return run.append(
        "archive",
        transfer_input(transfer_log),
        with_event_day,
        archive_path,
        partition_by=["event_day"],
    )


def watch_big_amounts(
    run: StreamRun,
    transfer_log: str,
    alerts: str,
    threshold: float = BIG_AMOUNT_THRESHOLD,
) -> AppendTable:
    """Append every transfer above the threshold to an alert table."""
    return run.append(
        "big_amounts",
        transfer_input(transfer_log),
        lambda batch: big_amounts(batch, threshold),
        alerts,
    )


def watch_bursts(
    run: StreamRun,
    transfer_log: str,
    alerts: str,
    window: timedelta = BURST_WINDOW,
    minimum: int = BURST_MIN_OPERATIONS,
) -> KeyedTable:
    """Upsert a burst alert as soon as a user reaches ``minimum`` operations in a window.

    Windows accept late records indefinitely, without keeping state on the executors. Transfers whose timestamp is
    only their file's ingestion time are not counted.
    """
    schema = "rec_key string, window_start timestamp, window_end timestamp, operations bigint"
    table = KeyedTable(run.spark, alerts, schema, keys=["rec_key", "window_start"])
    counts = HistoryTable(run.spark, run.memory("bursts"), WINDOW_COUNTS_SCHEMA)

    def process_batch(batch_id: int, transfers: DataFrame) -> None:
        counts.append(batch_id, count_per_window(transfers, window))
        upsert_burst_alerts(counts, table, batch_id, window, minimum)

    run.each_batch(
        "bursts", [timed_transfer_input(transfer_log)], process_batch, [table]
    )
    return table


def maintain_enriched(
    run: StreamRun,
    transfer_log: str,
    user_log: str,
    enriched_path: str,
    alerts: str | None = None,
) -> AppendTable:
    """Append each transfer joined to its current user record, and write location mismatches to ``alerts`` if given.

    Each batch joins against the current snapshot of the user table. Later user updates do not change earlier output.
    """
    users = await_user_table(run, user_log)
    output_table = enriched_table(run.spark, enriched_path)
    alert_tables = [] if alerts is None else [enriched_table(run.spark, alerts)]

    def process_batch(batch_id: int, transfers: DataFrame) -> None:
        enriched = enrich(drop_null_keys(transfers), users.read())
        with shuffles_sized_for(enriched):
            output_table.append(batch_id, enriched)
        for table in alert_tables:
            table.append(
                batch_id, filter_location_mismatches(output_table.read([batch_id]))
            )

    run.each_batch(
        "enriched",
        [transfer_input(transfer_log)],
        process_batch,
        [output_table, *alert_tables],
    )
    return output_table


def watch_locations(
    run: StreamRun, transfer_log: str, user_log: str, enriched_path: str, alerts: str
) -> AppendTable:
    """Join each transfer to its current user record, and alert if it was made outside that user's city."""
    maintain_enriched(run, transfer_log, user_log, enriched_path, alerts)
    return enriched_table(run.spark, alerts)


def maintain_enriched_as_of(
    run: StreamRun, transfer_log: str, user_log: str, enriched_path: str
) -> KeyedTable:
    """Maintain a table of transfers joined to their user record as of the transfer's event time.

    A late-arriving user record corrects the transfers from its event time onward.
    """
    schema = StructType([*ENVELOPE, *TRANSFER_WITH_USER]).add("user_ts", "timestamp")
    table = KeyedTable(
        run.spark, enriched_path, schema, keys=EVENT_ORDER, dated_by=AT_TS
    )
    return _maintain_user_join(
        run,
        "enriched_as_of",
        transfer_log,
        FLAT_TRANSFER,
        user_log,
        enrich_as_of,
        table,
    )


def watch_locations_as_of(
    run: StreamRun, transfer_log: str, user_log: str, alerts: str
) -> KeyedTable:
    """Maintain a table of transfers made outside the user's city as of the transfer's event time.

    A late-arriving user record raises or retracts alerts for the transfers from its event time onward.
    """

    def find_location_mismatches(
        transfers: DataFrame, user_records: DataFrame
    ) -> DataFrame:
        return with_user_as_of(transfers, user_records).where(is_location_mismatch())

    transfer_schema = StructType([*ENVELOPE, TRANSFER["amount"], TRANSFER["location"]])
    alert_schema = StructType(list(transfer_schema)).add("user_city", "string")
    table = KeyedTable(
        run.spark, alerts, alert_schema, keys=EVENT_ORDER, dated_by=AT_TS
    )
    return _maintain_user_join(
        run,
        "locations_as_of",
        transfer_log,
        transfer_schema,
        user_log,
        find_location_mismatches,
        table,
    )


def _maintain_user_join(
    run: StreamRun,
    name: str,
    transfer_log: str,
    transfer_schema: StructType,
    user_log: str,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    table: KeyedTable,
) -> KeyedTable:
    """Incrementally maintain ``join_fn`` over all transfers (projected to ``transfer_schema``) and all user records."""
    history = HistoryTable(run.spark, run.memory(name), transfer_schema)
    # A user record can stay in effect indefinitely, so it is looked up by key rather than by time.
    user_schema = StructType([*ENVELOPE, *USER])
    user_versions = KeyedTable(
        run.spark,
        run.memory(f"{name}_users"),
        user_schema,
        keys=["rec_key", *POSITION_COLUMNS],
    )

    def join_users(transfers: DataFrame) -> DataFrame:
        keys = transfers.select("rec_key").distinct()
        return join_fn(
            transfers,
            materialize(
                user_versions.read(
                    only=lambda df: lookup_join(df, keys, ["rec_key"], "semi")
                )
            ),
        )

    def process_batch(
        batch_id: int, transfers: DataFrame, user_records: DataFrame
    ) -> None:
        def get_affected_ranges(
            new_transfers: DataFrame, history: HistoryTable
        ) -> Stretches:
            user_ranges = _get_affected_time_ranges(
                user_versions.changes.read([batch_id]),
                user_versions,
                history.hours(history.batches()),
            )
            return Stretches(["rec_key"], spans(new_transfers), user_ranges)

        history.append(batch_id, drop_null_keys(transfers))
        user_versions.upsert(batch_id, user_records)
        # Even a small batch looks up its users across all stored user records.
        with shuffles_sized_for(user_versions.read()):
            RecomputeSpec(table, join_users, get_affected_ranges).absorb(
                history, batch_id
            )

    run.each_batch(
        name,
        [transfer_input(transfer_log), user_record_input(user_log)],
        process_batch,
        [table],
    )
    return table


def _get_affected_time_ranges(
    new_records: DataFrame, user_versions: KeyedTable, transfer_hours: Hours
) -> DataFrame:
    """Return each key's range from its first new user record to the record after its last, clipped to ``transfer_hours``."""
    hours = transfer_hours.ranges or [[0, -1]]
    start_ts, end_ts = (
        timestamp_micros(lit(hour * to_micros(HOUR)))
        for hour in (hours[0][0], hours[-1][1] + 1)
    )
    bounds = new_records.groupBy("rec_key").agg(
        greatest(F.min("ts"), start_ts).alias("since"), F.max("ts").alias("newest")
    )
    stored_records = user_versions.read(
        only=lambda df: lookup_join(df, bounds, ["rec_key"], "semi")
    )
    next_ts = F.min(when(col("ts") > col("newest"), col("ts")))
    ranges = (
        lookup_join(stored_records, bounds, ["rec_key"])
        .groupBy("rec_key", "since")
        .agg(least(next_ts, end_ts).alias("until"))
    )
    return ranges.where(col("since") <= col("until"))


def watch_rules(
    run: StreamRun, transfer_log: str, alerts: str, rules: Mapping[str, Column]
) -> AppendTable:
    """Write each transfer that matches a named rule to its batch's ``rule_name=NAME`` partition under ``alerts``."""
    match_rules = partial(rule_matches, rules=rules)
    return run.append(
        "rules",
        transfer_input(transfer_log),
        match_rules,
        alerts,
        partition_by=["rule_name"],
    )


def maintain_daily_digests(
    run: StreamRun, transfer_log: str, user_log: str, digests_path: str
) -> KeyedTable:
    """Maintain alert counts for each rule, with one row per user and day (starting at ``day_start``).

    A batch only increments the counts, by its big amounts, location mismatches and windows that newly become bursts.
    """
    users = await_user_table(run, user_log)
    schema = "rec_key string, day_start timestamp, big_alerts bigint, burst_alerts bigint, location_alerts bigint"
    table = KeyedTable(
        run.spark,
        digests_path,
        schema,
        ["day_start", "rec_key"],
        dated_by=["day_start"] * 2,
    )
    counts = HistoryTable(
        run.spark,
        run.memory("digests"),
        f"{WINDOW_COUNTS_SCHEMA}, big_alerts bigint, location_alerts bigint",
    )
    alert_aggs = count_if(exceeds_threshold(BIG_AMOUNT_THRESHOLD)).alias(
        "big_alerts"
    ), count_if(is_location_mismatch()).alias("location_alerts")
    alert_columns = table.columns[2:]
    previous_count = col("earlier")
    is_new_burst = (previous_count < BURST_MIN_OPERATIONS) & (
        previous_count + col("operations") >= BURST_MIN_OPERATIONS
    )

    def process_batch(batch_id: int, transfers: DataFrame) -> None:
        enriched = with_user(transfers, users.read(), how="left")
        with shuffles_sized_for(enriched):
            counts.append(
                batch_id, count_per_window(enriched, BURST_WINDOW, *alert_aggs)
            )
        windows = with_previous_counts(counts, batch_id).withColumn(
            "burst_alerts", is_new_burst.cast("long")
        )
        by_user_day = windows.where(greatest(*alert_columns) > 0).groupBy(
            "rec_key", period_start("ts", DAY).alias("day_start")
        )
        day_start_hours = Hours(
            [first - first % 24, last - last % 24]
            for first, last in counts.hours([batch_id]).ranges
        )
        with shuffles_sized_for(windows):
            table.add(
                batch_id,
                by_user_day.agg(*(F.sum(name).alias(name) for name in alert_columns)),
                during=day_start_hours,
            )

    run.each_batch(
        "digests", [timed_transfer_input(transfer_log)], process_batch, [table]
    )
    return table
