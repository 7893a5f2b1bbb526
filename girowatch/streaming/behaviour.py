"""Streaming jobs that monitor client behaviour over time. All of them account for late-arriving records."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from girowatch.functions.money import is_payment
from girowatch.functions.times import HOUR, MINUTE, to_micros
from girowatch.operators.activity import (
    DORMANCY_THRESHOLD,
    SESSION_GAP,
    active_spans,
    find_dormant_periods,
    sessionize,
)
from girowatch.operators.alerts import BIG_AMOUNT_THRESHOLD, big_amounts
from girowatch.operators.joins import lookup_join
from girowatch.operators.patterns import (
    SPENDING_STEP,
    first_payments,
    detect_high_spending,
    detect_location_hops,
    detect_returned_transfers,
    aggregate_spending_by_step,
)
from girowatch.operators.records import drop_self_transfers, drop_null_keys
from girowatch.operators.throttle import throttle
from girowatch.schemas import ENVELOPE, EVENT_ORDER
from girowatch.session import shuffles_sized_for
from girowatch.sources.scratch import materialize, store
from girowatch.sources.tables import AT_TS, HistoryTable, KeyedTable, Label
from girowatch.streaming.inputs import transfer_input
from girowatch.streaming.revision import ZERO_DURATION, RecomputeSpec, Stretches, spans
from girowatch.streaming.run import StreamRun

_POSITION_SCHEMA = "log_offset bigint, log_partition int"


def watch_spending(
    run: StreamRun,
    transfer_log: str,
    alerts: str,
    threshold: float = BIG_AMOUNT_THRESHOLD,
    window: timedelta = HOUR,
    step: timedelta = SPENDING_STEP,
) -> KeyedTable:
    """Maintain a table of the sliding windows in which a payer spent more than the threshold."""
    schema = "debtor string, window_start timestamp, operations bigint, total double"
    spec = RecomputeSpec(
        KeyedTable(
            run.spark,
            alerts,
            schema,
            ["window_start", "debtor"],
            dated_by=["window_start"] * 2,
        ),
        lambda step_totals: detect_high_spending(step_totals, threshold, window, step),
        lambda step_totals, _: Stretches(
            ["debtor"], spans(step_totals, before=window - step)
        ),
        after=window - step,
    )
    return spec.follow(
        run,
        "spending",
        transfer_input(transfer_log),
        lambda batch: aggregate_spending_by_step(batch, step),
    )


def watch_new_payees(
    run: StreamRun,
    transfer_log: str,
    alerts: str,
    threshold: float = BIG_AMOUNT_THRESHOLD,
) -> KeyedTable:
    """Alert on payer-payee pairs whose first transfer is big. An earlier small one that arrives late retracts the alert."""
    schema = (
        f"debtor string, credit string, {_POSITION_SCHEMA}, ts timestamp, amount double"
    )
    table = KeyedTable(run.spark, alerts, schema, keys=["debtor", "credit"])
    get_first_payments = partial(first_payments, threshold=threshold)
    return run.upsert(
        "new_payees",
        transfer_input(transfer_log),
        get_first_payments,
        table,
        ~col("is_big"),
    )


def watch_location_hops(
    run: StreamRun, transfer_log: str, alerts: str, max_gap: timedelta = 10 * MINUTE
) -> KeyedTable:
    """Maintain a table of transfers made within ``max_gap`` of the user's previous one, but from a different location."""
    schema = f"{_POSITION_SCHEMA}, rec_key string, ts timestamp, location string, previous_ts timestamp, previous_location string"
    spec = RecomputeSpec(
        KeyedTable(run.spark, alerts, schema, keys=EVENT_ORDER, dated_by=AT_TS),
        lambda history: detect_location_hops(history, max_gap),
        lambda new_locations, _: Stretches(
            ["rec_key"], spans(new_locations, after=max_gap)
        ),
        before=max_gap,
    )

    def select_locations(transfers: DataFrame) -> DataFrame:
        return drop_null_keys(transfers).select(*ENVELOPE.names, "location")

    return spec.follow(
        run, "location_hops", transfer_input(transfer_log), select_locations
    )


def watch_returns(
    run: StreamRun, transfer_log: str, matches_path: str, max_gap: timedelta = HOUR
) -> KeyedTable:
    """Maintain a table of payments returned within ``max_gap``, each matched to its first return."""
    schema = (
        f"{_POSITION_SCHEMA}, ts timestamp, debtor string, credit string, amount double, "
        "return_offset bigint, return_partition int, return_ts timestamp"
    )
    keys = ["debtor", "credit", "amount"]

    def select_payments(transfers: DataFrame) -> DataFrame:
        return (
            drop_self_transfers(transfers)
            .where(is_payment())
            .select(*EVENT_ORDER, *keys)
        )

    def get_affected_ranges(new_payments: DataFrame, _: HistoryTable) -> Stretches:
        swapped = new_payments.withColumns(
            {"debtor": col("credit"), "credit": col("debtor")}
        )
        return Stretches(
            keys, spans(new_payments, before=max_gap), spans(swapped, before=max_gap)
        )

    table = KeyedTable(
        run.spark, matches_path, schema, keys=EVENT_ORDER, dated_by=AT_TS
    )
    spec = RecomputeSpec(
        table,
        lambda history: detect_returned_transfers(history, max_gap),
        get_affected_ranges,
        after=max_gap,
    )
    return spec.follow(run, "returns", transfer_input(transfer_log), select_payments)


def keep_sessions(
    run: StreamRun, transfer_log: str, output: str, gap: timedelta = SESSION_GAP
) -> KeyedTable:
    """Maintain a table of each payer's sessions, including open ones. A late record may merge two sessions."""
    schema = "debtor string, started_at timestamp, ended_at timestamp, operations bigint, payees bigint"
    boundary_columns = ["started_at", "ended_at"]
    table = KeyedTable(
        run.spark,
        output,
        schema,
        keys=[*boundary_columns, "debtor"],
        dated_by=boundary_columns,
    )

    def select_payments(transfers: DataFrame) -> DataFrame:
        return transfers.select(*EVENT_ORDER, "debtor", "credit")

    def get_affected_ranges(new_payments: DataFrame, _: HistoryTable) -> Stretches:
        affected_sessions = Stretches(
            ["debtor"], spans(new_payments, before=gap, after=gap)
        ).overlapping(table)
        return Stretches(
            ["debtor"], spans(new_payments), spans(affected_sessions, *boundary_columns)
        )

    spec = RecomputeSpec(
        table, lambda history: sessionize(history, gap), get_affected_ranges
    )
    return spec.follow(run, "sessions", transfer_input(transfer_log), select_payments)


def notify_of_big_amounts(
    run: StreamRun,
    transfer_log: str,
    notifications_path: str,
    threshold: float = BIG_AMOUNT_THRESHOLD,
    cooldown: timedelta = HOUR,
) -> KeyedTable:
    """Maintain big-amount notifications, throttled to one per user per ``cooldown``, with counts of suppressed alerts."""
    schema = f"{_POSITION_SCHEMA}, rec_key string, ts timestamp, amount double, held_back bigint"
    table = KeyedTable(
        run.spark, notifications_path, schema, keys=EVENT_ORDER, dated_by=AT_TS
    )

    def select_alerts(transfers: DataFrame) -> DataFrame:
        return big_amounts(drop_null_keys(transfers), threshold).select(
            *ENVELOPE.names, "amount"
        )

    def get_affected_ranges(new_alerts: DataFrame, history: HistoryTable) -> Stretches:
        """Extend ranges exponentially to the next alert-free cooldown, as a new alert may shift all notifications until then."""
        in_cooldown = Stretches(
            ["rec_key"], spans(new_alerts, before=cooldown)
        ).overlapping(table)
        affected_ranges = Stretches(
            ["rec_key"], spans(new_alerts), spans(in_cooldown, after=cooldown)
        )
        step = cooldown
        while True:
            nearby_alerts = affected_ranges.widened(ZERO_DURATION, cooldown).of(history)
            with shuffles_sized_for(nearby_alerts):
                uncovered_alerts = store(
                    nearby_alerts.subtract(affected_ranges.of(history)), size=count("*")
                )
            if not uncovered_alerts.figures["size"]:
                return affected_ranges
            step *= 4
            affected_ranges = Stretches(
                ["rec_key"],
                affected_ranges.rows,
                spans(uncovered_alerts.rows, after=step),
            )

    spec = RecomputeSpec(
        table, lambda history: throttle(history, cooldown), get_affected_ranges
    )
    return spec.follow(
        run, "notifications", transfer_input(transfer_log), select_alerts
    )


def watch_dormancy(
    run: StreamRun,
    transfer_log: str,
    periods_path: str,
    silence: timedelta = DORMANCY_THRESHOLD,
) -> KeyedTable:
    """Maintain a table of payers' dormant periods and when they ended.

    Each batch recomputes its own payers, plus those who cross the ``silence`` threshold as it advances stream time.
    """
    span_schema = "debtor string, slot bigint, first_ts timestamp, last_ts timestamp"
    span_table = KeyedTable(
        run.spark, run.memory("active_spans"), span_schema, keys=["slot", "debtor"]
    )
    schema = "debtor string, last_active timestamp, dormant_from timestamp, woke_at timestamp"
    table = KeyedTable(run.spark, periods_path, schema, keys=["debtor", "last_active"])

    def update_dormant_periods(batch_id: int) -> None:
        changed_spans = span_table.changes.read([batch_id])
        previous_micros = table.changes.last_notes().get("now")
        current_micros = changed_spans.agg(
            greatest(F.max(unix_micros("last_ts")), lit(previous_micros))
        ).first()[0]
        stream_time = timestamp_micros(lit(current_micros).cast("long"))
        label = Label(notes={"now": current_micros})
        if previous_micros is None:
            table.replace(
                batch_id,
                table.read(),
                find_dormant_periods(span_table.read(), stream_time, silence),
                label,
            )
            return
        old_cutoff = previous_micros - to_micros(silence)
        new_cutoff = current_micros - to_micros(silence)
        expiring_spans = span_table.read().where(
            col("slot").between(
                old_cutoff // to_micros(silence), new_cutoff // to_micros(silence)
            )
        )
        expiring_spans = expiring_spans.where(
            unix_micros("last_ts").between(old_cutoff, new_cutoff)
        )
        affected_payers = materialize(
            changed_spans.select("debtor")
            .union(expiring_spans.select("debtor"))
            .distinct()
        )

        def filter_affected_payers(df: DataFrame) -> DataFrame:
            return lookup_join(df, affected_payers, ["debtor"], "semi")

        updated_periods = find_dormant_periods(
            span_table.read(only=filter_affected_payers), stream_time, silence
        )
        table.replace(
            batch_id, table.read(only=filter_affected_payers), updated_periods, label
        )

    compute_spans = partial(active_spans, silence=silence)
    run.upsert(
        "dormancy",
        transfer_input(transfer_log),
        compute_spans,
        span_table,
        then=update_dormant_periods,
        outputs=[table],
    )
    return table
