"""Rate-limit alerts to at most one per user per cooldown period.

Whether an alert is sent depends on the last alert sent, which would normally require a sequential scan.
Instead, each alert is linked to its successor, the first alert at least one cooldown later. An alert with no
other alert in the preceding cooldown is always sent and is the root of a chain. The sent alerts are those
reachable from a root, and pointer jumping finds them in a number of iterations that is logarithmic in the
length of the longest chain. No task iterates over a user's alerts sequentially.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from girowatch.functions.times import HOUR, add_duration
from girowatch.operators.joins import lookup_join
from girowatch.operators.ordered import following, previous, running, total
from girowatch.schemas import POSITION_COLUMNS
from girowatch.sources.scratch import materialize, store

_INSTANT_KEYS = ["rec_key", "ts"]


def throttle(alerts: DataFrame, cooldown: timedelta = HOUR) -> DataFrame:
    """Return the keyed alerts to send, with ``held_back`` counting those suppressed during each cooldown."""
    instants = materialize(
        alerts.groupBy(*_INSTANT_KEYS).agg(
            F.min(struct(*POSITION_COLUMNS, "amount")).alias("first"),
            count("*").alias("alerts"),
        )
    )
    linked = materialize(_link_successors(instants, cooldown))
    sent = linked.join(_find_reachable_instants(linked), _INSTANT_KEYS, "semi")
    return sent.select(
        "first.log_offset",
        "first.log_partition",
        *_INSTANT_KEYS,
        "first.amount",
        "held_back"
    )


def _link_successors(instants: DataFrame, cooldown: timedelta) -> DataFrame:
    """Flag chain roots as ``sent`` and compute each instant's ``successor`` and ``held_back`` as if it were sent.

    ``successor`` is null when it would point to a root, so chains never merge.
    """

    def build_marker(timestamp: Column, is_alert: bool) -> Column:
        return struct(timestamp.alias("at"), lit(is_alert).alias("is_alert"))

    is_alert = col("is_alert")
    markers = instants.select(
        "*",
        inline(
            array(
                build_marker(col("ts"), True),
                build_marker(add_duration("ts", cooldown), False),
            )
        ),
    )
    scanned = running(
        markers,
        ["rec_key"],
        ["at", "is_alert"],
        before=previous(when(is_alert, col("ts"))),
        after=following(when(is_alert, col("ts"))),
        seen=total(when(is_alert, col("alerts"))),
    )
    prev_cooldown_end = add_duration("before", cooldown)
    return scanned.groupBy(*_INSTANT_KEYS, "first").agg(
        bool_or(is_alert & (isnull("before") | (prev_cooldown_end <= col("ts")))).alias(
            "sent"
        ),
        F.max(when(~is_alert & (prev_cooldown_end > col("after")), col("after"))).alias(
            "successor"
        ),
        (
            F.sum(when(is_alert, col("alerts") - col("seen")).otherwise(col("seen")))
            - 1
        ).alias("held_back"),
    )


def _find_reachable_instants(linked: DataFrame) -> DataFrame:
    """Return the chain roots and all instants reachable from them, using pointer jumping."""
    reachable_dfs = [linked.where("sent").select(*_INSTANT_KEYS)]
    links = linked.where(isnotnull("successor")).select(
        *_INSTANT_KEYS, "successor", "sent"
    )
    while True:
        stored = store(links, open_chains=count_if("sent"))
        if not stored.figures["open_chains"]:
            return reduce(DataFrame.unionByName, reachable_dfs)
        links = stored.rows
        reachable_dfs.append(
            links.where("sent").select("rec_key", col("successor").alias("ts"))
        )
        next_hops = links.select(
            "rec_key", col("ts").alias("successor"), col("successor").alias("twice")
        )
        links = (
            lookup_join(links, next_hops, ["rec_key", "successor"])
            .join(
                reachable_dfs[-1].withColumn("just_reached", lit(True)),
                _INSTANT_KEYS,
                "left",
            )
            .selectExpr(
                *_INSTANT_KEYS,
                "twice AS successor",
                "sent OR just_reached IS NOT NULL AS sent"
            )
        )
