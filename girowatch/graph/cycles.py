"""Detect payment cycles in which money returns to the payer through two intermediaries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, struct

from girowatch.functions.times import DAY, period_number, add_duration
from girowatch.graph.network import build_edges
from girowatch.operators.joins import aggregate_as_of, lookup_join
from girowatch.operators.ordered import following
from girowatch.schemas import POSITION_COLUMNS
from girowatch.sources.scratch import materialize


def find_payment_cycles(
    transfers: DataFrame, max_duration: timedelta = DAY
) -> DataFrame:
    """Find transfers A -> B followed by B -> C and C -> A, at strictly increasing times within ``max_duration``.

    Triangles are first found between parties rather than individual transfers. Each initial transfer is then matched
    to the earliest second and third transfer per triangle, which avoids pairing all transfers of high-volume parties.
    """
    edges = materialize(
        build_edges(transfers, *POSITION_COLUMNS, "ts").withColumn(
            "period", period_number("ts", max_duration)
        )
    )
    distinct_edges = materialize(edges.select("period", "src", "dst", "ts").distinct())
    paths = lookup_join(
        distinct_edges, _find_triangles(distinct_edges), ["period", "src", "dst"]
    ).selectExpr("src AS a", "dst AS b", "third AS c", "ts AS started_at", "ts")
    for payer, payee in (("b", "c"), ("c", "a")):
        hops = distinct_edges.select("src", "dst", "ts", "ts").toDF(
            payer, payee, "ts", "paid_at"
        )
        extended_paths = aggregate_as_of(
            materialize(paths),
            hops,
            [payer, payee],
            ties=["started_at"],
            next_ts=following("paid_at"),
        )
        paths_in_window = extended_paths.where(
            col("next_ts") <= add_duration("started_at", max_duration)
        )
        paths = paths_in_window.drop("ts").withColumnRenamed("next_ts", "ts")
    cycles = paths.groupBy(
        col("a").alias("src"), col("b").alias("dst"), "started_at"
    ).agg(count("*").alias("third_parties"), F.min("ts").alias("closed_at"))
    return lookup_join(
        edges, cycles.withColumnRenamed("started_at", "ts"), ["src", "dst", "ts"]
    ).select(
        *POSITION_COLUMNS,
        "ts",
        col("src").alias("debtor"),
        col("dst").alias("credit"),
        "third_parties",
        "closed_at",
    )


def _find_triangles(edges: DataFrame) -> DataFrame:
    """For each edge, find the ``third`` parties that complete a triangle with edges from the same or next period.

    Each triangle is enumerated only from its lowest-degree node, which avoids pairing up the edges of a hub.
    """
    periods = explode(array(col("period") - 1, "period")).alias("period")
    period_edges = edges.select(periods, "src", "dst").distinct()
    degrees = (
        period_edges.select("period", explode(array("src", "dst")).alias("party"))
        .groupBy("period", "party")
        .count()
    )
    for endpoint in ("src", "dst"):
        period_edges = lookup_join(
            period_edges,
            degrees.toDF("period", endpoint, f"{endpoint}_degree"),
            ["period", endpoint],
        )
    src_degree = col("src_degree")
    dst_degree = col("dst_degree")
    is_ascending = (src_degree < dst_degree) | (
        (src_degree == dst_degree) & (col("src") < col("dst"))
    )
    period_edges = materialize(
        period_edges.select("period", "src", "dst", is_ascending.alias("rises"))
    )

    in_edges = period_edges.where(~col("rises")).drop("rises").toDF("period", "x", "y")
    out_edges = period_edges.where("rises").drop("rises").toDF("period", "y", "z")
    closing_edges = period_edges.drop("rises").toDF("period", "z", "x")
    triangles = lookup_join(
        in_edges.join(out_edges, ["period", "y"]),
        closing_edges,
        ["period", "z", "x"],
        "semi",
    )
    rotations = [
        struct(col(src).alias("src"), col(dst).alias("dst"), col(third).alias("third"))
        for src, dst, third in ("xyz", "yzx", "zxy")
    ]
    return triangles.select("period", inline(array(*rotations)))
