"""Exact set similarity join of payers on their payees, using prefix filtering (Xiao et al., 2008)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from girowatch.functions.times import floor_div
from girowatch.graph.network import build_edges
from girowatch.operators.joins import lookup_join
from girowatch.operators.ordered import running_count, running
from girowatch.sources.scratch import materialize


def _min_overlap(count: Column, ratio: Fraction) -> Column:
    """Return ``ceil(count * ratio)`` using exact integer arithmetic."""
    return -floor_div(-count * ratio.numerator, ratio.denominator)


def find_similar_payers(
    transfers: DataFrame, threshold: float = 0.5, min_payees: int = 5
) -> DataFrame:
    """Return all pairs of debtors whose payee sets have a Jaccard similarity of at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    min_similarity = Fraction(str(threshold))
    payees = _rank_payees_by_frequency(transfers, min_payees)
    candidates = _find_candidate_pairs(payees, min_similarity)
    smaller_set_payees = lookup_join(
        candidates, payees.select(col("src").alias("smaller"), "dst"), ["smaller"]
    )
    shared_payees = lookup_join(
        smaller_set_payees,
        payees.select(col("src").alias("larger"), "dst"),
        ["larger", "dst"],
        "semi",
    )
    intersection_size = col("shared")
    size_sum = col("sizes")
    return (
        shared_payees.groupBy("smaller", "larger", "sizes")
        .agg(F.count("*").alias("shared"))
        .where(
            intersection_size
            >= _min_overlap(size_sum - intersection_size, min_similarity)
        )
        .select(
            least("smaller", "larger").alias("debtor_a"),
            greatest("smaller", "larger").alias("debtor_b"),
            intersection_size,
            (intersection_size / (size_sum - intersection_size)).alias("similarity"),
        )
    )


def _rank_payees_by_frequency(transfers: DataFrame, min_payees: int) -> DataFrame:
    """Return each debtor's payees with the set ``size`` and the number of ``more_popular`` payees in that set."""
    edges = materialize(build_edges(transfers).distinct())
    set_sizes = (
        edges.groupBy("src")
        .agg(F.count("*").alias("size"))
        .where(col("size") >= min_payees)
    )
    payee_frequencies = edges.groupBy("dst").agg(F.count("*").alias("payers"))
    edges_with_counts = materialize(
        lookup_join(lookup_join(edges, set_sizes, ["src"]), payee_frequencies, ["dst"])
    )
    ranked = running(
        edges_with_counts, ["src"], ["payers", "dst"], place=running_count()
    )
    return materialize(
        ranked.select(
            "src", "dst", "size", (col("size") - col("place")).alias("more_popular")
        )
    )


def _find_candidate_pairs(payees: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Generate candidate pairs by joining on the prefix (the rarest payees) of the smaller set.

    A similar pair shares more payees than fit in the smaller set's suffix (``tail``), so it must share one
    in the prefix. Payees common to all payers fall into the suffixes and therefore generate no candidates.
    """
    overlap_ratio = min_similarity / (1 + min_similarity)
    size = col("size")
    more_popular = col("more_popular")
    suffix_length = col("tail")
    prefixes = (
        payees.withColumn("tail", _min_overlap(2 * size, overlap_ratio) - 1)
        .where(more_popular >= suffix_length)
        .select(col("src").alias("smaller"), "dst", size.alias("smaller_size"), "tail")
    )
    min_suffix_length = (
        _min_overlap(2 * _min_overlap(size, min_similarity), overlap_ratio) - 1
    )
    probes = payees.where(more_popular >= min_suffix_length).withColumnRenamed(
        "src", "larger"
    )
    smaller_size = col("smaller_size")
    is_ordered_pair = (smaller_size < size) | (
        (smaller_size == size) & (col("smaller") < col("larger"))
    )
    return (
        lookup_join(probes, prefixes, ["dst"])
        .where(
            is_ordered_pair
            & (smaller_size >= _min_overlap(size, min_similarity))
            & (more_popular >= suffix_length)
        )
        .groupBy("smaller", "larger", (smaller_size + size).alias("sizes"), "tail")
        .count()
        .where(
            col("count") + suffix_length >= _min_overlap(col("sizes"), overlap_ratio)
        )
        .select("smaller", "larger", "sizes")
    )
