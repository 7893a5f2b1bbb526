"""Data quality checks for causes of false or missed alerts: clock drift, misspellings and stale cities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    count,
    count_distinct,
    explode,
    levenshtein,
    lit,
    max_by,
    overlay,
    sequence,
    unix_seconds,
    when,
    xxhash64,
)

from girowatch.functions.date_stamp import parse_timestamp
from girowatch.functions.text import normalize_text
from girowatch.operators.alerts import is_location_mismatch
from girowatch.operators.enrich import with_user
from girowatch.operators.records import drop_null_keys
from girowatch.schemas import POSITION_COLUMNS
from girowatch.sources.scratch import materialize


def compute_clock_drift(transfers: DataFrame) -> DataFrame:
    """Parse each transfer's date string and compute how many whole seconds it is ahead of event time."""
    parsed_df = transfers.withColumn("stamped_at", parse_timestamp(col("date")))
    drift = unix_seconds("stamped_at") - unix_seconds("ts")
    return parsed_df.select(
        *POSITION_COLUMNS, "date", "stamped_at", drift.alias("drift_seconds")
    )


def _count_by_key_and_location(transfers: DataFrame) -> DataFrame:
    return (
        drop_null_keys(transfers)
        .groupBy("rec_key", "location")
        .agg(count("*").alias("transfers"))
    )


def find_spelling_mismatches(transfers: DataFrame, users: DataFrame) -> DataFrame:
    """Return pairs of spellings of the same city that trigger location alerts, with alert and user counts."""
    mismatches_df = (
        with_user(_count_by_key_and_location(transfers), users)
        .where(is_location_mismatch())
        .withColumn("folded", normalize_text("location"))
    )
    variants_df = mismatches_df.where(
        (col("folded") == normalize_text("user_city")) & (col("folded") != "")
    )
    return variants_df.groupBy("location", "user_city", "folded").agg(
        F.sum("transfers").alias("alerts"), count("*").alias("user_count")
    )


def find_stale_cities(
    transfers: DataFrame, users: DataFrame, min_transfers: int = 5
) -> DataFrame:
    """Return users with at least ``min_transfers`` transfers, over half of them in one location other than their city."""
    location_stats_df = (
        _count_by_key_and_location(transfers)
        .groupBy("rec_key")
        .agg(
            max_by("location", "transfers").alias("usual_location"),
            F.sum("transfers").alias("transfers"),
            F.max("transfers").alias("usual_transfers"),
        )
    )
    majority_location_df = location_stats_df.where(
        (col("transfers") >= min_transfers)
        & (2 * col("usual_transfers") > col("transfers"))
    )
    stale_df = with_user(majority_location_df, users).where(
        is_location_mismatch("usual_location")
    )
    return stale_df.select(
        "rec_key", "user_city", "usual_location", "transfers", "usual_transfers"
    )


def _wildcard_hash(wildcard_index: Column | int, remaining_text: Column) -> Column:
    return xxhash64(lit(wildcard_index), remaining_text)


def _explode_patterns(
    keys_df: DataFrame, char_patterns: list[Column], end_pattern: Column
) -> DataFrame:
    """Explode each key into patterns, which may use ``index``, the one-based position of a character or of the end."""
    end_index = char_length("rec_key") + 1
    indexed_df = keys_df.withColumn("index", explode(sequence(lit(1), end_index)))
    patterns = when(col("index") < end_index, array(*char_patterns)).otherwise(
        array(end_pattern)
    )
    return indexed_df.select("rec_key", explode(patterns).alias("pattern"))


def suggest_typo_corrections(transfers: DataFrame, users: DataFrame) -> DataFrame:
    """For each transfer key with no matching user, count the users at edit distance 1 and suggest one.

    A pattern is the hash of a string and the position of a single-character wildcard (0 for none). Users are
    indexed by the patterns they match, and each unknown key looks up the patterns one edit away. The join
    therefore yields only true matches, apart from hash collisions, which the Levenshtein check removes.
    """
    user_keys_df = materialize(users.select("rec_key"))
    counts_df = (
        drop_null_keys(transfers).groupBy("rec_key").agg(count("*").alias("transfers"))
    )
    unmatched_df = materialize(counts_df.join(user_keys_df, "rec_key", "anti"))

    key, index = col("rec_key"), col("index")
    key_without_char = overlay(key, lit(""), index, 1)
    user_patterns_df = _explode_patterns(
        user_keys_df, [_wildcard_hash(index, key_without_char)], _wildcard_hash(0, key)
    ).withColumnRenamed("rec_key", "user")
    query_patterns_df = _explode_patterns(
        unmatched_df,
        [
            _wildcard_hash(index, key_without_char),
            _wildcard_hash(0, key_without_char),
            _wildcard_hash(index, key),
        ],
        _wildcard_hash(index, key),
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode, so neither side is safe to broadcast.
    matches_df = (
        query_patterns_df.hint("merge")
        .join(user_patterns_df, "pattern")
        .where(levenshtein("rec_key", "user", 1) == 1)
    )
    suggestions_df = matches_df.groupBy("rec_key").agg(
        count_distinct("user").alias("candidates"), F.min("user").alias("suggestion")
    )
    return unmatched_df.join(suggestions_df, "rec_key", "left").fillna(0, "candidates")
