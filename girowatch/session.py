"""Spark session setup and shuffle tuning. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SKEW_FACTOR = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
_SKEW_THRESHOLD = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"

# Applied unless overridden by the caller or ``spark-submit``.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # With few partitions, even a key with a third of all rows stays under the default of five times the median.
    _SKEW_FACTOR: "2",
    # Use a shuffled hash join, which avoids sorting, when the smaller side's partitions are at most this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM interprets longer methods, which is far slower than disabling whole-stage codegen for that stage.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The default, INT96, has no statistics, so timestamp filters could not prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Shuffle data is up to four times the input file size, so this caps partitions at about 64 MB.
FILE_BYTES_PER_PARTITION = 16 * 2**20

_partition_sizing_lock = Lock()
_requested_partitions: dict[SparkSession, list[int]] = {}


def build_session(
    name: str = "girowatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the application's session. Master, memory and parallelism are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    set_if_unset(spark, SQL_DEFAULTS)
    return spark


def set_if_unset(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def skew_join_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings that make a join split skewed partitions once they exceed the advisory partition size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return {_SKEW_FACTOR: SQL_DEFAULTS[_SKEW_FACTOR], _SKEW_THRESHOLD: advisory_size}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def initial_partitions(spark: SparkSession) -> int:
    """Return the current initial shuffle partition count, before adaptive query execution (AQE) coalescing."""
    return int(spark.conf.get(INITIAL_PARTITIONS, None) or shuffle_partitions(spark))


def input_bytes(rows: DataFrame) -> int:
    """Return a DataFrame's total input file size without executing it. Other sources report a very large size."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Return the shuffle partition count, raised if the input per task would exceed ``bytes_per_task``."""
    size = input_bytes(rows)
    return max(
        shuffle_partitions(rows.sparkSession),
        ceil(size / bytes_per_task) if size < _UNKNOWN_BYTES else 0,
    )


def estimate_shuffle_partitions(rows: DataFrame) -> int | None:
    """Estimate the shuffle partition count from the input size, or return None if the session's is sufficient."""
    configured = shuffle_partitions(rows.sparkSession)
    required = estimate_task_count(rows, FILE_BYTES_PER_PARTITION)
    # Round up to a multiple of the configured count so each partition still maps to one bucket of a bucketed table.
    return configured * ceil(required / configured) if required > configured else None


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise the session's initial shuffle partition count to fit a DataFrame's input size.

    AQE still coalesces small partitions and splits skewed ones, which a ``repartition`` would prevent. Contexts may be
    nested or concurrent, and the largest request applies. An explicitly set ``INITIAL_PARTITIONS`` is not overridden.
    """
    spark = rows.sparkSession
    partitions = estimate_shuffle_partitions(rows)
    with _partition_sizing_lock:
        should_resize = partitions and (
            spark in _requested_partitions
            or not spark.conf.get(INITIAL_PARTITIONS, None)
        )
        if should_resize:
            _requested_partitions.setdefault(spark, []).append(partitions)
            _apply_requested_partitions(spark)
    try:
        yield
    finally:
        if should_resize:
            with _partition_sizing_lock:
                _requested_partitions[spark].remove(partitions)
                _apply_requested_partitions(spark)


def _apply_requested_partitions(spark: SparkSession) -> None:
    if _requested_partitions[spark]:
        spark.conf.set(INITIAL_PARTITIONS, max(_requested_partitions[spark]))
    else:
        del _requested_partitions[spark]
        spark.conf.unset(INITIAL_PARTITIONS)
