"""Read folders of input text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from girowatch.operators.joins import lookup_join
from girowatch.operators.ordered import running, total
from girowatch.sources.folders import Folder
from girowatch.sources.scratch import materialize

_SPLIT_KEYS = ["file_name", "split_start"]


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into one row per line, with ``line_no``, ``file_name`` and ``raw_line``.

    ``file_name`` is the path relative to the folder. Lines are numbered from 1 across all files in name order.
    Line numbers come from a running total of per-split line counts, so even a single large file is read in
    parallel.
    """
    root = Folder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"{folder} is neither a folder nor a file")
    encoded_name = (
        col("_metadata.file_name") if root.is_file() else root.relative_file_name()
    )
    # A plus sign is literal in a file URL, so escape it to stop url_decode from turning it into a space.
    file_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    lines = materialize(
        spark.read.text(folder, recursiveFileLookup=True).select(
            file_name.alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("raw_line"),
        )
    )
    splits = materialize(
        lines.groupBy(*_SPLIT_KEYS).agg(
            count("*").alias("lines"), F.max("serial").alias("last_serial")
        )
    )
    joined_df = lookup_join(
        lines,
        running(splits, [], _SPLIT_KEYS, last_line_no=total("lines")),
        _SPLIT_KEYS,
    )
    line_no = col("last_line_no") - (col("last_serial") - col("serial"))
    return joined_df.select(line_no.alias("line_no"), "file_name", "raw_line")


def as_lines(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read lines from ``source`` if it is a path, or return it unchanged if it is already a DataFrame of lines."""
    return read_lines(spark, source) if isinstance(source, str) else source
