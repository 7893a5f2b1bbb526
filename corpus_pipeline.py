"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, including any extra
ones. Empty input produces empty output, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, zeroifnull

from girowatch.llm.decontamination import drop_contaminated
from girowatch.llm.frames import materialize_with_size
from girowatch.llm.near_duplicates import drop_near_duplicates
from girowatch.llm.packing import pack_documents
from girowatch.llm.personal_data import mask_personal_data
from girowatch.llm.quality import drop_low_quality, fit_quality
from girowatch.llm.queries import read_table, read_trusted_ids


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the documents labeled as good.

    Null text is treated as empty, and duplicate rows get the same result. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, fit_quality(docs, read_trusted_ids(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the lowest ID per group.

    Rows with null or empty text or no ID are never grouped and are kept. Exact duplicates are reduced to one row.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5 percent of the text is covered by 13-word n-grams from the benchmark.

    Rows with null or empty text are kept. Duplicate rows and rows without an ID are checked like any other row.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and adjust ``n_chars`` by the change in text length, preserving all rows and nulls."""
    if "n_chars" not in docs.columns:
        return mask_personal_data(docs)
    text_length = zeroifnull(length("text"))
    masked = mask_personal_data(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return masked.withColumn("n_chars", col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return the segments with token IDs. Null text counts as empty."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = None
    for _, stage in STAGES:
        materialized = materialize_with_size(
            stage(spark, docs, sf_dir), replacing=materialized
        )
        docs = materialized.rows
    return docs
