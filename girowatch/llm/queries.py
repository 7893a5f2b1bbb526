"""Predefined corpus queries. Each takes a SparkSession and a data directory, and applies one operator to all rows.

Large outputs such as token ids, texts and lists are reported as digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    unhex,
)

from girowatch.llm.decontamination import find_contamination
from girowatch.llm.frames import materialize_with_size
from girowatch.llm.language_model import score_language
from girowatch.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from girowatch.llm.packing import pack_documents
from girowatch.llm.personal_data import BASE_RECOGNIZERS, find_personal_data
from girowatch.llm.quality import MIN_SCORE, fit_quality, score_quality
from girowatch.llm.repeats import remove_repeats
from girowatch.llm.search import quantize_embeddings, find_top_inner_products
from girowatch.llm.sharding import assign_shards, link_equal_values
from girowatch.llm.token_counts import compute_length_histogram


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold_id() -> Column:
    """Assign each row to one of five folds by hashing its ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % 5


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids marked as high quality in ``labels``, excluding fold 0, which is held out for evaluation."""
    return (
        read_table(spark, data_dir, "labels")
        .where((col("quality") == 1) & (fold_id() != 0))
        .select("doc_id")
    )


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC-32 checksum."""
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the placement of each piece."""
    return checksum_pieces(pack_documents(read_table(spark, data_dir, "documents")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, by inner product after quantization."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return find_top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors)


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of document token counts, with totals, quantiles and retention at each context limit."""
    return compute_length_histogram(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking those whose word bigrams have a Jaccard similarity of at least 80%."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    ).drop("text_key")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram and report the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on all folds except fold 1, and with a unigram baseline."""
    return score_language(
        read_table(spark, data_dir, "documents"), held_out=fold_id() == 1
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return removed word counts and a digest of the remainder."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document span counts and a digest for the four base PII kinds, plus the spans of all kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model on the trusted documents and return each document's score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, read_trusted_ids(spark, data_dir)))
    is_high_quality = col("score") >= MIN_SCORE
    return scored.select(
        "doc_id",
        (fold_id() == 0).alias("held_out"),
        "score",
        is_high_quality.cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, co-locating identical texts. Null is treated as empty."""
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    derived_columns = {
        "size": length(text_bytes).cast("long") + 1,
        "text_crc32": crc32(text_bytes),
        "digest": unhex(sha2(text_bytes, 256)),
    }
    docs = materialize_with_size(
        read_table(spark, data_dir, "documents")
        .withColumns(derived_columns)
        .select("doc_id", *derived_columns)
    ).rows
    assignments = assign_shards(
        docs.drop("digest"), link_equal_values(docs, col("digest"))
    )
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )
