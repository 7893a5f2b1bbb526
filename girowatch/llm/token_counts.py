"""Exact token counts of a corpus, as a histogram of document lengths with suffix sums.

A corpus of T tokens has at most sqrt(2 T) + 1 distinct lengths, so its histogram is small enough to persist.
Totals, quantiles and the truncation loss at any context limit can be derived from it without tokenizing again.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from girowatch.llm.arrays import iter_text_chunks
from girowatch.llm.frames import Columns, materialize_with_size, map_batches
from girowatch.llm.tokens import (
    ENCODING_CHUNK_BYTES,
    broadcast_tokenizer,
    get_worker_encoder,
)

# Suffix sums are computed within bands of 2**12 lengths, then across the small number of band totals.
_BAND_BITS = 12


def compute_length_histogram(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, excluding special tokens.

    - ``documents`` counts documents of that length; ``documents_from`` and ``tokens_from`` also include longer ones.
    - ``total_documents`` and ``total_tokens`` are corpus-wide totals.
    - ``quantile`` is the fraction of documents of this length or shorter.
    - ``truncated_tokens`` is the total after truncating to this length; see ``compute_truncation_totals`` for others.

    Null and empty texts have length 0, and long texts are counted in full. Rows are not deduplicated. Only the
    ``text`` column is read, and an empty input produces an empty result.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = get_worker_encoder(tokenizer)
        for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
            lengths, doc_counts = np.unique(
                np.diff(encoder.encode(chunk["text"])[1]), return_counts=True
            )
            yield {"n_tokens": lengths, "documents": doc_counts}

    partial_counts = map_batches(
        docs.select(col("text").cast("string")),
        count_lengths,
        "n_tokens long, documents long",
    )
    return _with_suffix_sums(
        materialize_with_size(
            partial_counts.groupBy("n_tokens").agg(
                F.sum("documents").alias("documents")
            )
        ).rows
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` when truncating to each ``context_limit``."""
    limit = col("context_limit")
    exceeds_limit = col("n_tokens") > limit
    long_doc_count, long_doc_tokens = (
        zeroifnull(F.max(when(exceeds_limit, col(name))))
        for name in ("documents_from", "tokens_from")
    )
    tokens_lost = long_doc_tokens - long_doc_count * limit
    with_limits = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    return with_limits.groupBy(limit).agg(
        long_doc_count.alias("documents_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each probability ``share``, return the smallest ``n_tokens`` covering at least that fraction of documents."""
    exact_probabilities = array(*(lit(Decimal(str(p))) for p in probabilities))
    cumulative_docs = col("total_documents") - col("documents_from") + col("documents")
    with_probabilities = histogram.withColumn("share", explode(exact_probabilities))
    candidates = with_probabilities.where(
        cumulative_docs >= col("share") * col("total_documents")
    )
    return candidates.groupBy(col("share").cast("double")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def _with_suffix_sums(histogram: DataFrame) -> DataFrame:
    length = col("n_tokens")
    metric_cols = ("documents", "tokens")
    banded = histogram.withColumns(
        {"band": shiftright(length, _BAND_BITS), "tokens": length * col("documents")}
    )
    band_desc_window = Window.orderBy(desc("band"))
    higher_bands_window = band_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands_window = band_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_totals = banded.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    band_offsets = band_totals.select(
        "band",
        *(
            zeroifnull(F.sum(name).over(higher_bands_window)).alias(f"{name}_above")
            for name in metric_cols
        ),
        *(
            F.sum(name).over(all_bands_window).alias(f"total_{name}")
            for name in metric_cols
        ),
    )
    within_band_window = Window.partitionBy("band").orderBy(length.desc())
    suffix_sums = banded.join(band_offsets, "band").withColumns(
        {
            f"{name}_from": col(f"{name}_above") + F.sum(name).over(within_band_window)
            for name in metric_cols
        }
    )
    cumulative_docs = col("total_documents") - col("documents_from") + col("documents")
    return suffix_sums.select(
        "n_tokens",
        "documents",
        "documents_from",
        "tokens_from",
        "total_documents",
        "total_tokens",
        (cumulative_docs / col("total_documents")).alias("quantile"),
        (
            col("total_tokens") - col("tokens_from") + length * col("documents_from")
        ).alias("truncated_tokens"),
    )
