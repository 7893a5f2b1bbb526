"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is the minimum hash of its k-grams. Adjacent windows usually share a fingerprint,
so a text has far fewer fingerprints than windows. Identical windows select the same k-gram at the same offset, so
joining on fingerprints and expanding each match to its enclosing windows finds every shared window.

Benchmark items often share a preamble, and a document may repeat it many times. To avoid a many-to-many join,
occurrences are joined only to deduplicated fingerprints and windows. Item IDs are looked up last, once per distinct
window in a document.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from girowatch.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    find_run_starts,
    sliding_min,
    spread,
)
from girowatch.llm.frames import (
    Columns,
    materialize_with_size,
    map_texts,
    text_key,
    select_texts,
    anti_join_docs,
)
from girowatch.llm.words import ALPHANUMERIC, RollingHash, Words
from girowatch.operators.joins import lookup_join
from girowatch.sources.scratch import MaterializedTable

# The Bloom filter has one 64-bit block per benchmark fingerprint, clamped to between 512 KB and 32 MB.
_BLOOM_SIZE_RANGE = (1 << 16, 1 << 22)
# Each fingerprint sets three bits in its block. Each shift extracts one 6-bit index from the fingerprint.
_BLOOM_SHIFTS = (32, 38, 44)

# The fingerprint of a ``width``-word window, its k-gram's position, and the word hashes ordered outwards from there.
_FINGERPRINT_SCHEMA = "struct<fingerprint: long, width: int, place: int, before: array<long>, onward: array<long>>"
# Join keys that identify a window: a fingerprint it contains and a hash of its words.
_WINDOW_KEYS = ["fingerprint", "digest"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 7,
    min_percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with a benchmark table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window`` consecutive words of an item, or all words of a shorter item. ``gram`` only affects performance. The
    corpus is read once, and a size-bounded Bloom filter prunes non-benchmark fingerprints before the join.

    Returns per document: ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` (the number of words covered by matching
    windows), the sorted ``item_ids`` of those windows, and ``contaminated``, which is true if at least one word and
    at least ``min_percent`` percent of all words are covered.

    Null and empty texts have no words in either input, and long texts are not truncated. Each input row produces one
    output row, including duplicates and rows with a null ID. Duplicate items count once; an item with a null ID
    contributes to ``n_hit`` but not to ``item_ids``. Other columns are ignored. An empty corpus returns no rows, and
    an empty benchmark matches nothing.
    """
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be positive")
    metrics = {
        "widths": collect_set("width"),
        "fingerprints": approx_count_distinct("fingerprint"),
    }
    benchmark_windows = materialize_with_size(
        _build_benchmark_windows(benchmark, window, gram), **metrics
    )
    widths = sorted(benchmark_windows.figures["widths"])
    bloom_filter = _build_bloom_filter(benchmark_windows)

    def fingerprint_documents(chunk: pa.RecordBatch) -> Columns:
        words = Words(chunk["text"], ALPHANUMERIC)
        fingerprints = winnow(words, widths, gram, bloom_filter.value)
        return {
            "doc_id": chunk["doc_id"],
            "text_key": chunk["text_key"],
            "n_words": words.counts,
            "marks": fingerprints,
        }

    schema = (
        f"doc_id long, text_key int, n_words long, marks array<{_FINGERPRINT_SCHEMA}>"
    )
    fingerprinted_df = map_texts(
        select_texts(docs, text_key()), fingerprint_documents, schema
    )
    fingerprinted_df = materialize_with_size(
        fingerprinted_df.withColumn("row", monotonically_increasing_id())
    ).rows
    bloom_filter.unpersist()

    matches_df = _match_benchmark_windows(
        fingerprinted_df.select("row", inline("marks")), benchmark_windows.rows
    )
    n_hit = zeroifnull("n_hit").cast("long")
    return (
        fingerprinted_df.drop("marks")
        .join(matches_df, "row", "left")
        .select(
            "doc_id",
            "text_key",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the documents flagged by ``find_contamination``, preserving all columns."""
    return anti_join_docs(
        docs, find_contamination(docs, benchmark, **options).where("contaminated")
    )


def winnow(
    words: Words,
    widths: Sequence[int],
    gram: int,
    bloom_filter: np.ndarray | None = None,
) -> pa.Array:
    """Return each text's fingerprints for the given window widths, optionally pruned by ``bloom_filter``."""
    if not widths:
        return pa.array([[]] * len(words.counts))
    hashes = words.hashes()
    rolling_hash, selected = RollingHash(hashes), []
    for width in widths:
        gram_hashes = rolling_hash.grams(min(gram, width))
        text_indices, positions = _find_minimizers(
            words, gram_hashes, width, max(width - gram, 0)
        )
        if bloom_filter is not None:
            is_candidate = _might_contain(bloom_filter, gram_hashes[positions])
            text_indices = text_indices[is_candidate]
            positions = positions[is_candidate]
        selected.append(
            np.stack(
                [
                    text_indices,
                    positions,
                    np.full(len(positions), width),
                    gram_hashes[positions].view(np.int64),
                ]
            )
        )
    minimizers = np.concatenate(selected, axis=1)
    text_indices, positions, width, fingerprints = minimizers[
        :, np.argsort(minimizers[0], kind="stable")
    ]

    def gather_context(
        starts: np.ndarray, direction: int, sizes: np.ndarray
    ) -> pa.Array:
        segment_indices, offsets = spread(sizes)
        return to_list_array(
            hashes[starts[segment_indices] + direction * offsets].view(np.int64),
            sizes_to_offsets(sizes),
        )

    positions_in_text = positions - words.bounds[text_indices]
    fields = {
        "fingerprint": fingerprints,
        "width": width,
        "place": positions_in_text,
        "before": gather_context(
            positions - 1,
            -1,
            np.minimum(np.maximum(width - gram, 0), positions_in_text),
        ),
        "onward": gather_context(
            positions,
            1,
            np.minimum(width, words.counts[text_indices] - positions_in_text),
        ),
    }
    records = pa.record_batch(fields).to_struct_array()
    return to_list_array(
        records, np.searchsorted(text_indices, np.arange(len(words.bounds)))
    )


def _find_minimizers(
    words: Words, gram_hashes: np.ndarray, width: int, max_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and position of each k-gram with the minimum hash in some window (leftmost on ties)."""
    text_indices, starts = words.windows(width)
    min_hashes = sliding_min(gram_hashes, max_offset + 1)
    offsets = np.zeros(len(min_hashes), np.int32)
    searching = np.ones(len(min_hashes), bool)
    for offset in range(max_offset):
        searching &= gram_hashes[offset : offset + len(min_hashes)] != min_hashes
        offsets += searching
    positions = starts + offsets[starts]
    run_starts = find_run_starts(positions)
    return text_indices[run_starts], positions[run_starts]


def _build_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    def fingerprint_items(chunk: pa.RecordBatch) -> Columns:
        widths = np.clip(Words(chunk["text"], ALPHANUMERIC).counts, 1, window)
        batches_by_width = {
            width: chunk.filter(widths == width) for width in np.unique(widths).tolist()
        }
        fingerprints = [
            winnow(Words(batch["text"], ALPHANUMERIC), [width], gram)
            for width, batch in batches_by_width.items()
        ]
        return {
            "item_id": pa.concat_batches(batches_by_width.values())["item_id"],
            "marks": pa.concat_arrays(fingerprints),
        }

    items = benchmark.select("item_id", col("text").cast("string"))
    fingerprinted_df = map_texts(
        items,
        fingerprint_items,
        f"item_id {dict(items.dtypes)['item_id']}, marks array<{_FINGERPRINT_SCHEMA}>",
    )
    return (
        _expand_to_windows(fingerprinted_df.select("item_id", inline("marks")))
        .select("item_id", "width", *_WINDOW_KEYS)
        .distinct()
    )


def _build_bloom_filter(benchmark_windows: MaterializedTable) -> Broadcast:
    """Build and broadcast a Bloom filter of the benchmark fingerprints.

    The false positive rate rises once the size limit is reached, but there are never false negatives.
    """
    n_blocks = int(
        np.clip(benchmark_windows.figures["fingerprints"], *_BLOOM_SIZE_RANGE)
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _BLOOM_SHIFTS
    )
    nonzero_blocks = (
        benchmark_windows.rows.groupBy(pmod("fingerprint", lit(n_blocks)))
        .agg(bit_or(expr(mask_sql)))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return benchmark_windows.rows.sparkSession.sparkContext.broadcast(blocks)


def _might_contain(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    fingerprints = fingerprints.view(np.int64)
    masks = np.bitwise_or.reduce(
        [1 << (fingerprints >> shift & 63) for shift in _BLOOM_SHIFTS]
    )
    return bloom_filter[fingerprints % len(bloom_filter)] & masks == masks


def _expand_to_windows(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each fingerprint into its enclosing windows, adding the k-gram's offset (``back``) and a ``digest``."""
    width, gram_offset = col("width"), col("back")
    windows_df = fingerprints_df.withColumn(
        "back", explode(sequence(width - size("onward"), size("before")))
    )
    word_hashes = concat(
        reverse(F.slice("before", 1, gram_offset)),
        F.slice("onward", 1, width - gram_offset),
    )
    return windows_df.withColumn("digest", xxhash64(word_hashes)).drop(
        "before", "onward"
    )


def _match_benchmark_windows(
    fingerprints_df: DataFrame, benchmark_windows_df: DataFrame
) -> DataFrame:
    """Return the covered word count (``n_hit``) and ``item_ids`` for each ``row`` that contains a benchmark window."""
    candidates_df = lookup_join(
        fingerprints_df,
        benchmark_windows_df.select("fingerprint").distinct(),
        ["fingerprint"],
        "semi",
    )
    matches_df = lookup_join(
        _expand_to_windows(candidates_df),
        benchmark_windows_df.select(*_WINDOW_KEYS).distinct(),
        _WINDOW_KEYS,
        "semi",
    )
    start = col("place") - col("back")
    span = struct(start.alias("start"), (start + col("width")).alias("end"))
    coverage_df = matches_df.groupBy("row").agg(
        _count_covered_words(collect_set(span)).alias("n_hit"),
        collect_set(struct(*_WINDOW_KEYS)).alias("windows"),
    )
    matched_items_df = lookup_join(
        coverage_df.select("row", "n_hit", inline("windows")),
        benchmark_windows_df,
        _WINDOW_KEYS,
    )
    return matched_items_df.groupBy("row").agg(
        F.max("n_hit").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the spans, counting overlaps once."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        n_covered = acc["covered"] + max_end - greatest(acc["reached"], span["start"])
        return struct(max_end.alias("reached"), n_covered.alias("covered"))

    initial = struct(
        lit(0).cast("long").alias("reached"), lit(0).cast("long").alias("covered")
    )
    return aggregate(sort_array(spans), initial, merge_span)["covered"]
