"""Cross-document substring deduplication using relative Lempel-Ziv (RLZ) parsing.

Each document is factorized against all earlier documents, and factors at least one window long are duplicate spans.
The reference is too large for a single index, so it is partitioned into blocks. A window's *anchor* is its minimizer:
the minimum hash of its half-window n-grams. Consecutive windows with the same anchor form a *passage*, and passages
with the same anchor form a *block*. Identical windows have identical anchors, so factorizing a passage against its
own block finds the same duplicates as factorizing it against every block.

No text is shuffled for single-document blocks, or for exact duplicates of an earlier passage, which are a single
factor. Blocks too large for one index are split into one block per window, where the same exact-match shortcut applies.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, struct

from girowatch.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    find_run_starts,
    sliding_min,
    spread,
    sum_segments,
)
from girowatch.llm.factoring import SuffixAutomaton
from girowatch.llm.frames import (
    Columns,
    materialize_with_size,
    map_batches,
    map_texts,
    text_key,
    select_texts,
)
from girowatch.llm.words import RollingHash, Words
from girowatch.operators.joins import lookup_join

_DOCUMENT = ["doc_id", "text_key"]
_SPAN_COLUMNS = [*_DOCUMENT, "start", "end"]
_SPAN = "doc_id long, text_key int, start int, end int"
_PASSAGE = f"{_SPAN}, anchor long, digest long"
_QUOTED = f"{_SPAN}, anchor long, is_crowded boolean, words binary"
_RESULT = "doc_id long, n_words long, n_removed long, spans array<struct<start: int, end: int>>, text string"

# Cap the passage length, since the anchor may never change in periodic text.
_WINDOWS_PER_PASSAGE = 128
_SPANS_PER_BATCH = 10_000


def remove_repeats(
    docs: DataFrame, window: int = 50, block_words: int = 100_000
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Texts are split on ASCII whitespace and compared without normalization, always against the original input.
    ``block_words`` limits the number of words per index and does not affect the result.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as end-exclusive word offsets,
    and the ``text`` with those words and their trailing whitespace removed.

    Null and empty texts have no words and are returned unchanged; long texts are not truncated. Duplicates within a
    document, or between rows with the same id, are retained. Rows with a null id are excluded from matching. The
    output has one row per input row, so empty input gives empty output. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = select_texts(docs, text_key())
    passages = materialize_with_size(
        map_texts(
            texts.where(isnotnull("doc_id")),
            lambda chunk: _passages(chunk, window),
            _PASSAGE,
        )
    )
    shared = materialize_with_size(
        lookup_join(passages.rows, _shared_blocks(passages.rows), ["anchor"], "semi"),
        replacing=passages,
    )
    flagged = materialize_with_size(_mark_copies(shared.rows), replacing=shared)

    originals = flagged.rows.where(~col("is_copy"))
    candidates = lookup_join(
        originals, _shared_blocks(originals), ["anchor"]
    ).withColumn("is_crowded", col("size") > block_words)
    hashed = materialize_with_size(
        map_texts(
            _with_spans(texts, candidates, "inner", "anchor", "is_crowded"),
            _quote,
            _QUOTED,
        )
    )
    blocks = (
        hashed.rows.where(~col("is_crowded"))
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id")
    )
    factors = map_batches(blocks, lambda batches: _long_factors(batches, window), _SPAN)
    oversized_blocks = hashed.rows.where("is_crowded")
    windows = materialize_with_size(
        map_batches(
            oversized_blocks,
            lambda batches: (_windows(batch, window) for batch in batches),
            _PASSAGE,
        )
    )

    exact_duplicates = (
        flagged.rows.unionByName(_mark_copies(windows.rows))
        .where("is_copy")
        .select(*_SPAN_COLUMNS)
    )
    texts_with_spans = _with_spans(texts, exact_duplicates.unionByName(factors), "left")
    for table in (flagged, hashed, windows):
        table.discard()
    return map_texts(texts_with_spans, _cut, _RESULT)


def _shared_blocks(passages: DataFrame) -> DataFrame:
    """Return the ``anchor`` and ``size`` in words of each block that spans multiple documents."""
    blocks = passages.groupBy("anchor").agg(
        F.sum(col("end") - col("start")).alias("size"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    return blocks.where("is_shared").drop("is_shared")


def _mark_copies(passages: DataFrame) -> DataFrame:
    """Set ``is_copy`` for passages that have an exact duplicate in an earlier document."""
    first_occurrences = passages.groupBy("anchor", "digest").agg(
        F.min("doc_id").alias("first")
    )
    joined = lookup_join(passages, first_occurrences, ["anchor", "digest"])
    return joined.select(
        *_SPAN_COLUMNS, "anchor", (col("doc_id") > col("first")).alias("is_copy")
    )


def _with_spans(
    texts: DataFrame, spans: DataFrame, how: str, *extra_fields: str
) -> DataFrame:
    """Join each text to an array of its ``spans``. No broadcast hint is used because spans grow with the corpus."""
    spans_by_doc = spans.groupBy(*_DOCUMENT).agg(
        collect_set(struct("start", "end", *extra_fields)).alias("spans")
    )
    return texts.join(materialize_with_size(spans_by_doc).rows, _DOCUMENT, how)


def _passages(chunk: pa.RecordBatch, window: int) -> Columns:
    words = Words(chunk["text"], fold_case=False)
    rolling_hash = RollingHash(words.hashes())
    ngram_size = (window + 1) // 2
    text_indices, starts = words.windows(window)
    anchors = sliding_min(rolling_hash.grams(ngram_size), window - ngram_size + 1)[
        starts
    ]
    _, run_positions = spread(
        np.diff(find_run_starts(anchors, text_indices), append=len(starts))
    )
    first_windows = np.flatnonzero(run_positions % _WINDOWS_PER_PASSAGE == 0)
    ends = (
        starts[first_windows] + np.diff(first_windows, append=len(starts)) + window - 1
    )
    text_indices, starts = text_indices[first_windows], starts[first_windows]
    return {
        **{name: chunk[name].take(text_indices) for name in _DOCUMENT},
        "start": starts - words.bounds[text_indices],
        "end": ends - words.bounds[text_indices],
        "anchor": anchors[first_windows].view(np.int64),
        "digest": rolling_hash.of(starts, ends).view(np.int64),
    }


def _listed_spans(chunk: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten the ``spans`` column, returning each span's parent row index and its fields."""
    row_indices, _ = spread(chunk["spans"].value_lengths().fill_null(0).to_numpy())
    return row_indices, pa.RecordBatch.from_struct_array(chunk["spans"].flatten())


def _quote(chunk: pa.RecordBatch) -> Columns:
    """Explode ``spans`` into one row per passage and attach its word hashes."""
    words = Words(chunk["text"], fold_case=False)
    text_indices, spans = _listed_spans(chunk)
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    span_indices, positions = spread(ends - starts)
    hashes = words.hashes()[
        (words.bounds[text_indices] + starts)[span_indices] + positions
    ]
    return {
        **{name: chunk[name].take(text_indices) for name in _DOCUMENT},
        **dict(zip(spans.column_names, spans.columns)),
        "words": to_binary_array(hashes, sizes_to_offsets(ends - starts)),
    }


def _windows(passages: pa.RecordBatch, window: int) -> Columns:
    """Explode passages into one row per sliding window, using the passage schema."""
    starts = passages["start"].to_numpy()
    ends = passages["end"].to_numpy()
    passage_indices, positions = spread(ends - starts - window + 1)
    digests = RollingHash(
        np.frombuffer(b"".join(passages["words"].to_pylist()), np.uint64)
    ).grams(window)
    return {
        **{
            name: passages[name].take(passage_indices)
            for name in (*_DOCUMENT, "anchor")
        },
        "start": starts[passage_indices] + positions,
        "end": starts[passage_indices] + positions + window,
        "digest": digests[
            sizes_to_offsets(ends - starts)[passage_indices] + positions
        ].view(np.int64),
    }


def _long_factors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    """Yield batches of factors at least ``window`` words long. Input must be sorted by ``anchor``, then ``doc_id``."""
    passages = (passage for batch in batches for passage in batch.to_pylist())
    spans = (
        span
        for _, block in groupby(passages, itemgetter("anchor"))
        for span in _parse_block(block, window)
    )
    for span_batch in batched(spans, _SPANS_PER_BATCH):
        yield dict(zip(_SPAN_COLUMNS, zip(*span_batch)))


def _parse_block(
    block: Iterable[dict], window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Factorize each document's passages against those of earlier documents. The last document is never indexed."""
    reference, pending = SuffixAutomaton(), []
    for doc_id, passages in groupby(block, itemgetter("doc_id")):
        while pending:
            reference.add(pending.pop())
        for passage in passages:
            pending.append(memoryview(passage["words"]).cast("Q").tolist())
            for start, end in reference.factors(pending[-1]):
                if end - start >= window:
                    yield doc_id, passage["text_key"], passage[
                        "start"
                    ] + start, passage["start"] + end


def _merged(
    starts: np.ndarray, ends: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans by start offset and merge overlapping or adjacent spans within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_indices = text_indices[order]
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
        text_indices[is_new_span],
    )


def _cut(chunk: pa.RecordBatch) -> Columns:
    words = Words(chunk["text"], fold_case=False)
    text_indices, spans = _listed_spans(chunk)
    starts, ends, text_indices = _merged(
        *(
            words.bounds[text_indices] + spans[name].to_numpy()
            for name in ("start", "end")
        ),
        text_indices,
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
    removed_spans = pa.record_batch(
        {
            "start": starts - words.bounds[text_indices],
            "end": ends - words.bounds[text_indices],
        }
    )

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends],
        words.text_bounds[text_indices + 1],
    )
    retained_ranges = zip(
        [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(words.data)]
    )
    retained_bytes = np.frombuffer(
        b"".join(words.data[start:end] for start, end in retained_ranges), np.uint8
    )
    deduplicated_texts = to_binary_array(
        retained_bytes,
        words.text_bounds - sizes_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_words": words.counts,
        "n_removed": sum_segments(ends - starts, span_offsets),
        "spans": to_list_array(removed_spans.to_struct_array(), span_offsets),
        "text": pc.if_else(chunk["text"].is_valid(), deduplicated_texts, None),
    }
