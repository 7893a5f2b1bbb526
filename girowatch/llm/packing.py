"""Pack tokenized documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001)."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    shiftright,
    sort_array,
    struct,
)

from girowatch.llm.arrays import iter_text_chunks
from girowatch.llm.frames import (
    Columns,
    materialize_with_size,
    map_batches,
    map_groups,
    select_texts,
)
from girowatch.llm.tokens import (
    ENCODING_CHUNK_BYTES,
    broadcast_tokenizer,
    get_worker_encoder,
)

ID_BYTES = 4

# A sequence id holds the partition id in its high bits and a per-partition bin counter in this many low bits.
_SERIAL_BITS = 32
_PARTITIONS_PER_MERGE = 32

_PLACEMENT_FIELDS = {
    "doc_id": "long",
    "start": "long",
    "doc_tokens": "long",
    "ids": "binary",
    "length": "long",
    "sequence_id": "long",
    "offset": "long",
    "is_leftover": "boolean",
}
_PLACEMENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _PLACEMENT_FIELDS.items()
)
_BY_FREE_SPACE = attrgetter("room")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 1024,
    separator_id: int = 0,
    max_open_bins: int = 64,
    max_padding: int = 8,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``sequence_length`` tokens.

    Each document is encoded as its token ids followed by ``separator_id``. Each partition keeps up to
    ``max_open_bins`` unfinished sequences (bins), and a piece goes into the bin with the tightest fit. If none fits,
    the fullest bin is emitted so a new one can open; if it would need more than ``max_padding`` padding tokens, it is
    first filled from the start of the piece. Bins still open at the end are merged, 32 partitions at a time, into as
    few sequences as possible. Only these leftover bins are shuffled.

    Returns one row per piece: ``doc_id``, ``start`` in its document, ``length``, ``ids`` as little-endian unsigned
    32-bit integers, ``doc_tokens``, ``sequence_id`` (unique, not consecutive) and ``offset`` in that sequence.

    Null or empty texts produce only the separator, and long texts span several sequences. Every row is packed,
    including duplicates and rows with a null id. Ties on free space go to the bin that reached that value first.
    Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1 or max_open_bins < 1 or max_padding < 0:
        raise ValueError(
            "sequence_length and open_windows must be positive, and max_padding at least 0"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    separator = separator_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = get_worker_encoder(tokenizer)
        packer = SequencePacker(
            sequence_length,
            max_open_bins,
            max_padding,
            TaskContext.get().partitionId() << _SERIAL_BITS,
        )
        for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
            ids, bounds = encoder.encode(chunk["text"])
            closed_bins = []
            for doc_id, start, end in zip(
                chunk["doc_id"].to_pylist(), bounds.tolist(), bounds[1:].tolist()
            ):
                closed_bins += packer.add(
                    Piece(
                        doc_id, 0, end - start + 1, ids[start:end].tobytes() + separator
                    )
                )
            yield _bins_to_columns(closed_bins, is_leftover=False)
        yield _bins_to_columns(packer.windows, is_leftover=True)

    def merge_group(leftovers: pa.RecordBatch) -> Columns:
        return _bins_to_columns(
            merge_bins(_bins_from_placements(leftovers, sequence_length)),
            is_leftover=False,
        )

    placements = materialize_with_size(
        map_batches(select_texts(docs), pack_partition, _PLACEMENT_SCHEMA)
    ).rows
    group_id = floor(shiftright("sequence_id", _SERIAL_BITS) / _PARTITIONS_PER_MERGE)
    merged = map_groups(
        placements.where("is_leftover").withColumn("group", group_id),
        ["group"],
        merge_group,
        _PLACEMENT_SCHEMA,
    )
    pieces = placements.where(~col("is_leftover")).unionByName(merged)
    return pieces.select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and the start ``offsets`` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


@dataclass
class SequenceBin:
    """A training sequence being packed, with ``room`` tokens of remaining capacity."""

    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head = piece.part(0, self.room)
        if head.ids:
            self.pieces.append(head)
            self.room -= head.length
        return piece.part(head.length, piece.length)


class SequencePacker:
    """Best-fit packer for one partition. ``windows`` holds the open bins, fullest first."""

    def __init__(self, capacity: int, limit: int, max_padding: int, first_id: int = 0):
        self.windows: list[SequenceBin] = []
        self._capacity = capacity
        self._limit = limit
        self._max_padding = max_padding
        self._ids = count(first_id)

    def add(self, document: Piece) -> Iterator[SequenceBin]:
        """Pack a document and yield any bins closed as a result."""
        for start in range(0, document.length, self._capacity):
            yield from self._place(document.part(start, start + self._capacity))

    def _place(self, piece: Piece) -> Iterator[SequenceBin]:
        needs_eviction = (
            len(self.windows) == self._limit
            and self.windows[-1].room < piece.length < self._capacity
        )
        if needs_eviction:
            fullest_bin = self.windows.pop(0)
            if fullest_bin.room > self._max_padding:
                piece = fullest_bin.take(piece)
            yield fullest_bin
        best_index = bisect_left(self.windows, piece.length, key=_BY_FREE_SPACE)
        target_bin = (
            self.windows.pop(best_index)
            if best_index < len(self.windows)
            else SequenceBin(next(self._ids), self._capacity)
        )
        target_bin.take(piece)
        if target_bin.room:
            insort(self.windows, target_bin, key=_BY_FREE_SPACE)
        else:
            yield target_bin


def merge_bins(bins: Iterable[SequenceBin]) -> list[SequenceBin]:
    """Redistribute the emptiest bin's pieces while the other bins have capacity. Split a piece only if no bin fits."""
    bins = sorted(bins, key=_BY_FREE_SPACE)
    while bins and sum(piece.length for piece in bins[-1].pieces) <= sum(
        map(_BY_FREE_SPACE, bins[:-1])
    ):
        for piece in sorted(bins.pop().pieces, key=attrgetter("length"), reverse=True):
            while piece.ids:
                target_bin = bins.pop(
                    min(
                        bisect_left(bins, piece.length, key=_BY_FREE_SPACE),
                        len(bins) - 1,
                    )
                )
                piece = target_bin.take(piece)
                insort(bins, target_bin, key=_BY_FREE_SPACE)
    return bins


def _bins_to_columns(bins: Iterable[SequenceBin], is_leftover: bool) -> Columns:
    rows = []
    for sequence_bin in bins:
        offset = 0
        for piece in sequence_bin.pieces:
            rows.append(
                (*piece, piece.length, sequence_bin.sequence_id, offset, is_leftover)
            )
            offset += piece.length
    return {
        name: [row[index] for row in rows]
        for index, name in enumerate(_PLACEMENT_FIELDS)
    }


def _bins_from_placements(
    placements: pa.RecordBatch, capacity: int
) -> Iterable[SequenceBin]:
    bins: dict[int, SequenceBin] = {}
    for row in placements.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist():
        sequence_bin = bins.setdefault(
            row["sequence_id"], SequenceBin(row["sequence_id"], capacity)
        )
        sequence_bin.take(Piece(*(row[name] for name in Piece._fields)))
    return bins.values()
