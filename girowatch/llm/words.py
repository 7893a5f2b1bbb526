"""Vectorized word splitting and 64-bit word hashing for a text column.

Operators compare words and n-grams by these hashes. The collision probability for a given pair is 1 in 2**64.
"""

import numpy as np
import pyarrow as pa

from girowatch.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    get_bytes_and_offsets,
    mix64,
    spread,
    sum_segments,
)


def _build_word_byte_table(separators: bytes) -> bytes:
    """Build a translation table that maps word bytes to 1 and separators to 0."""
    return bytes(byte not in separators for byte in range(256))


# A word is either a run of anything but ASCII whitespace, or a run of ASCII letters, digits and non-ASCII characters.
NON_WHITESPACE = _build_word_byte_table(b" \t\n\v\f\r")
ALPHANUMERIC = _build_word_byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class Words:
    """The flattened words of a batch of texts: text ``i`` has ``counts[i]`` words, starting at index ``bounds[i]``.

    Word ``j`` is ``data[starts[j]:ends[j]]``. ``fold_case`` lowercases ASCII letters. Null texts have no words.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_byte_table: bytes = NON_WHITESPACE,
        fold_case: bool = True,
    ):
        data, self.text_bounds = get_bytes_and_offsets(texts)
        self.data = data.tobytes().lower() if fold_case else data.tobytes()
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed by summing the hashes of its 8-byte blocks."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_indices] - 1) // 8
        parent_indices, block_indices = spread(tail_block_counts)
        word_indices = long_word_indices[parent_indices]
        byte_offsets = 8 * (block_indices + 1)
        tail_blocks = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_word_indices] += sum_segments(
            mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(tail_block_counts),
            np.uint64,
        )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        text_indices, positions = spread(np.maximum(self.counts - width + 1, 0))
        return text_indices, self.bounds[text_indices] + positions


class RollingHash:
    """Polynomial prefix sums over word hashes, for hashing any span of words in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._prefixes = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)),
            out=self._prefixes[1:],
        )
        self._shifts = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_RATIO_INVERSE))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each half-open word span ``[start, end)``."""
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._shifts[starts]
        )

    def grams(self, width: int) -> np.ndarray:
        """Return the hash of every n-gram of ``width`` words, including those that cross text boundaries."""
        return self.of(slice(None, -width), slice(width, None))
