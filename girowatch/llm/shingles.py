"""Text shingling and two sketches of the resulting sets: MinHash half keys and parity bitmaps."""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from girowatch.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    mix64,
    spread,
    sum_segments,
    count_segment_values,
)
from girowatch.llm.words import RollingHash, Words

# A half key packs the index of its MinHash group into the high bits, followed by this many hash bits.
HALF_KEY_BITS = 52

_BITMAP_WORDS_PER_BATCH = 1 << 20


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text in a batch."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> ShingleSets:
    """Hash each text's lowercased word n-grams. Texts shorter than ``ngram_size`` give one shingle, or none if blank."""
    words = Words(texts)
    sizes = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
    text_indices, positions = spread(sizes)
    starts = words.bounds[text_indices] + positions
    hashes = RollingHash(words.hashes()).of(
        starts, starts + np.minimum(words.counts, ngram_size)[text_indices]
    )
    distinct_hashes, _, offsets = count_segment_values(hashes, sizes_to_offsets(sizes))
    return ShingleSets(distinct_hashes, offsets)


def compute_set_digests(sets: ShingleSets) -> pa.Array:
    """Return a 128-bit digest per set. Equal sets have equal digests."""
    halves = [
        sum_segments(hashes, sets.bounds, np.uint64)
        for hashes in (sets.hashes, mix64(~sets.hashes))
    ]
    return to_binary_array(
        np.stack(halves, axis=1).ravel(), 2 * np.arange(len(sets.bounds))
    )


def overlaps(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the intersection size of the left and right sets at each index."""
    pairs = zip(
        np.split(left.hashes, left.bounds[1:-1]),
        np.split(right.hashes, right.bounds[1:-1]),
    )
    return np.array(
        [
            len(np.intersect1d(left_set, right_set, assume_unique=True))
            for left_set, right_set in pairs
        ]
    )


def min_half_key_count(
    similarity: float, hashes_per_half: int, false_negative_rate: float
) -> int:
    """Return the fewest half keys for sets of this similarity to share at least two, within ``false_negative_rate``."""
    match_prob = similarity**hashes_per_half
    return next(
        n
        for n in count(2)
        if (1 - match_prob) ** (n - 1) * (1 - match_prob + n * match_prob)
        <= false_negative_rate
    )


def compute_half_keys(
    sets: ShingleSets, num_half_keys: int, hashes_per_half: int
) -> np.ndarray:
    """Return one row per set, with one half key for each group of ``hashes_per_half`` MinHash values."""
    values = (sets.hashes >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, num_half_keys * hashes_per_half + 1)).astype(np.uint32) | 1
    )
    non_empty_indices = np.flatnonzero(sets.sizes)
    starts = sets.bounds[non_empty_indices]
    permuted = np.empty_like(values)
    minhashes = np.zeros((len(multipliers), len(sets.sizes)), np.uint64)
    for row, multiplier in zip(minhashes, multipliers):
        row[non_empty_indices] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    keys = np.zeros((num_half_keys, len(sets.sizes)), np.uint64)
    for minhash_slice in np.split(minhashes, hashes_per_half):
        keys = mix64(keys + minhash_slice)
    return (np.arange(num_half_keys) << HALF_KEY_BITS) | (
        keys.T >> 64 - HALF_KEY_BITS
    ).astype(np.int64)


def build_parity_bitmaps(sets: ShingleSets) -> pa.Array:
    """Build an XOR bitmap for each set, sized at two to four bits per shingle (Sandes, Teodoro and Melo, 2020).

    Each shingle flips one bit. Shared shingles cancel out, so the Hamming distance between equal-width bitmaps is a
    lower bound on the size of the sets' symmetric difference. Widths are powers of two, so a wider bitmap can be
    XOR-folded to match a narrower one.
    """
    widths = 1 << np.ceil(np.log2(np.maximum(2 * sets.sizes, 256))).astype(np.int64)
    offsets = sizes_to_offsets(widths)
    bit_indices = np.repeat(offsets[:-1], sets.sizes) + (
        sets.hashes.view(np.int64) & np.repeat(widths - 1, sets.sizes)
    )
    flip_counts = np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8)
    return to_binary_array(
        np.packbits(flip_counts & 1, bitorder="little"), offsets // 8
    )


def symmetric_difference_lower_bounds(
    bitmaps: pa.Array, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of sets, given as indices into ``bitmaps``."""
    rows = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps.to_pylist()]
    lengths = np.array([len(row) for row in rows])
    widths = np.minimum(lengths[left_indices], lengths[right_indices])
    lower_bounds = np.zeros(len(left_indices), np.int64)
    for width in np.unique(widths):
        foldable_indices = np.flatnonzero(lengths >= width)
        folded = np.stack(
            [
                np.bitwise_xor.reduce(rows[index].reshape(-1, width))
                for index in foldable_indices
            ]
        )
        pairs = np.flatnonzero(widths == width)
        for batch in np.array_split(
            pairs, len(pairs) * width // _BITMAP_WORDS_PER_BATCH + 1
        ):
            differing_bits = (
                folded[np.searchsorted(foldable_indices, left_indices[batch])]
                ^ folded[np.searchsorted(foldable_indices, right_indices[batch])]
            )
            lower_bounds[batch] = np.bitwise_count(differing_bits).sum(axis=1)
    return lower_bounds
