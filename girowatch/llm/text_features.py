"""Language-independent text features: character class ratios, word statistics and repetition metrics."""

import string

import numpy as np
import pyarrow as pa

from girowatch.llm.arrays import (
    sizes_to_offsets,
    get_bytes_and_offsets,
    sum_segments,
    count_segment_values,
)
from girowatch.llm.words import RollingHash, Words

# Each byte maps to one of these classes or to one of two fallbacks: other ASCII (mostly symbols) and non-ASCII.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"-()",
    "!?",
)
_SYMBOL = len(_CHAR_CLASSES)
_NON_ASCII = len(_CHAR_CLASSES) + 1
_CHAR_TO_CLASS = {
    ord(character): index
    for index, members in enumerate(_CHAR_CLASSES)
    for character in members
}
_BYTE_TO_CLASS = bytes(
    _CHAR_TO_CLASS.get(byte, _SYMBOL if byte < 128 else _NON_ASCII)
    for byte in range(256)
)

_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3

FEATURE_COUNT = _NON_ASCII + 8


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_COUNT`` features per text, without truncation. Null or empty texts give all zeros."""
    words = Words(texts)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    inv_word_counts = 1 / np.maximum(words.counts, 1)
    _, term_counts, vocabulary_offsets = count_segment_values(hashes, words.bounds)
    _, bigram_starts = words.windows(2)
    consecutive_repeats = sum_segments(
        hashes[bigram_starts] == hashes[bigram_starts + 1],
        sizes_to_offsets(np.maximum(words.counts - 1, 0)),
    )
    ratio_features = [
        *_compute_char_class_ratios(texts).T,
        sum_segments(word_lengths <= _SHORT_WORD_BYTES, words.bounds) * inv_word_counts,
        (words.counts - np.diff(vocabulary_offsets)) * inv_word_counts,
        sum_segments(term_counts * (term_counts - 1), vocabulary_offsets)
        * inv_word_counts**2,
        consecutive_repeats * inv_word_counts,
        _count_repeated_trigrams(words, hashes) * inv_word_counts,
    ]
    length_features = [
        words.counts,
        sum_segments(word_lengths, words.bounds) * inv_word_counts,
    ]
    return np.stack([*np.sqrt(ratio_features), *np.log1p(length_features)], axis=1)


def _compute_char_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    counts = [
        np.bincount(text_classes, minlength=_NON_ASCII + 1)
        for text_classes in np.split(classes, offsets[1:-1])
    ]
    return np.stack(counts) / np.maximum(np.diff(offsets), 1)[:, None]


def _count_repeated_trigrams(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Count the word trigrams in each text that already occurred earlier in that text."""
    trigram_counts = np.maximum(words.counts - _PHRASE_WORDS + 1, 0)
    _, starts = words.windows(_PHRASE_WORDS)
    _, _, distinct_offsets = count_segment_values(
        RollingHash(hashes).grams(_PHRASE_WORDS)[starts],
        sizes_to_offsets(trigram_counts),
    )
    return trigram_counts - np.diff(distinct_offsets)
