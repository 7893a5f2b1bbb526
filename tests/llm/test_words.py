import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from girowatch.llm.arrays import sliding_min, iter_text_chunks
from girowatch.llm.words import ALPHANUMERIC, RollingHash, Words
from tests.llm.corpus import LETTERS_AND_DIGITS, ngrams, tokenize

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x00\x1c.aAbé\U0001f600", max_size=40),
    min_size=1,
    max_size=6,
)


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_reference(texts):
    column = pa.array(["cut off", *texts], pa.string())[1:]
    assert to_word_lists(Words(column)) == [tokenize(text) for text in texts]
    assert to_word_lists(Words(column, fold_case=False)) == [
        tokenize(text, fold_case=False) for text in texts
    ]
    assert to_word_lists(Words(column, ALPHANUMERIC)) == [
        tokenize(text, LETTERS_AND_DIGITS) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    words = Words(pa.array(texts, pa.string()))
    word_ngrams = ngrams(sum(to_word_lists(words), []), ngram_size)
    hashes = RollingHash(words.hashes()).grams(ngram_size).tolist()
    assert (
        len(set(word_ngrams))
        == len(set(hashes))
        == len(set(zip(word_ngrams, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = [
        "a" * position + "b" + "a" * (40 - position) for position in range(41)
    ] + ["a" * length for length in range(1, 42)]
    assert len(set(Words(pa.array(variants)).hashes())) == len(variants)


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum(values, window_size):
    assert sliding_min(np.array(values), window_size).tolist() == [
        min(window) for window in ngrams(values, window_size)
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.none() | st.text(max_size=50), max_size=10), max_size=6))
def test_chunking_preserves_rows_and_order(batches):
    chunks = list(
        iter_text_chunks(
            (
                pa.record_batch({"text": pa.array(texts, pa.string())})
                for texts in batches
            ),
            64,
        )
    )
    assert all(map(len, chunks))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == sum(
        batches, []
    )
