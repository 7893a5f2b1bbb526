import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from girowatch.llm.packing import (
    SequencePacker,
    Piece,
    assemble_sequences,
    merge_bins,
    pack_documents,
)
from girowatch.llm.queries import checksum_pieces
from girowatch.llm.tokens import Encoder
from tests.llm.corpus import ODD_TEXTS, create_documents_df, generate_words
from tests.support import assert_rows, rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "　",
    "\x85",
    "'s",
    "'",
    "word",
    "É",
    "42",
    "!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


def encode_texts(encoder: Encoder, texts) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def make_document_piece(length: int) -> Piece:
    return Piece(length, 0, length, bytes(4 * length))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_words_are_reencoded_after_cache_eviction(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr("girowatch.llm.tokens._REMEMBERED_BYTES", 200)
    rng = random.Random(0)
    for text in (" ".join(generate_words(rng, 40)) for _ in range(30)):
        assert encode_texts(encoder, [text]) == [tokenizer.encode(text).ids]


def test_tokenizer_with_normalizer_falls_back_to_full_text_encoding(tokenizer):
    normalizing_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    normalizing_tokenizer.normalizer = normalizers.Strip()
    assert encode_texts(Encoder(normalizing_tokenizer.to_str()), [" a b ", None]) == [
        tokenizer.encode("a b").ids,
        [],
    ]


def test_packer_uses_best_fit_and_evicts_fullest_bin():
    packer = SequencePacker(capacity=10, limit=2, max_padding=1)
    assert not [
        window
        for length in (6, 7, 2)
        for window in packer.add(make_document_piece(length))
    ]
    assert [
        [piece.length for piece in window.pieces]
        for window in packer.add(make_document_piece(5))
    ] == [[7, 2]]
    assert [
        [piece.length for piece in window.pieces]
        for window in packer.add(make_document_piece(8))
    ] == [[6, 4]]


@given(st.lists(st.integers(1, 40)), st.integers(1, 5), st.integers(0, 16))
def test_open_bins_and_padding_are_bounded_and_merge_minimizes_sequences(
    lengths, max_open_bins, max_padding
):
    packer, emitted = SequencePacker(16, max_open_bins, max_padding), []
    for length in lengths:
        emitted += packer.add(make_document_piece(length))
        assert len(packer.windows) <= max_open_bins
    assert all(window.room <= max_padding for window in emitted)
    remaining_tokens = sum(lengths) - sum(
        piece.length for window in emitted for piece in window.pieces
    )
    merged = merge_bins(packer.windows)
    assert (
        sum(piece.length for window in merged for piece in window.pieces)
        == remaining_tokens
    )
    assert len(merged) == ceil(remaining_tokens / 16)


def test_pieces_reconstruct_documents_and_fill_sequences_contiguously(spark, tokenizer):
    rng = random.Random(1)
    texts = [
        *ODD_TEXTS,
        *(" ".join(generate_words(rng, rng.randrange(300))) for _ in range(200)),
        "long " * 50_000,
    ]
    packed_df = pack_documents(
        create_documents_df(spark, enumerate(texts), partitions=5)
    )
    by_document = defaultdict(bytes)
    by_sequence = defaultdict(bytes)
    pieces = packed_df.collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (4 * piece.start, 4 * piece.length) == (
            len(by_document[piece.doc_id]),
            len(piece.ids),
        )
        by_document[piece.doc_id] += piece.ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(by_sequence[piece.sequence_id])
        assert 4 * piece.doc_tokens == len(by_document[piece.doc_id])
        by_sequence[piece.sequence_id] += piece.ids

    for doc_id, text in enumerate(texts):
        assert np.frombuffer(by_document[doc_id], "<u4").tolist() == [
            *tokenizer.encode(text or "").ids,
            0,
        ]
    lengths = [len(ids) // 4 for ids in by_sequence.values()]
    assert max(lengths) == 1024 and sum(lengths) > 0.99 * 1024 * len(lengths)
    assert_rows(assemble_sequences(packed_df).drop("offsets"), by_sequence.items())
    assert_rows(
        checksum_pieces(packed_df).select("ids_crc32"),
        [(zlib.crc32(piece.ids),) for piece in pieces],
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    packed_df = pack_documents(
        create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a")], 2),
        sequence_length=4,
    )
    token_counts = Counter()
    for doc_id, length in rows(packed_df.select("doc_id", "length")):
        token_counts[doc_id] += length
    assert token_counts == {1: 6, None: 2}


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(create_documents_df(spark, [])).isEmpty()
