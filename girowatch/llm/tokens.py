"""Encode full texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from girowatch.llm.arrays import sizes_to_offsets, get_bytes_and_offsets, to_list_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each distinct word in a chunk is looked up once, so larger chunks are faster but use more memory.
ENCODING_CHUNK_BYTES = 4 << 20

# Capacity of each encoder's LRU cache of token ids, measured in total bytes of the cached words.
_REMEMBERED_BYTES = 6 << 20
_WORDS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Bytes that can start a UTF-8 whitespace character: ASCII space and control codes, plus four lead bytes.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(
        {"definition": tokenizer_file.read_text(encoding="utf-8")}
    )


def get_worker_encoder(tokenizer_broadcast: Broadcast) -> "Encoder":
    """Get or create the encoder, stored on the worker's copy of the broadcast so later tasks reuse its cache."""
    if "encoder" not in tokenizer_broadcast.value:
        tokenizer_broadcast.value["encoder"] = Encoder(
            tokenizer_broadcast.value["definition"]
        )
    return tokenizer_broadcast.value["encoder"]


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without special tokens, padding or truncation."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = (
            _token_bytes(self._tokenizer) if _is_word_local(self._tokenizer) else None
        )
        self._known = pa.record_batch(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], _TOKEN_IDS_TYPE),
            }
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. Null texts are treated as empty."""
        if self._token_bytes is None:
            encoded = [self._ids([text or ""]) for text in texts.to_pylist()]
            return _concat_ids(encoded), sizes_to_offsets([len(ids) for ids in encoded])
        words, word_offsets = _split_before_spaces(texts)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[
            word_offsets
        ].astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only cache misses, and update the cache."""
        word_indices = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        is_hit = word_indices >= 0
        miss_indices = np.delete(np.arange(len(words)), word_indices[is_hit])
        ids = pa.concat_arrays(
            [
                self._known["ids"].filter(is_hit),
                self._encode_each(words.take(miss_indices)),
            ]
        )
        ids = ids.take(np.argsort(np.append(word_indices[is_hit], miss_indices)))
        cache = pa.concat_batches(
            [pa.record_batch({"word": words, "ids": ids}), self._known.filter(~is_hit)]
        )
        self._known = cache[
            : np.searchsorted(
                get_bytes_and_offsets(cache["word"])[1], _REMEMBERED_BYTES, "right"
            )
            - 1
        ]
        return ids

    def _encode_each(self, words: pa.Array) -> pa.Array:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = _concat_ids(
            self._ids(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        )
        return to_list_array(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]),
                get_bytes_and_offsets(words)[1],
            ),
        )

    def _ids(self, parts: list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )[0].ids


def _concat_ids(id_lists: Iterable[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(id_lists), "<u4")


def _is_word_local(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the text byte for byte and never cross the split before a word's leading space."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table from token id to byte length. Byte-level vocabularies use one character per byte."""
    lengths = {
        token_id: len(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    table = np.zeros(max(lengths) + 1, np.int32)
    table[list(lengths)] = list(lengths.values())
    return table


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that unambiguously starts a word. Return the parts and per-text offsets."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & ~_MAY_BE_WHITESPACE[data[1:]]
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    parts = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
    )
    return parts, np.searchsorted(split_offsets, text_offsets)
