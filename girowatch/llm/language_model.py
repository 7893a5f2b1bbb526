"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, 2006) trained on the corpus itself.

The model uses the Chinese restaurant process (CRP) representation: each context word is a restaurant, each bigram is
a dish, and each bigram occurrence is a customer. Every table in a context restaurant is in turn a customer of one
shared root restaurant, whose base distribution is uniform over the vocabulary plus one unknown word.

Table counts (the seating arrangement) are drawn by blocked Gibbs sampling. Given a sample of the root distribution
and one auxiliary gamma variable per context, all bigrams are independent, so they are resampled in parallel, each by
one corpus chunk that contains it. Their table counts are then summed by word, and the root is resampled. Nothing that
grows with the vocabulary is broadcast or collected.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from girowatch.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    distinct,
    mix64,
    sum_segments,
)
from girowatch.llm.frames import (
    Columns,
    materialize_with_size,
    map_groups,
    map_texts,
    select_texts,
)
from girowatch.llm.seating import (
    Chance,
    sample_table_counts,
    concentration_log_likelihood,
)
from girowatch.llm.totals import (
    MESSAGE_SCHEMA,
    Arrays,
    Finalizer,
    KeyPartitioner,
    process_requests,
    pack_arrays,
    unpack_parts,
)
from girowatch.llm.words import Words
from girowatch.sources.scratch import MaterializedTable

# The context-level concentration parameter is sampled from this grid under a uniform prior.
CONCENTRATION_GRID = 2.0 ** np.arange(-2, 22)
ROOT_CONCENTRATION = 1.0

# The end-of-document token is also the context of the next document's first word.
_BOUNDARY_TOKEN = 0
_RESTAURANT, _PARENT, _DISH, _ROOT_DISH = range(4)

# Approximate ratio of distinct bigrams to words in a chunk, so a task can aggregate the words of this many chunks.
_BIGRAMS_PER_WORD = 4

_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_language(
    docs: DataFrame,
    held_out: Column,
    burn_in: int = 5,
    samples: int = 3,
    seed: int = 0,
    chunk_bytes: int = 8 << 20,
    fan_out: int = 1024,
) -> DataFrame:
    """Train on all documents for which ``held_out`` is not true, and score every document.

    To score one corpus against another, pass their union and hold out the first. Text is split on ASCII whitespace,
    with A to Z lowercased and an end-of-document token appended. Predictive probabilities are averaged over
    ``samples`` Gibbs sweeps after ``burn_in`` initial sweeps. ``chunk_bytes`` and ``fan_out`` do not affect the result.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the
    ``base_score`` of a unigram model with add-0.5 smoothing, the bigram model's ``score`` (both are log10
    probabilities of the whole text), and its ``perplexity`` per token.

    A null or empty text has only the end-of-document token, and long texts are not truncated. Each input row counts
    and produces one output row, including duplicates and rows with a null ID; identical texts get the same score.
    Without training text, every token is the unknown word and has probability 1. Other columns are ignored, and an
    empty corpus returns no rows.
    """
    if burn_in < 0 or samples < 1 or fan_out < 2:
        raise ValueError(
            "burn_in must be at least 0, samples at least 1 and fan_out at least 2"
        )
    texts_df = select_texts(docs, held_out.eqNullSafe(True).alias("held_out"))
    encoded_df = map_texts(
        texts_df, _encode_chunk, "part long, data binary", chunk_bytes
    )
    chunks = materialize_with_size(
        encoded_df.withColumn("sender", monotonically_increasing_id())
    )
    route = KeyPartitioner(chunks.figures["size"], fan_out)

    def count_bigrams(sender: int, chunk: Arrays) -> Columns:
        chunk = _EncodedChunk(*chunk)
        bigram_keys, _, bigram_indices = chunk.dishes()
        return route.requests(
            sender,
            bigram_keys,
            [
                np.bincount(
                    bigram_indices[chunk.is_training], minlength=len(bigram_keys)
                )
            ],
        )

    def finalize_bigram_counts(
        _: np.ndarray, totals: Arrays
    ) -> tuple[Arrays, list[int]]:
        return totals, _count_singletons_and_doubletons(totals[0])

    bigram_counts, counts_of_counts = _aggregate_requests(
        _map_chunks([chunks], count_bigrams, MESSAGE_SCHEMA),
        route,
        finalize_bigram_counts,
        figures=2,
    )
    vocabularies = materialize_with_size(
        _map_chunks([chunks, bigram_counts], _build_chunk_vocabulary, MESSAGE_SCHEMA)
    )
    run_sweep = partial(
        _run_gibbs_sweep,
        vocabularies,
        route._replace(load=_BIGRAMS_PER_WORD),
        _estimate_discount(*counts_of_counts),
        seed,
    )
    chain = [run_sweep(None, with_counts=False)]
    for remaining in reversed(range(burn_in + samples)):
        chain.append(run_sweep(chain[-1], with_counts=not remaining))
        if len(chain) > samples + 1:
            chain.pop(0)[0].discard()
    vocabularies.discard()

    seatings, states = zip(*chain)
    scores_df = _map_chunks(
        [chunks, bigram_counts, *seatings],
        lambda _, *inputs: _score_chunk(states, *inputs),
        _SCORE_SCHEMA,
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


class _EncodedChunk(NamedTuple):
    """A dictionary-encoded batch of documents whose ``tokens`` index into the chunk's sorted vocabulary, ``words``."""

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    held_out: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @property
    def is_training(self) -> np.ndarray:
        return np.repeat(self.held_out == 0, self.sizes)

    def dishes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct bigram keys, one token position for each, and each token's bigram index."""
        return distinct(_hash_bigrams(self.words, np.roll(self.tokens, 1), self.tokens))


class _Dishes(NamedTuple):
    """Bigrams as ``context`` and ``word`` indices into a chunk's vocabulary, with corpus counts in ``customers``."""

    context: np.ndarray
    word: np.ndarray
    customers: np.ndarray

    def where(self, mask: np.ndarray) -> "_Dishes":
        return _Dishes(*(values[mask] for values in self))


class _Seating(NamedTuple):
    """CRP counts for each word in a chunk after a sweep: its tables as a context, and its root customers and tables."""

    tables: np.ndarray
    root_customers: np.ndarray
    root_tables: np.ndarray

    def for_sending(self) -> Arrays:
        """XOR-encode ``root_customers`` against ``tables``, since they are close and differ only in their low bits."""
        return [self.tables, self.root_customers ^ self.tables, self.root_tables]

    @classmethod
    def received(cls, response: Arrays) -> "_Seating":
        _, tables, xor_delta, root_tables = response[:4]
        return cls(tables, xor_delta ^ tables, root_tables)


class _SamplerState(NamedTuple):
    """Global model parameters and totals after one Gibbs sweep."""

    seed: int
    sweep: int
    discount: float
    strength: float
    root_discount: float
    tokens: float
    known_words: float
    root_customers: float
    root_tables: float

    @property
    def root_total(self) -> float:
        return ROOT_CONCENTRATION + self.root_customers

    def root_weights(self, seating: _Seating) -> np.ndarray:
        """Return each word's unnormalized root probability. Divide by ``root_total`` to normalize."""
        base_weight = (ROOT_CONCENTRATION + self.root_discount * self.root_tables) / (
            self.known_words + 1
        )
        return (
            seating.root_customers
            - self.root_discount * seating.root_tables
            + base_weight
        )

    def reseat(
        self, words: np.ndarray, bigrams: _Dishes, seating: _Seating
    ) -> np.ndarray:
        """Sample each bigram's table count for the next sweep."""

        def sample_gamma_per_word(
            word_indices: np.ndarray, shapes: np.ndarray, stream_id: int
        ) -> np.ndarray:
            unique_indices = np.flatnonzero(np.bincount(word_indices))
            draws = np.zeros(len(words))
            draws[unique_indices] = Chance(
                words[unique_indices], self.seed, self.sweep, stream_id
            ).gamma(shapes[unique_indices])
            return draws[word_indices]

        auxiliary_gamma = sample_gamma_per_word(
            bigrams.context, self.strength / self.discount + seating.tables, _RESTAURANT
        )
        root_probs = (
            sample_gamma_per_word(bigrams.word, self.root_weights(seating), _PARENT)
            / self.root_total
        )
        rng = Chance(
            _hash_bigrams(words, bigrams.context, bigrams.word),
            self.seed,
            self.sweep,
            _DISH,
        )
        return sample_table_counts(
            bigrams.customers,
            self.discount * auxiliary_gamma * root_probs,
            self.discount,
            rng,
        )

    def reseat_root(self, words: np.ndarray, root_customers: np.ndarray) -> np.ndarray:
        """Sample each word's root table count for the next sweep."""
        rng = np.random.default_rng([self.seed, self.sweep, _ROOT_DISH])
        scaled_gamma = self.root_discount * rng.gamma(
            ROOT_CONCENTRATION / self.root_discount + self.root_tables
        )
        new_table_weights = np.full(len(words), scaled_gamma / (self.known_words + 1))
        return sample_table_counts(
            root_customers,
            new_table_weights,
            self.root_discount,
            Chance(words, self.seed, self.sweep, _ROOT_DISH),
        )

    def predict(
        self,
        bigrams: _Dishes,
        table_counts: np.ndarray,
        seating: _Seating,
        word_counts: np.ndarray,
    ) -> np.ndarray:
        """Return the predictive probability P(word | context) for each bigram.

        Every token is the context of exactly one token, so ``word_counts`` also serve as the context counts.
        """
        root_probs = self.root_weights(seating) / self.root_total
        backoff_weights = self.strength + self.discount * seating.tables
        weights = (
            bigrams.customers
            - self.discount * table_counts
            + backoff_weights[bigrams.context] * root_probs[bigrams.word]
        )
        return weights / (self.strength + word_counts)[bigrams.context]


def _run_gibbs_sweep(
    menus: MaterializedTable,
    route: KeyPartitioner,
    discount: float,
    seed: int,
    last: tuple[MaterializedTable, _SamplerState] | None,
    with_counts: bool,
) -> tuple[MaterializedTable, _SamplerState]:
    """Resample all table counts and the concentration. The chain starts with one table per bigram occurrence.

    ``menus`` holds the chunk vocabularies. Each chunk receives the CRP counts for its words, followed by their
    corpus counts if ``with_counts`` is true.
    """
    previous_seating, state = last or (None, None)

    def count_tables(sender: int, vocabulary: Arrays, seating: Arrays = ()) -> Columns:
        (
            words,
            word_counts,
            singletons_by_context,
            singletons_by_word,
            *repeated_bigrams,
        ) = vocabulary
        bigrams = _Dishes(*repeated_bigrams)
        table_counts = (
            state.reseat(words, bigrams, _Seating.received(seating))
            if state
            else bigrams.customers
        )
        tables_by_context, tables_by_word = (
            np.bincount(indices, table_counts, len(words))
            for indices in (bigrams.context, bigrams.word)
        )
        return route.requests(
            sender,
            words,
            [
                word_counts,
                singletons_by_context + tables_by_context,
                singletons_by_word + tables_by_word,
            ],
        )

    def finalize_word_totals(
        words: np.ndarray, totals: Arrays
    ) -> tuple[Arrays, list[float]]:
        word_counts, table_counts, root_customers = totals
        root_tables = (
            state.reseat_root(words, root_customers)
            if state
            else np.minimum(root_customers, 1)
        )
        model_totals = [
            word_counts.sum(),
            np.count_nonzero(word_counts),
            root_customers.sum(),
            root_tables.sum(),
        ]
        log_likelihoods = concentration_log_likelihood(
            word_counts, table_counts, discount, CONCENTRATION_GRID
        )
        response = _Seating(table_counts, root_customers, root_tables).for_sending()
        return [*response, word_counts] if with_counts else response, [
            *_count_singletons_and_doubletons(root_customers),
            *model_totals,
            *log_likelihoods,
        ]

    requests_df = _map_chunks(
        [menus, previous_seating] if previous_seating else [menus],
        count_tables,
        MESSAGE_SCHEMA,
    )
    seating, metrics = _aggregate_requests(
        requests_df, route, finalize_word_totals, figures=6 + len(CONCENTRATION_GRID)
    )
    counts_of_counts, model_totals, log_likelihoods = np.split(
        np.array(metrics), [2, 6]
    )
    sweep = state.sweep + 1 if state else 0
    concentration = CONCENTRATION_GRID[
        np.argmax(
            log_likelihoods
            + np.random.default_rng([seed, sweep]).gumbel(size=len(CONCENTRATION_GRID))
        )
    ]
    return seating, _SamplerState(
        seed,
        sweep,
        discount,
        concentration,
        _estimate_discount(*counts_of_counts),
        *model_totals
    )


def _map_chunks(
    tables: Sequence[MaterializedTable], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Cogroup the tables by chunk and call ``func`` with the chunk ID and its arrays from each table."""
    table_indices = range(len(tables))
    tagged_dfs = (
        table.rows.select("sender", "part", "data", lit(index).alias("table"))
        for index, table in enumerate(tables)
    )

    def process_chunk(batch: pa.RecordBatch) -> Columns:
        source_indices = batch["table"].to_numpy()
        return func(
            batch["sender"][0].as_py(),
            *(
                unpack_parts(batch.filter(source_indices == index))
                for index in table_indices
            )
        )

    return map_groups(
        reduce(DataFrame.union, tagged_dfs), ["sender"], process_chunk, schema
    )


def _aggregate_requests(
    requests_df: DataFrame, route: KeyPartitioner, finalizer: Finalizer, figures: int
) -> tuple[MaterializedTable, list[float]]:
    """Return the materialized responses and the finalizer's summed metrics. ``figures`` is the number of metrics."""
    metric_sums = array(
        *(zeroifnull(F.sum(col("figures")[index])) for index in range(figures))
    )
    responses = materialize_with_size(
        process_requests(requests_df, route, finalizer), summed=metric_sums
    )
    return responses, responses.figures["summed"]


def _count_singletons_and_doubletons(counts: np.ndarray) -> list[int]:
    return [np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)]


def _estimate_discount(n_singletons: float, n_doubletons: float) -> float:
    """Return the leave-one-out discount estimate (Ney, Essen and Kneser, 1994) from singleton and doubleton counts."""
    return float(
        np.clip((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2), 0.05, 0.95)
    )


def _hash_bigrams(
    words: np.ndarray, context_indices: np.ndarray, word_indices: np.ndarray
) -> np.ndarray:
    hashes = words.view(np.uint64)
    return mix64(hashes[context_indices] * GOLDEN_RATIO_64 + hashes[word_indices]).view(
        np.int64
    )


def _encode_chunk(documents: pa.RecordBatch) -> Columns:
    tokenized = Words(documents["text"])
    encoded = pa.array(
        np.insert(
            tokenized.hashes().view(np.int64), tokenized.bounds[1:], _BOUNDARY_TOKEN
        )
    ).dictionary_encode()
    words, _, word_indices = distinct(encoded.dictionary.to_numpy())
    doc_metadata = map(
        np.asarray,
        (
            documents["doc_id"].fill_null(0),
            documents["doc_id"].is_null(),
            documents["held_out"],
        ),
    )
    return {
        "part": [0],
        "data": [
            pack_arrays(
                _EncodedChunk(
                    *doc_metadata,
                    tokenized.counts + 1,
                    words,
                    word_indices[encoded.indices.to_numpy()]
                )
            )
        ],
    }


def _build_chunk_vocabulary(sender: int, chunk: Arrays, counted: Arrays) -> Columns:
    """Build the per-chunk input reused by every sweep: the chunk's words and the bigrams it owns.

    A singleton bigram always has exactly one table, so singletons are stored only as per-word counts.
    """
    chunk, (is_owner, bigram_counts) = _EncodedChunk(*chunk), counted
    _, positions, _ = chunk.dishes()
    owned_bigrams = _Dishes(
        chunk.tokens[positions - 1], chunk.tokens[positions], bigram_counts * is_owner
    )
    singletons = owned_bigrams.where(owned_bigrams.customers == 1)
    index_arrays = (
        chunk.tokens[chunk.is_training],
        singletons.context,
        singletons.word,
    )
    counts = (
        np.bincount(indices, minlength=len(chunk.words)) for indices in index_arrays
    )
    return {
        "sender": [sender],
        "part": [0],
        "data": [
            pack_arrays(
                [
                    chunk.words,
                    *counts,
                    *owned_bigrams.where(owned_bigrams.customers > 1),
                ]
            )
        ],
    }


def _score_chunk(
    states: Sequence[_SamplerState], chunk: Arrays, counted: Arrays, *responses: Arrays
) -> Columns:
    """Score a chunk's documents, averaging predictive probabilities over the retained sweeps.

    Each bigram's table count is recomputed with the same seed as in its owner chunk, which is cheaper than fetching it.
    """
    chunk = _EncodedChunk(*chunk)
    seatings = list(map(_Seating.received, responses))
    word_counts = responses[-1][-1]
    _, positions, bigram_indices = chunk.dishes()
    bigrams = _Dishes(chunk.tokens[positions - 1], chunk.tokens[positions], counted[1])
    is_repeated = bigrams.customers > 1
    table_counts = np.minimum(bigrams.customers, 1)
    probabilities = np.zeros(len(positions))
    for i in range(len(states) - 1):
        table_counts[is_repeated] = states[i].reseat(
            chunk.words, bigrams.where(is_repeated), seatings[i]
        )
        probabilities += states[i + 1].predict(
            bigrams, table_counts, seatings[i + 1], word_counts
        ) / (len(states) - 1)

    state = states[0]
    doc_offsets = sizes_to_offsets(chunk.sizes)
    unigram_log_probs = np.log10(
        (word_counts + 0.5) / (state.tokens + 0.5 * (state.known_words + 1))
    )
    return {
        "doc_id": pa.array(chunk.doc_ids, mask=chunk.lacks_id > 0),
        "held_out": chunk.held_out > 0,
        "n_tokens": chunk.sizes,
        "n_known": sum_segments((word_counts > 0)[chunk.tokens], doc_offsets),
        "train_tokens": np.full(len(chunk.sizes), int(state.tokens)),
        "base_score": sum_segments(unigram_log_probs[chunk.tokens], doc_offsets, float),
        "score": sum_segments(
            np.log10(probabilities)[bigram_indices], doc_offsets, float
        ),
    }
