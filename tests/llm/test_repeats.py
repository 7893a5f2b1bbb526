import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from girowatch.llm.factoring import SuffixAutomaton
from girowatch.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    ODD_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    tokenize,
)
from tests.support import to_multiset, rows

SEQUENCES = st.lists(st.integers(0, 2), max_size=25)


def run_repeat_removal(spark, records, **options) -> list[tuple]:
    result = rows(
        remove_repeats(create_documents_df(spark, records), **options).drop("spans")
    )
    return [(*row[:3], " ".join(tokenize(row[3], fold_case=False))) for row in result]


@given(st.lists(SEQUENCES, max_size=3), SEQUENCES)
def test_factors_equal_maximal_common_substrings(reference_sequences, words):
    automaton = SuffixAutomaton()
    for sequence in reference_sequences:
        automaton.add(sequence)
    spans = [
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
    ]
    matches = {
        (a, b)
        for a, b in spans
        if any(bytes(words[a:b]) in bytes(sequence) for sequence in reference_sequences)
    }
    assert list(automaton.factors(words)) == sorted(
        (a, b) for a, b in matches if not {(a - 1, b), (a, b + 1)} & matches
    )


@pytest.mark.parametrize("block_words", [100_000, 400])
def test_repeat_removal_matches_brute_force(spark, without_broadcasts, block_words):
    rng = random.Random(8)
    passage = generate_words(rng, 200)
    long_doc = generate_words(rng, 20_000)
    word_lists = [
        long_doc,
        apply_random_edits(rng, long_doc, 200),
        ["la"] * 49,
        ["la"] * 60,
        ["la"] * 3000,
    ]
    word_lists += [["a", "b"] * 200, ["A", "b"] * 200]
    for _ in range(120):
        start = rng.randrange(150)
        excerpt = passage[start : start + rng.choice([49, 50, 51, 80])]
        word_lists.append(
            [
                *generate_words(rng, rng.choice([0, 30])),
                *excerpt,
                *generate_words(rng, rng.choice([0, 30])),
            ]
        )
    texts = [
        *ODD_TEXTS,
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists),
    ]
    rng.shuffle(texts)
    records = [
        *enumerate(texts),
        (200, texts[9]),
        (200, texts[9]),
        (200, texts[10]),
        (None, " ".join(passage)),
    ]
    assert to_multiset(
        run_repeat_removal(spark, records, block_words=block_words)
    ) == to_multiset(brute_force.remove_repeated_spans(records, 50))


def test_detects_repeats_across_factor_boundaries(spark):
    rng = random.Random(9)
    records = [
        (doc_id, " ".join(rng.choice("abc") for _ in range(60))) for doc_id in range(80)
    ]
    assert to_multiset(run_repeat_removal(spark, records, window=7)) == to_multiset(
        brute_force.remove_repeated_spans(records, 7)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    records = [
        (1, "a b c a b c"),
        (2, " é\ta b  c\n\nd a b c"),
        (3, "a b c \n"),
        (4, None),
        (5, ""),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeats(
            create_documents_df(spark, records, 1), window=3
        ).collect()
    }
    assert [result[doc_id].text for doc_id in range(1, 6)] == [
        "a b c a b c",
        " é\td ",
        "",
        None,
        "",
    ]
    assert [tuple(span) for span in result[2].spans] == [(1, 4), (5, 8)]


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(spark, []) == []
