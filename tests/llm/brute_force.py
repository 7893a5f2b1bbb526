"""Brute-force reference implementations of the corpus operators, for computing expected results on small inputs."""

import re
from collections import Counter
from itertools import combinations
from math import log10

import pytest

from tests.llm.corpus import LETTERS_AND_DIGITS, ngrams, tokenize


def shingles(text: str | None, shingle_size: int) -> set:
    words = tokenize(text)
    return set(ngrams(words, min(shingle_size, len(words)))) if words else set()


def near_duplicate_groups(texts: list, shingle_size: int) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            groups_to_merge = {groups[i], groups[j]}
            groups = [
                min(groups_to_merge) if group in groups_to_merge else group
                for group in groups
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def measure_contamination(records, benchmark_items) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        words = tokenize(text, LETTERS_AND_DIGITS)
        for ngram in ngrams(words, min(13, len(words))) if words else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    result = []
    for doc_id, text in records:
        words = tokenize(text, LETTERS_AND_DIGITS)
        matched_positions = set()
        matched_ids = set()
        for ngram_size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, doc_ngram in enumerate(ngrams(words, ngram_size)):
                if doc_ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids_by_ngram[doc_ngram] - {None}
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(matched_ids)),
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return result


def remove_repeated_spans(records, ngram_size: int) -> list[tuple]:
    first_doc_by_ngram = {}
    for doc_id, text in records:
        for ngram in (
            ngrams(tokenize(text, fold_case=False), ngram_size)
            if doc_id is not None
            else []
        ):
            first_doc_by_ngram[ngram] = min(
                first_doc_by_ngram.get(ngram, doc_id), doc_id
            )
    result = []
    for doc_id, text in records:
        words, removed_positions = tokenize(text, fold_case=False), set()
        for start, ngram in enumerate(ngrams(words, ngram_size)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result


def passes_luhn(digits: str) -> bool:
    terms = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(term // 10 + term % 10 for term in terms) % 10 == 0
    )


def personal_spans(text: str | None) -> list[tuple]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: passes_luhn(re.sub("[^0-9]", "", match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(re.findall("[0-9]", match)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def unigram_scores(records, is_held_out) -> list[tuple]:
    tokenized_docs = [(doc_id, [*tokenize(text), None]) for doc_id, text in records]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]


def assert_unigram_scores(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(
        sorted(actual, key=str), sorted(expected, key=str), strict=True
    ):
        assert actual_row[:6] == (*expected_row[:5], pytest.approx(expected_row[5]))
