"""Detect and mask personal data (PII) using only column expressions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context keywords raise
or lower their score. The patterns are possessive and match only from the start of a run of their characters, so
matching is linear in the text length and long matches cannot overflow the stack.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.25

_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one ``kind`` of PII.

    ``pattern`` finds leftmost, non-overlapping matches and runs only on texts that match the cheaper ``hint`` regex.
    Matches that pass ``is_valid`` get the base ``score``. A nearby ``supporting`` keyword adds ``CONTEXT_WEIGHT``,
    and a nearby ``opposing`` keyword subtracts it.
    """

    kind: str
    hint: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = isnotnull
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark otherwise recomputes it at each use in a lambda."""
    return transform(array(value), func)[0]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def passes_luhn(digits: Column) -> Column:
        weighted = transform(
            split(reverse(digits), ""),
            lambda digit, index: digit.cast("int") * (index % 2 + 1),
        )
        checksum = aggregate(
            weighted,
            lit(0),
            lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
        )
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return _bind_once(_extract_digits(match), passes_luhn)


def is_account_number(match: Column) -> Column:
    """Validate an IBAN: 15 to 34 characters whose value is 1 modulo 97 after moving the first four to the end."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), F.left(compact, lit(4)))
    return length(compact).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that no segment is all zeros and that the area number is not 666 or 900-999."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "call", "fax")
_REFERENCE_WORDS = ("order", "invoice", "serial", "tracking", "isbn")

# These four have base scores high enough to be reported regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.75,
        supporting=("email", "mail", "contact"),
    ),
    Recognizer(
        "ip",
        hint=r"\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.75,
        is_valid=is_ip_address,
        supporting=("ip", "address", "host", "server"),
        opposing=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        hint="[0-9]",
        pattern="[0-9](?:[ -]?[0-9])++",
        score=0.75,
        is_valid=is_card_number,
        supporting=("card", "credit", "debit", "visa", "mastercard"),
        opposing=_REFERENCE_WORDS,
    ),
    Recognizer(
        "phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.75,
        is_valid=is_phone_number,
        supporting=_PHONE_WORDS,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        hint="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.75,
        is_valid=is_account_number,
        supporting=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        hint="[0-9]",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.5,
        is_valid=is_social_security_number,
        supporting=("ssn", "social security"),
        opposing=_REFERENCE_WORDS,
    ),
    Recognizer(
        "telephone",
        hint="[0-9]",
        pattern=r"(?<![0-9+(-])(?<![0-9)][ .])(?:\([0-9]{2,4}\) ?)?[0-9]{2,5}+(?:[ .-][0-9]{2,8}+)++(?![0-9])",
        score=0.25,
        is_valid=is_phone_number,
        supporting=_PHONE_WORDS,
        opposing=_REFERENCE_WORDS,
    ),
    Recognizer(
        "secret",
        hint="[0-9]",
        pattern=r"""(?<=[=:] ?["']?)(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+(?![.@][A-Za-z0-9])""",
        score=0.25,
        supporting=(
            "password",
            "passwd",
            "secret",
            "token",
            "api key",
            "api_key",
            "apikey",
        ),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each ``doc_id`` with the PII ``spans`` in its text that score at least ``min_score``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score``. Spans are sorted by
    start, then by recognizer order. Spans of different kinds may overlap.

    Null or empty texts have no spans, and long texts are not truncated. Returns one row per input row, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id",
        detect_pii_spans(col("text").cast("string"), recognizers, min_score).alias(
            "spans"
        ),
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder named after the first span. All rows and other columns are
    preserved. Texts without spans, including null and empty texts, are unchanged.
    """
    text = col("text").cast("string")
    masked = _bind_once(
        detect_pii_spans(text, recognizers, min_score),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans)).otherwise(text),
    )
    return docs.withColumn("text", masked)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array column of PII spans. See ``find_personal_data`` for the span schema and ordering."""
    by_kind = (
        when(text.rlike(recognizer.hint), _find_valid_matches(text, recognizer, rank))
        for rank, recognizer in enumerate(recognizers)
    )
    candidates = flatten(array_compact(array(*by_kind)))
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= min_score))
    spans = transform(accepted, lambda span: span.dropFields("rank"))
    any_hint = "|".join(dict.fromkeys(recognizer.hint for recognizer in recognizers))
    return when(text.rlike(any_hint), spans).otherwise(array())


def _find_valid_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's valid matches as spans. Offsets are prefix sums of the match and gap lengths."""

    def build_spans(gaps: Column, matches: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            context_size = lit(CONTEXT_CHARACTERS)
            context = concat_ws(
                " ",
                F.right(gaps[index], context_size),
                F.left(gaps[index + 1], context_size),
            )
            context_score = _contains_keyword(
                context, recognizer.supporting
            ) - _contains_keyword(context, recognizer.opposing)
            span = struct(
                (end - length(matches[index])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                (recognizer.score + CONTEXT_WEIGHT * context_score).alias("score"),
            )
            return when(recognizer.is_valid(matches[index]), span)

        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return array_compact(
            transform(
                _prefix_scan(segment_lengths, lambda left, right: left + right),
                build_span,
            )
        )

    gaps_expr = split(text, recognizer.pattern)
    matches_expr = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return _bind_once(
        matches_expr,
        lambda matches: when(
            size(matches) > 0,
            _bind_once(gaps_expr, lambda gaps: build_spans(gaps, matches)),
        ),
    )


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if the context contains any keyword as a whole word (case-insensitive), otherwise 0."""
    if not keywords:
        return lit(0)
    return context.rlike(
        f"(?i)(?<![a-z])(?:{'|'.join(map(re.escape, keywords))})(?![a-z])"
    ).cast("int")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of a non-empty array of non-negative integers in log n stride-doubling passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, index: combine(value, zeroifnull(get(acc, index - stride))),
        )

    def run_scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial)))), initial, scan_step
        )

    return _bind_once(values, run_scan)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in the text with placeholders. Slicing uses UTF-32 for constant-time code point indexing."""

    def apply_masks(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_UTF32_MARK), byte_slice), "UTF-32")

        def render_gap_and_mask(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, index - 1))
            mask = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), mask),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_gap_and_mask), ""), suffix)

    max_ends_expr = _prefix_scan(spans["end"], greatest)
    utf32_expr = encode(make_valid_utf8(text), "UTF-32")
    return _bind_once(
        utf32_expr,
        lambda utf32: _bind_once(
            max_ends_expr, lambda max_ends: apply_masks(utf32, max_ends)
        ),
    )
