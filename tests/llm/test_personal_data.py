"""All addresses, numbers and credentials here are made up for the test."""

import random
import re

from girowatch.llm.personal_data import (
    BASE_RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm import brute_force
from tests.llm.corpus import ODD_TEXTS, create_documents_df
from tests.support import assert_rows, get_physical_plan, rows

FRAGMENTS = [
    *"@.-+ ()019aZ_%é\n\U0001f600",
    *(
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
        "99999999999.1.1.1",
    ),
    *("a@b.co", "+1 (555) 010-9999", "+123", "000000"),
]


def detect_pii_spans(spark, texts, **options) -> list[list]:
    spans_by_doc = dict(
        find_personal_data(
            create_documents_df(spark, enumerate(texts)), **options
        ).collect()
    )
    return [spans_by_doc[doc_id] for doc_id in range(len(texts))]


def test_base_recognizer_spans_match_brute_force(spark):
    rng = random.Random(10)
    texts = [
        *ODD_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(FRAGMENTS, k=25)) for _ in range(1500)),
    ]
    spans_by_doc = detect_pii_spans(spark, texts, recognizers=BASE_RECOGNIZERS)
    actual = [
        [(span.kind, span.start, span.end) for span in spans] for spans in spans_by_doc
    ]
    assert actual == list(map(brute_force.personal_spans, texts))


def test_long_or_numerous_matches_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "é a@b.co " * 20_000,
    ]
    masked = dict(
        rows(
            mask_personal_data(create_documents_df(spark, enumerate(texts))).select(
                "doc_id", "text"
            )
        )
    )
    assert masked == dict(enumerate([*texts[:3], "<EMAIL>", "é <EMAIL> " * 20_000]))


def test_masking_depends_on_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "pay DE89370400440532013000.": "pay <IBAN>.",
        "pay DE88370400440532013000.": None,
        "SSN 123-45-6789": "SSN <SSN>",
        "order 123-45-6789": None,
        "SSN 666-45-6789": None,
        "call (555) 010-9999 today": "call <TELEPHONE> today",
        "it rose 555 010 9999 units": None,
        'token = "0a1b2c3d4e5f6a7b"': 'token = "<SECRET>"',
        'colour = "0a1b2c3d4e5f6a7b"': None,
        "\U0001f600 a@b.co﻿ é 10.0.0.1": "\U0001f600 <EMAIL>﻿ é <IP>",
        "x root@10.0.0.1 y": "x <EMAIL> y",
        "In 1999, 3.5 of 12 did: see pages 10-12.": None,
    }
    docs = create_documents_df(
        spark, [*enumerate(cases), (None, None), (50, ""), (50, "")]
    )
    masked_df = mask_personal_data(docs)
    assert masked_df.columns == docs.columns
    expected = [
        *enumerate(after or before for before, after in cases.items()),
        (None, None),
        (50, ""),
        (50, ""),
    ]
    assert_rows(masked_df.select("doc_id", "text"), expected)


def test_context_adjusts_base_span_score_without_dropping_span(spark):
    spans_by_doc = detect_pii_spans(
        spark,
        ["server 10.0.0.1", "at 10.0.0.1", "10.0.0.1 is the Version", "ship 10.0.0.1"],
    )
    assert [spans[0].score for spans in spans_by_doc] == [1.0, 0.75, 0.5, 0.75]


def test_detection_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        find_personal_data(
            spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input_returns_no_rows(spark):
    assert detect_pii_spans(spark, []) == []
