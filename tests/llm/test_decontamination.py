import random

import pyarrow as pa
import pytest

from girowatch.llm.decontamination import drop_contaminated, find_contamination, winnow
from girowatch.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpus import ODD_TEXTS, create_documents_df, generate_words
from tests.support import assert_rows, to_multiset, rows


def run_contamination_check(spark, records, items, **options) -> list[tuple]:
    result_df = find_contamination(
        create_documents_df(spark, records),
        create_documents_df(spark, items, key="item_id"),
        **options,
    )
    return [
        (*row[:3], tuple(row[3]), row[4]) for row in rows(result_df.drop("text_key"))
    ]


@pytest.mark.parametrize("gram", [3, 7])
def test_finds_all_ngram_overlaps(spark, gram):
    rng = random.Random(6)
    sources = [
        generate_words(rng, length) for length in (2, 5, 8, 12, 13, 14, 40, 40, 90)
    ]
    sources += [
        ["ha"] * 20,
        ["x", "y", "z"] * 9,
        [rng.choice("ab") for _ in range(300)],
        sources[-1][20:60],
    ]
    items = [
        *enumerate(" ".join(words) for words in sources),
        (50, None),
        (51, "?!"),
        (None, "lone"),
        (52, "Ünï"),
    ]
    texts = [
        *ODD_TEXTS,
        "a lone word",
        "ha " * 400,
        " ".join(rng.choice("ab") for _ in range(20_000)),
    ]
    for _ in range(200):
        source = rng.choice(sources)
        start = rng.choice([0, rng.randrange(len(source))])
        excerpt = (
            rng.choice([" ", ", ", "\n"])
            .join(source[start : start + rng.randrange(10, 30)])
            .upper()
        )
        texts.append(
            " ".join(
                [
                    *generate_words(rng, rng.choice([0, 3, 300])),
                    excerpt,
                    *generate_words(rng, rng.randrange(3)),
                ]
            )
        )
    records = [*enumerate(texts), (20, texts[20]), (20, texts[21]), (None, texts[22])]
    actual = run_contamination_check(spark, records, [*items, items[6]], gram=gram)
    assert to_multiset(actual) == to_multiset(
        brute_force.measure_contamination(records, items)
    )


def test_drops_documents_with_at_least_five_percent_contamination(
    spark, without_broadcasts
):
    item = " ".join(f"q{position}" for position in range(13))
    records = [
        (1, item + " x" * 247),
        (2, item + " x" * 248),
        (None, item),
        (None, "clean"),
        (2, item),
        (3, None),
    ]
    docs_df = create_documents_df(spark, records)
    clean_df = drop_contaminated(
        docs_df, create_documents_df(spark, [(1, item)], key="item_id")
    )
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), records[1::2])


def test_handles_empty_inputs(spark):
    assert run_contamination_check(spark, [], [(1, "a b")]) == []
    assert run_contamination_check(spark, [(1, "a b")], []) == [(1, 2, 0, (), False)]


def test_winnowing_selects_about_a_quarter_of_ngrams():
    text = " ".join(generate_words(random.Random(7), 20_000))
    assert len(winnow(Words(pa.array([text])), [13], 7)[0]) == pytest.approx(
        5000, rel=0.05
    )


def test_shared_item_preamble_does_not_cause_join_explosion(spark, without_broadcasts):
    preamble = [f"p{position}" for position in range(30)]
    num_items = 1500
    items = [
        (item_id, " ".join([*preamble, f"q{item_id}", f"a{item_id}"]))
        for item_id in range(num_items)
    ]
    benchmark_text = " ".join(text for _, text in items)
    fragments = " gap ".join([" ".join(preamble[9:21])] * num_items)
    actual = run_contamination_check(
        spark,
        [(1, benchmark_text), (2, fragments), (3, " ".join([*preamble[-12:], "q7"]))],
        items,
    )
    assert sorted(actual) == [
        (1, 32 * num_items, 32 * num_items, tuple(range(num_items)), True),
        (2, 13 * num_items - 1, 0, (), False),
        (3, 13, 13, (7,), True),
    ]
