"""Helpers for generating and tokenizing small synthetic corpora."""

import random
import re

import pyarrow as pa

NON_BLANK = r"[^\x20\x09-\x0D]+"
LETTERS_AND_DIGITS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Names that operators use for their own intermediate and result columns.
CLASHING_COLUMNS = (
    "node",
    "row",
    "count",
    "spans",
    "score",
    "text_key",
    "group",
    "size",
    "kept",
    "held_out",
    "start",
)

ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï ÇÖDE \U0001f600    x",
    "a\x00b \x0bc\x1cd\r\n",
    "x" * 5000,
]


def tokenize(
    text: str | None, pattern: str = NON_BLANK, fold_case: bool = True
) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.translate(_LOWER_CASE) if fold_case else text)


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random words from a skewed distribution in which a few are frequent and most are rare."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return words


def create_documents_df(spark, records, partitions: int = 3, key: str = "doc_id"):
    """Create a DataFrame of ``(id, text)`` records, with extra columns that collide with the operators' column names."""
    records = list(records)
    columns = {
        key: pa.array([record[0] for record in records], pa.int64()),
        "text": pa.array([record[1] for record in records], pa.string()),
        **{
            name: pa.array([name] * len(records), pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)
