"""Parse delimited lines and normalize text for comparison."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, rtrim, split, translate, when

DELIMITER = ";"

# Java floating-point literal syntax, the format that input files use for amounts.
_DECIMAL_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_HEX_PATTERN = r"0[xX](?:\p{XDigit}++\.?\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?\d++"
_NUMBER_PATTERN = rf"\A[\x00-\x20]*+[+-]?(?:NaN|Infinity|(?:{_DECIMAL_PATTERN}|{_HEX_PATTERN})[fFdD]?)[\x00-\x20]*+\z"

# No code point at or above this value decomposes into a letter in a-z.
_END_OF_LATIN_COMPOSITES = 0x2200


def split_fields(line: Column | str) -> Column:
    """Split a line on semicolons, with no quote handling or whitespace trimming. Trailing empty fields are dropped."""
    return split(rtrim(line, lit(DELIMITER)), DELIMITER)


def parse_amount(text: Column) -> Column:
    """Parse text as a double, or null if invalid. Stricter than a cast, which also accepts ``nan`` and ``inf``."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


@cache
def _build_base_letter_map() -> dict[str, str]:
    letter_map = {
        character: re.sub("[^a-z]", "", unicodedata.normalize("NFD", character).lower())
        for character in map(chr, range(_END_OF_LATIN_COMPOSITES))
    }
    return {character: letter for character, letter in letter_map.items() if letter}


def normalize_text(text: Column | str) -> Column:
    """Strip accents, convert to lowercase and remove all characters outside a-z."""
    letter_map = _build_base_letter_map()
    return regexp_replace(
        translate(text, "".join(letter_map), "".join(letter_map.values())),
        "[^a-z]+",
        "",
    )
