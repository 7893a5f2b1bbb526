"""Summary reports with a fixed set of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def build_summary_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Build one row per mapping of column names to aggregates or literals, in a single pass, even if ``df`` is empty."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    )
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))
