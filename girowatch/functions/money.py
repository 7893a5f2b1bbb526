"""Monetary expressions. Amounts are passed as doubles but summed as decimals, so totals never depend on row order."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan

# Smallest magnitude that overflows the decimal type used for a single amount.
AMOUNT_LIMIT = 1e16


def round_to_cents(amount_col: str = "amount") -> Column:
    """Round the amount's decimal representation to cents, with ties away from zero: 1.005 becomes 1.01."""
    return col(amount_col).cast("decimal(18,2)")


def cast_to_doubles(*col_names: str) -> list[Column]:
    """Cast the named decimal columns to double for output."""
    return [col(name).cast("double").alias(name) for name in col_names]


def is_valid_amount(amount_col: str = "amount") -> Column:
    """Check whether the amount is in the valid range for balances, which excludes NaN and infinities."""
    return (col(amount_col) > -AMOUNT_LIMIT) & (col(amount_col) < AMOUNT_LIMIT)


def is_payment(amount_col: str = "amount") -> Column:
    """Check whether the amount is valid and positive, i.e. moves money from the debtor to the credit party."""
    return (col(amount_col) > 0) & (col(amount_col) < AMOUNT_LIMIT)


def exceeds_threshold(threshold: float, amount_col: str = "amount") -> Column:
    """Check whether the amount is strictly above the threshold, excluding NaN (which Spark orders above all values)."""
    return (col(amount_col) > threshold) & ~isnan(amount_col)
