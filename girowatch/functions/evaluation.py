"""Helpers to keep Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap a top-level ``select`` expression so that downstream filters reuse its value instead of recomputing it.

    Spark pushes a filter through a projection by inlining the column's expression at every reference in the
    predicate, but it cannot do this through a generator. A generator also starts a new method in the
    generated code, which keeps long projection chains within the JVM's method size limit for compilation.
    """
    return explode(array(value))
