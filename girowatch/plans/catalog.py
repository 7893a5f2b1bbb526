"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from girowatch.plans import (
    alerts,
    balances,
    ingestion,
    models,
    network,
    patterns,
    reports,
    users,
)

QUERY_MODULES = (ingestion, users, alerts, balances, patterns, reports, network, models)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}


def get_query_sql(name: str) -> str | None:
    """Return the reference SQL for the named query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


def writes_output(name: str) -> bool:
    """Return whether the named query accepts an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(QUERIES[name]).parameters
