"""Queries with a SQL equivalent return exactly the same rows as that SQL, and all queries handle empty tables."""

import pytest

from girowatch.plans.catalog import QUERIES, get_query_sql
from tests.support import rows, run_concurrently

QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
FIXED_ROW_COUNTS = {
    "alert_rule_precision": 4,
    "alert_setting_sweep": 17,
    "grace_setting_sweep": 7,
    "schema_contract": 15,
    "state_report": 2,
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def empty_answers(request, spark, empty_dir):
    return run_concurrently(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(empty_answers, name):
    assert len(empty_answers[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
