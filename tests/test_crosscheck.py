"""Cross-check every query that has a SQL equivalent against DuckDB."""

import pytest

from riskloom.cli import get_query_registry
from riskloom.crosscheck import build_sql_statements
from tests.compare import assert_matches_sql

QUERIES = get_query_registry()
STATEMENTS = build_sql_statements()
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & STATEMENTS.keys()))
def test_query_matches_sql_and_avoids_forbidden_operators(spark, odd_tables, name):
    result_df = QUERIES[name](spark, odd_tables)
    assert_matches_sql(result_df, STATEMENTS[name], odd_tables)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
