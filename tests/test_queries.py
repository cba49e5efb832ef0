"""Test each exact query against its reference SQL statement run in DuckDB."""

from contextlib import nullcontext

import pytest

from tallyhouse.cli import get_named_queries
from tallyhouse.queries.plain_sql import load_sql_statements
from tallyhouse.queries.reporting import ACTIVITY_BY_COUNTRY_AND_ACCOUNT_TYPE
from tests.support import run_selected_queries, written_plans

SQL_STATEMENTS = load_sql_statements() | {
    "query_warehouse": ACTIVITY_BY_COUNTRY_AND_ACCOUNT_TYPE
}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(
    scope="module", params=["sample_dir", "awkward_dir", "sparse_dir", "empty_dir"]
)
def runs(request, spark):
    data_dir = request.getfixturevalue(request.param)
    use_cluster_plans = request.param == "awkward_dir"
    with written_plans(spark) if use_cluster_plans else nullcontext([]) as plans:
        results = run_selected_queries(
            request, spark, get_named_queries(), data_dir, use_cluster_plans
        )
    return data_dir, results, plans


def test_query_write_plans_avoid_slow_operators(runs):
    assert not [
        operator for operator in SLOW_OPERATORS for plan in runs[2] if operator in plan
    ]
