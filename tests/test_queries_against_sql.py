"""Test that every query with reference SQL returns the same columns, types and rows as that SQL."""

import importlib

import pytest

from scorepath.cli import discover_queries
from scorepath.operators.joins import SALT
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
QUERIES_REQUIRING_SALTING = {
    "rating_facts",
    "top_movies",
    "genre_affinity_recommendations",
    "labelled_trip_edges",
    "social_triangles",
}


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql_without_python_udfs_or_nested_loops(
    spark, odd_data, hot_data, stored_plans, request, name
):
    """Queries with joins run a second time on skewed tables, using the plans a large cluster would use."""

    def validate_and_get_plans(data_dir: str) -> str:
        result_df = QUERIES[name](spark, data_dir)
        plans = "".join([*stored_plans, get_physical_plan(result_df)])
        assert not [
            node
            for node in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
            if node in plans
        ]
        assert_matches_sql(result_df, data_dir, get_reference_sql(name))
        return plans

    if "Join" in validate_and_get_plans(odd_data):
        request.getfixturevalue("salting_small_tables")
        assert (
            SALT in validate_and_get_plans(hot_data)
            or name not in QUERIES_REQUIRING_SALTING
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_with_shuffle_joins(
    spark, empty_data, without_broadcasts, name
):
    result_df = QUERIES[name](spark, empty_data)
    if reference_sql := get_reference_sql(name):
        assert_matches_sql(result_df, empty_data, reference_sql)
    else:
        assert result_df.collect() == []
