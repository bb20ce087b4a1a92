"""Compare every query that has an exact expected result with its DuckDB reference SQL."""

from importlib import import_module

import pytest

from featureworks.plans import SUBJECTS
from tests.support import assert_matches_sql

# These queries report on every column even when it has no values; the reference SQL does not cover that case.
EMPTY_INPUT_ROW_COUNTS = {
    "card_feature_correlations": 256,
    "payment_describe": 31,
    "payment_correlations": 961,
    "fraud_ranking_quality": 29,
}


def find_queries_with_sql():
    for subject in SUBJECTS:
        queries, sql = (
            import_module(f"featureworks.plans.{subject}.{name}")
            for name in ("queries", "sql")
        )
        for name, query in vars(queries).items():
            if (
                callable(query)
                and not name.startswith("_")
                and hasattr(sql, name.upper())
            ):
                yield pytest.param(query, getattr(sql, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_matches_reference_sql(spark, any_data, query, sql):
    result = query(spark, any_data)
    assert_matches_sql(result, any_data, sql)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_on_empty_tables(spark, empty_data, query, sql):
    if query.__name__ in EMPTY_INPUT_ROW_COUNTS:
        assert (
            query(spark, empty_data).count() == EMPTY_INPUT_ROW_COUNTS[query.__name__]
        )
    else:
        assert_matches_sql(query(spark, empty_data), empty_data, sql)
