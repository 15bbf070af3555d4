"""Check that each query's results match its reference SQL, where it has any."""

import importlib
import importlib.util

import pytest

from scorewatch.plans.catalog import get_named_queries
from tests.support import assert_matches_sql, get_query_plan

# These queries compute imputation values from the training table and raise if it is empty.
QUERIES_REQUIRING_TRAINING_ROWS = {
    "impute_mean",
    "impute_median",
    "assemble_tree_features",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_queries_with_sql(exclude=()):
    for name, query in get_named_queries().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name) and name not in exclude:
            if statement := getattr(
                importlib.import_module(module_name), name.upper(), None
            ):
                yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(get_queries_with_sql()))
def test_matches_sql_on_typical_tables(spark, small_dir, query, statement):
    result_df = query(spark, small_dir)
    assert_matches_sql(result_df, statement, small_dir)
    plan = get_query_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(("query", "statement"), list(get_queries_with_sql()))
def test_matches_sql_on_edge_case_tables(
    spark, awkward_dir, as_if_large, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)


@pytest.mark.parametrize(
    ("query", "statement"), list(get_queries_with_sql(QUERIES_REQUIRING_TRAINING_ROWS))
)
def test_matches_sql_on_empty_tables(spark, idle_dir, query, statement):
    assert_matches_sql(query(spark, idle_dir), statement, idle_dir)
