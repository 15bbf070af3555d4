"""Empty-input tests for queries that have no reference SQL."""

import pytest

from scorewatch.errors import NoUsableDataError
from scorewatch.plans.catalog import get_named_queries

EXPECTED_ROW_COUNTS = {
    "sample_training_rows": 0,
    "hash_collision_report": 6,
    "monthly_retrain_backtest": 0,
    "linear_model_per_category": 0,
    "permutation_importance": 9,
    "approx_training_medians": 6,
    "approx_scored_reach": 0,
    "rmse_confidence_interval": 0,
}
QUERIES_REQUIRING_LABELS = [
    "assemble_linear_features",
    "ridge_coefficients",
    "elastic_net_path",
    "tune_linear_cross_validation",
    "trees_early_stopping",
    "export_tree_model",
]


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_report_row_counts_on_empty_input(spark, idle_dir, name):
    assert (
        len(get_named_queries()[name](spark, idle_dir).collect())
        == EXPECTED_ROW_COUNTS[name]
    )


@pytest.mark.parametrize("name", QUERIES_REQUIRING_LABELS)
def test_training_queries_raise_on_empty_input(spark, idle_dir, name):
    with pytest.raises(NoUsableDataError):
        get_named_queries()[name](spark, idle_dir)
