"""Check that sketch and bootstrap estimates stay within their stated error bounds."""

import math

import numpy as np
import pytest

from scorewatch.operators.monitoring import estimate_distinct_ids
from scorewatch.plans import accuracy, monitoring
from scorewatch.plans.accuracy_sql import PREDICTION_OUTCOME_PAIRS
from scorewatch.plans.common_sql import TRAINING
from scorewatch.sources.warehouse import Warehouse
from tests.brute_force import rmse
from tests.support import assert_rows_equal, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(row, values, probabilities: dict[str, float]) -> None:
    values = values[np.isfinite(values)].to_numpy()
    assert row.value_count == len(values)
    for name, probability in probabilities.items():
        if not len(values):
            assert row[name] is None
            continue
        assert row[name] in values
        assert (values < row[name]).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= row[name]).sum() >= (probability - 0.001) * len(values) - 1


def test_training_quartiles(spark, folder):
    training_pdf = run_sql(f"FROM {TRAINING}", folder).to_pandas()
    report = monitoring.approx_training_medians(spark, folder).collect()
    assert len(report) == 6
    for row in report:
        assert_quantiles(row, training_pdf[row.column_name], monitoring.QUARTILES)


def test_prediction_quantiles(spark, folder):
    batches = (
        run_sql("FROM prediction_log", folder)
        .to_pandas()
        .groupby(["pred_table", "batch_id"])
    )
    report = monitoring.approx_prediction_quantiles(spark, folder).collect()
    assert len(report) == batches.ngroups
    for row in report:
        predictions = batches.get_group(row[:2])["prediction"]
        assert_quantiles(row, predictions, monitoring.MEDIAN_AND_TAILS)


def test_approx_distinct_counts(spark, folder):
    log_pdf = run_sql("FROM prediction_log", folder).to_pandas()
    report = monitoring.approx_scored_reach(spark, folder).collect()
    assert sum(row.row_count for row in report) == len(log_pdf)
    for row in report:
        cumulative_pdf = log_pdf[
            (log_pdf["pred_table"] == row.pred_table)
            & (log_pdf["batch_id"] <= row.batch_id)
        ]
        batch_pdf = cumulative_pdf[cumulative_pdf["batch_id"] == row.batch_id]
        exact_counts = [
            n
            for pdf in (batch_pdf, cumulative_pdf)
            for n in pdf[["user_id", "product_id"]].nunique()
        ]
        assert row[3:] == pytest.approx(exact_counts, rel=0.05)


def test_duplicate_rows_do_not_change_distinct_counts(spark, medium_dir):
    log_df = Warehouse(spark, medium_dir).read("prediction_log")
    expected_df, actual_df = (
        estimate_distinct_ids(df, {"users": "user_id"}).drop("row_count")
        for df in (log_df, log_df.union(log_df).repartition(3))
    )
    assert_rows_equal(actual_df, expected_df)


def test_bootstrap_interval_matches_normal_approximation(spark, folder):
    pairs = run_sql(
        f"SELECT run_id, prediction - purchase AS error FROM {PREDICTION_OUTCOME_PAIRS}",
        folder,
    )
    errors_by_run = pairs.to_pandas().groupby("run_id")["error"]
    report = accuracy.rmse_confidence_interval(spark, folder).collect()
    assert len(report) == errors_by_run.ngroups
    for row in report:
        errors = errors_by_run.get_group(row.run_id)
        assert (row.pair_count, row.rmse) == (len(errors), pytest.approx(rmse(errors)))
        assert 0 <= row.rmse_low <= row.rmse_high <= errors.abs().max()
        if len(errors) >= 500:
            half_width = 0.98 * np.std(errors**2) / (row.rmse * math.sqrt(len(errors)))
            assert row.rmse_low == pytest.approx(
                row.rmse - half_width, abs=half_width / 2
            )
            assert row.rmse_high == pytest.approx(
                row.rmse + half_width, abs=half_width / 2
            )
