"""Compare fitted linear models with dense reference solutions."""

import math
from datetime import datetime, timezone

import numpy as np
import pytest

from scorewatch.jobs import linear_studies
from scorewatch.jobs.training import evaluate
from scorewatch.models import linear
from scorewatch.models.linear import LinearSettings, Penalty
from scorewatch.operators.cleaning import labelled_rows
from scorewatch.plans import training
from scorewatch.spec import PURCHASES, FeatureSpec
from tests.brute_force import LinearProblem, load_labelled_purchases, next_version, rmse
from tests.support import append_parquet_file, create_df, saved_models


def assert_optimal(problem: LinearProblem, weights: dict, penalty: Penalty) -> None:
    penalty_args = penalty.reg_param, penalty.elastic_net
    optimal_weights = problem.solve(*penalty_args)
    assert weights.keys() == optimal_weights.keys()
    assert (
        problem.objective(weights, *penalty_args)
        <= problem.objective(optimal_weights, *penalty_args) * 1.0001
    )


def test_ridge_weights_minimise_objective(spark, any_dir):
    weights = dict(training.ridge_coefficients(spark, any_dir).collect())
    assert_optimal(LinearProblem(load_labelled_purchases(any_dir)), weights, Penalty())


def test_elastic_net_path_is_optimal_and_sparser_with_stronger_l1(spark, any_dir):
    problem = LinearProblem(load_labelled_purchases(any_dir))
    path_weights = {penalty: {} for penalty in training.PATH_PENALTIES}
    for row in training.elastic_net_path(spark, any_dir).collect():
        path_weights[Penalty(row.reg_param, row.elastic_net)][row.term] = row.weight
    for penalty, weights in path_weights.items():
        assert_optimal(problem, weights, penalty)
    weak_l1_nnz, strong_l1_nnz = (
        np.count_nonzero([*path_weights[Penalty(reg, 1.0)].values()])
        for reg in (1, 1000)
    )
    assert strong_l1_nnz < weak_l1_nnz / 4


def test_high_cardinality_feature_has_one_weight_per_category(spark):
    spec = FeatureSpec(("junk",), ("size",), "price")
    columns = (
        "string(id) AS junk",
        "double(id % 2) AS size",
        "double(id % 5 = 0) AS price",
    )
    df = spark.range(210_000).selectExpr(*columns)
    path = linear_studies.regularization_path(df, spec, [Penalty(1e-4)]).toArrow()
    weights = dict(zip(path["term"].to_pylist(), path["weight"].to_pylist()))
    assert len(weights) == 210_002
    assert weights["junk=10"] - weights["junk=12"] == pytest.approx(1, abs=0.001)


def test_backtest_handles_all_null_feature_in_first_month(spark, store, as_if_large):
    def make_month_rows(month: int, occupations: list, purchases: list) -> list[dict]:
        row = {
            "purchased_at": datetime(2024, month, 9, tzinfo=timezone.utc),
            "age": "young",
        }
        return [
            row | {"occupation": x, "purchase": y}
            for x, y in zip(occupations, purchases)
        ]

    rows = make_month_rows(1, [None, None], ["10", "20"]) + make_month_rows(
        4, ["1", "2"], ["12", "19"]
    )
    append_parquet_file(store.root, "train_purchases", rows)
    (april_row,) = training.monthly_retrain_backtest(spark, store.root).collect()
    assert april_row[1:] == pytest.approx((2, 2, math.sqrt(12.5), math.sqrt(12.5), 3.5))


def test_constant_features_and_labels_fit_intercept_only(spark):
    schema = ", ".join(f"{name} string" for name in (*PURCHASES.features, "purchase"))
    raw_df = create_df(
        spark, schema, [("F", str(i), None, "x", *["0.1"] * 5, "9") for i in range(3)]
    )
    path_df = linear_studies.regularization_path(
        labelled_rows(raw_df), PURCHASES, [Penalty()]
    )
    assert {row.term: row.weight for row in path_df.collect() if row.weight} == {
        "intercept": 9.0
    }


def test_cross_validation_excludes_held_out_fold_from_training(
    spark, any_dir, workspace
):
    pdf = load_labelled_purchases(any_dir)
    report = training.tune_linear_cross_validation(spark, any_dir).collect()
    for row in report:
        fold_errors = []
        for _, held_out_pdf in pdf.groupby(pdf["record_id"] % 5):
            problem = LinearProblem(pdf.drop(held_out_pdf.index))
            fold_errors.append(
                problem.errors(
                    problem.solve(row.reg_param, row.elastic_net), held_out_pdf
                )
            )
        expected = np.mean(
            [(rmse(errors), abs(errors).mean()) for errors in fold_errors], axis=0
        )
        assert [row.cv_rmse, row.cv_mae] == pytest.approx(expected, rel=0.002)

    (best_row,) = (row for row in report if row.is_best)
    (model,) = saved_models(workspace).values()
    assert best_row.cv_rmse == min(row.cv_rmse for row in report)
    assert workspace.read("training_runs").count() == len(report) == 8
    best_penalty = Penalty(best_row.reg_param, best_row.elastic_net)
    weights = {
        name if value is None else f"{name}={value}": weight
        for name, value, weight in model.terms
    }
    assert_optimal(
        LinearProblem(pdf), weights | {"intercept": model.intercept}, best_penalty
    )


def test_backtest_trains_only_on_earlier_months(spark, any_dir):
    pdf = load_labelled_purchases(any_dir).dropna(subset="purchased_at")
    months = (
        pdf["purchased_at"].dt.tz_convert(None).dt.to_period("M").dt.start_time.dt.date
    )
    report = training.monthly_retrain_backtest(spark, any_dir).collect()
    assert sorted(row.test_month for row in report) == sorted(set(months))[1:]
    for row in report:
        training_pdf = pdf[months < row.test_month]
        test_pdf = pdf[months == row.test_month]
        problem = LinearProblem(training_pdf)
        errors = problem.errors(problem.solve(0.1, 0.0), test_pdf)
        baseline_rmse = rmse(test_pdf["purchase"] - training_pdf["purchase"].mean())
        assert (row.train_rows, row.test_rows) == (len(training_pdf), len(test_pdf))
        assert row.baseline_rmse == pytest.approx(baseline_rmse)
        assert (row.rmse, row.mae) == pytest.approx(
            (rmse(errors), abs(errors).mean()), rel=0.002
        )


def test_fits_one_model_per_category(spark, any_dir):
    groups = load_labelled_purchases(any_dir).groupby(
        "product_category_1", dropna=False
    )
    numeric_columns = [
        name for name in PURCHASES.numeric if name != "product_category_1"
    ]
    report = {
        row[0]: row
        for row in training.linear_model_per_category(spark, any_dir).collect()
    }
    assert len(report) == groups.ngroups
    for category, pdf in groups:
        actual = report[None if math.isnan(category) else category]
        problem = LinearProblem(pdf, numeric_columns)
        labels = pdf["purchase"]
        assert actual[1:4] == pytest.approx(
            (len(pdf), labels.mean(), labels.std(ddof=0))
        )
        expected_rmse = rmse(problem.errors(problem.solve(0.1, 0.0), pdf))
        assert actual.rmse == pytest.approx(
            expected_rmse, abs=0.001 * actual.baseline_rmse + 1e-9
        )


def test_hashed_model_metrics_match_least_squares(spark, medium_dir):
    pdf = load_labelled_purchases(medium_dir)
    problem = LinearProblem(pdf)
    ols_rmse = rmse(problem.errors(problem.solve(0.0, 0.0), pdf))
    (run,) = training.train_linear_job(spark, medium_dir).collect()
    tolerance = 0.01 + 5 / math.sqrt(run.validation_rows)
    assert (run.model_type, run.labelled_rows) == ("linear", len(pdf))
    assert run.validation_rows == pytest.approx(
        len(pdf) / 5, abs=2 * math.sqrt(len(pdf))
    )
    assert run.mae <= run.rmse == pytest.approx(ols_rmse, rel=tolerance)
    assert run.r2 == pytest.approx(
        1 - ols_rmse**2 / pdf["purchase"].var(ddof=0), abs=tolerance
    )
    assert run.model_version == next_version(medium_dir)


def test_dropping_unused_vector_indices_preserves_metrics(awkward_data, monkeypatch):
    df = labelled_rows(awkward_data.read("train_purchases"))
    settings = LinearSettings(hash_dim=512)
    sliced_model = linear.train_linear(df, PURCHASES, settings)
    monkeypatch.setattr(linear, "MAX_SLICED_SLOTS", 10)
    full_model = linear.train_linear(df, PURCHASES, settings)
    assert (
        sliced_model.stages[-1].numFeatures
        < full_model.stages[-1].numFeatures
        == 512 + 5
    )
    assert evaluate(sliced_model, df, "purchase") == pytest.approx(
        evaluate(full_model, df, "purchase")
    )
