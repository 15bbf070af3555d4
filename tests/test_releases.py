"""Hand-computed test cases for promotion, rollback, publishing, tree extension and recalibration."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from scorewatch.cli import main
from scorewatch.errors import ModelNotFoundError, NoUsableDataError
from scorewatch.jobs.promotion import DECISIONS_TABLE, promote_models
from scorewatch.jobs.publishing import BatchPublishing
from scorewatch.jobs.rollback import roll_back_on_drift
from scorewatch.jobs.training import evaluate
from scorewatch.jobs.tree_extension import extend_trees
from scorewatch.operators.accuracy import label_with_outcomes
from scorewatch.plans import releases
from scorewatch.plans.accuracy_sql import PREDICTION_OUTCOME_PAIRS
from scorewatch.sources.warehouse import Warehouse
from scorewatch.tracking.aliases import load_serving_model
from scorewatch.tracking.registry import register_models
from tests.awkward import START
from tests.support import (
    append_parquet_file,
    assert_rows_equal,
    constant_model,
    create_df,
    run_sql,
    saved_models,
    session_settings,
)


def add_batches(store: Warehouse, *batches: tuple) -> None:
    columns = ("pred_table", "batch_id", "run_id", "prediction")
    rows = [
        dict(zip(columns, batch)) | {"request_id": 1, "scored_at": START}
        for batch in batches
    ]
    append_parquet_file(store.root, "prediction_log", rows)


def add_versions(store: Warehouse, serving_versions: dict, *versions: tuple) -> None:
    columns = ("model_name", "model_version", "run_id")
    append_parquet_file(
        store.root,
        "model_versions",
        [dict(zip(columns, version)) for version in versions],
    )
    # Simulate clock skew: these alias changes come from a writer whose clock is far ahead.
    alias_change = {"alias_name": "serving", "set_at": START + timedelta(days=36_500)}
    indexed_versions = enumerate(serving_versions.items())
    rows = [
        alias_change | {"change_id": i} | dict(zip(columns, version))
        for i, version in indexed_versions
    ]
    append_parquet_file(store.root, "model_aliases", rows)


def command(store: Warehouse, name: str, monkeypatch) -> int:
    tables = {
        "LOG": "prediction_log",
        "OUTCOMES": "purchase_outcomes",
        "MONITOR": "monitoring",
    }
    for env_prefix, table in tables.items():
        monkeypatch.setenv(f"{env_prefix}_TABLE", store.table(table).location)
    monkeypatch.setenv("MODEL_STORE", store.root)
    monkeypatch.setenv("OUTPUT_DIR", store.path("out"))
    return main([name], store.spark)


def test_promotion_requires_min_improvement_or_first_model_and_is_idempotent(
    store, monkeypatch
):
    for i, (name, prediction) in enumerate(
        {"wins": 109.8, "close": 109.95, "first": 500.0}.items()
    ):
        row = constant_model(name, prediction) | {
            "experiment_id": i,
            "registered_model": name,
        }
        for table in ("saved_models", "training_runs", "experiments"):
            append_parquet_file(store.root, table, [row])
    append_parquet_file(store.root, "archived_models", [constant_model("old", 110.0)])
    add_versions(
        store, {"wins": 3, "close": 1}, ("wins", 3, "old"), ("close", 1, "old")
    )
    add_batches(store, ("web", 1, "old", None))
    append_parquet_file(
        store.root, "purchase_outcomes", [{"request_id": 1, "purchase": 100.0}]
    )

    feedback_dfs = store.read("prediction_log"), store.read("purchase_outcomes")
    assert_rows_equal(
        promote_models(*feedback_dfs, store, store),
        [
            ("wins", "wins", 3, 9.8, 10.0, True, 4),
            ("close", "close", 1, 9.95, 10.0, False, 1),
            ("first", "first", None, 400.0, None, True, 1),
        ],
    )
    assert command(store, "promote", monkeypatch) == 0
    counts = [
        store.read(name).count()
        for name in ("model_versions", "model_aliases", DECISIONS_TABLE)
    ]
    assert counts == [4, 4, 6]
    assert load_serving_model(store, "wins").run_id == "wins"


def test_bulk_model_registration_is_idempotent(spark, store):
    add_versions(
        store, {"a": 2}, ("a", 2, "x"), ("a", 4, "x"), ("a", 7, "y"), ("b", 3, "y")
    )
    expected = {"a": 4, "b": 4} | {f"new {i}": 1 for i in range(500)}
    schema = "model_name string, run_id string, model_path string"
    models_df = create_df(spark, schema, [(name, "x", None) for name in expected])
    for _ in range(2):
        assert_rows_equal(register_models(store, models_df), expected.items())
        assert store.read("model_versions").count() == 505


def test_rollback_on_drift_restores_previous_model_and_is_idempotent(
    spark, store, caplog, monkeypatch
):
    append_parquet_file(store.root, "archived_models", [constant_model("good", 11.0)])
    add_versions(
        store, {"shop": 2}, ("shop", 1, "good"), ("shop", 2, "bad"), ("shop", 3, "lost")
    )
    add_batches(
        store,
        ("web", 1, "good", 10.0),
        ("web", 2, "bad", 20.0),
        ("web", 3, "bad", None),
    )
    add_batches(store, ("calm", 1, "good", 10.0), ("calm", 2, "bad", 10.5))
    add_batches(store, ("stuck", 1, "lost", 10.0), ("stuck", 2, "bad", 20.0))

    outputs = store.path("out"), store.table("monitoring")
    rescored_df = roll_back_on_drift(
        store.read("prediction_log"), store, store, *outputs
    )
    rollback_values = (11.0, "good", "shop", 1, 2, 1)
    assert_rows_equal(
        rescored_df,
        [("web", 2, 1, 20.0, *rollback_values), ("web", 3, 1, None, *rollback_values)],
    )
    assert "stuck drifted, but run lost cannot be restored" in caplog.text

    assert command(store, "roll-back", monkeypatch) == 0
    output_predictions = sorted(
        row.prediction for row in spark.read.parquet(store.path("out")).collect()
    )
    assert output_predictions == [10.0, 10.0, 10.0, 10.5, 11.0, 11.0, 20.0]
    assert_rows_equal(
        store.read("monitoring").select("batch_id", "pred_mean"), [(2, 11.0), (3, 11.0)]
    )
    assert store.read("model_aliases").count() == 2
    assert load_serving_model(store, "shop").run_id == "good"


def test_interrupted_publishing_resumes_with_stored_baseline(spark, store, monkeypatch):
    add_batches(
        store,
        ("web", 1, "run", 100.0),
        ("web", 2, "run", 150.0),
        ("app", 3, "run", 1.0),
    )
    job = BatchPublishing(spark, store.path("out"), store.read("prediction_log").schema)
    job.decide(store.read("prediction_log"))
    assert job.read("web").isEmpty()

    add_batches(
        store,
        ("web", 4, "run", 145.0),
        ("web", 5, "run", 110.0),
        ("web", 6, "run", None),
    )
    assert command(store, "publish", monkeypatch) == 0
    assert_rows_equal(
        job.report().drop("pred_table", "pred_mean", "pred_stddev"),
        [
            (1, None, "published", 0, 0),
            (2, 1, "held_drift", 0, 1),
            (3, None, "published", 1, 0),
            (4, 1, "held_drift", 0, 1),
            (5, 1, "published", 1, 0),
            (6, 5, "held_empty", 0, 1),
        ],
    )
    assert_rows_equal(job.read("web").select("prediction"), [(110.0,)])
    quarantined_row = job.quarantine.read().filter("batch_id = 2").first()
    assert quarantined_row.reasons == "mean_pct_change=0.500 exceeds 0.150"


def test_extend_trees_preserves_existing_trees_and_reports_correct_metrics(
    spark, small_dir, workspace
):
    warehouse = Warehouse(spark, small_dir)
    (report,) = releases.extend_trees_on_outcomes_job(spark, small_dir).collect()
    old_model, (new_model,) = (
        saved_models(warehouse)[report.old_run_id],
        saved_models(workspace).values(),
    )
    assert (new_model.intercept, new_model.fills) == (
        old_model.intercept,
        old_model.fills,
    )
    assert new_model.nodes[: len(old_model.nodes)] == old_model.nodes
    assert (
        len({node.tree_no for node in new_model.nodes[len(old_model.nodes) :]})
        == report.added_trees
    )
    assert report.new_train_rmse < report.old_train_rmse
    assert (
        dict(workspace.read("training_runs").first().params)["old_run_id"]
        == report.old_run_id
    )

    labelled_df = label_with_outcomes(
        warehouse.read("prediction_log"), warehouse.read("purchase_outcomes")
    )
    validation_df = labelled_df.filter("request_id % 5 = 0")
    validation_rmses = [
        evaluate(model, validation_df, "purchase")["rmse"]
        for model in (old_model, new_model)
    ]
    assert validation_rmses == pytest.approx(
        [report.old_validation_rmse, report.new_validation_rmse]
    )
    assert report.new_validation_rmse <= validation_rmses[0] * (
        1 + 1 / math.sqrt(report.validation_rows)
    )


def test_extend_trees_requires_tree_model_and_outcomes(spark, idle_dir, store):
    with pytest.raises(NoUsableDataError):
        releases.extend_trees_on_outcomes_job(spark, idle_dir)
    feedback_dfs = map(store.read_or_empty, ["prediction_log", "purchase_outcomes"])
    with pytest.raises(ModelNotFoundError, match="no saved tree model"):
        extend_trees(*feedback_dfs, store, store)


def fit_isotonic_regression(
    pairs: list[tuple[float, float]],
) -> tuple[np.ndarray, list[float]]:
    """Fit an isotonic regression using the max-min formula."""
    predictions, labels = np.transpose(pairs)
    knots, inverse = np.unique(predictions, return_inverse=True)
    totals, counts = (
        np.cumsum([0, *np.bincount(inverse, weights)]) for weights in (labels, None)
    )
    means = np.subtract.outer(totals, totals) / np.maximum(
        np.subtract.outer(counts, counts), 1
    )
    return knots, [means[i + 1 :, : i + 1].min(axis=0).max() for i in range(len(knots))]


def test_recalibration_matches_isotonic_regression_across_partitions_and_batches(
    spark, any_dir, as_if_large
):
    pairs_by_run = defaultdict(list)
    for row in run_sql(f"FROM {PREDICTION_OUTCOME_PAIRS}", any_dir).to_pylist():
        pairs_by_run[row["run_id"]].append((row["prediction"], row["purchase"]))
    isotonic_fits = {
        run_id: fit_isotonic_regression(pairs) for run_id, pairs in pairs_by_run.items()
    }

    def calibrate(run_id: str, prediction: float | None) -> float | None:
        can_calibrate = (
            run_id in isotonic_fits
            and prediction is not None
            and math.isfinite(prediction)
        )
        return (
            np.interp(prediction, *isotonic_fits[run_id]).item()
            if can_calibrate
            else None
        )

    prediction_log = run_sql(
        "SELECT request_id, batch_id, run_id, prediction FROM prediction_log", any_dir
    )
    rows = [tuple(row.values()) for row in prediction_log.to_pylist()]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}
    ):
        result_df = releases.recalibrate_predictions_job(spark, any_dir)
    assert_rows_equal(result_df, [(*row, calibrate(*row[2:])) for row in rows])
