"""Tests for training job writes to the run log, model store and model registry."""

import math
from pathlib import Path

import pytest

from scorewatch.errors import ModelNotFoundError, NoUsableDataError, SchemaError
from scorewatch.jobs.retraining import retrain_on_drift
from scorewatch.jobs.training import (
    TrainingSettings,
    evaluate,
    train_job,
    training_split,
)
from scorewatch.models.boosting import TreeSettings
from scorewatch.models.linear import LinearSettings
from scorewatch.plans.training import retrain_on_drift_job
from scorewatch.spec import PURCHASES
from scorewatch.tracking.artifacts import (
    get_latest_servable_run,
    load_model,
    read_signatures,
)
from scorewatch.tracking.registry import register_pending_models
from scorewatch.tracking.runs import DEFAULT_EXPERIMENT, log_run
from tests import awkward
from tests.support import append_parquet_file, assert_rows_equal, to_sorted_tuples

SMALL_ENSEMBLE_SETTINGS = TreeSettings(max_rounds=10)


def add_history(root_dir: str, *means: float) -> None:
    run = {"run_id": "run", "pred_stddev": 1.0}
    rows = [
        run | {"timestamp_utc": f"202{i}", "pred_mean": mean}
        for i, mean in enumerate(means)
    ]
    append_parquet_file(root_dir, "monitor_history", rows)


@pytest.mark.parametrize(
    "model",
    [LinearSettings(hash_dim=64), SMALL_ENSEMBLE_SETTINGS],
    ids=["linear", "trees"],
)
def test_logged_model_loads_and_reproduces_validation_metrics(
    awkward_data, store, model
):
    source = awkward_data.table("train_purchases")
    settings = TrainingSettings(model, "lab", "best")
    run_id = train_job(source, store, settings)
    with pytest.raises(RuntimeError), log_run(store, "lab", {}):
        raise RuntimeError("a later run that fails")

    run = get_latest_servable_run(store, "lab")
    loaded_model = load_model(store, run.run_id)
    assert run.run_id == run_id
    assert dict(run.params)["train_table"] == source.location
    assert_rows_equal(
        store.read("training_runs").select("run_status"), [("FINISHED",), ("FAILED",)]
    )
    assert store.read("model_versions").first()[:4] == (
        "best",
        1,
        run_id,
        run.model_path,
    )
    with training_split(source, settings) as split:
        metrics = split.counts | evaluate(
            loaded_model.model, split.validation, "purchase"
        )
    assert metrics == pytest.approx(dict(run.metrics))

    run_dir = Path(store.path(f"runs/{run_id}"))
    examples_df = store.spark.read.parquet(str(run_dir / "input_example"))
    assert_rows_equal(
        read_signatures(store).select("direction", "column_name", "data_type"),
        [
            ("output", "prediction", "double"),
            *(("input", *column) for column in run.signature),
        ],
    )
    assert (
        tuple(dict(run.signature)) == tuple(examples_df.columns) == PURCHASES.features
    )
    assert loaded_model.score(examples_df).dropna(subset="prediction").count() == 5
    wrong_type_df = examples_df.withColumn("product_category_1", examples_df["gender"])
    with pytest.raises(
        SchemaError, match="product_category_1 is string instead of double"
    ):
        loaded_model.score(wrong_type_df)


def test_get_latest_servable_run_raises_for_missing_experiment_or_model(awkward_data):
    with pytest.raises(ModelNotFoundError, match="no experiment"):
        get_latest_servable_run(awkward_data, DEFAULT_EXPERIMENT.upper())
    with pytest.raises(ModelNotFoundError, match="No run of experiment 'idle'"):
        get_latest_servable_run(awkward_data, "idle")


def test_rejects_invalid_training_tables(awkward_data, store):
    raw_df = awkward_data.read("train_purchases")
    store.table("narrow").append(raw_df.drop("age", "purchase"))
    store.table("unlabelled").append(raw_df.filter("purchase IS NULL"))
    with pytest.raises(SchemaError, match=r"\['age', 'purchase'\]"):
        train_job(store.table("narrow"), store, TrainingSettings())
    with pytest.raises(NoUsableDataError, match="No row"):
        train_job(store.table("unlabelled"), store, TrainingSettings())
    strict_settings = TrainingSettings(drop_unlabelled=False)
    with pytest.raises(NoUsableDataError, match="rows have no usable purchase"):
        train_job(awkward_data.table("train_purchases"), store, strict_settings)


def test_duplicates_do_not_skew_split_or_reassign_other_rows(store):
    append_parquet_file(
        store.root, "train_purchases", awkward.tables()["train_purchases"]
    )
    with training_split(store.table("train_purchases"), TrainingSettings()) as split:
        original_validation_rows = to_sorted_tuples(split.validation)
    append_parquet_file(
        store.root, "train_purchases", [{"record_id": 999, "purchase": "-77"}] * 3000
    )
    with training_split(store.table("train_purchases"), TrainingSettings()) as split:
        expected_count = split.labelled_rows / 5
        tolerance = 2 * math.sqrt(split.labelled_rows)
        assert (
            split.validation.count()
            == split.validation_rows
            == pytest.approx(expected_count, abs=tolerance)
        )
        assert split.train.count() == split.labelled_rows - split.validation_rows
        assert (
            to_sorted_tuples(split.validation.filter("purchase != -77"))
            == original_validation_rows
        )


def test_row_cap_applies_before_split(awkward_data):
    settings = TrainingSettings(sample_n="100")
    with training_split(awkward_data.table("train_purchases"), settings) as split:
        assert split.labelled_rows + split.dropped_rows == 100


def test_retraining_registers_one_model_version_per_alert(awkward_data, store):
    add_history(store.root, 100.0, 200.0)
    history_df = store.read("monitor_history")
    source = awkward_data.table("train_purchases")
    run_ids = {
        retrain_on_drift(
            history_df, source, store, TrainingSettings(SMALL_ENSEMBLE_SETTINGS)
        )
        for _ in "12"
    }
    (run,) = store.read("training_runs").collect()
    assert run_ids == {run.run_id}
    assert dict(run.params)["drift_reasons"] == "mean_pct_change=1.000 exceeds 0.150"
    assert_rows_equal(
        store.read("model_versions").select("run_id", "model_version"),
        [(run.run_id, 1)],
    )


def test_retraining_writes_nothing_without_drift(awkward_data, store):
    add_history(store.root, 100.0, 101.0)
    history_df = store.read("monitor_history")
    source = awkward_data.table("train_purchases")
    assert retrain_on_drift(history_df, source, store, TrainingSettings()) is None
    assert [path.name for path in Path(store.root).iterdir()] == [
        "monitor_history.parquet"
    ]


@pytest.mark.parametrize(("latest_mean", "version"), [(101.0, None), (200.0, 6)])
def test_retraining_report_is_populated_only_when_retrained(
    store, latest_mean, version
):
    add_history(store.root, 100.0, latest_mean)
    for name in ("train_purchases", "model_versions"):
        append_parquet_file(store.root, name, awkward.tables()[name])
    (report,) = retrain_on_drift_job(store.spark, store.root).collect()
    assert (report.retrained, report.model_version) == (version is not None, version)
    assert {value is None for value in report[1:]} == {version is None}


def test_model_registration_is_idempotent(awkward_data):
    store = awkward_data.workspace("model_versions")
    tracking_dfs = awkward_data.read("training_runs"), awkward_data.read("experiments")
    register_pending_models(store, *tracking_dfs)
    registered_versions = to_sorted_tuples(store.read("model_versions"))
    register_pending_models(store, *tracking_dfs)
    assert len(registered_versions) > awkward_data.read("model_versions").count()
    assert to_sorted_tuples(store.read("model_versions")) == registered_versions
