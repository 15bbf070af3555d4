"""Queries on the run log and model registry, and analyses of saved models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorewatch.models import analysis, explanation
from scorewatch.operators.cleaning import (
    labelled_rows,
    prepare_scoring,
    select_features,
)
from scorewatch.session import run_concurrently
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import SCHEMAS
from scorewatch.sources.scratch import repartition_if_small
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PURCHASES
from scorewatch.tracking import reports
from scorewatch.tracking.artifacts import (
    iter_model_batches,
    load_latest_model,
    save_signature,
    get_saved_run_ids,
    read_signatures,
)
from scorewatch.tracking.registry import register_pending_models
from scorewatch.tracking.signature import (
    TrainingInput,
    infer_signature,
    signature_report,
)

LEADERBOARD_PLACES = 3
DEPENDENCE_FEATURES = ("product_category_1", "occupation")


def latest_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's latest run and its latest run with a loadable model."""
    warehouse = Warehouse(spark, data_dir)
    return reports.get_latest_runs(
        warehouse.read("experiments"), warehouse.read("training_runs")
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three runs with the lowest validation error per experiment and model type."""
    return reports.build_leaderboard(
        Warehouse(spark, data_dir).read("training_runs"), LEADERBOARD_PLACES
    )


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all unregistered models from finished runs and return the full registry."""
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.workspace("model_versions")
    register_pending_models(
        store, warehouse.read("training_runs"), warehouse.read("experiments")
    )
    join_keys = ["model_name", "model_version"]
    existing_versions = warehouse.read("model_versions").select(
        *join_keys, lit(False).alias("is_new")
    )
    all_versions = store.read("model_versions").select(
        *join_keys, "run_id", "model_path"
    )
    return all_versions.join(existing_versions, join_keys, "left").fillna(
        {"is_new": True}
    )


def model_signature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged model's signature for compatibility with the cleaned request schema."""
    request_signature = infer_signature(
        prepare_scoring(create_local_dataframe(spark, [], SCHEMAS["score_requests"]))
    )
    return signature_report(
        Warehouse(spark, data_dir).read("training_runs"), request_signature
    )


def record_model_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each saved model's signature and example rows, and return the signature columns."""
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.workspace("saved_models")
    inputs = TrainingInput.of(
        labelled_rows(warehouse.read("train_purchases")).drop(PURCHASES.label)
    )
    for models in iter_model_batches(store, get_saved_run_ids(store)):
        run_concurrently(
            spark, *(partial(save_signature, store, *x, inputs) for x in models.items())
        )
    return read_signatures(store)


def model_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered model version with its experiment and scoring usage."""
    tables = ("model_versions", "training_runs", "experiments", "monitor_history")
    return reports.version_usage(*map(Warehouse(spark, data_dir).read, tables))


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for all saved models on the same labelled purchases."""
    warehouse = Warehouse(spark, data_dir)
    labelled_df = labelled_rows(repartition_if_small(warehouse.read("train_purchases")))
    model_batches = iter_model_batches(warehouse, get_saved_run_ids(warehouse))
    return analysis.compare_models(labelled_df, model_batches, PURCHASES.label)


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the prediction log with the latest model and report the shift and drift status."""
    warehouse = Warehouse(spark, data_dir)
    return analysis.swap_impact(
        warehouse.read("prediction_log"), load_latest_model(warehouse).model
    )


def challenger_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the latest model against each served model on actual purchase amounts."""
    warehouse = Warehouse(spark, data_dir)
    prediction_log = warehouse.read("prediction_log")
    outcomes = warehouse.read("purchase_outcomes")
    return analysis.evaluate_challenger(
        prediction_log, outcomes, load_latest_model(warehouse).model
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's partial dependence on product category and on occupation."""
    warehouse = Warehouse(spark, data_dir)
    features_df = select_features(warehouse.read("train_purchases"), PURCHASES)
    return analysis.partial_dependence(
        features_df, load_latest_model(warehouse).model, DEPENDENCE_FEATURES
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the latest model's error when each feature is permuted."""
    warehouse = Warehouse(spark, data_dir)
    labelled_df = labelled_rows(warehouse.read("train_purchases"))
    return analysis.permutation_importance(
        labelled_df, load_latest_model(warehouse).model, PURCHASES
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions to the latest model's prediction for each request."""
    warehouse = Warehouse(spark, data_dir)
    requests = select_features(
        repartition_if_small(warehouse.read("score_requests")),
        PURCHASES,
        ["request_id"],
    )
    return explanation.explain_predictions(
        requests, load_latest_model(warehouse).model, PURCHASES
    )
