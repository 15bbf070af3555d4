"""Training, tuning and export of purchase amount models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from scorewatch.functions.drift import DRIFT_DETECTED
from scorewatch.jobs import linear_studies, tree_studies
from scorewatch.jobs.retraining import answer_alert
from scorewatch.jobs.training import (
    ROW_COUNTS,
    TrainingSettings,
    export_job,
    build_run_report,
    train_job,
)
from scorewatch.models.boosting import TreeSettings
from scorewatch.models.linear import LinearSettings, Penalty
from scorewatch.models.moments import fit_per_group
from scorewatch.operators.cleaning import labelled_rows
from scorewatch.operators.drift import check_drift
from scorewatch.plans.preparation import SCHEDULED_ROW_CAP, TRIAL_ROW_CAP
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import BOOLEAN, DOUBLE, LONG, record
from scorewatch.sources.scratch import repartition_if_small
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PURCHASES

PATH_PENALTIES = [
    Penalty(strength, l1_ratio)
    for l1_ratio in (0.5, 1.0)
    for strength in (1.0, 10.0, 100.0, 1000.0)
]
TUNED_PENALTIES = [
    Penalty(strength, l1_ratio)
    for l1_ratio in (0.0, 1.0)
    for strength in (0.1, 10.0, 100.0, 1000.0)
]
FOLDS = 5
TUNED_DEPTHS = (2, 4, 8)
PATIENCE = 10


def train_linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, log, save and register the feature-hashed ridge model, and return the logged run."""
    report = _run_training_job(
        Warehouse(spark, data_dir), TrainingSettings(LinearSettings())
    )
    return report.select(
        "model_type", *ROW_COUNTS, "rmse", "mae", "r2", "model_version"
    )


def train_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, log, save and register the boosted tree model, and return the logged run."""
    report = _run_training_job(Warehouse(spark, data_dir), TrainingSettings())
    return report.select(
        "model_type", *ROW_COUNTS, "mse", "rmse", "r2", "model_version"
    )


def retrain_on_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and register the tree model if monitoring shows drift relative to the first run."""
    warehouse = Warehouse(spark, data_dir)
    result_schema = record(
        retrained=BOOLEAN,
        labelled_rows=LONG,
        validation_rows=LONG,
        rmse=DOUBLE,
        model_version=LONG,
    )
    drift_report = check_drift(warehouse.read("monitor_history")).first()
    if drift_report.status != DRIFT_DETECTED:
        return create_local_dataframe(spark, [{"retrained": False}], result_schema)
    store = warehouse.workspace("model_versions")
    run_id = answer_alert(
        drift_report, warehouse.table("train_purchases"), store, TrainingSettings()
    )
    return (
        build_run_report(store, run_id)
        .withColumn("retrained", lit(True))
        .select(*result_schema.names)
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model to all labelled rows and return the coefficient of each term."""
    labelled_df = _read_labelled_rows(spark, data_dir)
    max_iter = LinearSettings().max_iter
    path_df = linear_studies.regularization_path(
        labelled_df, PURCHASES, [Penalty()], max_iter
    )
    return path_df.select("term", "weight")


def elastic_net_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elastic-net and lasso regularization paths to show which weights stay nonzero."""
    return linear_studies.regularization_path(
        _read_labelled_rows(spark, data_dir), PURCHASES, PATH_PENALTIES
    )


def tune_linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the linear model's penalty with five-fold cross-validation and save the best model."""
    labelled_df = _read_labelled_rows(spark, data_dir, "record_id")
    store = Warehouse(spark, data_dir).workspace()
    return linear_studies.cross_validate(
        labelled_df, PURCHASES, TUNED_PENALTIES, FOLDS, store
    )


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining: evaluate each month with a ridge model fit on prior months."""
    labelled_df = _read_labelled_rows(spark, data_dir, "purchased_at")
    return linear_studies.monthly_backtest(
        labelled_df, PURCHASES, "purchased_at", Penalty()
    )


def linear_model_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge model per main product category and return each model's fit metrics."""
    group_col = "product_category_1"
    spec = replace(
        PURCHASES,
        numeric=tuple(name for name in PURCHASES.numeric if name != group_col),
    )
    models_table = Warehouse(spark, data_dir).workspace().table("category_models")
    models_table.append(
        fit_per_group(_read_labelled_rows(spark, data_dir), spec, group_col, Penalty())
    )
    return models_table.read().select(
        group_col,
        "row_count",
        col("mean_label").alias("mean_purchase"),
        "baseline_rmse",
        "rmse",
    )


def trees_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-round tree errors, stopping after ten rounds without validation improvement."""
    warehouse = Warehouse(spark, data_dir)
    source = warehouse.table("train_purchases")
    return tree_studies.early_stopping(
        source, warehouse.workspace(), TrainingSettings(), PATIENCE
    )


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the maximum tree depth on a single validation split and save the best model."""
    warehouse = Warehouse(spark, data_dir)
    source = warehouse.table("train_purchases")
    return tree_studies.tune_depth(
        source, warehouse.workspace(), TrainingSettings(), TUNED_DEPTHS
    )


def row_cap_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy at the trial and scheduled row caps with training on the full dataset."""
    warehouse = Warehouse(spark, data_dir)
    source = warehouse.table("train_purchases")
    row_caps = [TRIAL_ROW_CAP, SCHEDULED_ROW_CAP, 0]
    return tree_studies.learning_curve(
        source, warehouse.workspace(), TrainingSettings(), row_caps
    )


def export_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trees to all labelled rows, export them in a portable format and return the nodes."""
    warehouse = Warehouse(spark, data_dir)
    store = warehouse.workspace()
    all_rounds_settings = TrainingSettings(TreeSettings(least_signal=0.0))
    export_job(warehouse.table("train_purchases"), store, all_rounds_settings)
    return store.read("saved_models").select(inline("nodes"), "intercept")


def _run_training_job(warehouse: Warehouse, settings: TrainingSettings) -> DataFrame:
    store = warehouse.workspace("model_versions")
    return build_run_report(
        store, train_job(warehouse.table("train_purchases"), store, settings)
    )


def _read_labelled_rows(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return labelled_rows(
        repartition_if_small(Warehouse(spark, data_dir).read("train_purchases")),
        keep=keep,
    )
