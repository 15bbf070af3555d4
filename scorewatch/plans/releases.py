"""Model promotion, rollback, batch publishing, incremental training and recalibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewatch.jobs.promotion import promote_models
from scorewatch.jobs.publishing import BatchPublishing
from scorewatch.jobs.recalibration import recalibrate
from scorewatch.jobs.rollback import roll_back_on_drift
from scorewatch.jobs.tree_extension import extend_trees
from scorewatch.sources.scratch import new_folder
from scorewatch.sources.warehouse import Warehouse
from scorewatch.tracking import aliases


def promote_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and promote the latest model per name if it beats the serving model on actuals."""
    warehouse = Warehouse(spark, data_dir)
    registry = warehouse.workspace("model_versions", "model_aliases")
    return promote_models(*_read_log_and_outcomes(warehouse), warehouse, registry)


def roll_back_on_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back to the previous version on drift after a model change; return the rescored rows."""
    warehouse = Warehouse(spark, data_dir)
    workspace = warehouse.workspace("model_versions", "model_aliases")
    output_tables = workspace.path("predictions"), workspace.table("monitor_history")
    return roll_back_on_drift(
        warehouse.read("prediction_log"), warehouse, workspace, *output_tables
    )


def publish_checked_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each batch that passes the drift check and quarantine the others."""
    prediction_log = Warehouse(spark, data_dir).read("prediction_log")
    job = BatchPublishing(spark, new_folder(spark), prediction_log.schema)
    job.publish(prediction_log)
    return job.report()


def extend_trees_on_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue boosting the latest tree model on actuals; return error metrics before and after."""
    warehouse = Warehouse(spark, data_dir)
    return extend_trees(
        *_read_log_and_outcomes(warehouse), warehouse, warehouse.workspace()
    )


def recalibrate_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction with its monotonic calibration to actual purchase amounts."""
    return recalibrate(
        *_read_log_and_outcomes(Warehouse(spark, data_dir)), new_folder(spark)
    )


def alias_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each alias promotion and rollback with its version, duration and scoring activity."""
    table_names = ("model_aliases", "model_versions", "monitor_history")
    return aliases.build_alias_timeline(
        *map(Warehouse(spark, data_dir).read, table_names)
    )


def _read_log_and_outcomes(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.read("prediction_log"), warehouse.read("purchase_outcomes")
