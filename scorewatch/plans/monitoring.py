"""Summary statistics for logged predictions and the monitoring table that stores them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorewatch.jobs.monitoring import append_current_batches, backfill
from scorewatch.operators import monitoring
from scorewatch.operators.cleaning import prepare_training
from scorewatch.operators.quantiles import estimate_column_quantiles, estimate_quantiles
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PREDICTION, PURCHASES

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MEDIAN_AND_TAILS = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
OVERDUE_GAPS = 3
MAX_VOLUME_CHANGE = 0.5
MONITORING_CLOCK = datetime(2025, 4, 10, tzinfo=timezone.utc)


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, mean, standard deviation, min and max of all logged predictions."""
    return monitoring.compute_prediction_stats(_read_prediction_log(spark, data_dir))


def prediction_stats_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction statistics for each gender, age and city combination, with subtotals."""
    return monitoring.compute_stats_by_segment(
        _read_prediction_log(spark, data_dir), ["gender", "age", "city_category"]
    )


def monitor_append_job(
    spark: SparkSession, data_dir: str, now: datetime = MONITORING_CLOCK
) -> DataFrame:
    """Append a monitoring row for each table's latest batch and return the full history."""
    workspace = Warehouse(spark, data_dir).workspace("monitor_history")
    history_table = workspace.table("monitor_history", merge_schema=True)
    append_current_batches(
        history_table,
        _read_prediction_log(spark, data_dir),
        {"batch_id": col("batch_id")},
        now,
    )
    return history_table.read().select(*monitoring.MONITORING_COLUMNS, "batch_id")


def monitor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monitoring rows for all past batches from the prediction log."""
    history_table = (
        Warehouse(spark, data_dir)
        .workspace()
        .table("monitor_history", merge_schema=True)
    )
    backfill(history_table, _read_prediction_log(spark, data_dir))
    return history_table.read()


def monitor_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monitoring rows into monthly statistics per table without scanning predictions."""
    return monitoring.compute_monthly_rollup(
        Warehouse(spark, data_dir).read("monitor_history")
    )


def scoring_schedule_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tables that are overdue for scoring or whose latest run had an anomalous row count."""
    warehouse = Warehouse(spark, data_dir)
    history = warehouse.read("monitor_history")
    schedules = warehouse.read("scoring_jobs").join(
        warehouse.read_or_empty("scoring_schedules"), "job_id"
    )
    return monitoring.check_schedule_health(
        history, schedules, OVERDUE_GAPS, MAX_VOLUME_CHANGE
    )


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric training column in a single pass, without sorting."""
    training = prepare_training(Warehouse(spark, data_dir).read("train_purchases"))
    return estimate_column_quantiles(
        training, [*PURCHASES.numeric, PURCHASES.label], QUARTILES
    )


def approx_prediction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each batch's predictions."""
    prediction_log = monitoring.cast_predictions(_read_prediction_log(spark, data_dir))
    return estimate_quantiles(
        prediction_log, monitoring.BATCH_KEYS, PREDICTION, MEDIAN_AND_TAILS
    )


def approx_scored_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts of users and products."""
    id_columns = {"users": "user_id", "products": "product_id"}
    return monitoring.estimate_distinct_ids(
        _read_prediction_log(spark, data_dir), id_columns
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("prediction_log")
