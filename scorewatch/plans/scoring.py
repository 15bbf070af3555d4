"""Batch scoring of requests and preparation of predictions for serving."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scorewatch.errors import DriftError
from scorewatch.jobs import scoring
from scorewatch.jobs.daily_scoring import DailyScoring
from scorewatch.jobs.scheduled_scoring import score_scheduled_jobs
from scorewatch.jobs.training import TrainingSettings, train_job
from scorewatch.operators import serving
from scorewatch.operators.cleaning import require_columns
from scorewatch.sources.scratch import new_folder
from scorewatch.sources.versioned import KeyedTable, VersionedTable
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PREDICTION, PURCHASES
from scorewatch.tracking.artifacts import load_latest_model

logger = logging.getLogger(__name__)


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with the default experiment's latest model, log stats and check drift."""
    warehouse = Warehouse(spark, data_dir)
    return _run_scoring_job(
        warehouse, store=warehouse, output=warehouse.workspace("monitor_history")
    )


def train_then_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the tree model, then score with it. The two steps share only persisted state."""
    warehouse = Warehouse(spark, data_dir)
    require_columns(warehouse.read("score_requests"), PURCHASES.features)
    workspace = warehouse.workspace()
    train_job(warehouse.table("train_purchases"), workspace, TrainingSettings())
    return _run_scoring_job(warehouse, store=workspace, output=workspace).select(
        *PURCHASES.ids, PREDICTION
    )


def score_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every scheduled scoring job with its own model and return each job's result."""
    warehouse = Warehouse(spark, data_dir)
    output = warehouse.workspace()
    return score_scheduled_jobs(
        warehouse.read("scoring_jobs"),
        warehouse.read("score_requests"),
        warehouse,
        output.path("predictions"),
        output.table("monitor_history"),
    )


def score_daily_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure and restart of daily scoring and return the final monitoring rows.

    The first run stops halfway, after writing a day's predictions but before writing its
    monitoring row. The second run recovers from persisted state only.
    """
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_folder(spark)
    requests = warehouse.read("score_requests")
    model = load_latest_model(warehouse)

    interrupted_job = DailyScoring(spark, output_dir, model)
    if pending_days := interrupted_job.open_days(requests):
        midpoint = len(pending_days) // 2
        interrupted_job.write_predictions(requests, pending_days[: midpoint + 1])
        interrupted_job.record(pending_days[:midpoint])

    restarted_job = DailyScoring(spark, output_dir, model)
    restarted_job.catch_up(requests)
    return restarted_job.report()


def score_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally score requests that have no prediction yet and return the new predictions."""
    warehouse = Warehouse(spark, data_dir)
    predictions = warehouse.workspace().table("predictions")
    scoring.score_new_requests(
        warehouse.read("score_requests"),
        warehouse.read("prediction_log"),
        predictions,
        load_latest_model(warehouse),
    )
    return predictions.read()


def upsert_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert older, then newer batches and return the latest prediction per user and product."""
    candidates = serving.select_servable_predictions(
        Warehouse(spark, data_dir).read("prediction_log")
    )
    target_table = KeyedTable(
        spark,
        new_folder(spark),
        candidates.schema,
        serving.USER_PRODUCT_KEYS,
        serving.current_predictions,
    )
    min_batch_id, max_batch_id = candidates.agg(
        F.min("batch_id"), F.max("batch_id")
    ).first()
    if min_batch_id is not None:
        is_older = col("batch_id") <= (min_batch_id + max_batch_id) // 2
        target_table.merge(candidates.filter(is_older))
        target_table.merge(candidates.filter(~is_older))
    return target_table.read()


def join_predictions_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the latest prediction for its user and product as of its arrival."""
    warehouse = Warehouse(spark, data_dir)
    return serving.join_predictions_as_of(
        warehouse.read("score_requests"), warehouse.read("prediction_log")
    )


def _run_scoring_job(
    warehouse: Warehouse, store: Warehouse, output: Warehouse
) -> DataFrame:
    """Run the scoring job and return its predictions, which are kept even if drift is detected."""
    requests = warehouse.table("score_requests")
    monitoring = output.table("monitor_history")
    predictions = VersionedTable(warehouse.spark, output.path("predictions"))
    try:
        scoring.score_job(
            requests, predictions, monitoring, store, scoring.ScoringSettings()
        )
    except DriftError as exc:
        logger.warning("%s", exc)
    return predictions.read()
