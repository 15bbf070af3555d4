"""Streaming jobs that run until all available warehouse data has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewatch.sources.scratch import new_folder
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PREDICTION, PURCHASES
from scorewatch.streaming import standard


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request exactly once with the latest saved model."""
    predictions = _run_available_now(standard.request_scoring, spark, data_dir)
    return predictions.select(*PURCHASES.ids, "received_at", "run_id", PREDICTION)


def stream_score_with_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request with the latest model available at its arrival time."""
    predictions = _run_available_now(standard.refreshing_scoring, spark, data_dir)
    return predictions.select("request_id", "received_at", "run_id", PREDICTION)


def stream_prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly statistics for each predictions table."""
    return _run_available_now(standard.hourly_stats, spark, data_dir)


def stream_drift_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each table's current drift status from monitoring rows that may arrive out of order."""
    return _run_available_now(standard.drift_state, spark, data_dir)


def stream_input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming requests per day that are malformed, have unseen categories or are late."""
    return _run_available_now(standard.input_quality, spark, data_dir)


def stream_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream residuals by joining predictions to purchase amounts reported within a week."""
    return _run_available_now(standard.outcome_matching, spark, data_dir)


def stream_upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each request's label from a stream of outcomes, corrections and retractions."""
    return _run_available_now(standard.current_labels, spark, data_dir)


def _run_available_now(
    make_job: standard.JobFactory, spark: SparkSession, data_dir: str
) -> DataFrame:
    return make_job(Warehouse(spark, data_dir), new_folder(spark)).catch_up()
