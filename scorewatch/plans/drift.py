"""Drift checks on the monitoring history and across prediction log batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewatch.operators import drift, drift_history, prediction_drift
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PURCHASES

ROLLING_BASELINE_RUNS = 7
MEAN_LIMITS_PCT = (5, 10, 15, 20, 30)
STD_LIMITS_PCT = (15, 25, 50)


def drift_check_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest monitoring row for drift against the first run."""
    return drift.check_drift(_read_monitor_history(spark, data_dir), drift.FIRST)


def drift_check_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest monitoring row for drift against the previous run."""
    return drift.check_drift(_read_monitor_history(spark, data_dir), drift.PREVIOUS)


def drift_check_imported_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both drift checks on a history with only timestamps, means and standard deviations."""
    history = _read_monitor_history(spark, data_dir).select(
        "timestamp_utc", "pred_mean", "pred_stddev"
    )
    first_report, previous_report = (
        drift.check_drift(history, mode) for mode in drift.BASELINE_MODES
    )
    return first_report.union(previous_report).select(
        "baseline_mode",
        "latest_timestamp",
        "baseline_timestamp",
        "mean_pct_change",
        "std_pct_change",
        "status",
    )


def drift_gate_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scheduled job for drift using its own history, baseline mode and thresholds."""
    jobs = Warehouse(spark, data_dir).read("scoring_jobs")
    return drift.check_drift_by_job(jobs, _read_monitor_history(spark, data_dir))


def drift_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the drift check for every past run against its table's first and previous runs."""
    return drift_history.replay_drift_checks(_read_monitor_history(spark, data_dir))


def drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into episodes with a start time, run count and resolution time."""
    return drift_history.find_drift_episodes(_read_monitor_history(spark, data_dir))


def drift_by_model_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drift checks and alerts per table, split by whether the model changed."""
    return drift_history.count_alerts_by_cause(_read_monitor_history(spark, data_dir))


def drift_rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run against the rolling average of the previous seven to smooth out outliers."""
    return drift_history.check_rolling_drift(
        _read_monitor_history(spark, data_dir), ROLLING_BASELINE_RUNS
    )


def drift_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each baseline mode and threshold pair would have raised on past runs."""
    return drift_history.sweep_drift_thresholds(
        _read_monitor_history(spark, data_dir), MEAN_LIMITS_PCT, STD_LIMITS_PCT
    )


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each customer segment for drift that stable overall statistics can mask."""
    return prediction_drift.compute_segment_drift(
        _read_prediction_log(spark, data_dir), PURCHASES.categorical
    )


def drift_mix_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the shift in mean prediction into product mix and prediction level effects."""
    return prediction_drift.compute_mix_attribution(
        _read_prediction_log(spark, data_dir), "product_category_1"
    )


def prediction_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's population stability index (PSI) against its table's first batch."""
    return prediction_drift.compute_psi(_read_prediction_log(spark, data_dir))


def prediction_ks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive prediction batches."""
    return prediction_drift.ks_distance(_read_prediction_log(spark, data_dir))


def _read_monitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("monitor_history")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("prediction_log")
