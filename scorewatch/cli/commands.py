"""CLI command handlers. Each handler's docstring is also its help text."""

from __future__ import annotations

import logging
from argparse import Namespace
from dataclasses import fields
from datetime import datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorewatch.cli import options
from scorewatch.errors import ScorewatchError
from scorewatch.functions.drift import DriftLimits
from scorewatch.jobs.daily_scoring import DailyScoring
from scorewatch.jobs.monitoring import append_monitoring, backfill
from scorewatch.jobs.promotion import promote_models
from scorewatch.jobs.publishing import BatchPublishing
from scorewatch.jobs.recalibration import recalibrate
from scorewatch.jobs.retraining import retrain_on_drift
from scorewatch.jobs.rollback import roll_back_on_drift
from scorewatch.jobs.scheduled_scoring import FAILED, score_scheduled_jobs
from scorewatch.jobs.scoring import ScoringSettings, score_job
from scorewatch.jobs.training import TrainingSettings, export_job, train_job
from scorewatch.jobs.tree_extension import extend_trees
from scorewatch.models.boosting import TreeSettings
from scorewatch.models.linear import LinearSettings
from scorewatch.operators.drift import assert_no_drift, check_drift
from scorewatch.plans.catalog import get_named_queries
from scorewatch.sources.tables import Table, open_replaceable_table, open_table
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import FeatureSpec
from scorewatch.streaming.standard import STREAMS
from scorewatch.tracking.artifacts import get_latest_servable_run, load_model
from scorewatch.tracking.registry import register_pending_models

logger = logging.getLogger(__name__)


def train_linear(spark: SparkSession, given: Namespace) -> None:
    """Train, log and register the hashed linear model."""
    train_job(*_build_training_inputs(spark, given, LinearSettings))


def train_trees(spark: SparkSession, given: Namespace) -> None:
    """Train, log and register the boosted trees."""
    train_job(*_build_training_inputs(spark, given, TreeSettings))


def export_trees(spark: SparkSession, given: Namespace) -> None:
    """Fit a tree model on all labelled rows, with no holdout set, and save it."""
    logger.info(
        "Saved run %s", export_job(*_build_training_inputs(spark, given, TreeSettings))
    )


def retrain(spark: SparkSession, given: Namespace) -> None:
    """Train and register a new tree model if the monitoring history shows drift."""
    run_id = retrain_on_drift(
        _open_monitoring_table(spark, given).read(),
        *_build_training_inputs(spark, given, TreeSettings),
        given.drift_baseline_mode,
        _limits(given),
    )
    logger.info("%s", f"Run {run_id} answers the drift alert" if run_id else "No drift")


def register(spark: SparkSession, given: Namespace) -> None:
    """Register a version for each finished model that is not yet in the registry."""
    store = Warehouse(spark, given.model_store)
    register_pending_models(
        store, *map(store.read_or_empty, ["training_runs", "experiments"])
    )


def score(spark: SparkSession, given: Namespace) -> None:
    """Score with the latest model, overwrite predictions, record metrics, and fail on drift."""
    settings = ScoringSettings(
        experiment=given.experiment,
        sample_n=given.sample_n,
        baseline_mode=given.drift_baseline_mode,
        limits=_limits(given),
        own_history_only=given.own_history_only,
        spec=_spec(given),
        serving_model=given.serving_model,
    )
    score_job(
        open_table(spark, given.test_table),
        open_replaceable_table(spark, given.pred_table, given.table_format),
        _open_monitoring_table(spark, given),
        Warehouse(spark, given.model_store),
        settings,
    )


def score_all(spark: SparkSession, given: Namespace) -> None:
    """Run all scheduled scoring jobs, each with its experiment's latest model."""
    report_df = score_scheduled_jobs(
        open_table(spark, given.jobs_table).read(),
        open_table(spark, given.test_table).read(),
        Warehouse(spark, given.model_store),
        given.output_dir,
        _open_monitoring_table(spark, given),
        _spec(given),
    )
    report_df.show()
    if failed_ids := [
        job.job_id for job in report_df.filter(col("status") == FAILED).collect()
    ]:
        raise ScorewatchError(f"Scoring jobs {failed_ids} failed")


def score_daily(spark: SparkSession, given: Namespace) -> None:
    """Score requests for every past UTC day that has not been fully processed."""
    store = Warehouse(spark, given.model_store)
    model = load_model(store, get_latest_servable_run(store, given.experiment).run_id)
    job = DailyScoring(spark, given.output_dir, model, _spec(given))
    midnight = datetime.combine(
        datetime.now(timezone.utc).date(), time.min, timezone.utc
    )
    job.catch_up(
        open_table(spark, given.test_table).read().filter(col("received_at") < midnight)
    )
    job.report().orderBy("score_day", ascending=False).show()


def monitor(spark: SparkSession, given: Namespace) -> None:
    """Append a monitoring row with summary statistics for a predictions table."""
    monitoring = _open_monitoring_table(spark, given)
    predictions = open_table(spark, given.pred_table)
    append_monitoring(
        monitoring, predictions, given.run_id, given.test_table, given.extra_columns
    )


def monitor_backfill(spark: SparkSession, given: Namespace) -> None:
    """Backfill missing monitoring rows for the batches in a prediction log."""
    backfill(
        _open_monitoring_table(spark, given), open_table(spark, given.pred_table).read()
    )


def drift(spark: SparkSession, given: Namespace) -> None:
    """Compare the latest monitoring row with its baseline, and fail on drift."""
    report = check_drift(
        _open_monitoring_table(spark, given).read(),
        given.drift_baseline_mode,
        _limits(given),
        given.pred_table if given.own_history_only else None,
    ).first()
    logger.info("Drift check: %s", report.asDict())
    assert_no_drift(report)


def promote(spark: SparkSession, given: Namespace) -> None:
    """Register and promote the latest model per name if it beats the serving model on actuals."""
    store = Warehouse(spark, given.model_store)
    promote_models(
        *_read_log_and_outcomes(spark, given), store, store, given.required_gain
    ).show()


def roll_back(spark: SparkSession, given: Namespace) -> None:
    """Roll back to the previous version and rescore where drift began with a model change."""
    store = Warehouse(spark, given.model_store)
    log_df = open_table(spark, given.log_table).read()
    outputs = given.output_dir, _open_monitoring_table(spark, given)
    rescored_df = roll_back_on_drift(log_df, store, store, *outputs, _limits(given))
    rescored_df.groupBy(
        "pred_table", "model_name", "old_version", "new_version"
    ).count().show()


def publish(spark: SparkSession, given: Namespace) -> None:
    """Publish the new batches that pass the drift check, and quarantine the others."""
    log_df = open_table(spark, given.log_table).read()
    job = BatchPublishing(spark, given.output_dir, log_df.schema)
    job.publish(log_df, _limits(given))
    job.report().orderBy("batch_id", ascending=False).show()


def extend(spark: SparkSession, given: Namespace) -> None:
    """Continue boosting the latest tree model on actuals, and save it as a new run."""
    store = Warehouse(spark, given.model_store)
    settings = _build_model_settings(given, TreeSettings)
    extend_trees(
        *_read_log_and_outcomes(spark, given), store, store, settings, given.experiment
    ).show()


def correct(spark: SparkSession, given: Namespace) -> None:
    """Fit and save a calibration for each served model, and write recalibrated predictions."""
    recalibrate(*_read_log_and_outcomes(spark, given), given.output_dir).show()


def stream(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job = STREAMS[given.name](Warehouse(spark, given.data_dir), given.output_dir)
    job.start(given.every).awaitTermination()


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a named query on a warehouse directory, and show the result or append it to a table."""
    result_df = get_named_queries()[given.name](spark, given.data_dir)
    if given.output_table:
        open_table(spark, given.output_table, given.table_format).append(result_df)
    else:
        result_df.show(truncate=40)


def _build_training_inputs(
    spark: SparkSession,
    given: Namespace,
    settings_cls: type[LinearSettings | TreeSettings],
) -> tuple[Table, Warehouse, TrainingSettings]:
    settings = TrainingSettings(
        model=_build_model_settings(given, settings_cls),
        experiment=given.experiment,
        model_name=given.registered_model,
        sample_n=given.sample_n,
        drop_unlabelled=given.drop_unlabelled,
        spec=_spec(given),
    )
    return (
        open_table(spark, given.train_table),
        Warehouse(spark, given.model_store),
        settings,
    )


def _build_model_settings(
    given: Namespace, settings_cls: type[LinearSettings | TreeSettings]
) -> LinearSettings | TreeSettings:
    return settings_cls(
        **{field.name: getattr(given, field.name) for field in fields(settings_cls)}
    )


def _read_log_and_outcomes(
    spark: SparkSession, given: Namespace
) -> tuple[DataFrame, DataFrame]:
    return (
        open_table(spark, given.log_table).read(),
        open_table(spark, given.outcomes_table).read(),
    )


def _open_monitoring_table(spark: SparkSession, given: Namespace) -> Table:
    return open_table(spark, given.monitor_table, given.table_format, merge_schema=True)


def _limits(given: Namespace) -> DriftLimits:
    return DriftLimits(given.max_mean_pct_change, given.max_std_pct_change)


def _spec(given: Namespace) -> FeatureSpec:
    return FeatureSpec(
        given.categorical_columns,
        given.numeric_columns,
        given.label_column,
        given.id_columns,
        given.record_id_column,
    )


_SCORING_OPTIONS = options.requests, options.columns
_LOG_DRIFT_OPTIONS = options.log, options.drift_limits, options.output_folder

# Maps each command name to its handler, followed by its option groups.
COMMANDS = {
    "train-linear": (train_linear, options.linear_training),
    "train-trees": (train_trees, options.tree_training),
    "export-trees": (export_trees, options.tree_training),
    "retrain": (retrain, options.tree_training, options.history, options.drift_rule),
    "register": (register, options.store),
    "promote": (promote, options.store, options.feedback, options.required_gain),
    "roll-back": (roll_back, options.store, *_LOG_DRIFT_OPTIONS, options.history),
    "publish": (publish, *_LOG_DRIFT_OPTIONS),
    "extend-trees": (
        extend,
        options.experiment,
        options.feedback,
        options.tree_settings,
    ),
    "recalibrate": (correct, options.feedback, options.output_folder),
    "score": (
        score,
        *_SCORING_OPTIONS,
        options.experiment,
        options.serving_model,
        options.row_cap,
        options.gate,
    ),
    "score-all": (
        score_all,
        *_SCORING_OPTIONS,
        options.store,
        options.schedule,
        options.output_folder,
        options.history,
    ),
    "score-daily": (
        score_daily,
        *_SCORING_OPTIONS,
        options.experiment,
        options.output_folder,
    ),
    "monitor": (
        monitor,
        options.requests,
        options.predictions,
        options.history,
        options.monitoring_row,
    ),
    "backfill": (monitor_backfill, options.predictions, options.history),
    "drift": (drift, options.gate),
    "stream": (stream, options.stream, options.output_folder),
    "query": (query, options.query),
}
