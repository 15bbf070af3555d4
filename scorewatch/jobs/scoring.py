"""Batch scoring from an input table to an output table, without collecting data to the driver."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from scorewatch.functions.drift import DEFAULT_LIMITS, DriftLimits
from scorewatch.jobs.monitoring import append_monitoring
from scorewatch.operators.cleaning import prepare_scoring, select_features
from scorewatch.operators.drift import (
    FIRST,
    assert_no_drift,
    check_baseline_mode,
    check_drift,
)
from scorewatch.operators.monitoring import filter_finite_predictions
from scorewatch.operators.ordered import get_max_row_per_group
from scorewatch.operators.sampling import sample_rows
from scorewatch.sources.tables import ReplaceableTable, Table
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PREDICTION, PURCHASES, FeatureSpec
from scorewatch.tracking.aliases import load_serving_model
from scorewatch.tracking.artifacts import (
    ServingModel,
    get_latest_servable_run,
    load_model,
)
from scorewatch.tracking.runs import DEFAULT_EXPERIMENT

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class ScoringSettings:
    """Model selection and drift check settings for a scoring job.

    If ``serving_model`` is set, its serving version is used instead of the experiment's latest run.
    The drift check treats all monitoring rows as one history unless ``own_history_only`` restricts
    it to the rows for this job's predictions table.
    """

    experiment: str = DEFAULT_EXPERIMENT
    sample_n: str | int | None = 0
    baseline_mode: str = FIRST
    limits: DriftLimits = DEFAULT_LIMITS
    own_history_only: bool = False
    spec: FeatureSpec = PURCHASES
    serving_model: str | None = None

    def __post_init__(self) -> None:
        check_baseline_mode(self.baseline_mode)


def score_job(
    requests: Table,
    predictions: ReplaceableTable,
    monitoring: Table,
    store: Warehouse,
    settings: ScoringSettings,
) -> Row:
    """Score with the configured model, append a monitoring row and return the drift report.

    Drift raises ``DriftError`` only after both writes, and neither is rolled back: the predictions
    remain available for inspection, and the next drift check treats this run as the previous one.
    """
    if settings.serving_model:
        model = load_serving_model(store, settings.serving_model)
    else:
        model = load_model(
            store, get_latest_servable_run(store, settings.experiment).run_id
        )
    inputs = sample_rows(
        prepare_scoring(requests.read(), settings.spec), settings.sample_n
    )
    predictions.replace(model.score(inputs))
    append_monitoring(monitoring, predictions, model.run_id, requests.location)

    table_filter = predictions.location if settings.own_history_only else None
    history = monitoring.read()
    report = check_drift(
        history, settings.baseline_mode, settings.limits, table_filter
    ).first()
    logger.info("Scored %s with the model of run %s", requests.location, model.run_id)
    logger.info("Drift check: %s", report.asDict())
    for row in predictions.read().take(PREVIEW_ROWS):
        logger.info("Preview: %s", row.asDict())
    assert_no_drift(report)
    return report


def score_new_requests(
    requests: DataFrame,
    log: DataFrame,
    predictions: Table,
    model: ServingModel,
    spec: FeatureSpec = PURCHASES,
) -> None:
    """Append a prediction for each request ID that has none in ``log`` or ``predictions`` yet.

    Requests are deduplicated by latest ``received_at``, with ties broken by highest prediction.
    Scoring runs first so that only three narrow columns are shuffled instead of all features.
    """
    existing_ids = filter_finite_predictions(log).select("request_id")
    if predictions.exists():
        existing_ids = existing_ids.union(predictions.read().select("request_id"))
    scored = model.score(select_features(requests, spec, ["request_id", "received_at"]))
    deduplicated = get_max_row_per_group(
        scored.select("request_id", "received_at", "run_id", PREDICTION),
        ["request_id"],
        ["received_at", PREDICTION],
    )
    predictions.append(
        deduplicated.join(existing_ids.distinct(), "request_id", "left_anti")
    )
