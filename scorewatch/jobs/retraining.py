"""Retrain and register a model when drift is detected."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc

from scorewatch.functions.drift import DEFAULT_LIMITS, DRIFT_DETECTED, DriftLimits
from scorewatch.jobs.training import TrainingSettings, train_job
from scorewatch.operators.drift import FIRST, check_drift
from scorewatch.sources.tables import Table
from scorewatch.sources.warehouse import Warehouse
from scorewatch.tracking.registry import register_model
from scorewatch.tracking.runs import RUN_ORDER_COLUMNS, has_model, param


def retrain_on_drift(
    history: DataFrame,
    source: Table,
    store: Warehouse,
    settings: TrainingSettings,
    baseline_mode: str = FIRST,
    limits: DriftLimits = DEFAULT_LIMITS,
) -> str | None:
    """Retrain on drift and return the run ID. Without drift, write nothing and return ``None``."""
    report = check_drift(history, baseline_mode, limits).first()
    if report.status != DRIFT_DETECTED:
        return None
    return answer_alert(report, source, store, settings)


def answer_alert(
    report: Row, source: Table, store: Warehouse, settings: TrainingSettings
) -> str:
    """Train and register one model for a drift report, and return its run ID.

    The run logs a hash of the alert as an idempotency key. A retry reuses that run instead of
    training again, and completes its registration if the earlier attempt was interrupted.
    """
    alert_hash = hashlib.sha256(
        json.dumps([settings.experiment, *report]).encode()
    ).hexdigest()
    matching_runs = store.read_or_empty("training_runs").filter(
        has_model() & (param("drift_alert") == alert_hash)
    )
    existing_run = matching_runs.orderBy(*map(asc, RUN_ORDER_COLUMNS)).first()
    if existing_run is None:
        params = {"drift_alert": alert_hash, "drift_reasons": report.reasons}
        return train_job(source, store, settings, params)
    register_model(
        store, settings.model_name, existing_run.run_id, existing_run.model_path
    )
    return existing_run.run_id
