"""Log training runs with their parameters and metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_element_at

from scorewatch.sources.warehouse import Warehouse

DEFAULT_EXPERIMENT = "/shared/purchase-amount"
FINISHED = "FINISHED"
FAILED = "FAILED"
RUN_ORDER_COLUMNS = ("start_time", "run_id")


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class Run:
    """An active training run. Its fields are logged when the run ends."""

    params: dict[str, Any]
    metrics: dict[str, float | None] = field(default_factory=dict)
    signature: Mapping[str, str] = field(default_factory=dict)
    model_path: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    start_time: datetime = field(default_factory=_now)


@contextmanager
def log_run(
    store: Warehouse, experiment: str, params: Mapping[str, Any]
) -> Iterator[Run]:
    """Yield a run and log it on exit as finished, or as failed if the block raises."""
    with log_runs(store, experiment, [params]) as (run,):
        yield run


@contextmanager
def log_runs(
    store: Warehouse, experiment: str, settings: Sequence[Mapping[str, Any]]
) -> Iterator[list[Run]]:
    """Log a sweep like ``log_run``, appending one run per parameter set in a single write."""
    experiment_id = find_experiment(store, experiment)
    if experiment_id is None:
        experiment_id = uuid.uuid4().int % 2**63
        row = {
            "experiment_id": experiment_id,
            "experiment_name": experiment,
            "created_at": _now(),
        }
        store.append_records("experiments", [row])
    runs = [Run(dict(params)) for params in settings]
    status = FAILED
    try:
        yield runs
        status = FINISHED
    finally:
        store.append_records(
            "training_runs",
            [_build_run_record(run, experiment_id, status) for run in runs],
        )


def _build_run_record(run: Run, experiment_id: int, status: str) -> dict[str, Any]:
    return {
        "run_id": run.run_id,
        "experiment_id": experiment_id,
        "start_time": run.start_time,
        "end_time": _now(),
        "run_status": status,
        "params": [(name, str(value)) for name, value in run.params.items()],
        "metrics": list(run.metrics.items()),
        "signature": list(run.signature.items()),
        "model_path": run.model_path,
    }


def find_experiment(store: Warehouse, name: str) -> int | None:
    """Return the ID of the experiment with this exact name, or None if it does not exist."""
    row = (
        store.read_or_empty("experiments")
        .filter(col("experiment_name") == name)
        .first()
    )
    return None if row is None else row.experiment_id


def param(name: str) -> Column:
    """Return the last logged value of a run's parameter, or null if it was never logged."""
    return _get_last_logged_value("param", name)


def metric(name: str) -> Column:
    """Return the last logged value of a run's metric, or null if it was never logged."""
    return _get_last_logged_value("metric", name)


def _get_last_logged_value(entry_type: str, name: str) -> Column:
    entries = F.filter(
        f"{entry_type}s", lambda entry: entry[f"{entry_type}_name"] == name
    )
    return try_element_at(entries, lit(-1))[f"{entry_type}_value"].alias(name)


def has_model() -> Column:
    """Return a predicate that matches finished runs with a logged model."""
    return (col("run_status") == FINISHED) & col("model_path").isNotNull()
