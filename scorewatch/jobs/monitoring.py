"""Append-only writes to the monitoring table, which is created if it does not exist."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from scorewatch.operators.monitoring import (
    BATCH_KEYS,
    summarize_batches,
    build_monitoring_rows,
    summarize_run,
)
from scorewatch.operators.ordered import get_max_row_per_group
from scorewatch.sources.tables import Table


def append_monitoring(
    monitoring: Table,
    predictions: Table,
    run_id: str,
    test_table: str,
    extra_columns: Mapping[str, object] | None = None,
    now: datetime | None = None,
) -> None:
    """Append one row summarizing the current contents of a predictions table."""
    summary = summarize_run(
        predictions.read(), run_id, test_table, predictions.location
    )
    monitoring.append(build_monitoring_rows(summary, extra_columns, now))


def append_current_batches(
    monitoring: Table,
    log: DataFrame,
    extra_columns: Mapping[str, object] | None = None,
    now: datetime | None = None,
) -> None:
    """Append one row for the latest batch of each table in a prediction log.

    ``extra_columns`` may hold literals or expressions over the batch summary, such as ``batch_id``.
    """
    latest_batches = get_max_row_per_group(
        summarize_batches(log), ["pred_table"], ["batch_id"]
    )
    monitoring.append(build_monitoring_rows(latest_batches, extra_columns, now))


def backfill(monitoring: Table, log: DataFrame) -> None:
    """Append a row for each batch in a prediction log that has no monitoring row yet."""
    monitoring.append(_exclude_recorded(summarize_batches(log), monitoring, BATCH_KEYS))


def append_rescored_batches(monitoring: Table, log: DataFrame) -> None:
    """Append a row, timestamped now, for each batch not yet recorded with its current model."""
    missing = _exclude_recorded(
        summarize_batches(log), monitoring, [*BATCH_KEYS, "run_id"]
    )
    monitoring.append(build_monitoring_rows(missing, {"batch_id": missing.batch_id}))


def _exclude_recorded(
    summaries: DataFrame, monitoring: Table, keys: Sequence[str]
) -> DataFrame:
    if monitoring.exists() and "batch_id" in (existing := monitoring.read()).columns:
        return summaries.join(existing.select(*keys), list(keys), "left_anti")
    return summaries
