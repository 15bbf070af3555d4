"""Roll back to the previous model when drift coincides with a model change."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lag, lit, struct, when

from scorewatch.functions.drift import DEFAULT_LIMITS, DriftLimits, DistributionShift
from scorewatch.jobs.monitoring import append_rescored_batches
from scorewatch.models.applying import Model, score_by_run
from scorewatch.operators.joins import SkewAwareLookup
from scorewatch.operators.monitoring import (
    BATCH_KEYS,
    batch_window,
    summarize_finite_batches,
)
from scorewatch.operators.ordered import get_max_row_per_group
from scorewatch.sources.local import collect_bounded
from scorewatch.sources.scratch import checkpoint
from scorewatch.sources.tables import Table
from scorewatch.sources.versioned import VersionedTable
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PREDICTION
from scorewatch.tracking.aliases import (
    VERSION_KEYS,
    get_serving_versions,
    set_serving_versions,
)
from scorewatch.tracking.artifacts import load_models

logger = logging.getLogger(__name__)

MAX_TABLES = 100_000


def roll_back_on_drift(
    log: DataFrame,
    model_store: Warehouse,
    registry: Warehouse,
    output_folder: str,
    monitoring: Table,
    limits: DriftLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Roll back each table's latest model change if it drifted, and return the rescored rows.

    The previous model is restored to serving and rescores the table's batches since the change.
    Those batches get a monitoring row and are overwritten in a copy of the log, partitioned by
    batch in ``output_folder``. A previous run that is unregistered or has no saved model is skipped
    with a warning. Every step is idempotent, so the job is safe to rerun or resume.
    """
    changes = checkpoint(
        _with_registration(find_drifted_model_changes(log, limits), registry)
    )
    targets = collect_bounded(changes, MAX_TABLES, "tables to roll back")
    models = load_models(
        model_store, {row.run_id for row in targets if row.model_name is not None}
    )
    versions: dict[str, int] = {}
    for row in sorted(targets, key=lambda row: row.model_version or 0):
        if row.run_id in models:
            versions[row.model_name] = row.model_version
        else:
            logger.warning(
                "%s drifted, but run %s cannot be restored", row.pred_table, row.run_id
            )
    set_serving_versions(registry, versions)

    rollbacks = SkewAwareLookup(
        changes.filter(col("run_id").isin(list(models))), ["pred_table"]
    )
    rescored_log = _rescore_log(
        log, rollbacks, {run_id: loaded.model for run_id, loaded in models.items()}
    )
    output = VersionedTable(
        log.sparkSession, output_folder, rescored_log.schema, "batch_id"
    )
    output.replace(_changed_or_new_batches(rescored_log, output.read()))
    rescored_rows = output.read().filter("rescored")
    append_rescored_batches(monitoring, rescored_rows)

    rows = rescored_rows.select(*BATCH_KEYS, "request_id", "old_prediction", PREDICTION)
    report = SkewAwareLookup(
        _select_serving_versions(registry, "new_version"), ["model_name"]
    ).join(rollbacks.join(rows))
    return report.select(
        *rows.columns, "run_id", *VERSION_KEYS, "old_version", "new_version"
    )


def find_drifted_model_changes(log: DataFrame, limits: DriftLimits) -> DataFrame:
    """Find tables whose latest model change drifted.

    Returns ``pred_table``, the new model's ``first_batch`` and the previous model's ``run_id``.
    """
    previous = lag(struct("run_id", "pred_mean", "pred_stddev")).over(batch_window())
    changes = (
        summarize_finite_batches(log)
        .withColumn("previous", previous)
        .filter(col("run_id") != col("previous.run_id"))
    )
    return (
        get_max_row_per_group(changes, ["pred_table"], ["batch_id"])
        .filter(DistributionShift.between("pred", "previous.pred").drifted(limits))
        .select("pred_table", col("batch_id").alias("first_batch"), "previous.run_id")
    )


def _with_registration(changes: DataFrame, registry: Warehouse) -> DataFrame:
    """Add each run's latest registered version, if any, and its model's serving ``old_version``."""
    registered = registry.read_or_empty("model_versions").dropna(subset="run_id")
    latest_versions = get_max_row_per_group(
        registered, ["run_id"], ["created_at", *VERSION_KEYS]
    )
    versioned = changes.join(
        latest_versions.select("run_id", *VERSION_KEYS), "run_id", "left"
    )
    return versioned.join(
        _select_serving_versions(registry, "old_version"), "model_name", "left"
    )


def _select_serving_versions(registry: Warehouse, version_col: str) -> DataFrame:
    return get_serving_versions(registry).select(
        "model_name", col("model_version").alias(version_col)
    )


def _rescore_log(
    log: DataFrame, rollbacks: SkewAwareLookup, models: Mapping[str, Model]
) -> DataFrame:
    """Return the full log, with the restored model's run ID and prediction on affected rows."""
    renamed_log = log.withColumnsRenamed(
        {PREDICTION: "old_prediction", "run_id": "old_run_id"}
    )
    is_affected = coalesce(col("batch_id") >= col("first_batch"), lit(False))
    routed = rollbacks.join(renamed_log, "left").select(
        *renamed_log.columns,
        when(is_affected, col("run_id")).alias("run_id"),
        is_affected.alias("rescored"),
    )
    coalesced_columns = {
        name: coalesce(name, f"old_{name}") for name in (PREDICTION, "run_id")
    }
    return (
        score_by_run(routed, models).withColumns(coalesced_columns).drop("old_run_id")
    )


def _changed_or_new_batches(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return all rows of batches that contain rescored rows or are missing from ``existing``."""
    batches = df.groupBy("batch_id").agg(bool_or("rescored").alias("changed"))
    existing_ids = existing.select("batch_id", lit(True).alias("known")).distinct()
    pending = batches.join(existing_ids, "batch_id", "left").filter(
        col("changed") | isnull("known")
    )
    pending_rows = SkewAwareLookup(pending.select("batch_id"), ["batch_id"]).join(
        df, "left_semi"
    )
    return pending_rows.hint("rebalance", "batch_id")
