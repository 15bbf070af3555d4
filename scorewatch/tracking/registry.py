"""Register model versions by model name. Gaps in version numbers are never filled."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnull,
    lit,
    when,
    zeroifnull,
)

from scorewatch.operators.joins import broadcast_if_small
from scorewatch.operators.ordered import count_before, with_running_aggregates
from scorewatch.sources.scratch import checkpoint
from scorewatch.sources.warehouse import Warehouse
from scorewatch.tracking.runs import RUN_ORDER_COLUMNS, has_model

DEFAULT_MODEL_NAME = "retail.models.purchase_amount"


def registered_model_name() -> Column:
    """Return the ``model_name`` column for runs joined with their experiments."""
    return coalesce("registered_model", lit(DEFAULT_MODEL_NAME)).alias("model_name")


def register_model(
    store: Warehouse, model_name: str, run_id: str, model_path: str
) -> int:
    """Register a run's model as the next version if it is unregistered, and return its version."""
    version_col = col("model_version")
    max_version, existing_version = (
        store.read_or_empty("model_versions")
        .filter(col("model_name") == model_name)
        .agg(F.max(version_col), F.max(when(col("run_id") == run_id, version_col)))
        .first()
    )
    if existing_version is not None:
        return existing_version
    record = {
        "model_name": model_name,
        "model_version": (max_version or 0) + 1,
        "run_id": run_id,
        "model_path": model_path,
        "created_at": datetime.now(timezone.utc),
    }
    store.append_records("model_versions", [record])
    return record["model_version"]


def register_models(store: Warehouse, models_df: DataFrame) -> DataFrame:
    """Register models like ``register_model``, but in a single write, and return their versions.

    ``models_df`` must have one ``run_id`` and ``model_path`` per ``model_name``.
    """
    versions_df = store.read_or_empty("model_versions")
    existing_df = versions_df.groupBy("model_name", "run_id").agg(
        F.max("model_version").alias("own")
    )
    versioned_df = checkpoint(
        models_df.join(_get_max_versions(versions_df), "model_name", "left")
        .join(existing_df, ["model_name", "run_id"], "left")
        .withColumn("model_version", coalesce("own", zeroifnull("greatest") + 1))
    )
    _append_versions(store, versioned_df.filter(isnull("own")))
    return versioned_df.select("model_name", "model_version")


def register_pending_models(
    store: Warehouse, runs_df: DataFrame, experiments_df: DataFrame
) -> None:
    """Register all unversioned models from finished runs, oldest first within each model name."""
    versions_df = store.read_or_empty("model_versions")
    pending_df = (
        runs_df.filter(has_model())
        .join(versions_df.select("run_id").distinct(), "run_id", "left_anti")
        .join(experiments_df, "experiment_id", "left")
        .select(registered_model_name(), *RUN_ORDER_COLUMNS, "model_path")
    )
    ranked_df = with_running_aggregates(
        pending_df, ["model_name"], RUN_ORDER_COLUMNS, ahead=count_before()
    )
    joined_df = ranked_df.join(
        broadcast_if_small(_get_max_versions(versions_df)), "model_name", "left"
    )
    version_col = zeroifnull("greatest") + col("ahead") + 1
    _append_versions(store, joined_df.withColumn("model_version", version_col))


def _get_max_versions(versions_df: DataFrame) -> DataFrame:
    return versions_df.groupBy("model_name").agg(
        F.max("model_version").alias("greatest")
    )


def _append_versions(store: Warehouse, versioned_df: DataFrame) -> None:
    records_df = versioned_df.select(
        "model_name", "model_version", "run_id", "model_path"
    )
    store.table("model_versions").append(
        records_df.withColumn("created_at", current_timestamp())
    )
