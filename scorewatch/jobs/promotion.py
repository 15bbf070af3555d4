"""Promote a candidate model only if it outperforms the serving model on actual paid amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    explode,
    isnull,
    lit,
)

from scorewatch.models.analysis import compare_models
from scorewatch.operators.accuracy import PAID, label_with_outcomes
from scorewatch.operators.ordered import get_max_row_per_group
from scorewatch.sources.local import collect_bounded
from scorewatch.sources.scratch import checkpoint
from scorewatch.sources.warehouse import Warehouse
from scorewatch.tracking.aliases import get_serving_versions, set_serving_versions
from scorewatch.tracking.artifacts import iter_model_batches, get_servable_runs
from scorewatch.tracking.registry import register_models, registered_model_name
from scorewatch.tracking.runs import RUN_ORDER_COLUMNS

MIN_RMSE_IMPROVEMENT = 0.01
MAX_PROMOTIONS = 100_000
DECISIONS_TABLE = "promotion_decisions"


def promote_models(
    log: DataFrame,
    outcomes: DataFrame,
    model_store: Warehouse,
    registry: Warehouse,
    min_improvement: float = MIN_RMSE_IMPROVEMENT,
) -> DataFrame:
    """Promote the latest saved model per name if it improves RMSE or no version is serving.

    The relative RMSE reduction must exceed ``min_improvement``. Decisions are persisted before they
    are applied. Registration and serving updates are idempotent, so the job is safe to rerun or
    resume. ``model_store`` and ``registry`` are usually the same warehouse.
    """
    candidates = checkpoint(_get_promotion_candidates(model_store, registry))
    run_ids = candidates.select(
        explode(array("candidate_run_id", "run_id")).alias("run_id")
    )
    model_batches = iter_model_batches(model_store, run_ids.dropna())
    labelled = label_with_outcomes(log, outcomes)
    metrics = compare_models(labelled, model_batches, PAID).select("run_id", "rmse")
    is_better = col("candidate_rmse") < (1 - min_improvement) * col("serving_rmse")
    decisions = checkpoint(
        candidates.join(
            metrics.toDF("candidate_run_id", "candidate_rmse"),
            "candidate_run_id",
            "left",
        )
        .join(metrics.toDF("run_id", "serving_rmse"), "run_id", "left")
        .withColumn("promoted", isnull("old_version") | coalesce(is_better, lit(False)))
    )
    registry.table(DECISIONS_TABLE).append(
        decisions.withColumn("decided_at", current_timestamp())
    )

    promoted = decisions.filter("promoted").select(
        "model_name", col("candidate_run_id").alias("run_id"), "model_path"
    )
    versions = register_models(registry, promoted)
    set_serving_versions(
        registry, dict(collect_bounded(versions, MAX_PROMOTIONS, "models to promote"))
    )
    serving_versions = get_serving_versions(registry).drop("run_id")
    return decisions.join(serving_versions, "model_name", "left").select(
        "model_name",
        "candidate_run_id",
        "old_version",
        "candidate_rmse",
        "serving_rmse",
        "promoted",
        col("model_version").alias("new_version"),
    )


def _get_promotion_candidates(model_store: Warehouse, registry: Warehouse) -> DataFrame:
    """Return the candidate per model name, with the serving ``old_version`` and its ``run_id``."""
    named_runs = (
        get_servable_runs(model_store)
        .join(model_store.read_or_empty("experiments"), "experiment_id", "left")
        .select(registered_model_name(), *RUN_ORDER_COLUMNS, "model_path")
    )
    return (
        get_max_row_per_group(named_runs, ["model_name"], RUN_ORDER_COLUMNS)
        .select("model_name", col("run_id").alias("candidate_run_id"), "model_path")
        .join(get_serving_versions(registry), "model_name", "left")
        .withColumnRenamed("model_version", "old_version")
    )
