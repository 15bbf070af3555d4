"""Reports on training runs and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, struct, when, zeroifnull

from scorewatch.functions.numbers import is_finite
from scorewatch.operators.joins import broadcast_if_small, salted_join
from scorewatch.operators.ordered import get_top_n_per_group
from scorewatch.tracking.runs import (
    FINISHED,
    RUN_ORDER_COLUMNS,
    has_model,
    metric,
    param,
)


def get_latest_runs(experiments_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each experiment's latest run and its latest run with a model."""
    run_summary_df = runs_df.groupBy("experiment_id").agg(
        count("*").alias("run_count"),
        F.max(struct(*RUN_ORDER_COLUMNS, "run_status")).alias("latest"),
        F.max(when(has_model(), struct(*RUN_ORDER_COLUMNS, "model_path"))).alias(
            "with_model"
        ),
    )
    return experiments_df.join(run_summary_df, "experiment_id", "left").select(
        "experiment_id",
        "experiment_name",
        zeroifnull("run_count").alias("run_count"),
        col("latest.run_id").alias("latest_run_id"),
        col("latest.run_status").alias("latest_status"),
        col("with_model.run_id").alias("model_run_id"),
        "with_model.model_path",
    )


def build_leaderboard(runs_df: DataFrame, top_n: int) -> DataFrame:
    """Return the lowest-RMSE finished runs per experiment and model type, newest first on ties."""
    metric_names = ["rmse", "mae", "r2"]
    eligible_df = (
        runs_df.filter(col("run_status") == FINISHED)
        .select(
            "experiment_id",
            *RUN_ORDER_COLUMNS,
            *map(param, ["model_type", "max_iter"]),
            *map(metric, metric_names),
        )
        .filter(col("model_type").isNotNull() & is_finite("rmse"))
    )
    group_cols = ["experiment_id", "model_type"]
    ranked_df = get_top_n_per_group(
        eligible_df, group_cols, [asc("rmse"), *map(desc, RUN_ORDER_COLUMNS)], top_n
    )
    return ranked_df.select(*group_cols, "place", "run_id", *metric_names, "max_iter")


def version_usage(
    versions_df: DataFrame,
    runs_df: DataFrame,
    experiments_df: DataFrame,
    history_df: DataFrame,
) -> DataFrame:
    """Return each registered model version with its experiment and scoring usage statistics."""
    latest_versions_df = versions_df.groupBy("model_name").agg(
        F.max("model_version").alias("model_version"), lit(True).alias("is_newest")
    )
    run_experiments_df = runs_df.join(
        broadcast_if_small(experiments_df), "experiment_id"
    )
    run_experiments_df = run_experiments_df.select("run_id", "experiment_name")
    usage_df = history_df.groupBy("run_id").agg(
        count("*").alias("scoring_runs"),
        F.sum("row_count").alias("rows_scored"),
        F.min("timestamp_utc").alias("first_used"),
        F.max("timestamp_utc").alias("last_used"),
    )
    return (
        salted_join(
            versions_df,
            usage_df.join(run_experiments_df, "run_id", "full"),
            ["run_id"],
            "left",
        )
        .join(latest_versions_df, ["model_name", "model_version"], "left")
        .fillna({"is_newest": False, "scoring_runs": 0, "rows_scored": 0})
        .select(
            "model_name",
            "model_version",
            "run_id",
            "experiment_name",
            "is_newest",
            *usage_df.columns[1:],
        )
    )
