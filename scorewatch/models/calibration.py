"""Isotonic calibration, which corrects each served model's bias and scale without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, least, lit, row_number, struct, when

from scorewatch.functions.numbers import is_finite
from scorewatch.models.pooling import pool_adjacent
from scorewatch.operators.accuracy import PAID
from scorewatch.operators.ordered import max_before, with_running_aggregates
from scorewatch.spec import PREDICTION

CORRECTED = "corrected_prediction"


def learn_corrections(pairs_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression of paid amount on prediction per ``run_id`` and return its steps.

    Each step holds the fitted ``level`` for predictions from ``low`` to ``high``. Adjacent
    violators can be pooled in any order, so each batch of sorted predictions is pooled locally
    first. The final pass for a run only pools the resulting steps, whose count per batch is roughly
    the cube root of the batch size.
    """
    prediction = col(PREDICTION)
    points = pairs_df.groupBy(
        "run_id", prediction.alias("low"), prediction.alias("high")
    ).agg(F.sum(PAID).alias("total"), count("*").alias("pairs"))
    partial_steps = points.orderBy("run_id", "low").mapInPandas(
        lambda batches: map(pool_adjacent, batches), points.schema
    )
    steps = partial_steps.groupBy("run_id").applyInPandas(
        lambda blocks: pool_adjacent(blocks.sort_values("low")), points.schema
    )
    return steps.select(
        "run_id", "low", "high", (col("total") / col("pairs")).alias("level")
    )


def apply_corrections(df: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``corrected_prediction``, interpolating linearly between steps and clamping at the ends.

    The result is null for non-finite predictions and for runs without steps. Rows are matched to
    steps with a sort-based as-of join, so neither a run's rows nor its steps must fit in memory.
    """
    window = Window.partitionBy("run_id").orderBy("low")
    next_cols = (
        lead(name).over(window).alias(f"next_{name}") for name in ("low", "level")
    )
    lower_bound = when(row_number().over(window) > 1, col("low")).otherwise(
        float("-inf")
    )
    boundaries = steps.select(
        "run_id",
        lower_bound.alias(PREDICTION),
        struct("high", "level", *next_cols).alias("_starts"),
    )
    merged_df = with_running_aggregates(
        df.withColumn("_is_row", lit(True)).unionByName(
            boundaries, allowMissingColumns=True
        ),
        ["run_id"],
        [PREDICTION, "_is_row"],
        _step=max_before("_starts"),
    )
    step = col("_step")
    weight = (col(PREDICTION) - step.high) / (step.next_low - step.high)
    interp = least(
        step.level + weight * (step.next_level - step.level), step.next_level
    )
    corrected = when(
        is_finite(PREDICTION), when(weight > 0, interp).otherwise(step.level)
    )
    return merged_df.where("_is_row").select(*df.columns, corrected.alias(CORRECTED))
