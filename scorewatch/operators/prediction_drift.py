"""Drift metrics between prediction log batches, beyond the overall mean and standard deviation.

Only finite predictions are used; batches without any are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    stack,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from scorewatch.functions.drift import DEFAULT_LIMITS, DriftLimits, DistributionShift
from scorewatch.functions.numbers import finite_or_null
from scorewatch.functions.stats import sample_stddev
from scorewatch.operators.joins import broadcast_if_small
from scorewatch.operators.monitoring import (
    BATCH_KEYS,
    batch_window,
    filter_finite_predictions,
)
from scorewatch.operators.ordered import group_sum, sum_before, with_running_aggregates
from scorewatch.operators.quantiles import quantile, rank_values
from scorewatch.spec import PREDICTION

PSI_BINS = 10
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001
_SIDES = ("baseline", "latest")


def compute_segment_drift(
    prediction_log: DataFrame,
    segments: Sequence[str],
    limits: DriftLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Check for drift between each table's first and latest batch, per segment value."""
    aggregates = []
    for side in _SIDES:
        prediction = _when_side(side, col(PREDICTION))
        aggregates += [
            count(prediction).alias(f"{side}_rows"),
            avg(prediction).alias(f"{side}_mean"),
            sample_stddev(prediction).alias(f"{side}_stddev"),
        ]
    has_empty_side = least("baseline_rows", "latest_rows") == 0
    return (
        _select_first_and_latest_batches(prediction_log)
        .unpivot(
            ["pred_table", "side", PREDICTION], list(segments), "feature", "category"
        )
        .dropna(subset="category")
        .groupBy("pred_table", "feature", "category")
        .agg(*aggregates)
        .withColumn(
            "status",
            DistributionShift.between("latest", "baseline").status(
                limits, has_empty_side
            ),
        )
    )


def compute_mix_attribution(prediction_log: DataFrame, category_col: str) -> DataFrame:
    """Decompose each table's mean shift, first to latest batch, by a numeric ``category_col``.

    ``mix_effect`` comes from the change in a category's share and ``level_effect`` from the change
    in its mean. Summed over all categories, they equal the total shift.
    """
    share = {
        side: zeroifnull(
            count_if(col("side") == side) / F.max(_when_side(side, col("value_count")))
        )
        for side in _SIDES
    }
    old_mean, new_mean = (avg(_when_side(side, col(PREDICTION))) for side in _SIDES)
    baseline_mean = coalesce(old_mean, new_mean)
    latest_mean = coalesce(new_mean, old_mean)
    return (
        _select_first_and_latest_batches(prediction_log)
        .groupBy("pred_table", finite_or_null(col(category_col)).alias(category_col))
        .agg(
            share["baseline"].alias("baseline_share"),
            share["latest"].alias("latest_share"),
            baseline_mean.alias("baseline_mean"),
            latest_mean.alias("latest_mean"),
            ((share["latest"] - share["baseline"]) * baseline_mean).alias("mix_effect"),
            (share["latest"] * (latest_mean - baseline_mean)).alias("level_effect"),
        )
    )


def compute_psi(prediction_log: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each batch.

    The bin edges are the exact deciles of the table's first batch.
    """
    predictions = filter_finite_predictions(prediction_log).select(
        *BATCH_KEYS, PREDICTION
    )
    first_batches = predictions.groupBy("pred_table").agg(
        F.min("batch_id").alias("batch_id")
    )
    baseline = _count_values(
        predictions.join(broadcast_if_small(first_batches), list(BATCH_KEYS))
    )
    bin_edges = {
        f"cut_{k}": quantile(PREDICTION, Fraction(k, PSI_BINS))
        for k in range(1, PSI_BINS)
    }
    edges_by_table = (
        rank_values(baseline, ["pred_table"], PREDICTION)
        .groupBy("pred_table")
        .agg(*(edge.alias(name) for name, edge in bin_edges.items()))
    )

    bin_no = sum((col(name) < col(PREDICTION)).cast("int") for name in bin_edges)
    shares = [
        greatest(count_if(col("bin_no") == k) / count("*"), lit(MIN_BIN_SHARE))
        for k in range(PSI_BINS)
    ]
    batches = (
        predictions.join(broadcast_if_small(edges_by_table), "pred_table")
        .withColumn("bin_no", bin_no)
        .groupBy(*BATCH_KEYS)
        .agg(count("*").alias("value_count"), array(*shares).alias("shares"))
        .withColumn("first", first(struct("batch_id", "shares")).over(batch_window()))
    )
    terms = zip_with("shares", "first.shares", lambda p, q: (p - q) * log(p / q))
    return batches.select(
        *BATCH_KEYS,
        col("first.batch_id").alias("baseline_batch_id"),
        "value_count",
        aggregate(terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
    )


def ks_distance(prediction_log: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each batch and the previous one."""
    predictions = filter_finite_predictions(prediction_log)
    batches = broadcast_if_small(
        _count_rows_per_batch(predictions).withColumns(
            {
                "baseline_batch_id": lag("batch_id").over(batch_window()),
                "next_batch_id": lead("batch_id").over(batch_window()),
            }
        )
    )
    # Each batch is compared twice: as "new" with the previous batch and as "old" with the next.
    row_count = col("row_count")
    zero = lit(0).cast("long")
    current_batch_id = when(col("baseline_batch_id").isNotNull(), col("batch_id"))
    comparisons = stack(
        lit(2), current_batch_id, row_count, zero, col("next_batch_id"), zero, row_count
    )
    value_counts = (
        _count_values(predictions)
        .join(batches, list(BATCH_KEYS))
        .select("pred_table", PREDICTION, comparisons.alias("batch_id", "new", "old"))
        .dropna(subset="batch_id")
        .groupBy(*BATCH_KEYS, PREDICTION)
        .agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    )
    cumulative_counts = with_running_aggregates(
        value_counts,
        BATCH_KEYS,
        [PREDICTION],
        new_below=sum_before("new"),
        old_below=sum_before("old"),
        new_total=group_sum("new"),
        old_total=group_sum("old"),
    )
    cdf_diff = F.abs(
        col("new_below") / col("new_total") - col("old_below") / col("old_total")
    )
    distances = cumulative_counts.groupBy(*BATCH_KEYS).agg(
        F.max(cdf_diff).alias("ks_distance")
    )
    return batches.join(distances, list(BATCH_KEYS), "left").select(
        *BATCH_KEYS, "baseline_batch_id", "value_count", "ks_distance"
    )


def _count_rows_per_batch(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy(*BATCH_KEYS).agg(count("*").alias("value_count"))


def _count_values(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy(*BATCH_KEYS, PREDICTION).agg(
        count("*").alias("row_count")
    )


def _select_first_and_latest_batches(prediction_log: DataFrame) -> DataFrame:
    """Return the rows of each table's first and latest batch, with ``side`` and ``value_count``.

    Tables with a single batch have nothing to compare and are excluded.
    """
    predictions = filter_finite_predictions(prediction_log)
    is_first = lag("batch_id").over(batch_window()).isNull()
    is_last = lead("batch_id").over(batch_window()).isNull()
    side = when(is_first & ~is_last, "baseline").when(is_last & ~is_first, "latest")
    batch_sides = (
        _count_rows_per_batch(predictions)
        .withColumn("side", side)
        .dropna(subset="side")
    )
    return predictions.join(broadcast_if_small(batch_sides), list(BATCH_KEYS))


def _when_side(side: str, value: Column) -> Column:
    return when(col("side") == side, value)
