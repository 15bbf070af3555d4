"""Accuracy metrics comparing served predictions with actual paid amounts."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    grouping,
    lag,
    least,
    lit,
    percentile,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from scorewatch.functions.draws import poisson_count, uniform
from scorewatch.functions.numbers import is_finite, integer_divide
from scorewatch.functions.stats import error_summary
from scorewatch.functions.times import DAY, micros_between
from scorewatch.operators.cleaning import mask_non_finite
from scorewatch.operators.joins import broadcast_if_small, salted_join
from scorewatch.operators.monitoring import (
    BATCH_KEYS,
    batch_window,
    filter_finite_predictions,
    cast_predictions,
)
from scorewatch.operators.ordered import get_max_row_per_group
from scorewatch.operators.quantiles import quantile, rank_values
from scorewatch.operators.sampling import with_random_draw
from scorewatch.spec import PREDICTION, PURCHASES, SEED

PAID = PURCHASES.label
BOOTSTRAP_BUCKETS = 1024


def newest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome for each request, which may be a correction or a withdrawal."""
    return get_max_row_per_group(
        outcomes, ["request_id"], ["reported_at", "outcome_id"]
    )


def paid_amounts(outcomes: DataFrame) -> DataFrame:
    """Return the latest paid amount for each request, excluding withdrawals."""
    return newest_outcomes(outcomes).filter(is_finite(PAID)).select("request_id", PAID)


def label_with_outcomes(prediction_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Inner join the log to paid amounts without filtering out invalid predictions."""
    return salted_join(prediction_log, paid_amounts(outcomes), ["request_id"])


def pair_with_outcomes(prediction_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the log rows that have both a finite prediction and a paid amount."""
    return label_with_outcomes(filter_finite_predictions(prediction_log), outcomes)


def regression_metrics(
    pairs: DataFrame, label: str = PAID, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the pair count, MSE, RMSE, MAE and R-squared in one pass."""
    return pairs.groupBy(*group_cols).agg(
        *error_summary(label, "pair_count", "mse", "rmse", "mae", "r2")
    )


def accuracy_by_batch(prediction_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute per-batch error metrics and RMSE relative to the table's first non-null RMSE."""
    predictions = mask_non_finite(cast_predictions(prediction_log), [PREDICTION])
    first_rmse = first("rmse", ignorenulls=True).over(batch_window())
    return (
        salted_join(predictions, paid_amounts(outcomes), ["request_id"], "left")
        .groupBy(*BATCH_KEYS)
        .agg(
            count("*").alias("row_count"),
            *error_summary(PAID, "pair_count", "rmse", "mae", "bias"),
        )
        .withColumn("rmse_ratio", try_divide("rmse", first_rmse))
    )


def outcome_delay(
    prediction_log: DataFrame, outcomes: DataFrame, horizon_days: Sequence[int]
) -> DataFrame:
    """Compute outcome coverage and reporting delay for each batch.

    ``share_reported`` is the fraction of rows with any outcome, and ``share_paired`` the fraction
    with a finite prediction and a paid amount. ``share_within_<n>d`` is the fraction that are
    paired and whose latest amount arrived within n days. It is null until the global maximum
    ``reported_at`` shows that the horizon has elapsed for the whole batch.
    """
    delay = micros_between("scored_at", "reported_at")
    is_paired = is_finite(PREDICTION) & is_finite(PAID)
    horizons = {f"share_within_{days}d": days * DAY for days in horizon_days}
    conditions = {
        name: is_paired & (delay <= horizon) for name, horizon in horizons.items()
    }
    conditions |= {"share_reported": delay.isNotNull(), "share_paired": is_paired}
    batch_age = micros_between(
        "last_scored_at", outcomes.select(F.max("reported_at")).scalar()
    )
    return (
        salted_join(
            cast_predictions(prediction_log),
            newest_outcomes(outcomes),
            ["request_id"],
            "left",
        )
        .groupBy(*BATCH_KEYS)
        .agg(
            count("*").alias("row_count"),
            *(
                (count_if(condition) / count("*")).alias(name)
                for name, condition in conditions.items()
            ),
            F.max("scored_at").alias("last_scored_at"),
        )
        .withColumns(
            {
                name: when(batch_age >= horizon, col(name))
                for name, horizon in horizons.items()
            }
        )
        .drop("last_scored_at")
    )


def accuracy_by_segment(pairs: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Compute error metrics per model, segment column and value, including null as a value."""
    return (
        pairs.unpivot(
            ["run_id", PREDICTION, PAID], list(segment_cols), "feature", "category"
        )
        .groupBy("run_id", "feature", "category")
        .agg(*error_summary(PAID, "pair_count", "rmse", "mae", "bias", "r2"))
    )


def calibration_deciles(pairs: DataFrame) -> DataFrame:
    """Compare predicted and paid amounts per model and prediction decile.

    Tied predictions fall in the same decile, so some deciles may be missing.
    """
    prediction = col(PREDICTION)
    row_count = col("row_count")
    counts = pairs.groupBy("run_id", PREDICTION).agg(
        count("*").alias("row_count"), F.sum(PAID).alias("paid")
    )
    decile = integer_divide(col("rows_below") * 10, col("group_rows")) + 1
    return (
        rank_values(counts, ["run_id"], PREDICTION)
        .groupBy("run_id", decile.cast("int").alias("decile"))
        .agg(
            F.sum(row_count).alias("pair_count"),
            F.min(prediction).alias("min_prediction"),
            F.max(prediction).alias("max_prediction"),
            (F.sum(prediction * row_count) / F.sum(row_count)).alias("mean_prediction"),
            (F.sum("paid") / F.sum(row_count)).alias("mean_purchase"),
        )
    )


def worst_products(pairs: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by sum of squared errors, with their share of the total."""
    # Sort the rollup's grand total first so a single top-k pass returns it with the products.
    sort_order = [desc("is_total"), desc("sse"), asc("product_id")]
    is_total = col("is_total") == 1
    top_with_total = (
        pairs.rollup("product_id")
        .agg(
            grouping("product_id").alias("is_total"),
            *error_summary(PAID, "pair_count", "rmse", "bias", "sse"),
        )
        .filter(is_total | col("product_id").isNotNull())
        .orderBy(*sort_order)
        .limit(top_n + 1)
    )
    rank_window = Window.orderBy(*sort_order)
    return top_with_total.select(
        "product_id",
        (row_number().over(rank_window) - 1).alias("place"),
        "pair_count",
        "rmse",
        "bias",
        try_divide("sse", first("sse").over(rank_window)).alias("error_share"),
    ).filter(col("place") > 0)


def interval_coverage(pairs: DataFrame, confidence: Fraction) -> DataFrame:
    """Compute per-batch coverage of the prediction interval estimated from the previous batch.

    ``half_width`` is the exact ``confidence`` quantile of the previous batch's absolute errors.
    """
    abs_error = F.abs(col(PREDICTION) - col(PAID)).alias("miss")
    counts = pairs.groupBy(*BATCH_KEYS, abs_error).agg(count("*").alias("row_count"))
    ranked_errors = rank_values(counts, BATCH_KEYS, "miss")
    intervals = (
        ranked_errors.groupBy(*BATCH_KEYS)
        .agg(quantile("miss", confidence).alias("own_width"))
        .select(*BATCH_KEYS, lag("own_width").over(batch_window()).alias("half_width"))
    )
    covered_count = (col("miss") <= col("half_width")).cast("long") * col("row_count")
    return (
        ranked_errors.join(broadcast_if_small(intervals), list(BATCH_KEYS))
        .groupBy(*BATCH_KEYS)
        .agg(
            F.sum("row_count").alias("pair_count"),
            F.max("half_width").alias("half_width"),
            (F.sum(covered_count) / F.sum("row_count")).alias("coverage"),
        )
    )


def rmse_interval(
    pairs: DataFrame, num_resamples: int, confidence: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Compute each model's exact RMSE and a Poisson bootstrap confidence interval.

    Pairs are randomly assigned to buckets, and whole buckets are sampled with replacement. Random
    buckets are independent, like individual pairs, so the interval is equivalent while the
    resampling cost does not depend on the number of pairs.
    """
    errors = pairs.select("run_id", F.abs(col(PREDICTION) - col(PAID)).alias("miss"))
    buckets = (
        with_random_draw(errors, seed)
        .groupBy("run_id", floor(col("draw") * BOOTSTRAP_BUCKETS).alias("bucket"))
        .agg(
            count("*").alias("pairs"),
            F.sum(F.pow("miss", 2)).alias("sse"),
            F.max("miss").alias("worst"),
        )
    )
    weight = col("times")
    resampled_rmse = sqrt(
        try_divide(F.sum(weight * col("sse")), F.sum(weight * col("pairs")))
    )
    resampled = (
        buckets.repartition(
            pairs.sparkSession.sparkContext.defaultParallelism, "bucket"
        )
        .withColumn("resample", explode(sequence(lit(1), lit(num_resamples))))
        .withColumn("draw", uniform(seed, "run_id", "bucket", "resample"))
        .withColumn("times", poisson_count(col("draw")))
        .groupBy("run_id", "resample")
        .agg(
            F.sum("pairs").alias("pair_count"),
            sqrt(F.sum("sse") / F.sum("pairs")).alias("rmse"),
            F.max("worst").alias("worst"),
            resampled_rmse.alias("resampled_rmse"),
        )
    )
    tail_prob = (1 - confidence) / 2
    bounds = percentile("resampled_rmse", [tail_prob, 1 - tail_prob])
    return resampled.groupBy("run_id").agg(
        F.max("pair_count").alias("pair_count"),
        F.max("rmse").alias("rmse"),
        # Cap at the maximum absolute error, which RMSE can only exceed through rounding.
        least(bounds[0], F.max("worst")).alias("rmse_low"),
        least(bounds[1], F.max("worst")).alias("rmse_high"),
    )
