"""Detect feature drift by comparing each scoring input with the training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from scorewatch.functions.drift import DEFAULT_LIMITS, DriftLimits, DistributionShift
from scorewatch.functions.stats import sample_stddev
from scorewatch.operators.cleaning import mask_non_finite
from scorewatch.operators.encoding import value_counts
from scorewatch.operators.joins import broadcast_if_small


def compute_numeric_drift(
    training: DataFrame,
    requests: DataFrame,
    columns: Sequence[str],
    limits: DriftLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Check mean and standard deviation drift per ``test_table`` and cleaned numeric column."""
    # Safe to broadcast: the training profile has one row per column regardless of table size.
    baseline = broadcast(_profile_numeric_columns(training, columns, [], "train"))
    current = _profile_numeric_columns(requests, columns, ["test_table"], "request")
    return current.join(baseline, "feature", "left").select(
        *dict.fromkeys(["test_table", *baseline.columns, *current.columns]),
        DistributionShift.between("request", "train").status(limits).alias("status"),
    )


def _profile_numeric_columns(
    df: DataFrame, columns: Sequence[str], group_cols: list[str], prefix: str
) -> DataFrame:
    return (
        mask_non_finite(df, columns)
        .unpivot(group_cols, list(columns), "feature", "value")
        .groupBy(*group_cols, "feature")
        .agg(
            avg("value").alias(f"{prefix}_mean"),
            sample_stddev("value").alias(f"{prefix}_stddev"),
            (count_if(isnull("value")) / count("*")).alias(f"{prefix}_missing_share"),
        )
    )


def compute_category_drift(
    training: DataFrame, requests: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report unseen values and distribution shift per ``test_table`` and categorical column.

    ``share_distance`` is the total variation distance, treating null as a category. Both
    distributions sum to 1, so the distance equals the sum of the share increases, and
    training-only values do not need to be joined to every input.
    """
    join_key = struct("feature", "value").alias("key")
    train_shares = value_counts(training, columns).select(
        join_key, (col("row_count") / training.count()).alias("train_share")
    )
    totals = requests.groupBy("test_table").agg(count("*").alias("table_rows"))
    request_counts = value_counts(requests, columns, ["test_table"]).join(
        broadcast_if_small(totals), "test_table"
    )

    row_count = col("row_count")
    is_unseen = col("value").isNotNull() & col("train_share").isNull()
    share_increase = greatest(
        row_count / col("table_rows") - zeroifnull("train_share"), lit(0.0)
    )
    return (
        request_counts.select("*", join_key)
        .join(train_shares, "key", "left")
        .groupBy("test_table", "feature")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(isnull("value"), row_count).otherwise(0)).alias("null_rows"),
            F.sum(when(is_unseen, row_count).otherwise(0)).alias("unseen_rows"),
            count_if(is_unseen).alias("unseen_values"),
            least(F.sum(share_increase), lit(1.0)).alias("share_distance"),
        )
    )
