"""Exact and approximate quantiles for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline_outer,
    lit,
    percentile_approx,
    struct,
    when,
)

from scorewatch.functions.numbers import finite_or_null, integer_divide
from scorewatch.operators.ordered import group_sum, sum_before, with_running_aggregates

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def rank_values(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Rank each distinct value of ``value_col`` within its group.

    ``value_counts`` has one row per group and value, with its frequency in ``row_count``.
    The result adds ``rows_below`` and ``group_rows``.
    """
    return with_running_aggregates(
        value_counts,
        keys,
        [value_col],
        rows_below=sum_before("row_count"),
        group_rows=group_sum("row_count"),
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate ranked values to the value at the 1-based rank ``ceil(probability * n)``."""
    scaled_rank = col("group_rows") * probability.numerator + (
        probability.denominator - 1
    )
    return _value_at_rank(
        value_col, integer_divide(scaled_rank, probability.denominator)
    )


def median(value_col: str) -> Column:
    """Aggregate ranked values to their median, averaging the middle two for an even count."""
    upper_median = _value_at_rank(value_col, integer_divide(col("group_rows"), 2) + 1)
    return quantile(value_col, Fraction(1, 2)) / 2 + upper_median / 2


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.max(when(col("rows_below") < rank, col(value_col)))


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute the named approximate quantiles and exact ``value_count`` of finite values per group.

    Every estimate is an observed value; all are null for a group without finite values.
    """
    return df.groupBy(*keys).agg(*_approx_quantile_aggregates(value_col, probabilities))


def estimate_column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Like ``estimate_quantiles`` over a whole table, with one row per ``column_name``."""
    summaries = (
        struct(
            lit(name).alias("column_name"),
            *_approx_quantile_aggregates(name, probabilities),
        )
        for name in columns
    )
    return df.agg(array(*summaries).alias("summaries")).select(
        inline_outer("summaries")
    )


def _approx_quantile_aggregates(
    value_col: str, probabilities: Mapping[str, float]
) -> list[Column]:
    finite_value = finite_or_null(col(value_col))
    estimates = percentile_approx(
        finite_value, list(probabilities.values()), SKETCH_ACCURACY
    )
    return [
        count(finite_value).alias("value_count"),
        *(estimates[index].alias(name) for index, name in enumerate(probabilities)),
    ]
