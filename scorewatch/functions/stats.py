"""Aggregates for prediction statistics and error metrics. All support map-side aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from scorewatch.spec import PREDICTION

SUMMARY_COLUMNS = ("row_count", "pred_mean", "pred_stddev", "pred_min", "pred_max")


def _all_equal(col: Column | str) -> Column:
    """Detect a constant column by its range, since merging partial variances adds rounding error."""
    return F.max(col) - F.min(col) == 0


def sample_stddev(col: Column | str) -> Column:
    """Return the sample stddev: null for fewer than two values, exactly 0 if all are equal."""
    return when((count(col) > 1) & _all_equal(col), 0.0).otherwise(stddev_samp(col))


def population_variance(col: Column | str) -> Column:
    """Return the population variance, which is exactly 0 if all values are equal."""
    return when(_all_equal(col), 0.0).otherwise(var_pop(col))


def prediction_summary() -> list[Column]:
    """Return the aggregates for a monitoring row. Null predictions only affect the row count."""
    agg_exprs = (
        count("*"),
        avg(PREDICTION),
        sample_stddev(PREDICTION),
        F.min(PREDICTION),
        F.max(PREDICTION),
    )
    return [expr.alias(name) for expr, name in zip(agg_exprs, SUMMARY_COLUMNS)]


def error_summary(label_col: str, *metric_names: str) -> list[Column]:
    """Return aggregates for the requested metrics: pair_count, sse, mse, rmse, mae, bias or r2.

    Error is prediction minus label, so a positive bias indicates overprediction.
    r2 is null when all labels are equal.
    """
    error = F.col(PREDICTION) - F.col(label_col)
    squared_error = error * error
    mse = avg(squared_error)
    metrics = {
        "pair_count": count(error),
        "sse": F.sum(squared_error),
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "bias": avg(error),
        "r2": 1 - try_divide(mse, population_variance(label_col)),
    }
    return [metrics[name].alias(name) for name in metric_names]
