"""Histogram bins for gradient boosting, computed from all cells (rows grouped by features)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from scorewatch.functions.numbers import integer_divide
from scorewatch.models.partition import ROWS, TOTAL
from scorewatch.operators.ordered import (
    count_before,
    group_sum,
    sum_before,
    get_top_n_per_group,
    with_running_aggregates,
)

MAX_BINS = 255


def learn_thresholds(
    cells: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Compute split thresholds at the midpoints between each feature's distinct values.

    Features with more than ``MAX_BINS`` distinct values are split at exact quantiles instead.
    """
    ranked_df = with_running_aggregates(
        _sums_by_value(cells, columns),
        ["feature"],
        ["value"],
        values_below=count_before(),
        all_values=group_sum(lit(1)),
        rows_below=sum_before(ROWS),
        all_rows=group_sum(ROWS),
    )
    quantile = integer_divide(col("rows_below") * MAX_BINS, col("all_rows"))
    bin_idx = when(col("all_values") > MAX_BINS, quantile).otherwise(
        col("values_below")
    )
    binned_df = ranked_df.groupBy("feature", bin_idx).agg(
        F.min("value"), F.max("value")
    )
    ranges_by_feature = {name: [] for name in columns}
    for name, _, *bounds in binned_df.collect():
        ranges_by_feature[name].append(bounds)
    return {
        name: [
            lower / 2 + upper / 2 for (_, lower), (upper, _) in pairwise(sorted(ranges))
        ]
        for name, ranges in ranges_by_feature.items()
    }


def select_top_categories(
    cells: DataFrame, columns: Sequence[str], min_rows: int
) -> dict[str, list[str]]:
    """Select each feature's top ``MAX_BINS`` categories by gain, requiring ``min_rows`` rows each.

    The ``TOTAL`` column of ``cells`` must hold residuals.
    """
    gain = (F.pow(TOTAL, 2) / col(ROWS)).cast("float")
    eligible_df = _sums_by_value(cells, columns).filter(col(ROWS) >= min_rows)
    top_df = get_top_n_per_group(
        eligible_df, ["feature"], [gain.desc(), col("value")], MAX_BINS
    )
    categories = {name: [] for name in columns}
    for name, category in sorted(top_df.select("feature", "value").collect()):
        categories[name].append(category)
    return categories


def _sums_by_value(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        cells.unpivot([ROWS, TOTAL], list(columns), "feature", "value")
        .dropna(subset="value")
        .groupBy("feature", "value")
        .agg(F.sum(ROWS).cast("long").alias(ROWS), F.sum(TOTAL).alias(TOTAL))
    )
