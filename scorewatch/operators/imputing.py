"""Impute missing values using statistics computed from training data.

Numeric values are missing if null, NaN or infinite. Categorical values are missing only if null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, struct

from scorewatch.errors import NoUsableDataError
from scorewatch.functions.numbers import finite_or_null, is_finite
from scorewatch.operators.encoding import category_counts, value_counts
from scorewatch.operators.quantiles import median, rank_values

IMPUTED_SUFFIX = "_imp"


def learn_means(training: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the mean of each column's finite values."""
    means = training.agg(
        *(avg(finite_or_null(col(name))).alias(name) for name in columns)
    )
    return _require_fill_values(means.first().asDict(), columns)


def learn_medians(training: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column's finite values, regardless of cardinality."""
    counts = value_counts(training, columns).filter(is_finite("value"))
    medians = (
        rank_values(counts, ["feature"], "value")
        .groupBy("feature")
        .agg(median("value"))
    )
    return _require_fill_values(dict(medians.collect()), columns)


def compute_modes(training: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Compute the mode of each column, omitting columns that are entirely null."""
    return get_modes_from_counts(category_counts(training, columns))


def get_modes_from_counts(counts: DataFrame) -> dict[str, str]:
    """Return each feature's mode from ``category_counts``, breaking ties by smallest value."""
    sort_key = struct((-col("row_count")).alias("rarity"), "category")
    return dict(
        sorted(counts.groupBy("feature").agg(F.min(sort_key)["category"]).collect())
    )


def _require_fill_values(
    fill_values: Mapping[str, float | None], columns: Sequence[str]
) -> dict[str, float]:
    if unusable_cols := [name for name in columns if fill_values.get(name) is None]:
        raise NoUsableDataError(
            f"No usable training value for features {unusable_cols}"
        )
    return {name: fill_values[name] for name in columns}


def fill_numeric_columns(
    df: DataFrame, fill_values: Mapping[str, float], suffix: str = ""
) -> DataFrame:
    """Fill missing numeric values, writing to new columns if ``suffix`` is given."""
    return df.withColumns(
        {
            name + suffix: coalesce(finite_or_null(col(name)), lit(fill_value))
            for name, fill_value in fill_values.items()
        }
    )


def fill_categorical_columns(
    df: DataFrame, fill_values: Mapping[str, str]
) -> DataFrame:
    """Fill nulls in the given categorical columns."""
    return df.fillna(dict(fill_values)) if fill_values else df


def impute_mean(
    df: DataFrame, training: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_imp`` with missing values replaced by the training mean."""
    return fill_numeric_columns(df, learn_means(training, columns), IMPUTED_SUFFIX)


def impute_median(
    df: DataFrame, training: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_imp`` with missing values replaced by the exact training median."""
    return fill_numeric_columns(df, learn_medians(training, columns), IMPUTED_SUFFIX)


def impute_mode(
    df: DataFrame, training: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace null categories with the most frequent training value."""
    return fill_categorical_columns(df, compute_modes(training, columns))
