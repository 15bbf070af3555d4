"""Data quality checks for input values that cleaning and scoring would otherwise silently mask."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from scorewatch.functions.numbers import (
    finite_or_null,
    is_finite,
    is_infinite,
    is_null_marker,
    parse_number,
)
from scorewatch.functions.times import HOUR, micros_between, utc_day
from scorewatch.operators.cleaning import prepare_training, require_columns
from scorewatch.operators.encoding import CategoryLookup
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import STRING, record
from scorewatch.spec import PURCHASES, FeatureSpec

LATE_ARRIVAL_THRESHOLD = HOUR
_VALUE_KINDS = ("null", "marker", "valid", "non_finite", "malformed")


def audit_numeric_casts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, null-marker, valid, non-finite and malformed values in each column."""
    require_columns(df, columns)
    text, number = col("text"), col("number")
    kind = (
        when(text.isNull(), "null")
        .when(is_finite(number), "valid")
        .when(number.isNotNull(), "non_finite")
        .when(is_null_marker(text), "marker")
        .otherwise("malformed")
    )
    counts = {f"{name}_rows": count_if(col("kind") == name) for name in _VALUE_KINDS}
    audit_df = (
        df.select(*map(_cast_to_string, columns))
        .unpivot([], list(columns), "column_name", "text")
        .withColumn("number", parse_number(text))
        .select(
            "column_name", kind.alias("kind"), finite_or_null(number).alias("valid")
        )
        .groupBy("column_name")
        .agg(
            F.count("*").alias("row_count"),
            *(count.alias(name) for name, count in counts.items()),
            F.min("valid").alias("min_value"),
            F.max("valid").alias("max_value"),
        )
    )
    column_records = [{"column_name": name} for name in columns]
    columns_df = create_local_dataframe(
        df.sparkSession, column_records, record(column_name=STRING)
    )
    return columns_df.join(audit_df, "column_name", "left").fillna(
        0, ["row_count", *counts]
    )


def quarantine(
    df: DataFrame, spec: FeatureSpec = PURCHASES
) -> tuple[DataFrame, DataFrame]:
    """Split raw training data into cleaned valid rows and rows that would break model fitting.

    Quarantined rows keep their raw values and get a ``reason`` column. Feature values that can be
    imputed do not cause a row to be quarantined.
    """
    require_columns(df, [*spec.features, spec.label])
    raw_label = _cast_to_string(spec.label)
    label = parse_number(raw_label)
    has_infinite_feature = _any(
        is_infinite(parse_number(_cast_to_string(name))) for name in spec.numeric
    )
    reason = (
        when(raw_label.isNull() | is_null_marker(raw_label), "label_absent")
        .when(label.isNull(), "label_malformed")
        .when(~is_finite(label), "label_not_finite")
        .when(has_infinite_feature, "feature_infinite")
    )
    valid_df = prepare_training(df.filter(reason.isNull()), spec)
    return valid_df, df.filter(reason.isNotNull()).withColumn("reason", reason)


def compute_request_quality(
    requests: DataFrame, known_categories: CategoryLookup, spec: FeatureSpec = PURCHASES
) -> DataFrame:
    """Count requests with malformed numbers, unseen categories or late arrival, per table and day.

    ``known_categories`` looks up the ``row_count`` of a category in the training table.
    """
    has_malformed_number = _any(
        _is_malformed(_cast_to_string(name)) for name in spec.numeric
    )
    has_unseen_category = _any(
        col(name).isNotNull() & col(f"{name}_row_count").isNull()
        for name in spec.categorical
    )
    is_late = micros_between("requested_at", "received_at") > LATE_ARRIVAL_THRESHOLD
    return (
        known_categories.add_to(requests)
        .groupBy("test_table", utc_day("received_at").alias("received_day"))
        .agg(
            F.count("*").alias("row_count"),
            count_if(has_malformed_number).alias("malformed_rows"),
            count_if(has_unseen_category).alias("unseen_rows"),
            count_if(is_late).alias("late_rows"),
        )
    )


def _is_malformed(text: Column) -> Column:
    """Check for unparseable or infinite values. NaN and null markers count as missing instead."""
    return coalesce(F.abs(parse_number(text)) == float("inf"), ~is_null_marker(text))


def _cast_to_string(name: str) -> Column:
    return col(name).cast("string")


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)
