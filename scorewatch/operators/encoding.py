"""One-hot encoding with the category dictionary kept as a DataFrame to support any cardinality.

Sparse vectors are stored as two arrays: ``slots`` (ascending non-zero indices) and ``slot_values``.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    element_at,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    when,
)

from scorewatch.operators import joins
from scorewatch.operators.ordered import (
    count_before,
    sum_before,
    with_running_aggregates,
)
from scorewatch.sources.scratch import checkpoint

# Frequent values occur in at least 1 in this many rows and are limited in length, which caps
# their broadcast size at 11 MB.
MOST_FREQUENT_VALUES = 10_000
LONGEST_FREQUENT_BYTES = 1_024
_ENTRY_BYTES = 48


def value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` per ``feature`` and ``value`` in one pass, including nulls."""
    return (
        df.unpivot(list(group_cols), list(columns), "feature", "value")
        .groupBy(*group_cols, "feature", "value")
        .agg(count("*").alias("row_count"))
    )


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` per ``feature`` and non-null ``category``, by exact string match."""
    return value_counts(df, columns).withColumnRenamed("value", "category").dropna()


def build_category_dictionary(training: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and index categories, ordered by feature and then by code point.

    ``category_index`` is the zero-based index within a feature, and ``slot`` across all features.
    """
    feature = col("feature")
    counts = category_counts(training, columns).withColumn(
        "_feature_no", array_position(lit(list(columns)), feature).cast("int")
    )
    running_counts = {
        f"_earlier_{name}": sum_before((feature == name).cast("int"))
        for name in columns
    }
    indexed = with_running_aggregates(
        counts, [], ["_feature_no", "category"], slot=count_before(), **running_counts
    )
    return indexed.select(
        "feature",
        "category",
        element_at(array(*running_counts), col("_feature_no"))
        .cast("int")
        .alias("category_index"),
        col("slot").cast("int"),
        "row_count",
    )


class CategoryLookup:
    """Looks up one ``field`` in a ``category_counts`` table of any size.

    Lookup size is estimated per feature. If a feature is too large to broadcast, its frequent
    values are still broadcast, so only the remaining rows are shuffled, using a salted join.
    """

    def __init__(
        self, categories: DataFrame, columns: Sequence[str], field: str
    ) -> None:
        self._entries = checkpoint(categories)
        self._columns = list(columns)
        self._field = field
        size_bytes = F.sum(octet_length("category") + _ENTRY_BYTES)
        feature_stats = self._entries.groupBy("feature").agg(
            count("*"), size_bytes, F.sum("row_count")
        )
        self.size, self._least_rows = 0, {}
        for name, cardinality, size_bytes, row_count in feature_stats.collect():
            self.size += cardinality
            if size_bytes > joins.MAX_BROADCAST_BYTES:
                self._least_rows[name] = row_count / MOST_FREQUENT_VALUES

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_<field>`` for each column, with null for unmatched values."""
        for name in self._columns:
            entries = self._entries
            if name in self._least_rows:
                is_short = octet_length("category") <= LONGEST_FREQUENT_BYTES
                entries = entries.filter(
                    is_short & (col("row_count") >= self._least_rows[name])
                )
            df = df.join(broadcast(self._of_feature(entries, name)), name, "left")
        if not self._least_rows:
            return df
        unmatched_conditions = (
            isnotnull(x) & isnull(f"{x}_{self._field}") for x in self._least_rows
        )
        has_unmatched_value = reduce(operator.or_, unmatched_conditions)
        unmatched_df = df.filter(has_unmatched_value)
        for name in self._least_rows:
            checkpointed_df = checkpoint(unmatched_df.drop(f"{name}_{self._field}"))
            entries = self._of_feature(self._entries, name)
            unmatched_df = joins.salted_join(checkpointed_df, entries, [name], "left")
        return df.filter(~has_unmatched_value).unionByName(unmatched_df)

    def _of_feature(self, entries: DataFrame, name: str) -> DataFrame:
        return entries.filter(col("feature") == name).select(
            col("category").alias(name), col(self._field).alias(f"{name}_{self._field}")
        )


def one_hot_encode(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a sparse one-hot vector and its ``width``. Null and unseen categories encode as zeros."""
    lookup = CategoryLookup(dictionary, columns, "slot")
    slots = _drop_null_slots([col(f"{name}_slot") for name in columns])
    return (
        lookup.add_to(df)
        .select(*df.columns, lit(lookup.size).alias("width"), slots.alias("slots"))
        .withColumn("slot_values", array_repeat(lit(1.0), size("slots")))
    )


def assemble_features(encoded_df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Append imputed numeric columns to each vector. Zeros add to the width but are not stored."""
    width = col("width")
    numeric_slots = [
        when(col(name) != 0, width + index) for index, name in enumerate(numeric_cols)
    ]
    return encoded_df.withColumns(
        {
            "slots": concat("slots", _drop_null_slots(numeric_slots)),
            "slot_values": concat(
                "slot_values", array_remove(array(*numeric_cols), 0.0)
            ),
        }
    ).withColumn("width", width + len(numeric_cols))


def _drop_null_slots(slots: Sequence[Column]) -> Column:
    """Return an array of the non-null slots. Unlike ``array_compact``, this supports codegen."""
    return array_remove(array(*(coalesce(slot, lit(-1)) for slot in slots)), -1)
