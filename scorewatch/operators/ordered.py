"""Skew-resistant running aggregates over ordered groups of any size.

A regular window sends an entire group to one task, and one group may hold a large share of a table.
This module range-partitions the rows into roughly equal parts instead. Windows run within each
partition, and groups that span partitions are combined using one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from scorewatch.functions.numbers import integer_divide
from scorewatch.sources.scratch import checkpoint

TRAILING_BLOCK_ROWS = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` and how to combine its cross-partition offset and local result."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = -1

    def over(self, window: WindowSpec, value: Column | str) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        return self.aggregate(value).over(frame)


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the preceding rows in the group; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda offset, local: zeroifnull(offset) + zeroifnull(local)
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows in the group."""
    return sum_before(lit(1))


def min_before(value: Column | str) -> RunningAggregate:
    """Take the minimum over the preceding rows in the group; null if there are none."""
    return RunningAggregate(value, F.min, least)


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum over the preceding rows in the group; null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def group_sum(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the entire group."""
    return RunningAggregate(value, F.sum, coalesce, Window.unboundedFollowing)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each named running aggregate, computed per ``keys`` group in ascending ``order``.

    Ties in ``order`` are broken arbitrarily.
    """
    partitioned_df = _assign_range_partitions(df, [*keys, *order])
    num_partitions = partitioned_df.rdd.getNumPartitions()
    window = Window.partitionBy("_range", *keys).orderBy(*order)
    local_aggs = {name: agg.over(window, agg.value) for name, agg in aggregates.items()}
    if num_partitions > 1:
        result = (
            partitioned_df.repartitionById(num_partitions, "_range")
            .withColumns({**local_aggs, "_piece": _piece(keys)})
            .join(
                broadcast(_compute_range_offsets(partitioned_df, keys, aggregates)),
                "_piece",
                "left",
            )
        )
        offsets = {name: col(f"_outer.{name}") for name in aggregates}
    else:
        result = partitioned_df.coalesce(1).withColumns(local_aggs)
        offsets = dict.fromkeys(aggregates, lit(None))
    return result.select(
        *df.columns,
        *(
            agg.combine(offsets[name], col(name)).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _assign_range_partitions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add each row's partition ID as ``_range``.

    Using the source partition as the last sort key lets even identical rows be split. Spark picks
    the boundaries by sampling, so the checkpoint is needed to keep them stable across reads.
    """
    partitioned_df = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *order, "_source"
    )
    return checkpoint(
        partitioned_df.select(*df.columns, spark_partition_id().alias("_range"))
    )


def _compute_range_offsets(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """For groups that span partitions, compute each partition's offsets from the other partitions.

    Only the first and last group of a partition can cross a boundary, so the result has at most
    two rows per partition regardless of the number of rows and groups.
    """
    slice_key = _piece(keys)
    group_window = Window.partitionBy(*keys)
    if keys:
        bounds = partitioned_df.groupBy("_range").agg(
            array(F.min(slice_key), F.max(slice_key)).alias("ends")
        )
        boundary_keys = broadcast(bounds.select(explode("ends").alias("_edge")))
        partitioned_df = partitioned_df.join(
            boundary_keys, slice_key == col("_edge"), "left_semi"
        )
    offset_window = group_window.orderBy("_range")
    offsets = struct(
        *(agg.over(offset_window, name).alias(name) for name, agg in aggregates.items())
    )
    return (
        partitioned_df.groupBy("_range", *keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns({"_outer": offsets, "_pieces": F.count("*").over(group_window)})
        .filter(col("_pieces") > 1)
        .select(slice_key.alias("_piece"), "_outer")
    )


def _piece(keys: Sequence[str]) -> Column:
    """Build the join key for a group's rows in one partition. The struct makes it null-safe."""
    return struct("_range", *keys)


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    window_size: int,
    **aggregates: Column,
) -> DataFrame:
    """Add aggregates over the ``window_size`` rows preceding each row in its group.

    ``position_col`` must number each group's rows consecutively. Groups are split into blocks, and
    the last rows of a block are replicated into the later blocks whose windows need them.
    """
    block_id = integer_divide(col(position_col), TRAILING_BLOCK_ROWS)
    last_block_id = integer_divide(col(position_col) + window_size, TRAILING_BLOCK_ROWS)
    frame = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(-window_size, -1)
    )
    return (
        df.withColumn("_block", explode(sequence(block_id, last_block_id)))
        .withColumns({name: agg.over(frame) for name, agg in aggregates.items()})
        .filter(col("_block") == block_id)
        .drop("_block")
    )


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with their 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so even large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def get_max_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each group's maximum row by ``order``, breaking ties on the remaining columns."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_row"))
    return max_rows.select(*keys, "_row.*").select(*df.columns)
