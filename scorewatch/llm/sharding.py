"""Corpus sharding that minimizes the maximum shard size, using only DataFrame functions.

Groups, which cannot be split across shards, are ordered by hash, and Spark computes prefix sums of
their sizes. A binary search then finds the minimum capacity at which greedy packing fits all
groups. Instead of collecting all prefix sums to the driver, the search reads them in pages, like a
B-tree, and fetches only the pages that contain a split point.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    lag,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scorewatch.llm.frames import (
    deduplicate_by_id,
    checkpoint_and_clean_shuffles,
    select_texts,
)

PAGE_ENTRIES = 1024
# Maximum salt buckets per group for aggregation and row numbering, so no task gets all its rows.
_PIECES_PER_GROUP = 4096
# Prefix sums are computed within ranges defined by this many leading bits of the hash.
_RANGE_BITS = 12
_MEASURES = ("size", "groups", "rows")


class Boundary(NamedTuple):
    """A position between two groups, identified by the cumulative totals before it."""

    size: int
    groups: int
    rows: int


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Build a manifest of ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its UTF-8 byte length plus one for a separator. Identical texts form a
    group, and null text is treated as empty. Rows with a null id are dropped, duplicate ids keep
    the lexicographically greatest text, and other columns are ignored.
    """
    doc_metadata = deduplicate_by_id(select_texts(docs)).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64("text").alias("group"),
    )
    return assign_shards(checkpoint_and_clean_shuffles(doc_metadata), n_shards).drop(
        "group"
    )


def assign_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position within its shard.

    ``df`` must have a unique ``doc_id``, a positive ``size`` and a ``group``. A group that exceeds
    the capacity gets its own shard, and the rest are still balanced. No shard is empty unless there
    are fewer groups than shards. The result is independent of input order and partitioning.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    bucket_keys = {
        "_key": xxhash64("group"),
        "_salt": F.hash("doc_id") % (_PIECES_PER_GROUP // 2),
    }
    salted = df.withColumns(bucket_keys)
    buckets = checkpoint_and_clean_shuffles(_with_prefix_sums(salted))
    starts = _find_shard_starts(buckets, n_shards)
    shard_structs = [
        struct(
            lit(shard).alias("shard"), lit(start.rows).cast("long").alias("first_row")
        )
        for shard, start in enumerate(starts)
    ]
    assignments = buckets.select(
        *bucket_keys,
        col("rows_before").alias("_row"),
        _range_lookup(
            col("size_before"), [start.size for start in starts], shard_structs
        ).alias("_home"),
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*bucket_keys).orderBy("doc_id")) - 1
    )
    slot = col("_row") - col("_home.first_row") + index_in_bucket
    return (
        salted.join(assignments, list(bucket_keys))
        .withColumns({"shard": col("_home.shard"), "slot": slot})
        .drop(*assignments.columns)
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the documents to a new directory at ``path``, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    assignments = manifest.select("doc_id", "shard", "slot")
    sharded = deduplicate_by_id(docs.drop("shard", "slot")).join(assignments, "doc_id")
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_prefix_sums(salted: DataFrame) -> DataFrame:
    """Compute ``size``, ``rows`` and ``groups`` per salt bucket, with their exclusive prefix sums.

    ``groups`` is 1 for the first bucket of a group and 0 otherwise.
    """
    range_window = Window.partitionBy("range").orderBy("_key", "_salt")
    is_group_start = ~lag("_key").over(range_window).eqNullSafe(col("_key"))
    buckets = checkpoint_and_clean_shuffles(
        salted.groupBy("_key", "_salt")
        .agg(F.sum("size").alias("size"), count("*").alias("rows"))
        .withColumn("range", shiftright("_key", 64 - _RANGE_BITS))
        .withColumn("groups", is_group_start.cast("long"))
        .withColumns(
            {
                f"{name}_inside": _exclusive_prefix_sum(name, range_window)
                for name in _MEASURES
            }
        )
    )
    totals = buckets.groupBy("range").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    global_window = Window.orderBy("range")
    range_offsets = (
        _exclusive_prefix_sum(name, global_window).alias(f"{name}_outside")
        for name in _MEASURES
    )
    return buckets.join(
        broadcast(totals.select("range", *range_offsets)), "range"
    ).selectExpr(
        "_key",
        "_salt",
        *_MEASURES,
        *(f"{name}_outside + {name}_inside AS {name}_before" for name in _MEASURES),
    )


def _exclusive_prefix_sum(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        name
    )


def _find_shard_starts(buckets: DataFrame, n_shards: int) -> list[Boundary]:
    """Find each shard's start, reading pages until every split point is on a known boundary.

    Each pass assumes that unread pages can be split anywhere. This relaxation can only lower the
    capacity, so the first solution that does not rely on it is optimal.
    """
    end = Boundary(
        *buckets.agg(*(zeroifnull(F.sum(name)) for name in _MEASURES)).first()
    )
    boundaries = sorted({Boundary(0, 0, 0), end})
    while True:
        splits = _greedy_cuts(
            boundaries, _find_min_capacity(boundaries, n_shards), n_shards
        )
        indices = [_floor_boundary_index(boundaries, split) for split in splits[:-1]]
        unread_indices = {
            i for i, split in zip(indices, splits) if boundaries[i].size != split
        }
        if not unread_indices:
            return [
                boundaries[i]
                for i in _split_largest_shards(boundaries, [0, *indices], n_shards)
            ]
        pages = [boundaries[i : i + 2] for i in sorted(unread_indices)]
        boundaries = sorted({*boundaries, *_read_pages(buckets, pages)})


def _find_min_capacity(boundaries: Sequence[Boundary], n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        return _greedy_cuts(boundaries, capacity, n_shards)[-1] == boundaries[-1].size

    return 1 + bisect_left(range(1, boundaries[-1].size), True, key=is_feasible)


def _greedy_cuts(
    boundaries: Sequence[Boundary], capacity: int, n_shards: int
) -> list[int]:
    """Return shard end offsets, packing each shard with as many groups as fit (at least one)."""
    splits, offset = [], 0
    while offset < boundaries[-1].size and len(splits) < n_shards:
        limit = min(offset + capacity, boundaries[-1].size)
        i = _floor_boundary_index(boundaries, limit)
        if (
            boundaries[i].size == limit
            or boundaries[i + 1].groups - boundaries[i].groups > 1
        ):
            offset = limit
        else:
            offset = (
                boundaries[i].size
                if boundaries[i].size > offset
                else boundaries[i + 1].size
            )
        splits.append(offset)
    return splits


def _floor_boundary_index(boundaries: Sequence[Boundary], size: int) -> int:
    return bisect_right(boundaries, size, key=lambda boundary: boundary.size) - 1


def _split_largest_shards(
    boundaries: Sequence[Boundary], starts: list[int], n_shards: int
) -> list[int]:
    """Halve the largest splittable shard until there are ``n_shards`` or none can be split."""
    while len(starts) < n_shards:
        spans = [
            (low, high)
            for low, high in pairwise([*starts, len(boundaries) - 1])
            if high > low + 1
        ]
        if not spans:
            break
        low, high = max(
            spans, key=lambda span: boundaries[span[1]].size - boundaries[span[0]].size
        )
        middle = _floor_boundary_index(
            boundaries, (boundaries[low].size + boundaries[high].size) // 2
        )
        starts = sorted([*starts, max(middle, low + 1)])
    return starts


def _read_pages(
    buckets: DataFrame, pages: Sequence[Sequence[Boundary]]
) -> list[Boundary]:
    """Collect up to ``PAGE_ENTRIES`` evenly spaced boundaries between each pair of known ones."""
    edges, steps = [0], [lit(None)]
    for low, high in pages:
        step = 1
        while step * PAGE_ENTRIES < high.groups - low.groups:
            step *= PAGE_ENTRIES
        edges += [low.groups, high.groups]
        steps += [lit(step), lit(None)]
    rank = col("groups_before")
    page_entries = buckets.filter(
        (col("groups") == 1) & (rank % _range_lookup(rank, edges, steps) == 0)
    )
    return [
        Boundary(*row)
        for row in page_entries.select("size_before", rank, "rows_before").collect()
    ]


def _range_lookup(
    value: Column, starts: Sequence[int], results: Sequence[Column]
) -> Column:
    """Build a binary search expression that selects the result for the last start <= ``value``."""
    if len(results) == 1:
        return results[0]
    middle = len(results) // 2
    lower = _range_lookup(value, starts[:middle], results[:middle])
    upper = _range_lookup(value, starts[middle:], results[middle:])
    return when(value < starts[middle], lower).otherwise(upper)
