"""Deterministic samples and splits, reproducible across runs, clusters and file layouts."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from scorewatch.functions.draws import uniform
from scorewatch.operators.joins import SkewAwareLookup, broadcast_if_small
from scorewatch.sources.scratch import checkpoint
from scorewatch.spec import SEED

TRAIN = "train"
VALIDATION = "validation"
TRAIN_SHARE = 0.8
COPIES_PER_CHUNK = 50_000
# For a small sample of a large table, a second scan is cheaper than shuffling whole rows.
SMALL_SAMPLE_ROWS = 500_000
LARGE_TABLE_ROWS = 2_000_000


def parse_row_cap(setting: str | int | None) -> int:
    """Parse a row limit from a job setting. Anything but plain digits gives 0, meaning no limit."""
    text = str(setting).strip()
    return int(text) if text.isascii() and text.isdigit() else 0


def hash_split(df: DataFrame, key: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add ``split_name`` by hashing ``key`` only, so duplicates land in the same split."""
    return df.withColumn("split_name", _side(uniform(seed, *key)))


def hash_split_per_row(
    df: DataFrame, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` by hashing each row's ``key`` and its index among that row's duplicates.

    Duplicates, however many, neither skew the split ratio nor affect other rows' assignments. Only
    the keys and the rows with duplicate keys are shuffled.
    """
    keyed_df = df.withColumn("_key", _row_hash(df.select(*key)))
    key_counts = keyed_df.groupBy("_key").count()
    duplicate_keys = SkewAwareLookup(
        key_counts.filter(col("count") > 1).select("_key"), ["_key"]
    )
    unique_df = duplicate_keys.join(keyed_df, "left_anti").withColumn(
        "_copy_no", lit(0).cast("long")
    )
    numbered_df = unique_df.unionByName(
        _number_duplicates(duplicate_keys.join(keyed_df, "left_semi"))
    )
    split_name = _side(uniform(seed, "_key", "_copy_no"))
    return numbered_df.select(*df.columns, split_name.alias("split_name"))


def _side(draw: Column) -> Column:
    return when(draw < TRAIN_SHARE, TRAIN).otherwise(VALIDATION)


def with_random_draw(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``draw``, a reproducible uniform random value, independent even across duplicate rows."""
    draw = uniform(seed, _row_hash(df), "_copy_no")
    return _number_duplicates(df).select(*df.columns, draw.alias("draw"))


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns along with their null flags, because Spark's hash skips nulls."""
    return xxhash64(*df.columns, *map(isnull, df.columns))


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``_copy_no``, a 0-based index that distinguishes duplicate rows.

    Duplicates are collapsed to counts before the shuffle and exploded afterwards. Heavily
    duplicated rows are exploded in chunks across multiple tasks.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    copy_count = col("_copies")
    start = col("_start")
    chunk_starts = sequence(lit(0), copy_count - 1, lit(COPIES_PER_CHUNK))
    single_chunk_df = counts.filter(copy_count <= COPIES_PER_CHUNK).withColumn(
        "_start", lit(0).cast("long")
    )
    multi_chunk_df = (
        counts.filter(copy_count > COPIES_PER_CHUNK)
        .withColumn("_start", explode(chunk_starts))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_start"
        )
    )
    copy_indices = sequence(start, least(start + COPIES_PER_CHUNK, copy_count) - 1)
    return single_chunk_df.unionByName(multi_chunk_df).select(
        *df.columns, explode(copy_indices).alias("_copy_no")
    )


def sample_rows(
    df: DataFrame, max_rows: str | int | None, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``max_rows`` rows without replacement, or return all if there are fewer."""
    size = parse_row_cap(max_rows)
    return draw_nested_samples(df, [size], seed).drop("sample_n") if size else df


def draw_nested_samples(
    df: DataFrame, sizes: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Draw one sample per size, identified by ``sample_n``; each contains the smaller ones."""
    total = df.count()
    subset_sizes = [size for size in sizes if 0 < size < total]
    samples = (
        _select_smallest_draws(df, subset_sizes, total, seed) if subset_sizes else {}
    )
    tagged_samples = (
        samples.get(size, df).select(lit(size).alias("sample_n"), *df.columns)
        for size in sizes
    )
    return reduce(DataFrame.unionByName, tagged_samples)


def _select_smallest_draws(
    df: DataFrame, sizes: Sequence[int], total: int, seed: int
) -> dict[int, DataFrame]:
    """For each size, select that many rows with the smallest draws, without a global sort.

    Only rows with a draw below a threshold are candidates; by the Chernoff bound, the probability
    of getting too few is below 1e-21. A histogram of the draws then locates the bucket containing
    each sample's cutoff, and only the draws in those buckets are collected.
    """
    threshold = (max(sizes) + 10 * math.sqrt(max(sizes)) + 100) / total
    if max(sizes) <= SMALL_SAMPLE_ROWS and total >= LARGE_TABLE_ROWS:
        df = _filter_by_draw_threshold(df, threshold, seed)
    candidates = checkpoint(with_random_draw(df, seed).filter(col("draw") < threshold))
    bucket_expr = floor(col("draw") / threshold * math.isqrt(max(sizes)))
    buckets, counts = zip(*sorted(candidates.groupBy(bucket_expr).count().collect()))
    offsets = [0, *accumulate(counts)]
    cutoff_indices = {size: bisect_left(offsets, size) - 1 for size in sizes}
    cutoff_df = candidates.filter(
        bucket_expr.isin([buckets[index] for index in cutoff_indices.values()])
    )
    sorted_draws = sorted(cutoff_df.select("draw", bucket_expr).collect())
    samples = {}
    for size, index in cutoff_indices.items():
        draws = [draw for draw, bucket in sorted_draws if bucket == buckets[index]]
        samples[size] = candidates.filter(
            col("draw") <= draws[size - offsets[index] - 1]
        )
    return samples


def _filter_by_draw_threshold(df: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Keep all copies of a row if any has a draw below ``threshold``, shuffling only row hashes."""
    hashes = _number_duplicates(df.select(_row_hash(df).alias("_print")))
    sampled_hashes = (
        hashes.filter(uniform(seed, "_print", "_copy_no") < threshold)
        .select("_print")
        .distinct()
    )
    return df.join(
        broadcast_if_small(sampled_hashes), _row_hash(df) == col("_print"), "left_semi"
    )
