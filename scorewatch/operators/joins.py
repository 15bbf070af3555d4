"""Broadcast and salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from scorewatch.sources.scratch import checkpoint
from scorewatch.spec import SEED

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Keys with at least this many rows are salted. Counts are estimated from a sample, which affects
# performance but not correctness.
HOT_KEY_ROWS = 20_000
HOT_KEY_SAMPLE = 0.001
MOST_HOT_KEYS = 1_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a typically small DataFrame and broadcast it if it fits the size limit.

    Otherwise the join uses a shuffle, where adaptive query execution (AQE) handles skew.
    """
    checkpointed_df = checkpoint(df)
    return broadcast(checkpointed_df) if _is_small(checkpointed_df) else checkpointed_df


class SkewAwareLookup:
    """Like ``broadcast_if_small``, but falls back to a salted join to handle hot keys."""

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self._summary = checkpoint(lookup_df)
        self._keys = list(keys)
        self._is_small = _is_small(self._summary)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if self._is_small:
            return rows.join(broadcast(self._summary), self._keys, how)
        return salted_join(rows, self._summary, self._keys, how)


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join to a large table with few rows per key.

    Hot-key rows are salted by source partition ID, and matching rows in ``other`` are replicated
    for each salt. AQE detects skew by compressed size, so on its own it would miss a hot key made
    up of duplicate rows. AQE still handles skew in the unsalted keys, which it could not do if
    the join reused an existing partitioning of ``other`` on the original join keys.
    """
    rows, other = _salt(rows, other, keys, "_salt")
    return _join_salted(rows, other, keys, how)


def two_way_salted_join(
    first: DataFrame, second: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a salted inner join that handles hot keys on either or both sides."""
    first, second = _salt(first, second, keys, "_salt")
    second, first = _salt(second, first, keys, "_other_salt")
    return _join_salted(first, second, keys, "inner")


def _is_small(df: DataFrame) -> bool:
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= MAX_BROADCAST_BYTES


def _salt(
    skewed_df: DataFrame, replicated_df: DataFrame, keys: Sequence[str], name: str
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``name`` to both sides if ``skewed_df`` has hot keys."""
    key_hash = xxhash64(*keys)
    if hot_key_hashes := _find_hot_keys(skewed_df.select(key_hash.alias("value"))):
        parallelism = skewed_df.sparkSession.sparkContext.defaultParallelism
        num_salts = when(key_hash.isin(hot_key_hashes), parallelism).otherwise(1)
        skewed_df = skewed_df.withColumn(name, spark_partition_id() % num_salts)
        replicated_df = replicated_df.withColumn(
            name, explode(sequence(lit(0), num_salts - 1))
        )
    return skewed_df, replicated_df


def _join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    temp_cols = [
        "_key_hash",
        *(name for name in ("_salt", "_other_salt") if name in left.columns),
    ]
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, [*temp_cols, *keys], how).drop(*temp_cols)


def _find_hot_keys(key_hashes: DataFrame) -> list[int]:
    sample_counts = key_hashes.sample(HOT_KEY_SAMPLE, SEED).groupBy("value").count()
    hot_keys = sample_counts.filter(col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE)
    return [row.value for row in hot_keys.orderBy(desc("count")).take(MOST_HOT_KEYS)]
