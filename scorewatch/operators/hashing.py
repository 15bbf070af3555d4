"""Feature hashing: fixed-width category vectors that need no dictionary."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    unwrap_udt,
    when,
)

from scorewatch.operators.joins import broadcast_if_small
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import INT, record
from scorewatch.sources.scratch import checkpoint

DEFAULT_HASH_DIM = 2**18
HASHED_COLUMN = "hashed"


def build_feature_hasher(columns: Sequence[str], hash_dim: int) -> FeatureHasher:
    """Build a stage that increments ``hashed`` at the MurmurHash3 index of ``column=value``."""
    input_cols = list(columns)
    return FeatureHasher(
        numFeatures=hash_dim,
        inputCols=input_cols,
        categoricalCols=input_cols,
        outputCol=HASHED_COLUMN,
    )


def hash_features(
    df: DataFrame, columns: Sequence[str], hash_dim: int = DEFAULT_HASH_DIM
) -> DataFrame:
    """Add ``width``, ``slots`` and ``slot_values``. Nulls are ignored and collisions are summed."""
    vector = unwrap_udt(HASHED_COLUMN)
    return (
        build_feature_hasher(columns, hash_dim)
        .transform(df)
        .select(
            *df.columns,
            lit(hash_dim).alias("width"),
            vector["indices"].alias("slots"),
            vector["values"].alias("slot_values"),
        )
    )


def build_collision_report(
    df: DataFrame, columns: Sequence[str], hash_dims: Sequence[int]
) -> DataFrame:
    """Count colliding tokens and the rows that contain them for each hash dimension.

    A token is a distinct (column, value) pair. Hashing is done once, at the least common multiple
    of ``hash_dims``; the slot for each smaller dimension is that slot modulo the dimension.
    """
    common_dim = math.lcm(*hash_dims)
    combinations = checkpoint(df.groupBy(*columns).agg(count("*").alias("row_count")))
    exploded_dims = explode(lit(list(hash_dims))).alias("hash_dim")
    reduced_slot = (col("slot") % col("hash_dim")).alias("slot")

    single_token_structs = [
        struct(
            *(when(lit(other == name), col(other)).alias(other) for other in columns)
        )
        for name in columns
    ]
    tokens = combinations.select(inline(array(*single_token_structs))).distinct()
    occupancy = broadcast_if_small(
        hash_features(tokens, columns, common_dim)
        .select(explode("slots").alias("slot"))
        .select(exploded_dims, "slot")
        .groupBy("hash_dim", reduced_slot)
        .agg(count("*").alias("tokens"))
    )
    has_collision = col("tokens") > 1
    collision_stats = occupancy.groupBy("hash_dim").agg(
        F.sum("tokens").alias("token_count"),
        count("*").alias("used_slots"),
        F.sum(when(has_collision, col("tokens"))).alias("colliding_tokens"),
    )

    row_slots = (
        hash_features(combinations, columns, common_dim)
        .groupBy("slots")
        .agg(F.sum("row_count").alias("row_count"))
        .select("*", explode("slots").alias("slot"))
        .select("*", exploded_dims)
        .select("slots", "row_count", "hash_dim", reduced_slot)
    )
    affected_counts = (
        row_slots.join(
            occupancy.filter(has_collision), ["hash_dim", "slot"], "left_semi"
        )
        .drop("slot")
        .distinct()
        .groupBy("hash_dim")
        .agg(F.sum("row_count").alias("affected_rows"))
    )

    report = create_local_dataframe(
        df.sparkSession, [{"hash_dim": dim} for dim in hash_dims], record(hash_dim=INT)
    )
    return (
        report.join(collision_stats, "hash_dim", "left")
        .join(affected_counts, "hash_dim", "left")
        .fillna(0)
    )
