"""Tests for the operators that handle data skew by spreading hot keys across tasks."""

import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    median,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from scorewatch.operators import encoding, joins, ordered, quantiles
from scorewatch.plans import tracking
from tests.support import assert_rows_equal, create_df, get_query_plan, session_settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a hot key, a null key and consecutive positions within each key."""
    rng = random.Random(1)
    group_sizes = {"hot": 900, None: 300, "small": 5, "single": 1}
    rows = [
        (key, i, rng.randrange(50))
        for key, size in group_sizes.items()
        for i in range(size)
    ]
    return create_df(
        spark, "key string, position long, value long", rng.sample(rows, len(rows))
    )


def test_running_aggregates_match_window_functions(skewed, as_if_large):
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "*",
        count("*").over(preceding_window),
        zeroifnull(F.sum("value").over(preceding_window)),
        F.min("value").over(preceding_window),
        F.max("value").over(preceding_window),
        F.sum("value").over(group_window),
    )
    actual_df = ordered.with_running_aggregates(
        skewed,
        ["key"],
        ["position"],
        count=ordered.count_before(),
        sum=ordered.sum_before("value"),
        least=ordered.min_before("value"),
        greatest=ordered.max_before("value"),
        total=ordered.group_sum("value"),
    )
    assert_rows_equal(actual_df, expected_df)


def test_duplicate_rows_are_numbered_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(4000, numPartitions=8).select(
        lit("same").alias("value")
    )
    numbered_df = ordered.with_running_aggregates(
        duplicates_df, [], ["value"], number=ordered.count_before()
    )
    rows = numbered_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.number for row in rows) == list(range(4000))
    assert len({row.task for row in rows}) > 1


@pytest.mark.parametrize("block_rows", [3, 100])
def test_trailing_aggregates_span_block_boundaries(skewed, monkeypatch, block_rows):
    monkeypatch.setattr(ordered, "TRAILING_BLOCK_ROWS", block_rows)
    trailing_window = Window.partitionBy("key").orderBy("position").rowsBetween(-7, -1)
    actual_df = ordered.with_trailing_aggregates(
        skewed, ["key"], "position", 7, mean=avg("value")
    )
    assert_rows_equal(
        actual_df, skewed.withColumn("mean", avg("value").over(trailing_window))
    )


def test_exact_quantiles_match_builtin_aggregates(skewed, as_if_large):
    counts_df = skewed.groupBy("key", "value").agg(count("*").alias("row_count"))
    ranked_by_key = quantiles.rank_values(counts_df, ["key"], "value").groupBy("key")
    third_quartile = expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY value)")
    assert_rows_equal(
        ranked_by_key.agg(
            quantiles.median("value"), quantiles.quantile("value", Fraction(3, 4))
        ),
        skewed.groupBy("key").agg(median("value"), third_quartile),
    )


def test_summary_is_broadcast_only_below_size_threshold(
    spark, skewed, as_if_large, monkeypatch
):
    summary_df = skewed.groupBy("key").count()
    assert "Broadcast" not in get_query_plan(
        skewed.join(joins.broadcast_if_small(summary_df), "key")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert "BroadcastHashJoin" in get_query_plan(
        skewed.join(joins.broadcast_if_small(summary_df), "key")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, how):
    key = when(col("id") % 10 > 1, 0).when(col("id") % 10 == 0, col("id")).alias("key")
    left_df = spark.range(60_000, numPartitions=8).select(key)
    right_df = (
        spark.range(0, 60_000, 20).toDF("key").withColumn("amount", col("key") + 1)
    )
    joined_df = joins.salted_join(left_df, right_df, ["key"], how)
    assert_rows_equal(joined_df, left_df.join(right_df, "key", how))
    key_partitions = joined_df.select("key", spark_partition_id()).distinct().collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_aqe_skew_join_splits_unsalted_hot_keys(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", 0)
    key = when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(50_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = joins.salted_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_query_plan(joined_df)


def test_two_way_salted_join_spreads_right_side_hot_key_across_partitions(
    spark, as_if_large
):
    small_df = create_df(spark, "key long, name string", [(0, "a"), (0, "b"), (1, "c")])
    large_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", (col("id") < 9).cast("long")
    )
    joined_df = joins.two_way_salted_join(small_df, large_df, ["key"])
    assert_rows_equal(
        joined_df.groupBy("name").count(), [("a", 59_991), ("b", 59_991), ("c", 9)]
    )
    key_partitions = joined_df.select("key", spark_partition_id()).distinct().collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 1


def test_oversized_dictionary_shuffles_only_rows_with_rare_values(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(encoding, "MOST_FREQUENT_VALUES", 10)
    original_salted_join = joins.salted_join
    shuffled_values = []

    def salted_join_spy(df, *args):
        shuffled_values.extend(row.text for row in df.collect())
        return original_salted_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    training_df = create_df(
        spark, "text string", [("hot",)] * 90 + [("rare",), ("scarce",)]
    )
    requests_df = create_df(
        spark, "text string", [("hot",)] * 50 + [("rare",), ("unseen",), (None,)]
    )
    encoded_df = encoding.one_hot_encode(
        requests_df, encoding.build_category_dictionary(training_df, ["text"]), ["text"]
    )
    expected = [("hot", [0])] * 50 + [("rare", [1]), ("unseen", []), (None, [])]
    assert_rows_equal(encoded_df.select("text", "slots"), expected)
    assert sorted(shuffled_values) == ["rare", "unseen"]
    assert not re.search(
        r"hashpartitioning\(text#\d+, \d+\)", get_query_plan(encoded_df)
    )


def test_model_versions_are_not_shuffled_by_run_id_alone(
    spark, awkward_dir, as_if_large
):
    plan = get_query_plan(tracking.model_version_usage(spark, awkward_dir))
    assert re.findall(r"Join \[run_id#\d+\], \[run_id#\d+\], (\w+)", plan) == [
        "FullOuter"
    ]
