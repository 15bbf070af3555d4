"""Tests for salted group aggregation, connected components and batch splitting."""

import random
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from scorewatch.llm.components import connected_components
from scorewatch.llm.frames import with_group_summary
from scorewatch.llm.kernels import batches
from tests.llm.brute_force import find_connected_components
from tests.support import assert_rows_equal, create_df


def test_group_summary_matches_window_and_salts_hot_key(spark, as_if_large):
    df = spark.range(3000).withColumn("key", expr("if(id % 3 = 0, -1, id DIV 2)"))
    summary_df = with_group_summary(df, "key", "id", count("*") > 1, first=F.min("id"))
    window = Window.partitionBy("key")
    windowed_df = df.select(
        "*", F.min("id").over(window), count("*").over(window).alias("size")
    )
    assert_rows_equal(summary_df, windowed_df.filter("size > 1").drop("size"))
    key_partitions = summary_df.select("key", spark_partition_id()).distinct().collect()
    assert len({partition_id for key, partition_id in key_partitions if key == -1}) > 1


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = list(pairwise(rng.sample(range(40), 40)))
    edges += [(300, leaf) for leaf in range(100, 400)]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(90)] * 2
    roots = find_connected_components(range(700), edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_rows_equal(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


def test_split_batch_bounds_chunk_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(batches, "PORTION_SIZE", 10)
    texts = ["abc", None, "x" * 25, "", "abcd", "abcd", "abcd"]
    chunks = batches.split_batch(pa.record_batch({"text": texts}), "text")
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        ["abc", None],
        ["x" * 25, ""],
        ["abcd", "abcd"],
        ["abcd"],
    ]
