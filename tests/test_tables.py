"""Tests for interrupted and replayed table writes, and for scratch directory selection."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from scorewatch.errors import ScorewatchError, TooLargeError
from scorewatch.operators import serving
from scorewatch.plans.scoring_sql import UPSERT_CURRENT_PREDICTIONS
from scorewatch.sources import scratch, versioned
from scorewatch.sources.local import collect_bounded
from scorewatch.sources.tables import open_table
from scorewatch.sources.versioned import RETIRED, KeyedTable, VersionedTable
from tests.support import assert_matches_sql, assert_rows_equal, create_df


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(spark.read.parquet(str(tmp_path)).select("id"), [(0,), (1,)])
    table.replace(table.read().select((col("id") + 5).alias("id")))
    assert_rows_equal(open_table(spark, str(tmp_path)).read(), [(5,), (6,)])


def test_direct_parquet_read_excludes_overwritten_rows(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(0, 1))
    reopened_table = VersionedTable(spark, str(tmp_path))
    for start in (1, 2):
        reopened_table.replace(spark.range(start, start + 1))
        assert_rows_equal(spark.read.parquet(str(tmp_path)).select("id"), [(start,)])
    (retired_dir,) = (tmp_path / RETIRED).iterdir()
    assert_rows_equal(spark.read.parquet(str(retired_dir)), [(0,)])


def test_replay_retires_stale_version_after_interrupted_write(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(5), number=0)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "_retire", lambda table: None)
        table.replace(spark.range(1), number=1)
    assert table.read().count() == 1
    table.replace(spark.range(1), number=1)
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_replayed_write_is_skipped(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for version in (0, 1, 1):
        table.append(spark.range(1), version)
    assert_rows_equal(table.read(), [(0,), (0,)])


def test_replace_overwrites_only_written_and_listed_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by="part")
    table.replace(
        create_df(spark, "text string, part int", [("old", 1), ("old", 2), ("old", 3)])
    )
    table.replace(
        create_df(spark, "text string, part int", [("new", 1)]), partitions=[2]
    )
    assert_rows_equal(table.read(), [("new", 1), ("old", 3)])


def test_small_merges_do_not_rewrite_base_files_in_any_bucket(spark, tmp_path):
    source_df = spark.range(40_000).withColumn("amount", lit(1).cast("long"))

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    keyed_table = KeyedTable(
        spark, str(tmp_path), source_df.schema, ["id"], sum_by_id, buckets=4
    )
    keyed_table.merge(source_df)
    base_files = set(tmp_path.rglob("*.parquet"))
    for _ in range(versioned.LEAST_FOLDED_WRITES):
        keyed_table.merge(source_df.filter("id = 7"))
    assert base_files < set(tmp_path.rglob("*.parquet"))
    assert sorted(map(len, keyed_table.table.live_parts().values())) == [1, 1, 1, 2]
    assert_rows_equal(
        keyed_table.read().groupBy("amount").count(), [(1, 39_999), (5, 1)]
    )


@pytest.mark.parametrize("folded_writes", [2, 9])
def test_upsert_is_order_independent_and_idempotent(
    awkward_data, tmp_path, monkeypatch, folded_writes
):
    monkeypatch.setattr(versioned, "LEAST_FOLDED_WRITES", folded_writes)
    candidates_df = serving.select_servable_predictions(
        awkward_data.read("prediction_log")
    )
    table_args = str(tmp_path), candidates_df.schema, serving.USER_PRODUCT_KEYS
    keyed_table = KeyedTable(
        awkward_data.spark, *table_args, serving.current_predictions
    )
    for batch_filter in (
        "batch_id > 4",
        "batch_id < 3",
        "batch_id IN (3, 4)",
        "batch_id < 3",
    ):
        keyed_table.merge(candidates_df.filter(batch_filter))
    assert_matches_sql(
        keyed_table.read(), UPSERT_CURRENT_PREDICTIONS, awkward_data.root
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_cluster_scratch_space_uses_checkpoint_dir_without_local_fallback():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        context.setCheckpointDir = checkpoint_dirs.append
        return SimpleNamespace(conf=conf, sparkContext=context)

    checkpoint_dirs = []
    with pytest.raises(ScorewatchError, match="spark.checkpoint.dir"):
        scratch.new_folder(make_cluster_session({}))
    scratch_dir = scratch.new_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    )
    assert scratch_dir.startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]
