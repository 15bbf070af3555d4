"""Tests that samples have exact sizes, and that samples and splits are unbiased and deterministic."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from scorewatch.operators import sampling
from scorewatch.plans import preparation
from tests.support import create_df, run_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows are duplicates of one row."""
    rows = [(i, None if i % 7 else "x") for i in range(4000)] + [(-1, "hot")] * 2000
    return create_df(spark, "id long, tag string", rows)


@pytest.mark.parametrize("setting", ["200", " 200 ", 200])
def test_parse_row_cap_accepts_positive_integers(setting):
    assert sampling.parse_row_cap(setting) == 200


@pytest.mark.parametrize("setting", ["0", "", None, "-3", "all", "²"])
def test_parse_row_cap_treats_other_values_as_unlimited(setting):
    assert sampling.parse_row_cap(setting) == 0


@pytest.mark.parametrize("cap", ["", 0, 6000, 10_000])
def test_sample_keeps_all_rows_when_cap_is_unset_or_not_exceeded(hot_rows, cap):
    assert to_sorted_tuples(sampling.sample_rows(hot_rows, cap)) == to_sorted_tuples(
        hot_rows
    )


def test_duplicates_are_sampled_independently_regardless_of_partitioning(
    hot_rows, as_if_large, monkeypatch
):
    sample = to_sorted_tuples(sampling.sample_rows(hot_rows, 900))
    counts = Counter(sample)
    assert len(sample) == 900
    assert counts.pop((-1, "hot")) / 900 == pytest.approx(1 / 3, abs=0.06)
    assert set(counts.values()) == {1}

    monkeypatch.setattr(sampling, "COPIES_PER_CHUNK", 300)
    repartitioned_df = hot_rows.orderBy(desc("id")).repartition(5)
    assert to_sorted_tuples(sampling.sample_rows(repartitioned_df, 900)) == sample


def test_hash_only_path_for_large_tables_returns_same_sample(hot_rows, monkeypatch):
    sample = to_sorted_tuples(sampling.sample_rows(hot_rows, 50))
    monkeypatch.setattr(sampling, "LARGE_TABLE_ROWS", 1000)
    assert to_sorted_tuples(sampling.sample_rows(hot_rows, 50)) == sample


def test_training_samples_match_source_distribution(spark, medium_dir):
    table = run_sql(
        "SELECT record_id, product_id, purchase FROM train_purchases", medium_dir
    )
    samples_df = preparation.sample_training_rows(spark, medium_dir)
    samples_by_size = {1000: [], 200_000: []}
    for size, *row in to_sorted_tuples(samples_df):
        samples_by_size[size].append(tuple(row))
    assert samples_by_size[200_000] == to_sorted_tuples(table)
    assert len(samples_by_size[1000]) == 1000
    assert not Counter(samples_by_size[1000]) - Counter(samples_by_size[200_000])
    for decile in range(1, 10):
        upper_bound = samples_by_size[200_000][table.num_rows * decile // 10][0]
        fraction = sum(row[0] < upper_bound for row in samples_by_size[1000]) / 1000
        assert fraction == pytest.approx(decile / 10, abs=1.5 / math.sqrt(1000))


def test_split_is_unbiased_and_keeps_duplicates_together(spark, medium_dir):
    split_pdf = (
        preparation.split_train_validation(spark, medium_dir).toArrow().to_pandas()
    )
    assert len(split_pdf) == run_sql("FROM train_purchases", medium_dir).num_rows
    assert split_pdf.groupby("record_id")["split_name"].nunique().max() == 1
    is_train = (
        split_pdf.drop_duplicates("record_id").sort_values("record_id")["split_name"]
        == "train"
    )
    for subset in (
        is_train,
        is_train[: len(is_train) // 2],
        is_train[len(is_train) // 2 :],
    ):
        assert subset.mean() == pytest.approx(0.8, abs=2 / math.sqrt(len(subset)))


def test_split_assignment_is_independent_of_other_rows(hot_rows):
    assignments = set(to_sorted_tuples(sampling.hash_split(hot_rows, ["id"])))
    subset_df = hot_rows.where("id > 3000").repartition(3)
    assert set(to_sorted_tuples(sampling.hash_split(subset_df, ["id"]))) <= assignments
