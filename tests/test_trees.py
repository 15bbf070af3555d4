"""Test boosting against a row-by-row reference and the tree jobs for held-out accuracy."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from scorewatch.jobs.training import TrainingSettings, evaluate, training_split
from scorewatch.models import binning, boosting
from scorewatch.models.boosting import TreeSettings, prepare_boosting
from scorewatch.models.forest import Node
from scorewatch.models.partition import Bins, Leaves
from scorewatch.models.portable import TREES, PortableModel
from scorewatch.models.trees import train_gbt
from scorewatch.operators.cleaning import labelled_rows
from scorewatch.plans import scoring, training
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PURCHASES, FeatureSpec
from tests.brute_force import (
    category_mean_rmse,
    load_labelled_purchases,
    next_version,
    find_leaf_nodes,
    rmse,
)
from tests.support import create_df, run_sql, saved_models

SPEC = FeatureSpec(("colour",), ("size",), "price")
SCHEMA = "colour string, size double, price double"


def error_bound(data_dir: str, validation_rows: int) -> float:
    return category_mean_rmse(load_labelled_purchases(data_dir)) * (
        1 + 6 / math.sqrt(validation_rows)
    )


def get_tree_depth(nodes: list[Node], node_no: int = 0) -> int:
    (node,) = (node for node in nodes if node.node_no == node_no)
    if node.leaf_value is not None:
        return 0
    return 1 + max(
        get_tree_depth(nodes, node.left_no), get_tree_depth(nodes, node.right_no)
    )


def test_leaf_values_and_rmse_match_reference_across_blocks_and_partitions(
    awkward_data, monkeypatch
):
    for name, value in {
        "ROUNDS_PER_BLOCK": 5,
        "MOST_PARTITION_CELLS": 45,
        "FAN_IN": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    raw_df = awkward_data.read("train_purchases")
    split_dfs = [
        labelled_rows(raw_df.where(f"record_id % 5 {op} 0")) for op in ("!=", "=")
    ]
    booster = prepare_boosting(split_dfs[0], PURCHASES, split_dfs[1])
    rounds = list(
        booster.rounds(TreeSettings(max_rounds=12, max_depth=3, min_leaf_rows=4))
    )
    assert booster.partitions > boosting.FAN_IN**2
    assert len(rounds) == 12

    model = booster.model(rounds)
    train, validation = (df.toArrow().to_pylist() for df in split_dfs)
    assert model.intercept == pytest.approx(np.mean([row["purchase"] for row in train]))
    for rows, metric_name in [(train, "train_rmse"), (validation, "validation_rmse")]:
        residual = pd.Series([row["purchase"] - model.intercept for row in rows])
        for round_result, leaves in zip(
            rounds, zip(*(find_leaf_nodes(model, row) for row in rows))
        ):
            values = [leaf.leaf_value for leaf in leaves]
            if rows is train:
                by_leaf = residual.groupby([leaf.node_no for leaf in leaves])
                assert values == pytest.approx(0.08 * by_leaf.transform("mean"))
                assert by_leaf.size().min() >= 4
                assert 1 <= get_tree_depth(round_result.nodes) <= 3
            residual = residual - values
            assert getattr(round_result, metric_name) == pytest.approx(rmse(residual))


def test_model_is_independent_of_row_order_and_partitioning(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(boosting, "LEAST_PARTITION_CELLS", 700)
    train_df = labelled_rows(Warehouse(spark, small_dir).read("train_purchases"))
    first, second = (
        train_gbt(df, PURCHASES, TreeSettings(max_rounds=20)).nodes
        for df in (train_df, train_df.orderBy("purchase").repartition(5))
    )
    assert [node[:-1] for node in first] == [node[:-1] for node in second]
    assert [node.leaf_value for node in first] == pytest.approx(
        [node[-1] for node in second]
    )


def test_train_rmse_is_independent_of_partition_count(spark, small_dir, monkeypatch):
    train_df = labelled_rows(Warehouse(spark, small_dir).read("train_purchases"))

    def compute_rmse_per_round(expected_partitions: int) -> list[float]:
        booster = prepare_boosting(train_df, PURCHASES)
        assert min(booster.partitions, 40) == expected_partitions
        rounds = booster.rounds(TreeSettings(max_rounds=30, max_depth=3))
        return [round_result.train_rmse for round_result in rounds]

    single_partition_rmse = compute_rmse_per_round(1)
    monkeypatch.setattr(boosting, "MOST_PARTITION_CELLS", 50)
    assert compute_rmse_per_round(40) == pytest.approx(single_partition_rmse, rel=1e-9)


@pytest.mark.parametrize("partition_cells", [100, 15])
def test_driver_result_size_is_independent_of_partition_count(
    spark, monkeypatch, partition_cells
):
    train_df = create_df(
        spark, SCHEMA, [("rgb"[i % 3], float(i), float(i % 7)) for i in range(600)]
    )
    to_arrow = type(train_df).toArrow
    collected_sizes = []

    def to_arrow_spy(sums_df):
        table = to_arrow(sums_df)
        collected_sizes.append(sum(map(len, table["sums"])))
        return table

    def count_collected_values(booster: boosting.Booster) -> int:
        collected_sizes.clear()
        list(booster.rounds(TreeSettings(max_rounds=1, max_depth=2)))
        return sum(collected_sizes)

    single_partition_booster = prepare_boosting(train_df, SPEC)
    monkeypatch.setattr(boosting, "MOST_PARTITION_CELLS", partition_cells)
    multi_partition_booster = prepare_boosting(train_df, SPEC)
    assert multi_partition_booster.partitions > single_partition_booster.partitions == 1
    monkeypatch.setattr(type(train_df), "toArrow", to_arrow_spy)
    assert (
        count_collected_values(multi_partition_booster)
        == count_collected_values(single_partition_booster)
        > 0
    )


def test_histogram_counts_are_exact_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MOST_PARTITION_CELLS", 100)
    counts = {f"colour {i}": 20 + i for i in range(50)}
    rows = [
        (name, float(i), 1.0) for name, count in counts.items() for i in range(count)
    ]
    booster = prepare_boosting(create_df(spark, SCHEMA, rows), SPEC)
    assert booster.partitions > boosting.FAN_IN

    bins = Bins({"colour": list(counts)}, {})
    root = Leaves(bins, [[np.ones(sum(bins.sizes), bool)]])
    ((actual_counts, _),) = booster._histograms(booster._chunks(bins, []), bins, root)
    assert actual_counts.tolist() == [*counts.values(), 0]


def test_first_tree_splits_on_predictive_categories_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(boosting, "MOST_PARTITION_CELLS", 60)
    rng = random.Random(4)
    predictive_categories = {f"planted {i}" for i in range(5)}
    rows = [(f"usual {i}", 1.0, rng.gauss(0, 1)) for i in range(600) for _ in range(25)]
    rows += [(name, 1.0, 50.0) for name in predictive_categories for _ in range(20)]
    model = train_gbt(
        create_df(spark, SCHEMA, rows), SPEC, TreeSettings(max_rounds=1, max_depth=5)
    )
    assert {node.category for node in model.nodes} == {None, *predictive_categories}


def test_categories_beyond_max_bins_are_fitted_in_later_blocks(spark, monkeypatch):
    for module in (binning, boosting):
        monkeypatch.setattr(module, "MAX_BINS", 2)
    monkeypatch.setattr(boosting, "ROUNDS_PER_BLOCK", 1)
    prices = {"a": 90.0, "b": -90.0, "c": 9.0, "d": -9.0, "e": 0.0}
    train_df = create_df(
        spark, SCHEMA, [(name, 1.0, price) for name, price in prices.items()] * 20
    )
    model = train_gbt(train_df, SPEC, TreeSettings(max_rounds=2, learning_rate=1.0))
    assert evaluate(model, train_df, "price")["rmse"] == pytest.approx(0, abs=1e-9)


def test_cache_eviction_during_training_does_not_change_rmse(awkward_data, monkeypatch):
    monkeypatch.setattr(boosting, "ROUNDS_PER_BLOCK", 3)
    monkeypatch.setattr(boosting, "MOST_PARTITION_CELLS", 100)
    train_df = labelled_rows(awkward_data.read("train_purchases"))
    settings = TreeSettings(max_rounds=6, min_leaf_rows=5)
    booster = prepare_boosting(train_df, PURCHASES)
    original_add_up = boosting.Booster._add_up
    baseline_rmse = [
        round_result.train_rmse for round_result in booster.rounds(settings)
    ]

    def clear_cache_and_aggregate(*args):
        awkward_data.spark.catalog.clearCache()
        return original_add_up(*args)

    monkeypatch.setattr(boosting.Booster, "_add_up", clear_cache_and_aggregate)
    assert [
        round_result.train_rmse for round_result in booster.rounds(settings)
    ] == pytest.approx(baseline_rmse)


def test_learns_nonlinear_effect_and_feature_interaction(spark):
    rng = random.Random(3)
    inputs = [(rng.choice("rgb"), rng.uniform(0, 6)) for _ in range(3000)]
    rows = [
        (colour, x, math.sin(x) * (3 if colour == "r" else 1)) for colour, x in inputs
    ]
    model = train_gbt(
        create_df(spark, SCHEMA, rows[:2500]), SPEC, TreeSettings(max_rounds=50)
    )
    assert evaluate(model, create_df(spark, SCHEMA, rows[2500:]), "price")["r2"] > 0.99


@pytest.mark.parametrize(
    "rows", [[("r", 1.0, 5.0)], [(None, float(i), 5.0) for i in range(99)]]
)
def test_predicts_mean_when_labels_are_constant(spark, rows):
    model = train_gbt(create_df(spark, SCHEMA, rows), SPEC, TreeSettings())
    assert len(model.nodes) == 1
    assert (
        model.transform(create_df(spark, SCHEMA, [("new", None, 0.0)]))
        .first()
        .prediction
        == 5.0
    )


@pytest.mark.parametrize(
    "setting", [{"max_rounds": 0}, {"learning_rate": 0}, {"max_depth": 0}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match="must be"):
        TreeSettings(**setting)


def test_training_job_beats_category_mean_baseline(spark, medium_dir):
    purchases = load_labelled_purchases(medium_dir)
    (run,) = training.train_trees_job(spark, medium_dir).collect()
    assert (run.model_type, run.labelled_rows) == (TREES, len(purchases))
    assert run.dropped_rows == run_sql(
        "FROM train_purchases", medium_dir
    ).num_rows - len(purchases)
    assert run.mse == pytest.approx(run.rmse**2)
    assert run.rmse < category_mean_rmse(purchases)
    assert run.model_version == next_version(medium_dir)


def test_early_stopping_waits_ten_rounds_and_saves_best_model(
    spark, awkward_data, workspace
):
    report = (
        training.trees_early_stopping(spark, awkward_data.root).toArrow().to_pandas()
    )
    (best,) = report[report["is_best"]].itertuples()
    assert list(report["round_no"]) == list(range(1, best.round_no + 11))
    assert best.Index == report["validation_rmse"].idxmin()
    assert report["train_rmse"].is_monotonic_decreasing
    assert best.validation_rmse <= error_bound(awkward_data.root, best.validation_rows)

    (saved_model,) = saved_models(workspace).values()
    with training_split(
        awkward_data.table("train_purchases"), TrainingSettings()
    ) as split:
        metrics = evaluate(saved_model, split.validation, "purchase")
    assert metrics["rmse"] == pytest.approx(best.validation_rmse)


def test_depth_tuning_logs_every_depth_and_saves_best_model(
    spark, awkward_dir, workspace
):
    report = training.tune_tree_depth(spark, awkward_dir).collect()
    (best,) = (row for row in report if row.is_best)
    assert [
        row.max_depth for row in sorted(report, key=lambda row: row.train_rmse)
    ] == [8, 4, 2]
    assert best.validation_rmse == min(row.validation_rmse for row in report)
    assert best.validation_rmse <= error_bound(awkward_dir, best.validation_rows)

    (saved_model,) = saved_models(workspace).values()
    trees = itertools.groupby(saved_model.nodes, lambda node: node.tree_no)
    assert max(get_tree_depth(list(nodes)) for _, nodes in trees) <= best.max_depth
    assert workspace.read("training_runs").count() == 3


def test_row_cap_reduces_accuracy(spark, small_dir, workspace):
    capped, high_cap, full = training.row_cap_learning_curve(spark, small_dir).collect()
    assert (capped.sample_n, capped.train_rows) == (1000, 1000)
    assert (
        high_cap.train_rows
        == full.train_rows
        == full.labelled_rows - full.validation_rows
    )
    assert full.rmse <= min(capped.rmse, error_bound(small_dir, full.validation_rows))
    assert capped.rmse**2 / (1 - capped.r2) == pytest.approx(
        full.rmse**2 / (1 - full.r2)
    )
    assert workspace.read("training_runs").count() == 3


def test_exported_nodes_form_trees_that_beat_category_mean_baseline(spark, small_dir):
    purchases = load_labelled_purchases(small_dir)
    exported = training.export_tree_model(spark, small_dir).collect()
    nodes = [Node(*row[:-1]) for row in exported]
    splits = [node for node in nodes if node.leaf_value is None]
    children = [
        (node.tree_no, child_no)
        for node in splits
        for child_no in (node.left_no, node.right_no)
    ]
    assert sorted(children) == sorted(node[:2] for node in nodes if node.node_no)
    assert {node[2:-1] for node in nodes if node.leaf_value is not None} == {
        (None,) * 5
    }

    (intercept,) = {row.intercept for row in exported}
    medians = purchases[list(PURCHASES.numeric)].median().to_dict()
    modes = purchases[list(PURCHASES.categorical)].mode().iloc[0].to_dict()
    model = PortableModel(TREES, intercept, medians, modes, nodes=nodes)
    labelled_df = labelled_rows(Warehouse(spark, small_dir).read("train_purchases"))
    assert evaluate(model, labelled_df, "purchase")["rmse"] < category_mean_rmse(
        purchases
    )


def test_train_then_score_predictions_are_consistent_with_category_means(
    spark, small_dir
):
    scored = scoring.train_then_score_job(spark, small_dir).toArrow().to_pandas()
    query = "SELECT request_id, try_cast(product_category_1 AS DOUBLE) AS code FROM score_requests"
    requests = run_sql(query, small_dir).to_pandas()
    assert sorted(scored["request_id"]) == sorted(requests["request_id"])
    assert np.isfinite(scored["prediction"]).all()

    means = (
        load_labelled_purchases(small_dir)
        .groupby("product_category_1")["purchase"]
        .mean()
    )
    joined = requests.drop_duplicates("request_id", keep=False).merge(scored)
    joined = joined.join(means, on="code", how="inner")
    assert joined["prediction"].corr(joined["purchase"]) > 0.8
    assert joined["prediction"].mean() == pytest.approx(
        joined["purchase"].mean(), rel=0.1
    )
