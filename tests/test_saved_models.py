"""Tests for portable model scoring and analysis against a row-by-row reference implementation."""

import math
import random
from collections import Counter
from dataclasses import replace
from functools import cache
from itertools import combinations

import pyarrow as pa
import pytest

from scorewatch.models import analysis
from scorewatch.models.applying import score_by_run
from scorewatch.models.explanation import explain_predictions
from scorewatch.models.forest import Forest, Node
from scorewatch.models.portable import LINEAR, TREES, PortableModel, Term
from scorewatch.operators.cleaning import (
    labelled_rows,
    prepare_scoring,
    select_features,
)
from scorewatch.plans import tracking
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PURCHASES
from tests.brute_force import predict, rmse
from tests.support import (
    append_parquet_file,
    assert_rows_equal,
    constant_model,
    saved_models,
)


def random_tree(
    rng: random.Random, tree_no: int, node_no: int, depth: int
) -> list[Node]:
    if depth == 0:
        return [Node(tree_no, node_no, leaf_value=rng.random())]
    split = rng.choice([("x", None, rng.randrange(9)), ("c", rng.choice("abc"), 0.5)])
    children = 2 * node_no + 1, 2 * node_no + 2
    descendants = [
        node
        for child_no in children
        for node in random_tree(rng, tree_no, child_no, depth - 1)
    ]
    return [Node(tree_no, node_no, *split, *children), *descendants]


@pytest.mark.parametrize("text_fills", [{}, {"c": "a"}])
def test_lookup_tables_match_tree_traversal_at_any_depth(text_fills):
    rng = random.Random(5)
    nodes = [node for depth in range(9) for node in random_tree(rng, depth, 0, depth)]
    model = PortableModel(TREES, 0.0, {"x": 4.0}, text_fills, nodes=nodes)
    numeric_values = [None, *(i / 2 for i in range(-1, 19))]
    rows = [
        {"x": x, "c": c} for x in numeric_values for c in (None, "a", "b", "unseen")
    ]
    predictions = Forest(nodes, model.fills).predict(pa.RecordBatch.from_pylist(rows))
    assert predictions == pytest.approx([predict(model, row) for row in rows])


def test_model_supports_linear_terms_with_multiple_forests(awkward_data, monkeypatch):
    monkeypatch.setattr("scorewatch.models.portable.TREES_PER_FOREST", 4)
    models = saved_models(awkward_data)
    model = replace(models["run01"], terms=models["run00"].terms)
    requests_df = prepare_scoring(awkward_data.read("score_requests"))
    rows = requests_df.toArrow().to_pylist()
    assert len(model.forests) == 2
    assert_rows_equal(
        model.transform(requests_df).select("request_id", "prediction"),
        [(row["request_id"], predict(model, row)) for row in rows],
    )

    curves = analysis.partial_dependence(
        requests_df, model, PURCHASES.numeric
    ).collect()
    assert {point.feature for point in curves} == set(PURCHASES.numeric)
    for feature, value, _, mean in curves:
        predictions = [predict(model, row | {feature: value}) for row in rows]
        assert mean == pytest.approx(sum(predictions) / len(rows))


def test_permutation_importance_approximates_brute_force_result(spark, small_dir):
    terms = [Term("product_category_1", None, -300.0), Term("gender", "F", 2000.0)]
    model = PortableModel(
        LINEAR, 8000.0, dict.fromkeys(PURCHASES.numeric, 5.0), terms=terms
    )
    labelled_df = labelled_rows(Warehouse(spark, small_dir).read("train_purchases"))
    rows = labelled_df.toArrow().to_pylist()
    report = analysis.permutation_importance(labelled_df, model, PURCHASES).collect()
    assert sorted(result.feature for result in report) == sorted(PURCHASES.features)

    def compute_rmse(**overrides) -> float:
        return rmse([predict(model, row | overrides) - row["purchase"] for row in rows])

    for result in report:
        assert (result.row_count, result.base_rmse) == (
            len(rows),
            pytest.approx(compute_rmse()),
        )
        if result.feature not in model.signature:
            assert result.importance == 0
            continue
        counts = Counter(row[result.feature] for row in rows)
        weighted_mse_sum = sum(
            n * compute_rmse(**{result.feature: value}) ** 2
            for value, n in counts.items()
        )
        expected = math.sqrt(weighted_mse_sum / len(rows))
        assert result.shuffled_rmse == pytest.approx(
            expected, rel=1 / math.sqrt(len(rows))
        )
    assert_rows_equal(
        analysis.permutation_importance(labelled_df.repartition(3), model, PURCHASES),
        report,
    )


def test_product_category_is_top_feature_of_serving_model(spark, small_dir):
    report = tracking.permutation_importance(spark, small_dir).collect()
    assert max(report, key=lambda row: row.importance).feature == "product_category_1"


def test_comparison_and_scoring_scale_to_300_models(spark, store):
    prediction_by_run = {f"run {i}": float(i) for i in range(300)}
    append_parquet_file(
        store.root,
        "saved_models",
        [constant_model(*item) for item in prediction_by_run.items()],
    )
    append_parquet_file(store.root, "train_purchases", [{"purchase": "-1"}])
    comparison_df = tracking.compare_saved_models(spark, store.root).select(
        "run_id", "mae"
    )
    assert_rows_equal(
        comparison_df,
        [(run_id, amount + 1) for run_id, amount in prediction_by_run.items()],
    )
    assert_rows_equal(
        score_by_run(comparison_df.select("run_id"), saved_models(store)),
        prediction_by_run.items(),
    )


def test_feature_contributions_match_exact_shapley_values(awkward_data):
    models = saved_models(awkward_data)
    features = frozenset(PURCHASES.features)
    model = replace(models["run01"], terms=models["run00"].terms)
    requests_df = awkward_data.read("score_requests").filter("request_id < 68")
    features_df = select_features(requests_df, PURCHASES, ["request_id"])

    def explain_row(row: dict) -> list[float]:
        @cache
        def predict_subset(subset: frozenset) -> float:
            return predict(model, row | dict.fromkeys(features - subset))

        def compute_shapley_value(feature: str) -> float:
            other_features = features - {feature}
            subsets = (
                frozenset(x)
                for size in range(9)
                for x in combinations(other_features, size)
            )
            return (
                sum(
                    (predict_subset(x | {feature}) - predict_subset(x))
                    / math.comb(8, len(x))
                    for x in subsets
                )
                / 9
            )

        prediction_and_baseline = predict_subset(features), predict_subset(frozenset())
        return [
            row["request_id"],
            *prediction_and_baseline,
            *map(compute_shapley_value, PURCHASES.features),
        ]

    expected = map(explain_row, features_df.toArrow().to_pylist())
    assert_rows_equal(explain_predictions(features_df, model, PURCHASES), expected)


def test_baseline_and_feature_contributions_sum_to_prediction(spark, small_dir):
    rows = tracking.explain_predictions(spark, small_dir).collect()
    assert len(rows) == Warehouse(spark, small_dir).read("score_requests").count()
    assert [sum(row[2:]) for row in rows] == pytest.approx(
        [row.prediction for row in rows]
    )


def test_records_input_and_output_signature_for_every_saved_model(spark, store):
    append_parquet_file(
        store.root,
        "saved_models",
        [constant_model(run_id, 1.0) for run_id in ("a", "../b")],
    )
    complete_row = dict.fromkeys([*PURCHASES.features, "purchase"], "1")
    missing_values = [
        {"age": None, "gender": ""},
        {"occupation": "NaN"},
        {"purchase": "", "gender": None},
    ]
    append_parquet_file(
        store.root,
        "train_purchases",
        [complete_row | overrides for overrides in missing_values],
    )
    columns = [
        (
            "input",
            position,
            name,
            "string" if position < 5 else "double",
            name in ("age", "occupation"),
        )
        for position, name in enumerate(PURCHASES.features, start=1)
    ] + [("output", 1, "prediction", "double", False)]
    expected = [(run_id, *column) for run_id in ("a", "../b") for column in columns]
    assert_rows_equal(tracking.record_model_signatures(spark, store.root), expected)
