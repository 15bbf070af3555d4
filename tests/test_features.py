"""Tests for imputation, one-hot encoding and feature hashing."""

from collections import Counter

import pytest

from scorewatch.errors import NoUsableDataError
from scorewatch.operators import encoding, hashing, imputing
from scorewatch.plans import features
from scorewatch.spec import PURCHASES
from tests.brute_force import load_labelled_purchases, murmur3
from tests.support import INF, NAN, assert_rows_equal, create_df, run_sql

HASH_DIM = hashing.DEFAULT_HASH_DIM


def tokens(row) -> list[str]:
    return [
        f"{name}={row[name]}" for name in PURCHASES.categorical if row[name] is not None
    ]


def to_sparse_vector(values_by_index: dict) -> tuple[list, list]:
    indices = sorted(index for index, value in values_by_index.items() if value)
    return indices, [float(values_by_index[index]) for index in indices]


def test_imputation_statistics_ignore_non_finite_values(spark):
    df = create_df(
        spark, "x double", [(x,) for x in (1.0, 2.0, 3.0, 10.0, None, NAN, INF)]
    )
    assert imputing.learn_means(df, ["x"]) == {"x": 4.0}
    assert imputing.learn_medians(df, ["x"]) == {"x": 2.5}


@pytest.mark.parametrize("learn", [imputing.learn_means, imputing.learn_medians])
def test_imputation_error_lists_features_without_finite_values(spark, learn):
    df = create_df(spark, "good double, bad double", [(1.0, None), (2.0, NAN)])
    with pytest.raises(NoUsableDataError, match=r"\['bad'\]"):
        learn(df, ["good", "bad"])


def test_impute_mode_breaks_ties_by_smallest_value_and_skips_all_null_columns(spark):
    df = create_df(
        spark, "x string, y string", [(x, None) for x in [*"baab", None, None, None]]
    )
    imputed_df = imputing.impute_mode(df, df, ["x", "y"])
    assert_rows_equal(imputed_df, [("a", None)] * 5 + [("b", None)] * 2)


def test_unseen_and_null_categories_encode_as_zero_vectors(spark):
    dictionary = encoding.build_category_dictionary(
        create_df(spark, "x string", [("M",), ("F",)]), ["x"]
    )
    requests_df = create_df(spark, "x string", [("F",), ("M",), ("m",), (None,)])
    encoded_df = encoding.one_hot_encode(requests_df, dictionary, ["x"]).select(
        "x", "width", "slots"
    )
    assert_rows_equal(
        encoded_df, [("F", 2, [0]), ("M", 2, [1]), ("m", 2, []), (None, 2, [])]
    )


def test_hashed_indices_match_murmur3(spark, any_dir):
    expected = [
        (
            row["record_id"],
            *to_sparse_vector(
                Counter(murmur3(token) % HASH_DIM for token in tokens(row))
            ),
        )
        for row in run_sql("FROM train_purchases", any_dir).to_pylist()
    ]
    assert_rows_equal(features.hash_features(spark, any_dir), expected)


def test_colliding_values_are_summed(spark):
    df = create_df(spark, "x string, y string", [("a", "b"), ("a", None), (None, None)])
    hashed_df = hashing.hash_features(df, ["x", "y"], hash_dim=1).select(
        "slots", "slot_values"
    )
    assert_rows_equal(hashed_df, [([0], [2.0]), ([0], [1.0]), ([], [])])


def test_collisions_are_counted_for_each_hash_dim(spark, any_dir, as_if_large):
    token_rows = [
        tokens(row) for row in run_sql("FROM train_purchases", any_dir).to_pylist()
    ]
    hashes = {token: murmur3(token) for row in token_rows for token in row}
    expected = []
    for hash_dim in features.CANDIDATE_HASH_DIMS:
        bucket_counts = Counter(value % hash_dim for value in hashes.values())
        colliding_tokens = {
            token
            for token, value in hashes.items()
            if bucket_counts[value % hash_dim] > 1
        }
        affected_row_count = sum(
            not colliding_tokens.isdisjoint(row) for row in token_rows
        )
        expected.append(
            (
                hash_dim,
                len(hashes),
                len(bucket_counts),
                len(colliding_tokens),
                affected_row_count,
            )
        )
    assert_rows_equal(features.hash_collision_report(spark, any_dir), expected)


def test_linear_features_concatenate_hashed_categoricals_and_mean_imputed_numerics(
    spark, any_dir
):
    pdf = load_labelled_purchases(any_dir)
    expected = []
    for row in pdf.fillna(pdf[list(PURCHASES.numeric)].mean()).to_dict("records"):
        values_by_index = dict(
            Counter(murmur3(token) % HASH_DIM for token in tokens(row))
        )
        values_by_index |= {
            HASH_DIM + i: row[name] for i, name in enumerate(PURCHASES.numeric)
        }
        expected.append(
            (
                row["record_id"],
                HASH_DIM + 5,
                *to_sparse_vector(values_by_index),
                row["purchase"],
            )
        )
    assert_rows_equal(features.assemble_linear_features(spark, any_dir), expected)
