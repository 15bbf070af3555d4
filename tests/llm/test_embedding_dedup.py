"""Tests for spherical-cap filters against brute-force search over all directions and pairs."""

import math
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from pyspark.sql.functions import lit

from scorewatch.llm import embedding_dedup, queries, queries_sql
from scorewatch.llm.embedding_dedup import MIN_COSINE, near_duplicate_vectors
from scorewatch.llm.kernels import cap_filters
from scorewatch.llm.kernels.cap_filters import ProductCodes
from tests.llm.brute_force import find_cosine_pairs, find_connected_components
from tests.support import INF, NAN, assert_matches_sql, assert_rows_equal, create_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def random_unit_vectors(rng: np.random.Generator, count: int, dim: int) -> np.ndarray:
    vectors = rng.normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    rng: np.random.Generator, unit_vector: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=len(unit_vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    edges = find_cosine_pairs(rows, MIN_COSINE)
    roots = find_connected_components((row[0] for row in rows), edges)
    degree = Counter(chain(*edges))
    return [
        (vec_id, degree[vec_id], root, root == vec_id) for vec_id, root in roots.items()
    ]


def test_list_decoding_matches_brute_force(monkeypatch):
    monkeypatch.setattr(cap_filters, "MOST_WORDS", 13)
    codes = ProductCodes(64, 12**3, MIN_COSINE, 0.01, seed=1)
    a, b, c = scores = codes.scores(
        random_unit_vectors(np.random.default_rng(1), 200, 64), code=3
    )
    dot_products = a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]
    expected = np.nonzero(dot_products.reshape(200, -1) >= codes.threshold)
    assert len(expected[0]) > 100
    assert np.array_equal(codes.list_decode(scores), expected)


@pytest.mark.parametrize(
    ("length", "size"), [(3, 64**3), (64, 64**3), (64, 600**3), (300, 200**3)]
)
def test_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(length, size):
    rng = np.random.default_rng(2)
    codes = ProductCodes(length, size, MIN_COSINE, 1e-4, seed=3)
    vectors = random_unit_vectors(rng, 500, length)

    def compute_collision_rate(cosine: float) -> float:
        rotated = np.array(
            [rotate_to_cosine(rng, vector, cosine) for vector in vectors]
        )
        pairs = zip(codes.filters(vectors), codes.filters(rotated))
        return np.mean([not set(left).isdisjoint(right) for left, right in pairs])

    assert compute_collision_rate(MIN_COSINE) >= 0.995
    assert compute_collision_rate(0.0) <= 0.01


def test_clusters_and_chains_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 20)
    rng = np.random.default_rng(5)
    tight_center, loose_center, chain_tail, *vectors = random_unit_vectors(rng, 150, 48)
    vectors += [
        rotate_to_cosine(rng, vector, rng.choice([0.9299, 0.9301]))
        for vector in vectors[:60]
    ]
    vectors += [tight_center * 3] * 40 + [
        rotate_to_cosine(rng, tight_center, 0.997) for _ in range(80)
    ]
    vectors += [rotate_to_cosine(rng, tight_center, 0.935) for _ in range(10)]
    vectors += [
        rotate_to_cosine(rng, loose_center, rng.uniform(0.93, 0.99)) for _ in range(120)
    ]
    vectors += [
        chain_tail := rotate_to_cosine(rng, chain_tail, 0.94) for _ in range(20)
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    assert_rows_equal(
        near_duplicate_vectors(create_df(spark, SCHEMA, rows)), expected_groups(rows)
    )


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 1.0]] * 2
    valid = [
        [1.0, 0.0],
        [1e300, 1e299],
        [1e-300, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
        [2.0],
        [3.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid + valid)]
    rows += [(50, [1.0, 0.0], None), (51, [1.0, 0.0], None), (52, [1.0, 0.0], 2)]
    df = create_df(spark, SCHEMA, [*rows, rows[12], (None, [1.0, 0.0], 1)])
    df = df.withColumns(
        dict.fromkeys(["unit", "kind", "cell", "filter", "kept"], lit("clash"))
    )
    assert_rows_equal(near_duplicate_vectors(df), expected_groups(rows))


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(create_df(spark, SCHEMA, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.embedding_dedup(spark, small_dir)
    assert_matches_sql(result_df, queries_sql.COSINE_COMPONENTS, small_dir)
