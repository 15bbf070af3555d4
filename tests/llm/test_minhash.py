"""Tests for MinHash near-duplicate groups against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import lit

from scorewatch.llm import minhash, queries, queries_sql
from scorewatch.llm.kernels import circulant
from scorewatch.llm.minhash import near_duplicates
from tests.llm.brute_force import (
    find_jaccard_pairs,
    find_connected_components,
    get_shingles,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_matches_sql, assert_rows_equal


def expected_groups(texts: dict) -> list[tuple]:
    roots = find_connected_components(texts, find_jaccard_pairs(texts))
    return [
        (doc_id, len(get_shingles(text)), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, text in texts.items()
    ]


def borderline_texts() -> dict[int, str]:
    """Generate sliding windows, edited copies, shared-prefix texts and near-threshold pairs."""
    rng = random.Random(2)
    source_words = generate_text(1, 400).split()
    original = generate_text(2, 120).split()
    windows = [
        " ".join(source_words[start : start + 74]) for start in range(0, 300, 10)
    ]
    edited = [
        " ".join(
            word if rng.random() > 0.025 else f"edit{copy_idx}" for word in original
        )
        for copy_idx in range(60)
    ]
    prefixed = [
        f"{generate_text(3, 60)} {generate_text(100 + seed % 70, rng.randint(6, 40))}"
        for seed in range(90)
    ]
    near_threshold = [
        generate_text(4, 34),
        generate_text(4, 44),
        generate_text(5, 33),
        generate_text(5, 44),
    ]
    texts = windows + edited + prefixed + near_threshold
    return dict(enumerate(rng.sample(texts, len(texts))))


def test_signature_is_minimum_per_shift_and_estimates_jaccard():
    initial_perm, shift_perm = circulant.draw_permutations(1000, seed=1)
    shingle_sets = [
        circulant.shingle_set(generate_text(1, n_words).encode(), 5)
        for n_words in (904, 1204)
    ]
    shifts = sliding_window_view(shift_perm, 1000)
    sig_a, sig_b = (
        circulant.signature(shingles, initial_perm, shifts) for shingles in shingle_sets
    )
    indices = initial_perm[shingle_sets[0] >> (64 - circulant.UNIVERSE_BITS)]
    assert sig_a.tolist() == [
        shift_perm[(indices + k) % len(initial_perm)].min() for k in range(1000)
    ]
    assert np.mean(sig_a == sig_b) == pytest.approx(0.75, abs=0.05)


def test_borderline_groups_match_brute_force(spark, as_if_large):
    texts = borderline_texts()
    assert_rows_equal(near_duplicates(documents(spark, texts)), expected_groups(texts))


def test_finds_all_duplicates_when_documents_share_one_bucket(spark, monkeypatch):
    original_signatures = minhash._signatures
    texts = borderline_texts()

    def force_single_bucket(*args):
        return original_signatures(*args).withColumn("buckets", lit([2**40]))

    monkeypatch.setattr(minhash, "_signatures", force_single_bucket)
    assert_rows_equal(near_duplicates(documents(spark, texts)), expected_groups(texts))


def test_handles_edge_case_rows(odd_docs):
    assert_rows_equal(near_duplicates(odd_docs), expected_groups(EDGE_CASE_TEXTS))


def test_handles_empty_input(no_docs):
    assert near_duplicates(no_docs).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.minhash_dedup(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.JACCARD_COMPONENTS, medium_dir)
