"""Tests for the token length histogram and derived statistics against raw document lengths."""

import numpy as np

from scorewatch.llm import queries
from scorewatch.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.corpus import EDGE_CASE_ROWS, read_texts
from tests.support import assert_rows_equal


def expected_histogram(lengths: list[int]) -> list[tuple]:
    return [
        (
            length,
            lengths.count(length),
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            len(lengths),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
        )
        for length in set(lengths)
    ]


def test_histogram_totals_and_quantiles_match_raw_lengths(
    spark, small_dir, library_ids, as_if_large
):
    lengths = [len(library_ids(text)) for text in read_texts(small_dir).values()]
    histogram_df = queries.token_length_histogram(spark, small_dir)
    assert_rows_equal(histogram_df, expected_histogram(lengths))

    def compute_totals(limit: int) -> tuple:
        n_retained = sum(min(length, limit) for length in lengths)
        return (
            limit,
            sum(length > limit for length in lengths),
            n_retained,
            sum(lengths) - n_retained,
        )

    limits = [0, 1, 512, lengths[0], max(lengths), 10**10]
    assert_rows_equal(
        truncated_totals(histogram_df, limits), map(compute_totals, limits)
    )
    probabilities = [0.0, 0.5, 0.9, 1.0]
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    assert_rows_equal(
        length_quantiles(histogram_df, probabilities), zip(probabilities, quantiles)
    )


def test_histogram_counts_all_edge_case_rows(odd_docs, tokenizer, library_ids):
    lengths = [len(library_ids(text)) for _, text in EDGE_CASE_ROWS]
    assert_rows_equal(
        length_histogram(odd_docs, tokenizer), expected_histogram(lengths)
    )


def test_handles_empty_input(no_docs, tokenizer):
    assert truncated_totals(length_histogram(no_docs, tokenizer), [8]).isEmpty()
