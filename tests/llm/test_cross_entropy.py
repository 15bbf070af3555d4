"""Tests for cross-entropy difference against reference models refit for each document."""

import numpy as np
import pytest

from scorewatch.llm import cross_entropy, queries
from scorewatch.llm.cross_entropy import cross_entropy_difference
from tests.llm.brute_force import ngram_losses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_rows,
)
from tests.support import assert_rows_equal, create_df, get_query_plan


@pytest.mark.parametrize("order", [1, 2, 3])
def test_blockwise_scores_match_full_models(
    spark, tokenizer, library_ids, monkeypatch, order
):
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 300)
    texts = {doc_id: generate_text(doc_id % 9, 3 * doc_id) for doc_id in range(14)} | {
        20: "a a a a a"
    }
    target_df = create_df(
        spark, "doc_id long", [(0,), (3,), (3,), (12,), (13,), (99,), (None,)]
    )
    scored_df = cross_entropy_difference(
        documents(spark, texts), target_df, tokenizer, order, 7.0
    )

    tokens = {doc_id: library_ids(text) for doc_id, text in texts.items()}
    losses = ngram_losses(tokens, [0, 3, 12, 13], len(tokenizer.labels), order, 7.0)
    assert_rows_equal(
        scored_df,
        [
            (doc_id, len(tokens[doc_id]), a, b, a - b)
            for doc_id, (a, b) in losses.items()
        ],
    )


def test_partition_count_is_capped_with_many_blocks(spark, tokenizer, monkeypatch):
    docs_df = documents(
        spark, {doc_id: generate_text(doc_id % 9, 20) for doc_id in range(30)}
    )
    target_df = docs_df.filter("doc_id < 9")
    expected = cross_entropy_difference(docs_df, target_df, tokenizer).collect()
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 1)
    monkeypatch.setattr(cross_entropy, "MOST_TASKS_PER_CORE", 1)
    scored_df = cross_entropy_difference(docs_df, target_df, tokenizer)
    assert_rows_equal(scored_df, expected)
    assert scored_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_edge_case_scores_are_finite_and_reuse_encoding(
    spark, odd_docs, tokenizer, library_ids
):
    scored_df = cross_entropy_difference(
        odd_docs, odd_docs.filter("doc_id > 6"), tokenizer
    )
    rows_by_id = collect_by_id(scored_df)
    assert {doc_id: row.n_tokens for doc_id, row in rows_by_id.items()} == {
        doc_id: len(library_ids(text)) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert np.isfinite([row.score for row in rows_by_id.values()]).all()
    assert rows_by_id[0].score == rows_by_id[1].score
    assert "ReusedExchange" in get_query_plan(scored_df)
    assert "hashpartitioning(block" not in get_query_plan(scored_df)


def test_empty_target_yields_zero_scores(spark, no_docs, tokenizer):
    scored_df = cross_entropy_difference(
        documents(spark, {1: "a b", 2: "a"}), no_docs, tokenizer
    )
    assert_rows_equal(scored_df.select("score"), [(0.0,), (0.0,)])
    assert cross_entropy_difference(no_docs, no_docs, tokenizer).isEmpty()


def test_rejects_unsupported_ngram_order(no_docs, tokenizer):
    with pytest.raises(ValueError, match="order 5"):
        cross_entropy_difference(no_docs, no_docs, tokenizer, order=5)


def test_high_quality_documents_score_closer_to_target(spark, medium_dir):
    rows_by_id = collect_by_id(queries.cross_entropy_scores(spark, medium_dir))
    scores_by_label = {0: [], 1: []}
    for label in read_rows(medium_dir, "labels"):
        scores_by_label[label["quality"]].append(rows_by_id[label["doc_id"]].score)
    assert np.less.outer(scores_by_label[1], scores_by_label[0]).mean() > 0.95
