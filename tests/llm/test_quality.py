"""Tests for quality ranking on known preferences and classification on held-out labels."""

import zlib

import numpy as np
import pytest

from scorewatch.llm import queries
from scorewatch.llm.kernels.text_features import FEATURES
from scorewatch.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    classify_quality,
    document_features,
    fit_ranking,
    fit_quality_model,
    sample_preference_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    read_rows,
)
from tests.support import assert_rows_equal, create_df


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


def generate_noisy_text(seed: int, noise_fraction: float) -> str:
    """Generate synthetic text with symbols appended to the given fraction of words."""
    words = generate_text(seed, 100).split()
    return " ".join(
        word + "###" * (i < noise_fraction * 100) for i, word in enumerate(words)
    )


def test_ranking_recovers_weights_from_noisy_preferences(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, len(FEATURES)))
    weights = rng.normal(size=len(FEATURES))
    scores = features @ weights / 3
    pairs = rng.integers(300, size=(8000, 2))
    swap_mask = rng.logistic(size=8000) > scores[pairs[:, 0]] - scores[pairs[:, 1]]
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    model = fit_ranking(
        create_df(
            spark, "doc_id long, features array<float>", enumerate(features.tolist())
        ),
        create_df(spark, "winner long, loser long", pairs.tolist()),
    )
    assert model.weights == pytest.approx(weights / 3, abs=0.08)


def test_samples_positive_negative_pairs_within_limits(spark):
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id >= 30)) for doc_id in range(500)]
    )
    pairs = sample_preference_pairs(labels_df, sample_rows=50, pairs=200).collect()
    assert len(set(pairs)) == len(pairs) == 200
    assert {pair.loser for pair in pairs} == set(range(30))
    assert len({pair.winner for pair in pairs} - set(range(30))) == 50


def test_rejects_lowest_scoring_fraction_of_documents(spark):
    docs_df = documents(
        spark, {doc_id: generate_noisy_text(1, doc_id / 40) for doc_id in range(40)}
    )
    labels_df = create_labels_df(spark, [(0, 1), (1, 1), (38, 0), (39, 0)])
    predictions = collect_by_id(classify_quality(docs_df, labels_df, reject_share=0.25))
    assert sorted(predictions, key=lambda doc_id: -predictions[doc_id].score) == list(
        range(40)
    )
    assert [predictions[doc_id].predicted for doc_id in range(40)] == [1] * 30 + [
        0
    ] * 10


def test_saved_model_round_trips_and_classifies_unseen_documents(spark, tmp_path):
    train_df = document_features(
        documents(
            spark,
            {doc_id: generate_noisy_text(doc_id, doc_id % 2) for doc_id in range(8)},
        )
    )
    model = fit_quality_model(
        train_df,
        create_labels_df(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(8)]),
    )
    model.save(spark, f"{tmp_path}/model")
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model")
    assert loaded_model == model
    unseen_df = document_features(
        documents(
            spark, {20: generate_noisy_text(20, 0), 21: generate_noisy_text(21, 1)}
        )
    )
    assert_rows_equal(
        loaded_model.transform(unseen_df).drop("score"), [(20, 1), (21, 0)]
    )


def test_predicts_held_out_labels(spark, medium_dir):
    predictions = collect_by_id(queries.quality_scores(spark, medium_dir))
    labels = read_rows(medium_dir, "labels")
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= QUALITY_THRESHOLD)
    held_out = [label for label in labels if predictions[label["doc_id"]].held_out]
    n_correct = sum(
        predictions[label["doc_id"]].predicted == label["quality"] for label in held_out
    )
    assert n_correct >= 0.97 * len(held_out)


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (7, 1),
        (8, 1),
        (8, 1),
        (5, 0),
        (0, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 0),
        (77, 0),
    ]
    rows = classify_quality(odd_docs, create_labels_df(spark, labels)).collect()
    assert_rows_equal([row[:1] for row in rows], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(0 <= row.score <= 1 for row in rows)
    predictions = {row.doc_id: row[1:] for row in rows}
    assert (predictions[0], predictions[-7]) == (predictions[1], predictions[7])
    assert (predictions[5][1], predictions[7][1]) == (0, 1)


def test_accepts_all_documents_when_a_label_class_is_missing(spark, no_docs):
    scored_df = classify_quality(
        documents(spark, {1: "a b", 2: "###"}), create_labels_df(spark, [(2, 0)])
    )
    assert_rows_equal(scored_df.select("predicted"), [(1,), (1,)])
    assert classify_quality(no_docs, create_labels_df(spark, [])).isEmpty()
