"""Document quality ranking with a Bradley-Terry model and a quantile threshold.

A document's raw score (its Bradley-Terry strength) is a weighted sum of its text features. The odds
that it is preferred to another document increase with the difference in raw scores. The weights are
fitted on a bounded number of preference pairs, and the threshold is chosen from a histogram of the
raw scores of all documents.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, xxhash64, zip_with

from scorewatch.llm.frames import checkpoint_and_clean_shuffles, select_texts
from scorewatch.llm.kernels.batches import iter_utf8, list_array
from scorewatch.llm.kernels.text_features import FEATURES, text_features
from scorewatch.llm.mapping import map_column
from scorewatch.operators import sampling
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import DOUBLE, record

QUALITY_THRESHOLD = 0.3
SAMPLE_ROWS = 20_000
MAX_PAIRS = 40_000
# Histogram bins are 1/64 wide and raw scores are clipped to +/-512, giving at most 65,537 bins.
_BINS_PER_UNIT = 64
_MAX_RAW_SCORE = 512
_L2_PENALTY = 1e-3
_NEWTON_STEPS = 25
_MODEL_SCHEMA = record(**dict.fromkeys([*FEATURES, "cut"], DOUBLE))


@dataclass(frozen=True)
class QualityModel:
    """One weight per entry in ``FEATURES``, and the minimum passing raw score (``cut``)."""

    weights: tuple[float, ...]
    cut: float = 0.0

    def strength(self) -> Column:
        return sum(
            col("features")[index] * weight for index, weight in enumerate(self.weights)
        )

    def transform(self, features: DataFrame) -> DataFrame:
        """Score and classify documents.

        ``score`` is the win probability against a baseline chosen so that ``cut`` maps to 0.3.
        """
        margin = self.strength() - self.cut
        score = QUALITY_THRESHOLD / (
            QUALITY_THRESHOLD + (1 - QUALITY_THRESHOLD) * exp(-margin)
        )
        scored = features.select("doc_id", score.alias("score"))
        return scored.withColumn(
            "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as one Parquet row, with weights named by feature."""
        row = dict(zip(FEATURES, self.weights), cut=self.cut)
        create_local_dataframe(spark, [row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        *weights, threshold = (
            spark.read.parquet(path).select(_MODEL_SCHEMA.names).first()
        )
        return cls(tuple(weights), threshold)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    sample_rows: int = SAMPLE_ROWS,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Fit a quality model and return ``doc_id``, a ``score`` from 0 to 1, and ``predicted``.

    ``predicted`` is 1 if the score is at least ``QUALITY_THRESHOLD``, and 0 otherwise.

    ``labels`` assigns some documents a ``quality`` of 0 or 1; other values are ignored. The weights
    are fitted on at most ``max_pairs`` pairs drawn from at most ``sample_rows`` documents per
    label. The lowest-scoring ``reject_share`` of all documents is rejected; by default, the
    fraction that minimizes errors on the labels. Tied documents get the same prediction.

    Every row is scored, including those with a null or duplicate id, and null text is treated as
    empty. If either label class is missing, all documents tie and pass. Other columns are ignored.
    """
    features = checkpoint_and_clean_shuffles(document_features(docs))
    return fit_quality_model(
        features, labels, reject_share, sample_rows, max_pairs
    ).transform(features)


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    sample_rows: int = SAMPLE_ROWS,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Fit the model used by ``classify_quality``, so it can be reused on new documents.

    ``features`` is the output of ``document_features`` and is scanned several times.
    """
    labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    labels = checkpoint_and_clean_shuffles(
        labels.distinct().join(features, "doc_id", "left_semi")
    )
    model = fit_ranking(
        features, sample_preference_pairs(labels, sample_rows, max_pairs), max_pairs
    )
    return with_quantile_threshold(model, features, labels, reject_share)


def document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``features`` extracted from each row's full text."""

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [
            list_array([text_features(text) for text in iter_utf8(texts)], np.float32)
        ]

    return map_column(
        select_texts(docs), "text", extract_features, "features array<float>"
    )


def sample_preference_pairs(
    labels: DataFrame, sample_rows: int, pairs: int
) -> DataFrame:
    """Pair positives (``winner``) with negatives (``loser``) round-robin, for about ``pairs`` rows.

    Pairs are drawn from a deterministic sample of at most ``sample_rows`` ids per label.
    """
    class_ids = (
        labels.filter(col("quality") == label).select("doc_id") for label in (1, 0)
    )
    positives, negatives = (
        sorted(sampling.sample_rows(ids, sample_rows).collect()) for ids in class_ids
    )
    pairs_per_positive = min(len(negatives), max(1, pairs // max(1, len(positives))))
    winners = (row for row in positives for _ in range(pairs_per_positive))
    records = [
        {"winner": a.doc_id, "loser": b.doc_id}
        for a, b in zip(winners, cycle(negatives))
    ]
    id_type = labels.schema["doc_id"].dataType
    return create_local_dataframe(
        labels.sparkSession, records, record(winner=id_type, loser=id_type)
    )


def fit_ranking(
    features: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Minimize the logistic loss on the feature differences between ``winner`` and ``loser``.

    If there are more than ``max_pairs`` preferences, a deterministic sample of that size is used.
    """
    differences = (
        preferences.select("winner", "loser")
        .join(features.toDF("winner", "better"), "winner")
        .join(features.toDF("loser", "worse"), "loser")
        .withColumn("lead", zip_with("better", "worse", lambda x, y: x - y))
        .orderBy(xxhash64("winner", "loser"), "lead")
        .limit(max_pairs)
        .select("lead")
    )
    feature_diffs = differences.toArrow()["lead"].combine_chunks().flatten().to_numpy()
    return QualityModel(
        tuple(
            _fit_logistic_weights(
                feature_diffs.reshape(-1, len(FEATURES)).astype(float)
            ).tolist()
        )
    )


def with_quantile_threshold(
    model: QualityModel,
    features: DataFrame,
    labels: DataFrame,
    reject_share: float | None,
) -> QualityModel:
    """Set the threshold at a quantile of all raw scores, midway between two histogram bins."""
    clipped = greatest(
        least(model.strength(), lit(_MAX_RAW_SCORE)), lit(-_MAX_RAW_SCORE)
    )
    binned = features.select("doc_id", F.round(clipped * _BINS_PER_UNIT).alias("bin"))
    # The gain from rejecting a bin is +1 per negative label and -1 per positive label.
    gains = binned.join(labels, "doc_id").selectExpr(
        "bin", "0 AS docs", "1 - 2 * quality AS gain"
    )
    counts_and_gains = binned.selectExpr("bin", "1 AS docs", "0 AS gain").union(gains)
    histogram = sorted(counts_and_gains.groupBy("bin").sum("docs", "gain").collect())
    if not histogram:
        return model
    bins, doc_counts, bin_gains = np.array(histogram).T
    edges = np.concatenate([bins[:1] - 2, bins, bins[-1:] + 2]) / _BINS_PER_UNIT
    if reject_share is None:
        # Break ties between equally accurate thresholds by the widest margin, which is most robust.
        split_scores = list(zip(np.cumsum([0, *bin_gains[:-1]]), np.diff(edges)))
        n_rejected_bins = split_scores.index(max(split_scores))
    else:
        n_rejected_bins = int(
            (doc_counts.cumsum() / doc_counts.sum() <= reject_share).sum()
        )
    return replace(
        model, cut=float(edges[n_rejected_bins : n_rejected_bins + 2].mean())
    )


def _fit_logistic_weights(feature_diffs: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression, treating every row as a positive example."""
    weights = np.zeros(feature_diffs.shape[1])
    if not len(feature_diffs):
        return weights
    # Floor the scale so that a near-constant feature in the sample does not get a huge weight.
    scale = np.maximum(np.sqrt((feature_diffs**2).mean(axis=0)), 0.1)
    feature_diffs = feature_diffs / scale
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = _L2_PENALTY * weights - error_prob @ feature_diffs / len(
            feature_diffs
        )
        hessian = (
            (feature_diffs.T * error_prob * (1 - error_prob))
            @ feature_diffs
            / len(feature_diffs)
        )
        weights -= np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    return weights / scale
