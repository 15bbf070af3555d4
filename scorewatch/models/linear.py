"""Elastic-net regression on hashed categorical features, fitted with Spark ML."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from scorewatch.models.stages import assembly_stage, fill_stage
from scorewatch.operators.hashing import (
    DEFAULT_HASH_DIM,
    HASHED_COLUMN,
    build_feature_hasher,
    hash_features,
)
from scorewatch.operators.imputing import learn_means
from scorewatch.session import run_concurrently
from scorewatch.spec import FeatureSpec

# VectorSlicer scans the selected slots for every row, so above this limit it costs more than it saves.
MAX_SLICED_SLOTS = 32_768


@dataclass(frozen=True, order=True)
class Penalty:
    """Regularisation strength and elastic-net mixing parameter, from ridge (0) to lasso (1)."""

    reg_param: float = 0.1
    elastic_net: float = 0.0


@dataclass(frozen=True)
class LinearSettings(Penalty):
    """Hyperparameters for the hashed linear model."""

    max_iter: int = 50
    hash_dim: int = DEFAULT_HASH_DIM


def build_pipeline(
    training: DataFrame, spec: FeatureSpec, settings: LinearSettings
) -> Pipeline:
    """Build a mean imputation, feature hashing and regression pipeline to fit on ``training``.

    Slots that no training value hashes to always get weight 0. Dropping them does not affect
    predictions, and usually leaves few enough inputs for Spark to solve the normal equations in one
    pass instead of iterating over the data.
    """
    means, used_slots = run_concurrently(
        training.sparkSession,
        lambda: learn_means(training, spec.numeric),
        lambda: _used_slots(training, spec, settings.hash_dim).take(
            MAX_SLICED_SLOTS + 1
        ),
    )
    categorical_stages = [build_feature_hasher(spec.categorical, settings.hash_dim)]
    if len(used_slots) <= MAX_SLICED_SLOTS:
        slots = sorted(slot for (slot,) in used_slots) or [0]
        categorical_stages.append(
            VectorSlicer(inputCol=HASHED_COLUMN, outputCol="used", indices=slots)
        )
    assembler = assembly_stage([categorical_stages[-1].getOutputCol()], spec)
    regression = LinearRegression(
        labelCol=spec.label,
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net,
        maxIter=settings.max_iter,
    )
    return Pipeline(
        stages=[fill_stage(means), *categorical_stages, assembler, regression]
    )


def train_linear(
    training: DataFrame, spec: FeatureSpec, settings: LinearSettings
) -> PipelineModel:
    """Fit the hashed linear model to labelled rows."""
    return build_pipeline(training, spec, settings).fit(training)


def _used_slots(training: DataFrame, spec: FeatureSpec, hash_dim: int) -> DataFrame:
    combinations_df = training.select(*spec.categorical).distinct()
    hashed_df = hash_features(combinations_df, spec.categorical, hash_dim)
    return hashed_df.select(explode("slots")).distinct()
