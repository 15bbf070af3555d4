"""Scoring with either model format: portable models, or Spark ML pipelines for hashed models."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, struct

from scorewatch.models.portable import PortableModel, Predictor, model_inputs
from scorewatch.spec import PREDICTION

Model = PipelineModel | PortableModel

# Portable models are inlined in the query plan, so larger sets are scored in multiple passes.
MODELS_PER_PASS = 64


def with_predictions(
    df: DataFrame, model: Model, variants: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Add one prediction column per variant. A variant maps features to substitute columns."""
    if isinstance(model, PortableModel):
        predictors = {
            name: Predictor([model], substitutes=subs)
            for name, subs in variants.items()
        }
        predictions = {
            name: predictor.prediction() for name, predictor in predictors.items()
        }
        return model_inputs(df, [model]).withColumns(predictions)
    for name, substitutes in variants.items():
        overrides = {feature: col(column) for feature, column in substitutes.items()}
        inputs = df.withColumns({"_row": struct("*"), **overrides}).drop(PREDICTION)
        df = model.transform(inputs).select("_row.*", col(PREDICTION).alias(name))
    return df


def by_form(
    models: Mapping[str, Model],
) -> tuple[dict[str, PortableModel], dict[str, PipelineModel]]:
    """Split ``models`` into portable models, which can share a scoring pass, and pipelines."""
    portable = {
        run_id: m for run_id, m in models.items() if isinstance(m, PortableModel)
    }
    return portable, {
        run_id: m for run_id, m in models.items() if run_id not in portable
    }


def score_by_run(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score each row with the model for its ``run_id``. Unmatched rows get a null prediction."""
    run_id, (portable, pipelines) = col("run_id"), by_form(models)
    unmatched_df = df.filter(run_id.isNull() | ~run_id.isin(list(models)))
    scored_dfs = [unmatched_df.withColumn(PREDICTION, lit(None).cast("double"))]
    for start in range(0, len(portable), MODELS_PER_PASS):
        model_batch = dict(list(portable.items())[start : start + MODELS_PER_PASS])
        scored_dfs.append(
            _score_portable(df.filter(run_id.isin(list(model_batch))), model_batch)
        )
    for name, pipeline in pipelines.items():
        scored_dfs.append(
            with_predictions(df.filter(run_id == name), pipeline, {PREDICTION: {}})
        )
    return reduce(DataFrame.union, scored_dfs)


def _score_portable(df: DataFrame, models: Mapping[str, PortableModel]) -> DataFrame:
    position = array_position(lit(list(models)), col("run_id"))
    indexed_df = df.withColumns(
        {"_row": struct("*"), "_model_no": position.cast("int") - 1}
    )
    prediction = Predictor(list(models.values()), "_model_no").prediction()
    return model_inputs(indexed_df, models.values()).select(
        "_row.*", prediction.alias(PREDICTION)
    )
