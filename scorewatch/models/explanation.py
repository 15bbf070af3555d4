"""Exact Shapley values for individual predictions, computed in one pass without a shuffle."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, when

from scorewatch.models.applying import Model, with_predictions
from scorewatch.models.portable import PortableModel
from scorewatch.operators.cleaning import mask_non_finite
from scorewatch.spec import PREDICTION, FeatureSpec

# Effects below this magnitude are treated as floating-point noise.
MIN_EFFECT = 1e-9


def explain_predictions(df: DataFrame, model: Model, spec: FeatureSpec) -> DataFrame:
    """Replace the features with ``prediction``, ``base_value`` and each ``<feature>_effect``.

    The value of a feature subset is the prediction with all other features set to null, and the
    base value is that of the empty subset. For additive terms, a feature's effect is the change it
    causes on its own. Trees have a closed form per leaf, so subsets are never enumerated.
    """
    dtypes = dict(df.dtypes)
    effect_cols = [f"{name}_effect" for name in spec.features]
    null_cols = {name: f"_no_{name}" for name in spec.features}
    inputs = mask_non_finite(df, spec.numeric).withColumns(
        {column: lit(None).cast(dtypes[name]) for name, column in null_cols.items()}
    )
    if isinstance(model, PortableModel) and model.nodes:
        inputs = inputs.withColumn("_trees", _tree_contributions(model, spec))
        model = replace(model, nodes=())
    else:
        inputs = inputs.withColumn("_trees", lit([0.0] * (2 + len(effect_cols))))
    variants = {PREDICTION: {}, "base_value": null_cols} | {
        f"{name}_effect": {
            other: column for other, column in null_cols.items() if other != name
        }
        for name in spec.features
    }
    output_exprs = {
        name: col(name) + col("_trees")[i] for i, name in enumerate(variants)
    }
    for i, name in enumerate(effect_cols, start=2):
        effect = col(name) - col("base_value") + col("_trees")[i]
        output_exprs[name] = when(F.abs(effect) < MIN_EFFECT, 0.0).otherwise(effect)
    passthrough_cols = [name for name in df.columns if name not in spec.features]
    output_cols = (expr.alias(name) for name, expr in output_exprs.items())
    return with_predictions(inputs, model, variants).select(
        *passthrough_cols, *output_cols
    )


def _tree_contributions(model: PortableModel, spec: FeatureSpec) -> Column:
    """Return an array of tree contributions to the prediction, base value and feature effects."""
    forests = model.forests
    features = list(spec.features)

    @arrow_udf("array<double>")
    def compute_contributions(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), features)
        baseline = pa.record_batch(
            [pa.nulls(1, column.type) for column in columns], features
        )
        contributions = np.zeros((2 + len(features), len(batch)))
        for forest in forests:
            contributions[0] += forest.predict(batch)
            contributions[1] += forest.predict(baseline)
            for name, effect in forest.shapley_values(batch, baseline).items():
                contributions[2 + features.index(name)] += effect
        offsets = np.arange(
            0, contributions.size + 1, len(contributions), dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, contributions.T.ravel())

    return compute_contributions(*features)
