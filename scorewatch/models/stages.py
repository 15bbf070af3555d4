"""Fitted preprocessing as built-in Spark ML stages, so saved pipelines load without custom code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import SQLTransformer, VectorAssembler

from scorewatch.functions.literals import sql_number
from scorewatch.operators.imputing import IMPUTED_SUFFIX
from scorewatch.spec import FeatureSpec

FEATURES = "features"


def fill_stage(fill_values: Mapping[str, float]) -> SQLTransformer:
    """Build a stage that adds an imputed ``<feature>_imp`` column for each numeric feature.

    Unlike ``Imputer``, it also replaces infinite values.
    """
    impute_exprs = [
        f"if(abs(`{name}`) < double('inf'), `{name}`, {sql_number(fill_value)})"
        f" AS `{name}{IMPUTED_SUFFIX}`"
        for name, fill_value in fill_values.items()
    ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
    )


def assembly_stage(
    category_vector_cols: Sequence[str], spec: FeatureSpec
) -> VectorAssembler:
    """Build a stage that assembles category vectors and imputed numeric columns into ``features``."""
    numeric_cols = [name + IMPUTED_SUFFIX for name in spec.numeric]
    return VectorAssembler(
        inputCols=[*category_vector_cols, *numeric_cols], outputCol=FEATURES
    )
