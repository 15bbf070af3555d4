"""Fit any number of linear models with named weights in a single pass over the data.

Cross-product sums are additive sufficient statistics for a linear fit. Spark aggregates them once
per group, such as a fold, month or product category. Each penalty on each union of groups is then
a sparse system of equations, solved on an executor. Inputs are identified by 63-bit IDs, and sums
and weights stay in DataFrames, so there is no limit on category cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    sqrt,
    when,
    zeroifnull,
)

from scorewatch.functions.literals import sql_string_literal
from scorewatch.functions.stats import error_summary, population_variance
from scorewatch.models import solver
from scorewatch.models.linear import Penalty
from scorewatch.models.portable import LINEAR
from scorewatch.operators.encoding import category_counts
from scorewatch.operators.joins import SkewAwareLookup
from scorewatch.sources.schemas import DOUBLE, INT, LONG, SCHEMAS, record
from scorewatch.sources.scratch import checkpoint
from scorewatch.spec import PREDICTION, FeatureSpec

MODEL_KEYS = ["fit", "candidate"]
_FIT_STATS_FIELDS = {
    "train_rows": LONG,
    "mean_label": DOUBLE,
    "unexplained_share": DOUBLE,
}


@dataclass(frozen=True)
class LinearFits:
    """Fitted ``weights`` for one model per ``fit`` and ``candidate`` (the penalty's index).

    Each row has an ``input``, its ``weight`` and ``fill``, and its model's fit statistics.
    """

    labelled: DataFrame
    spec: FeatureSpec
    weights: DataFrame

    def terms(self) -> DataFrame:
        """Return the weights with ``feature`` and ``category``, both null for the intercept."""
        categories_df = category_counts(self.labelled, self.spec.categorical).select(
            F.expr(_indicator_id("feature", "category")).alias("input"),
            "feature",
            "category",
        )
        numeric_names = (
            when(is_input, name) for name, is_input in self._numeric_inputs().items()
        )
        joined_df = self.weights.join(categories_df, "input", "left")
        return joined_df.withColumn("feature", coalesce("feature", *numeric_names))

    def models(self) -> DataFrame:
        """Return one row per model in the ``saved_models`` format, with its fit statistics."""
        schema = SCHEMAS["saved_models"]
        is_term = isnotnull("feature")
        is_numeric = isnull("category")
        structs = {
            "fills": when(
                is_term & is_numeric, F.struct("feature", "category", "fill")
            ),
            "terms": when(is_term, F.struct("feature", "category", "weight")),
        }
        arrays = {
            name: sort_array(collect_list(struct)) for name, struct in structs.items()
        }
        arrays["nodes"] = F.array()
        return (
            self.terms()
            .groupBy(*MODEL_KEYS)
            .agg(
                lit(LINEAR).alias("model_type"),
                _max_where("weight", col("input") == solver.ONE).alias("intercept"),
                *(
                    array.cast(schema[name].dataType).alias(name)
                    for name, array in arrays.items()
                ),
                *(F.max(name).alias(name) for name in _FIT_STATS_FIELDS),
            )
        )

    def errors(self, fit_col: str) -> DataFrame:
        """Evaluate all models in one pass, each on the rows whose ``fit_col`` matches its fit.

        ``baseline_rmse`` is the error of predicting the mean label of the model's training rows.
        """
        df = self.labelled.withColumnRenamed(fit_col, "fit")
        contributions = [col("intercept")]
        for name in self.spec.categorical:
            indicator = F.expr(_indicator_id(sql_string_literal(name), f"`{name}`"))
            df = self._indicator_weights.join(df.withColumn("input", indicator), "left")
            df = df.withColumnRenamed("weights", f"{name}_weights")
            contributions.append(zeroifnull(col(f"{name}_weights")[col("candidate")]))
        aggs = {"intercept": _max_where("weight", col("input") == solver.ONE)}
        for name, is_input in self._numeric_inputs().items():
            aggs |= {
                f"{name}_{column}": _max_where(column, is_input)
                for column in ("weight", "fill")
            }
            contributions.append(col(f"{name}_weight") * coalesce(name, f"{name}_fill"))
        aggs |= {name: F.max(name) for name in _FIT_STATS_FIELDS}
        models_df = self.weights.groupBy(*MODEL_KEYS).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        baseline_rmse = sqrt(avg(F.pow(col("mean_label") - col(self.spec.label), 2)))
        metrics = error_summary(self.spec.label, "pair_count", "rmse", "mae")
        return (
            SkewAwareLookup(models_df, ["fit"])
            .join(df)
            .withColumn(PREDICTION, sum(contributions))
            .groupBy(*MODEL_KEYS, "train_rows")
            .agg(baseline_rmse.alias("baseline_rmse"), *metrics)
        )

    @cached_property
    def _indicator_weights(self) -> SkewAwareLookup:
        """Lookup of indicator ``weights`` in candidate order, keyed by fit and input."""
        sorted_weights = sort_array(collect_list(F.struct("candidate", "weight")))
        indicators = self.weights.where(col("input") >= 0).groupBy("fit", "input")
        return SkewAwareLookup(
            indicators.agg(sorted_weights["weight"].alias("weights")), ["fit", "input"]
        )

    def _numeric_inputs(self) -> dict[str, Column]:
        indexed_features = enumerate(self.spec.numeric)
        return {
            name: col("input") == solver.numeric_ids(idx)[0]
            for idx, name in indexed_features
        }


def fit_linear(
    labelled_df: DataFrame,
    spec: FeatureSpec,
    penalties: Sequence[Penalty],
    group_col: str,
    fit_ids: Column,
    max_iter: int = solver.MAX_STEPS,
) -> LinearFits:
    """Fit each penalty to subsets of the groups, learning fill values and categories per subset.

    ``fit_ids`` is an array column, derived from ``group_col``, listing the fits that train on each
    group. A feature that is entirely missing from a subset is imputed with 0 and gets no weight.
    """
    moments_df = (
        grouped_moments(labelled_df, spec, group_col)
        .withColumn("fit", explode(fit_ids))
        .groupBy("fit", "left", "right")
        .agg(F.sum("total").alias("total"))
    )
    num_numeric = len(spec.numeric)
    penalty_params = [(penalty.reg_param, penalty.elastic_net) for penalty in penalties]

    def solve(key: tuple, moments_pdf: pd.DataFrame) -> pd.DataFrame:
        regression = solver.Regression(moments_pdf, num_numeric)
        models = []
        for candidate, penalty in enumerate(penalty_params):
            solution = regression.solve(*penalty, max_iter)
            model = {
                "fit": key[0],
                "candidate": candidate,
                "input": [solver.ONE, *solution.inputs],
                "weight": [solution.intercept, *solution.weights],
                "fill": [1.0, *solution.means],
                "train_rows": round(regression.rows),
                "mean_label": regression.label_mean,
                "unexplained_share": solution.unexplained_share,
            }
            models.append(pd.DataFrame(model))
        return pd.concat(models)

    fit_type = moments_df.schema["fit"].dataType
    schema = record(
        fit=fit_type,
        candidate=INT,
        input=LONG,
        weight=DOUBLE,
        fill=DOUBLE,
        **_FIT_STATS_FIELDS,
    )
    num_partitions = labelled_df.sparkSession.sparkContext.defaultParallelism
    weights_df = (
        moments_df.repartition(num_partitions, "fit")
        .groupBy("fit")
        .applyInPandas(solve, schema)
    )
    return LinearFits(labelled_df, spec, checkpoint(weights_df))


def fit_per_group(
    labelled_df: DataFrame, spec: FeatureSpec, group_col: str, penalty: Penalty
) -> DataFrame:
    """Fit a portable linear model per value of ``group_col`` and report its training error."""
    models_df = fit_linear(
        labelled_df, spec, [penalty], group_col, F.array(group_col)
    ).models()
    baseline_rmse = sqrt(population_variance(spec.label)).alias("baseline_rmse")
    return (
        models_df.join(
            labelled_df.groupBy(group_col).agg(baseline_rmse),
            col("fit").eqNullSafe(col(group_col)),
        )
        .withColumn("rmse", col("baseline_rmse") * sqrt("unexplained_share"))
        .withColumnRenamed("train_rows", "row_count")
        .drop(*MODEL_KEYS, "unexplained_share")
    )


def grouped_moments(
    labelled_df: DataFrame, spec: FeatureSpec, group_col: str
) -> DataFrame:
    """Aggregate the cross-product sums for ``solver.Regression`` by ``group_col``."""
    numeric_exprs = {solver.ONE: "1D", solver.LABEL: f"`{spec.label}`"}
    for position, name in enumerate(spec.numeric):
        value_id, presence_id = solver.numeric_ids(position)
        numeric_exprs |= {
            value_id: f"coalesce(`{name}`, 0D)",
            presence_id: f"if(`{name}` IS NULL, 0D, 1D)",
        }
    sum_cols = {
        pair: f"sum_{idx}"
        for idx, pair in enumerate(combinations_with_replacement(numeric_exprs, 2))
    }
    indicator_ids = {
        name: F.expr(_indicator_id(sql_string_literal(name), f"`{name}`"))
        for name in spec.categorical
    }
    sum_exprs = (
        f"sum({numeric_exprs[a]} * {numeric_exprs[b]}) AS {name}"
        for (a, b), name in sum_cols.items()
    )
    aggregated_df = (
        labelled_df.withColumns(indicator_ids)
        .groupBy(group_col, *indicator_ids)
        .agg(*map(F.expr, sum_exprs))
    )

    # Indicators are constant within a category combination, so their products reuse its sums.
    indicators = [f"`{name}`" for name in indicator_ids]
    count_col = sum_cols[solver.ONE, solver.ONE]
    products = [
        *((f"{a}L", f"{b}L", name) for (a, b), name in sum_cols.items()),
        *(
            (f"{a}L", b, sum_cols[solver.ONE, a])
            for a in numeric_exprs
            for b in indicators
        ),
        *((a, b, count_col) for a, b in combinations_with_replacement(indicators, 2)),
    ]
    stacked = F.expr(f"stack({len(products)}, {', '.join(map(', '.join, products))})")
    return (
        aggregated_df.select(group_col, stacked.alias("left", "right", "total"))
        .dropna(subset=["left", "right"])
        .groupBy(group_col, "left", "right")
        .agg(F.sum("total").alias("total"))
    )


def _indicator_id(feature: str, category: str) -> str:
    """Return SQL for a category's 63-bit indicator ID, which is null for a null category."""
    return f"nvl2({category}, shiftrightunsigned(xxhash64({feature}, {category}), 1), NULL)"


def _max_where(column: str, condition: Column) -> Column:
    return F.max(when(condition, col(column)))
