"""Model comparison and diagnostics computed by scoring entire tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    first,
    floor,
    lead,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from scorewatch.functions.drift import DEFAULT_LIMITS, DriftLimits, DistributionShift
from scorewatch.functions.literals import sql_double_array
from scorewatch.functions.stats import error_summary, sample_stddev
from scorewatch.models.applying import Model, by_form, with_predictions
from scorewatch.models.portable import LINEAR, PortableModel, Predictor, model_inputs
from scorewatch.operators.accuracy import PAID, pair_with_outcomes
from scorewatch.operators.cleaning import mask_non_finite
from scorewatch.operators.encoding import value_counts
from scorewatch.operators.monitoring import filter_finite_predictions
from scorewatch.operators.sampling import with_random_draw
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import DOUBLE, LONG, STRING, record
from scorewatch.spec import PREDICTION, SEED, FeatureSpec

# Critical z-value for a two-sided test at 95% confidence.
SIGNIFICANT_Z = 1.96
_ROWS_PER_RING = 2_000
_PERMUTED_PREFIX = "_donated_"
_ERROR_METRICS = ("mse", "rmse", "mae", "r2")


def compare_models(
    labelled_df: DataFrame, model_batches: Iterable[Mapping[str, Model]], label_col: str
) -> DataFrame:
    """Compute error metrics for every model on the same rows. Each batch is keyed by run ID."""
    aggs = count("*").alias("row_count"), *error_summary(label_col, *_ERROR_METRICS)
    records = []
    for portable, pipelines in map(by_form, model_batches):
        scored = _score_with_each_model(labelled_df, list(portable.values()))
        by_model = {
            row[0]: row.asDict()
            for row in scored.groupBy("model_no").agg(*aggs).collect()
        }
        for i, (run_id, model) in enumerate(portable.items()):
            metrics = by_model.get(i, {"row_count": 0})
            records.append(
                {"run_id": run_id, "model_type": model.model_type, **metrics}
            )
        for run_id, pipeline in pipelines.items():
            metrics = pipeline.transform(labelled_df).agg(*aggs).first().asDict()
            records.append({"run_id": run_id, "model_type": LINEAR, **metrics})
    base_fields = {"run_id": STRING, "model_type": STRING, "row_count": LONG}
    schema = record(**base_fields, **dict.fromkeys(_ERROR_METRICS, DOUBLE))
    return create_local_dataframe(labelled_df.sparkSession, records, schema)


def _score_with_each_model(df: DataFrame, models: Sequence[PortableModel]) -> DataFrame:
    """Return one row per input row and model, with the model's index and prediction."""
    # Evaluate the trees before exploding by model, so each row is sent to Python only once.
    tree_sums = array(*(Predictor([model]).trees() for model in models))
    return (
        model_inputs(df, models)
        .withColumn("tree_sums", tree_sums.cast("array<double>"))
        # posexplode_outer stops Spark from evaluating the array again to check for emptiness.
        .select("*", posexplode_outer("tree_sums").alias("model_no", "tree_sum"))
        .withColumn(
            PREDICTION, Predictor(models, "model_no").without_trees() + col("tree_sum")
        )
    )


def swap_impact(
    log: DataFrame, model: Model, limits: DriftLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Rescore the log with ``model`` and summarise the prediction shift per table and run."""
    rescored = model.transform(
        filter_finite_predictions(log).withColumnRenamed(PREDICTION, "logged")
    )
    return (
        rescored.groupBy("pred_table", "run_id")
        .agg(
            count("*").alias("row_count"),
            avg("logged").alias("old_mean"),
            sample_stddev("logged").alias("old_stddev"),
            avg(PREDICTION).alias("new_mean"),
            sample_stddev(PREDICTION).alias("new_stddev"),
            avg(F.abs(col(PREDICTION) - col("logged"))).alias("mean_abs_shift"),
        )
        .withColumn("status", DistributionShift.between("new", "old").status(limits))
    )


def evaluate_challenger(
    log: DataFrame, outcomes: DataFrame, challenger: Model
) -> DataFrame:
    """Test whether ``challenger`` predicts the paid amounts better than each served model.

    A request has one paid amount, so it counts as one observation however often it was logged,
    with errors averaged over its distinct predictions. This is a paired test: ``z_score`` is the
    mean reduction in squared error divided by its standard error. If the reduction has zero
    variance, ``z_score`` is null but the sign of the reduction still determines the verdict.
    """
    rescored = challenger.transform(
        filter_finite_predictions(log).withColumnRenamed(PREDICTION, "logged")
    )
    preds = {"served": "logged", "rival": PREDICTION}
    per_request = (
        pair_with_outcomes(
            rescored.select("request_id", "run_id", *preds.values()), outcomes
        )
        .distinct()
        .groupBy("run_id", "request_id")
        .agg(
            *(
                avg(F.pow(col(c) - col(PAID), 2)).alias(name)
                for name, c in preds.items()
            )
        )
    )
    improvement = col("served") - col("rival")
    standard_error = sample_stddev(improvement) / sqrt(count("*"))
    verdict = (
        when(avg(improvement) > SIGNIFICANT_Z * standard_error, "challenger_better")
        .when(avg(improvement) < -SIGNIFICANT_Z * standard_error, "served_better")
        .otherwise("undecided")
    )
    return per_request.groupBy("run_id").agg(
        count("*").alias("request_count"),
        sqrt(avg("served")).alias("served_rmse"),
        sqrt(avg("rival")).alias("challenger_rmse"),
        try_divide(avg(improvement), standard_error).alias("z_score"),
        verdict.alias("verdict"),
    )


def partial_dependence(
    df: DataFrame, model: Model, features: Sequence[str]
) -> DataFrame:
    """For each value of each numeric feature, compute the mean prediction with all rows set to it.

    Each leaf or term is the product of a factor that depends on the feature and one that does not.
    Averaging the latter over the rows gives an exact function of the feature alone, which avoids
    rescoring every row for every value.
    """
    if not isinstance(model, PortableModel):
        return _evaluate_curves(df, _linear_dependence_curves(df, model, features))
    inputs = mask_non_finite(model_inputs(df, [model]), features)
    terms = Predictor([model]).terms()
    mean_exprs = (avg(expr(term)) for term in terms.values())
    row_count, *means = inputs.agg(count("*"), *mean_exprs).first()
    step_functions = _tree_totals(inputs, model, features) if model.nodes else {}

    def build_curve(feature: str) -> Column:
        other_terms = sum(
            mean or 0.0 for name, mean in zip(terms, means) if name != feature
        )
        tree_mean = sum(step_functions.get(feature, ())) / max(row_count, 1)
        return (
            expr(terms.get(feature, "0D")) + model.intercept + other_terms + tree_mean
        )

    return _evaluate_curves(inputs, {name: build_curve(name) for name in features})


def _linear_dependence_curves(
    df: DataFrame, model: Model, features: Sequence[str]
) -> dict[str, Column]:
    """Derive a linear model's partial dependence curves from its mean predictions at 0 and 1."""
    variants = {f"{name}_at_{x}": {name: f"_{x}"} for name in features for x in (0, 1)}
    inputs = df.withColumns({"_0": lit(0.0), "_1": lit(1.0)})
    means = (
        with_predictions(inputs, model, variants)
        .agg(*map(avg, variants))
        .fillna(0)
        .first()
    )
    endpoints = zip(features, means[::2], means[1::2])
    return {name: y0 + (y1 - y0) * col(name) for name, y0, y1 in endpoints}


def _evaluate_curves(df: DataFrame, curves: Mapping[str, Column]) -> DataFrame:
    features = list(curves)
    cases = (when(col("feature") == name, curve) for name, curve in curves.items())
    return (
        value_counts(mask_non_finite(df, features), features)
        .dropna(subset="value")
        .withColumns(dict.fromkeys(features, col("value")))
        .select(
            "feature",
            col("value").alias("feature_value"),
            "row_count",
            coalesce(*cases).alias("mean_prediction"),
        )
    )


def _tree_totals(
    inputs: DataFrame, model: PortableModel, features: Sequence[str]
) -> dict[str, list[Column]]:
    """Return the leaf values summed over all rows, as one step function per feature and forest."""
    curves = [(name, forest) for name in features for forest in model.forests]

    def sum_leaf_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [forest.totals_by_range(batch, name) for name, forest in curves]
            yield pa.record_batch({"curve": range(len(curves)), "totals": totals})

    # Safe to collect: there is one total per model threshold, regardless of table size.
    totals_df = (
        inputs.select(*dict.fromkeys([*features, *model.signature]))
        .mapInArrow(sum_leaf_values, "curve long, totals array<double>")
        .select("curve", posexplode("totals").alias("step", "total"))
        .groupBy("curve", "step")
        .sum("total")
    )
    totals_by_curve = defaultdict(list)
    for curve_idx, _, total in sorted(totals_df.collect()):
        totals_by_curve[curve_idx].append(total)
    steps = defaultdict(list)
    for curve_idx, levels in totals_by_curve.items():
        name, forest = curves[curve_idx]
        steps[name].append(
            _step_function(col(name), forest.thresholds.get(name, []), levels)
        )
    return steps


def _step_function(
    value: Column, thresholds: Sequence[float], levels: Sequence[float]
) -> Column:
    exceeded = F.filter(
        expr(sql_double_array(thresholds)), lambda threshold: threshold < value
    )
    return expr(sql_double_array(levels))[size(exceeded)]


def permutation_importance(
    df: DataFrame, model: Model, spec: FeatureSpec, seed: int = SEED
) -> DataFrame:
    """Compute the increase in RMSE when each feature is permuted across all labelled rows."""
    variants = {"base_rmse": {}} | {
        f"{c}_rmse": {c: _PERMUTED_PREFIX + c} for c in spec.features
    }
    errors = ((col(name) - col(spec.label)).alias(name) for name in variants)
    permuted_df = _with_permuted_columns(
        mask_non_finite(df, spec.numeric), spec.features, seed
    )
    return (
        with_predictions(permuted_df, model, variants)
        .select(*errors)
        .agg(
            count("*").alias("row_count"),
            *(sqrt(avg(col(name) * col(name))).alias(name) for name in variants),
        )
        .toDF("row_count", "base_rmse", *spec.features)
        .unpivot(
            ["row_count", "base_rmse"], list(spec.features), "feature", "shuffled_rmse"
        )
        .select("feature", "row_count", "base_rmse", "shuffled_rmse")
        .withColumn("importance", col("shuffled_rmse") - col("base_rmse"))
    )


def _with_permuted_columns(
    df: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add a randomly permuted copy of ``columns``, using each row's values exactly once.

    Rows are randomly assigned to buckets of bounded size. Each row takes the values of the next
    row in its bucket, wrapping around at the end.
    """
    num_buckets = max(1, df.count() // _ROWS_PER_RING)
    window = Window.partitionBy(floor(col("draw") * num_buckets)).orderBy("draw")
    values = struct(*(col(name).alias(_PERMUTED_PREFIX + name) for name in columns))
    shifted = coalesce(lead(values).over(window), first(values).over(window))
    return (
        with_random_draw(df, seed)
        .withColumn("_donor", shifted)
        .select(*df.columns, "_donor.*")
    )
