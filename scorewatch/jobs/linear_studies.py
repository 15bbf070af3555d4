"""Linear model tuning and evaluation. Each job fits all its models in one pass over the data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
)

from scorewatch.errors import NoUsableDataError
from scorewatch.functions.times import utc_month
from scorewatch.models.linear import Penalty
from scorewatch.models.moments import LinearFits, fit_linear
from scorewatch.models.portable import LINEAR, PortableModel
from scorewatch.models.solver import MAX_STEPS
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import BOOLEAN, DOUBLE, record
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import FeatureSpec
from scorewatch.tracking.artifacts import save_model
from scorewatch.tracking.runs import DEFAULT_EXPERIMENT, log_runs


def regularization_path(
    labelled_df: DataFrame,
    spec: FeatureSpec,
    penalties: Sequence[Penalty],
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return the ``intercept``, ``feature`` and ``feature=value`` coefficients for each penalty."""
    train_df = labelled_df.withColumn("everything", lit(True))
    fits = fit_linear(
        train_df, spec, penalties, "everything", array("everything"), max_steps
    )
    _require_rows(fits)
    param_cols = (
        lit([getattr(penalty, name) for penalty in penalties])[col("candidate")].alias(
            name
        )
        for name in ("elastic_net", "reg_param")
    )
    term = concat_ws("=", coalesce("feature", lit("intercept")), "category")
    return fits.terms().select(*param_cols, term.alias("term"), "weight")


def cross_validate(
    labelled_df: DataFrame,
    spec: FeatureSpec,
    penalties: Sequence[Penalty],
    num_folds: int,
    store: Warehouse,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Cross-validate each penalty, assigning folds by record id.

    Logs one run per penalty and saves the best model, refitted on all rows.
    """
    folds_df = labelled_df.withColumn(
        "fold", pmod(col(spec.record_id), lit(num_folds)).cast("int")
    )
    # Each fit is keyed by its holdout fold. The last fit has no holdout and trains on all rows.
    other_folds = array_remove(lit(list(range(num_folds + 1))), col("fold"))
    params = [
        {"model_type": LINEAR, "folds": num_folds, **asdict(penalty)}
        for penalty in penalties
    ]
    with log_runs(store, experiment, params) as runs:
        fits = fit_linear(folds_df, spec, penalties, "fold", other_folds)
        _require_rows(fits)
        cv_metrics_df = fits.errors("fold").groupBy("candidate").avg("rmse", "mae")
        for candidate, rmse, mae in cv_metrics_df.collect():
            runs[candidate].metrics = {"cv_rmse": rmse, "cv_mae": mae}
        sort_keys = [
            (run.metrics.get("cv_rmse", math.inf), penalty)
            for run, penalty in zip(runs, penalties)
        ]
        best_idx = sort_keys.index(min(sort_keys))
        best_model_df = fits.models().filter(
            (col("fit") == num_folds) & (col("candidate") == best_idx)
        )
        model = PortableModel.from_row(best_model_df.first())
        save_model(store, runs[best_idx], model, labelled_df.select(*spec.features))
    records = [
        {**run.params, **run.metrics, "is_best": run is runs[best_idx]} for run in runs
    ]
    schema = record(
        elastic_net=DOUBLE,
        reg_param=DOUBLE,
        cv_rmse=DOUBLE,
        cv_mae=DOUBLE,
        is_best=BOOLEAN,
    )
    return create_local_dataframe(store.spark, records, schema)


def monthly_backtest(
    labelled_df: DataFrame, spec: FeatureSpec, timestamp_col: str, penalty: Penalty
) -> DataFrame:
    """Run an expanding-window backtest, returning error metrics for each month after the first.

    Each model is trained on all earlier months. ``baseline_rmse`` is the RMSE of always predicting
    the training mean.
    """
    monthly_df = labelled_df.dropna(subset=timestamp_col).withColumn(
        "month", utc_month(timestamp_col)
    )
    months = lit(monthly_df.select(collect_set("month")).first()[0]).cast("array<date>")
    later_months = F.filter(months, lambda test_month: test_month > col("month"))
    metrics_df = fit_linear(monthly_df, spec, [penalty], "month", later_months).errors(
        "month"
    )
    return metrics_df.select(
        col("fit").alias("test_month"),
        "train_rows",
        col("pair_count").alias("test_rows"),
        "baseline_rmse",
        "rmse",
        "mae",
    )


def _require_rows(fits: LinearFits) -> None:
    if fits.weights.isEmpty():
        raise NoUsableDataError("No labelled rows to fit a model to")
