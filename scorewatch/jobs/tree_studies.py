"""Tuning experiments for gradient-boosted trees, each using a single train/validation split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from scorewatch.jobs.training import TrainingSettings, evaluate, training_split
from scorewatch.models.boosting import prepare_boosting
from scorewatch.models.trees import (
    boost_until_noise,
    boost_with_early_stopping,
    train_gbt,
)
from scorewatch.operators.sampling import sample_rows
from scorewatch.session import run_concurrently
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, record
from scorewatch.sources.scratch import cached
from scorewatch.sources.tables import Table
from scorewatch.sources.warehouse import Warehouse
from scorewatch.tracking.artifacts import save_model
from scorewatch.tracking.runs import log_run, log_runs

_RMSE_FIELDS = {"train_rmse": DOUBLE, "validation_rmse": DOUBLE, "is_best": BOOLEAN}
_ROUND_REPORT_SCHEMA = record(round_no=INT, validation_rows=LONG, **_RMSE_FIELDS)
_DEPTH_REPORT_SCHEMA = record(
    max_depth=INT, labelled_rows=LONG, validation_rows=LONG, **_RMSE_FIELDS
)
_LEARNING_CURVE_SCHEMA = record(
    sample_n=INT,
    labelled_rows=LONG,
    train_rows=LONG,
    validation_rows=LONG,
    rmse=DOUBLE,
    r2=DOUBLE,
)


def early_stopping(
    source: Table, store: Warehouse, settings: TrainingSettings, patience: int
) -> DataFrame:
    """Train with early stopping, save the best model and return train/validation RMSE per round."""
    params = {**settings.params(source), "patience": patience}
    with (
        training_split(source, settings) as split,
        log_run(store, settings.experiment, params) as run,
    ):
        booster = prepare_boosting(split.train, settings.spec, split.validation)
        rounds, best = boost_with_early_stopping(booster, settings.model, patience)
        run.metrics = {
            **split.counts,
            "rmse": rounds[best - 1].validation_rmse,
            "best_round": best,
        }
        save_model(store, run, booster.model(rounds[:best]), split.inputs)
    records = [
        {
            **split.counts,
            **result._asdict(),
            "round_no": round_no,
            "is_best": round_no == best,
        }
        for round_no, result in enumerate(rounds, start=1)
    ]
    return create_local_dataframe(store.spark, records, _ROUND_REPORT_SCHEMA)


def tune_depth(
    source: Table, store: Warehouse, settings: TrainingSettings, depths: Sequence[int]
) -> DataFrame:
    """Fit and log one run per depth, and save the model with the lowest validation RMSE.

    Every depth trains for all rounds, so different stopping points do not affect the comparison.
    """
    variants = [
        replace(settings.model, max_depth=depth, least_signal=0.0) for depth in depths
    ]
    params = [replace(settings, model=variant).params(source) for variant in variants]
    with (
        training_split(source, settings) as split,
        log_runs(store, settings.experiment, params) as runs,
    ):
        booster = prepare_boosting(split.train, settings.spec, split.validation)
        tasks = (partial(boost_until_noise, booster, variant) for variant in variants)
        fit_results = run_concurrently(store.spark, *tasks)
        for run, (*_, last_round) in zip(runs, fit_results):
            metrics = {
                "train_rmse": last_round.train_rmse,
                "rmse": last_round.validation_rmse,
            }
            run.metrics = split.counts | metrics
        best_idx = min(
            range(len(depths)), key=lambda i: (runs[i].metrics["rmse"], depths[i])
        )
        save_model(
            store, runs[best_idx], booster.model(fit_results[best_idx]), split.inputs
        )
    records = [
        {
            **split.counts,
            **rounds[-1]._asdict(),
            "max_depth": depths[i],
            "is_best": i == best_idx,
        }
        for i, rounds in enumerate(fit_results)
    ]
    return create_local_dataframe(store.spark, records, _DEPTH_REPORT_SCHEMA)


def learning_curve(
    source: Table, store: Warehouse, settings: TrainingSettings, row_caps: Sequence[int]
) -> DataFrame:
    """Fit and log one run per training set size in ``row_caps``, where 0 means all rows."""
    params = [
        {**settings.params(source), "sample_n": cap or "full"} for cap in row_caps
    ]
    with (
        training_split(source, settings) as split,
        log_runs(store, settings.experiment, params) as runs,
    ):
        train_count = split.labelled_rows - split.validation_rows
        sizes = [min(cap or train_count, train_count) for cap in row_caps]

        def fit_and_evaluate(size: int) -> dict[str, float | None]:
            if size == train_count:
                model = train_gbt(split.train, settings.spec, settings.model)
            else:
                with cached(sample_rows(split.train, size)) as sample:
                    model = train_gbt(sample, settings.spec, settings.model)
            return evaluate(model, split.validation, settings.spec.label)

        # Caps that resolve to the same sample size share a single fit.
        tasks = {size: partial(fit_and_evaluate, size) for size in sizes}
        metrics_by_size = dict(
            zip(tasks, run_concurrently(store.spark, *tasks.values()))
        )
        for run, size in zip(runs, sizes):
            run.metrics = {**split.counts, "train_rows": size, **metrics_by_size[size]}
    records = [{**run.metrics, "sample_n": cap} for cap, run in zip(row_caps, runs)]
    return create_local_dataframe(store.spark, records, _LEARNING_CURVE_SCHEMA)
