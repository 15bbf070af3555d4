"""Warm-start boosting from the latest tree model, using the amounts paid for scored requests."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorewatch.errors import ModelNotFoundError, NoUsableDataError
from scorewatch.models.boosting import TreeSettings, prepare_boosting
from scorewatch.models.portable import TREES
from scorewatch.models.trees import boost_until_noise
from scorewatch.operators.accuracy import label_with_outcomes
from scorewatch.operators.cleaning import labelled_rows
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import DOUBLE, INT, LONG, STRING, record
from scorewatch.sources.scratch import cached
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PURCHASES
from scorewatch.tracking.artifacts import (
    ServingModel,
    load_model,
    get_latest_run,
    save_model,
)
from scorewatch.tracking.runs import DEFAULT_EXPERIMENT, log_run

# One in every N requests is held out to validate the added trees.
VALIDATION_FOLDS = 5
_SPLITS = ("train", "validation")
_REPORT_SCHEMA = record(
    old_run_id=STRING,
    **{f"{split}_rows": LONG for split in _SPLITS},
    added_trees=INT,
    **{
        f"{model}_{split}_rmse": DOUBLE for model in ("old", "new") for split in _SPLITS
    },
)


def extend_trees(
    log: DataFrame,
    outcomes: DataFrame,
    model_store: Warehouse,
    store: Warehouse,
    settings: TreeSettings = TreeSettings(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Add trees to the latest tree model in ``model_store``, then log and save it to ``store``.

    The base model's imputation values, intercept and trees are preserved. Returns one row with the
    train and validation RMSE of both models.
    """
    base_model = _load_latest_tree_model(model_store)
    params = {"model_type": TREES, "old_run_id": base_model.run_id, **asdict(settings)}
    is_validation = col("request_id") % VALIDATION_FOLDS == 0
    with cached(
        labelled_rows(label_with_outcomes(log, outcomes), keep=["request_id"])
    ) as df:
        train = df.filter(~is_validation)
        validation = df.filter(is_validation)
        if train.isEmpty():
            raise NoUsableDataError(
                "No scored request with a paid amount to learn from"
            )
        with log_run(store, experiment, params) as run:
            booster = prepare_boosting(
                train, PURCHASES, validation, start=base_model.model
            )
            rounds = boost_until_noise(booster, settings)
            run.metrics = {"added_trees": len(rounds), "validation_rows": 0}
            for split, count, mse in zip(
                _SPLITS, booster.row_counts, booster.start_mse
            ):
                run.metrics[f"{split}_rows"] = int(count)
                run.metrics[f"old_{split}_rmse"] = float(mse) ** 0.5
                run.metrics[f"new_{split}_rmse"] = getattr(rounds[-1], f"{split}_rmse")
            save_model(
                store, run, booster.model(rounds), train.select(*PURCHASES.features)
            )
    return create_local_dataframe(store.spark, [params | run.metrics], _REPORT_SCHEMA)


def _load_latest_tree_model(store: Warehouse) -> ServingModel:
    tree_models = store.read_or_empty("saved_models").filter(col("model_type") == TREES)
    run = get_latest_run(
        store.read_or_empty("training_runs").join(tree_models, "run_id", "left_semi")
    )
    if run is None:
        raise ModelNotFoundError(f"There is no saved tree model in {store.root}")
    return load_model(store, run.run_id)
