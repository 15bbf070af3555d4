"""Training: clean, split, fit, evaluate, log the run, save the model and register it."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from scorewatch.errors import NoUsableDataError
from scorewatch.functions.stats import error_summary
from scorewatch.models.applying import Model
from scorewatch.models.boosting import TreeSettings
from scorewatch.models.linear import LinearSettings, train_linear
from scorewatch.models.portable import LINEAR, TREES
from scorewatch.models.trees import train_gbt
from scorewatch.operators.cleaning import (
    labelled_rows,
    mask_non_finite,
    prepare_training,
)
from scorewatch.operators.sampling import (
    TRAIN,
    VALIDATION,
    parse_row_cap,
    sample_rows,
    hash_split_per_row,
)
from scorewatch.sources.scratch import cached, repartition_if_small
from scorewatch.sources.tables import Table
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PURCHASES, FeatureSpec
from scorewatch.tracking.artifacts import save_model
from scorewatch.tracking.registry import DEFAULT_MODEL_NAME, register_model
from scorewatch.tracking.runs import DEFAULT_EXPERIMENT, log_run, metric, param

logger = logging.getLogger(__name__)

ROW_COUNTS = ("labelled_rows", "dropped_rows", "validation_rows")
METRICS = ("mse", "rmse", "mae", "r2")


@dataclass(frozen=True)
class TrainingSettings:
    """Training and experiment tracking settings. The type of ``model`` selects the algorithm."""

    model: LinearSettings | TreeSettings = field(default_factory=TreeSettings)
    experiment: str = DEFAULT_EXPERIMENT
    model_name: str = DEFAULT_MODEL_NAME
    sample_n: str | int | None = 0
    drop_unlabelled: bool = True
    spec: FeatureSpec = PURCHASES

    def params(self, source: Table) -> dict[str, Any]:
        """Return the parameters to log with a run."""
        return {
            "model_type": LINEAR if isinstance(self.model, LinearSettings) else TREES,
            "train_table": source.location,
            "sample_n": parse_row_cap(self.sample_n) or "full",
            **asdict(self.model),
        }


@dataclass(frozen=True)
class TrainingSplit:
    """Train/validation split of the labelled rows, with only the feature and label columns."""

    train: DataFrame
    validation: DataFrame
    label: str
    labelled_rows: int
    dropped_rows: int
    validation_rows: int

    @property
    def inputs(self) -> DataFrame:
        return self.train.drop(self.label)

    @property
    def counts(self) -> dict[str, int]:
        return {name: getattr(self, name) for name in ROW_COUNTS}


@contextmanager
def training_split(
    source: Table, settings: TrainingSettings
) -> Iterator[TrainingSplit]:
    """Clean, sample and split a training table, keeping it cached until the context exits.

    Each row is assigned to a split by hashing its record ID (or its content, if there is no ID
    column) and its index among duplicates.
    """
    spec = settings.spec
    raw = repartition_if_small(source.read())
    columns = [*spec.features, spec.label]
    id_columns = [name for name in raw.columns if name == spec.record_id]
    cleaned = mask_non_finite(
        prepare_training(raw, spec, id_columns), [*spec.numeric, spec.label]
    )
    with_splits = hash_split_per_row(
        sample_rows(cleaned, settings.sample_n), id_columns or columns
    )

    with cached(with_splits.drop(*id_columns)) as df:
        split = _build_training_split(df, spec.label)
        if split.labelled_rows == 0:
            raise NoUsableDataError(
                f"No row of {source.location} has a usable {spec.label}"
            )
        if split.dropped_rows and not settings.drop_unlabelled:
            raise NoUsableDataError(
                f"{split.dropped_rows} rows have no usable {spec.label}"
            )
        yield split


def _build_training_split(df: DataFrame, label: str) -> TrainingSplit:
    split_col = col("split_name")
    has_label = col(label).isNotNull()
    counts = df.agg(
        count_if(has_label),
        count_if(~has_label),
        count_if(has_label & (split_col == VALIDATION)),
    ).first()
    train, validation = (
        df.filter(has_label & (split_col == name)).drop("split_name")
        for name in (TRAIN, VALIDATION)
    )
    return TrainingSplit(train, validation, label, *counts)


def evaluate(model: Model, labelled: DataFrame, label: str) -> dict[str, float | None]:
    """Compute a model's MSE, RMSE, MAE and R-squared in a single pass."""
    return (
        model.transform(labelled).agg(*error_summary(label, *METRICS)).first().asDict()
    )


def train_job(
    source: Table,
    store: Warehouse,
    settings: TrainingSettings,
    extra_params: Mapping[str, Any] | None = None,
) -> str:
    """Train, log and register a model, and return its run ID."""
    spec = settings.spec
    train_fn = train_linear if isinstance(settings.model, LinearSettings) else train_gbt
    params = {**settings.params(source), **(extra_params or {})}
    with (
        training_split(source, settings) as split,
        log_run(store, settings.experiment, params) as run,
    ):
        model = train_fn(split.train, spec, settings.model)
        run.metrics = split.counts | evaluate(model, split.validation, spec.label)
        save_model(store, run, model, split.inputs)
    version = register_model(store, settings.model_name, run.run_id, run.model_path)
    logger.info(
        "Registered %s version %d with %s", settings.model_name, version, run.metrics
    )
    return run.run_id


def export_job(source: Table, store: Warehouse, settings: TrainingSettings) -> str:
    """Fit trees without a validation split, save them in portable format and return the run ID."""
    labelled = labelled_rows(repartition_if_small(source.read()), settings.spec)
    with (
        cached(sample_rows(labelled, settings.sample_n)) as train,
        log_run(store, settings.experiment, settings.params(source)) as run,
    ):
        model = train_gbt(train, settings.spec, settings.model)
        save_model(store, run, model, train.drop(settings.spec.label))
    return run.run_id


def build_run_report(store: Warehouse, run_id: str) -> DataFrame:
    """Return a one-row summary of a registered run from the run log and model registry."""
    run_filter = col("run_id") == run_id
    versions = (
        store.read_or_empty("model_versions")
        .filter(run_filter)
        .select("run_id", "model_version")
    )
    return (
        store.read_or_empty("training_runs")
        .join(versions, "run_id")
        .select(
            param("model_type"),
            *(metric(name).cast("long").alias(name) for name in ROW_COUNTS),
            *map(metric, METRICS),
            "model_version",
        )
    )
