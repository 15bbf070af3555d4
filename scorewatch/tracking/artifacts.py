"""Save model artifacts, and look up and load models for serving.

A Spark ML pipeline is saved in the store's ``runs/<run_id>`` directory. A portable model is saved
as a row in ``saved_models`` or, once archived, in ``archived_models``. In both cases the run
directory holds the signature and input examples. All lookups here support both formats.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, desc, lit, struct

from scorewatch.errors import ModelNotFoundError
from scorewatch.models.applying import MODELS_PER_PASS, Model
from scorewatch.models.portable import PortableModel
from scorewatch.sources import files
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PREDICTION
from scorewatch.tracking.runs import (
    RUN_ORDER_COLUMNS,
    Run,
    find_experiment,
    has_model,
    param,
)
from scorewatch.tracking.signature import (
    SIGNATURE_SCHEMA,
    TrainingInput,
    check_schema,
    infer_signature,
)

_SAVED_AS_PARAM = "saved_as"
_PIPELINE_FORMAT = "spark_pipeline"


@dataclass(frozen=True)
class ServingModel:
    """A loaded pipeline or portable model, with its run ID and input signature."""

    run_id: str
    model: Model
    signature: Mapping[str, str]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``run_id`` to cleaned rows, leaving input columns unchanged."""
        check_schema(df, self.signature)
        scored_df = self.model.transform(df.withColumn("_row", struct("*")))
        return scored_df.select("_row.*", PREDICTION, lit(self.run_id).alias("run_id"))


def save_model(store: Warehouse, run: Run, model: Model, inputs: DataFrame) -> None:
    """Save a model under its run, with its signature and a few example rows of ``inputs``."""
    save_signature(store, run.run_id, model, TrainingInput.of(inputs))
    if isinstance(model, PortableModel):
        store.append_records(
            "saved_models", [{"run_id": run.run_id, **model.as_record()}]
        )
        run.model_path = f"saved_models/{run.run_id}"
    else:
        run.model_path = f"runs/{run.run_id}/model"
        model.save(store.path(run.model_path))
        run.params[_SAVED_AS_PARAM] = _PIPELINE_FORMAT
    run.signature = infer_signature(inputs)


def save_signature(
    store: Warehouse, run_id: str, model: Model, inputs: TrainingInput
) -> None:
    """Write a model's input/output signature and example rows to its run directory."""
    run_dir = store.path(f"runs/{files.escape_path_name(run_id)}")
    lines = (
        json.dumps({"run_id": run_id, **column}) for column in inputs.signature(model)
    )
    files.create_file(store.spark, f"{run_dir}/signature.jsonl", "\n".join(lines))
    inputs.examples.write.parquet(f"{run_dir}/input_example")


def read_signatures(store: Warehouse) -> DataFrame:
    """Read all stored model signatures, with one row per input or output column."""
    pattern = store.path("runs/*/signature.jsonl")
    if not files.glob(store.spark, pattern):
        return create_local_dataframe(store.spark, [], SIGNATURE_SCHEMA)
    return store.spark.read.json(pattern, SIGNATURE_SCHEMA)


def get_servable_runs(store: Warehouse) -> DataFrame:
    """Return the logged runs that have a saved model, with a ``portable`` flag."""
    portable_df = store.read_or_empty("saved_models").select(
        "run_id", lit(True).alias("portable")
    )
    runs_df = store.read_or_empty("training_runs").join(portable_df, "run_id", "left")
    return runs_df.filter(col("portable") | _has_pipeline())


def get_latest_servable_run(store: Warehouse, experiment: str) -> Row:
    """Return the experiment's latest run with a loadable model, so failures don't break serving."""
    experiment_id = find_experiment(store, experiment)
    if experiment_id is None:
        raise ModelNotFoundError(f"There is no experiment {experiment!r}")
    latest_run = get_latest_run(
        get_servable_runs(store).filter(col("experiment_id") == experiment_id)
    )
    if latest_run is None:
        raise ModelNotFoundError(f"No run of experiment {experiment!r} has a model")
    return latest_run


def get_latest_run(runs_df: DataFrame) -> Row | None:
    return runs_df.orderBy(*map(desc, RUN_ORDER_COLUMNS)).first()


def load_latest_model(store: Warehouse) -> ServingModel:
    """Load the model of the latest servable run across all experiments."""
    latest_run = get_latest_run(get_servable_runs(store))
    if latest_run is None:
        raise ModelNotFoundError(f"There is no saved model in {store.root}")
    return load_model(store, latest_run.run_id)


def load_model(store: Warehouse, run_id: str) -> ServingModel:
    """Load the stored model for a single run."""
    models = load_models(store, [run_id])
    if not models:
        raise ModelNotFoundError(f"Run {run_id} has no stored model")
    return models[run_id]


def load_models(store: Warehouse, run_ids: Collection[str]) -> dict[str, ServingModel]:
    """Load models by run ID, preferring saved over archived ones. Skip runs without a model."""
    models: dict[str, ServingModel] = {}
    for table in ("saved_models", "archived_models"):
        for row in _collect_run_rows(store, table, set(run_ids) - models.keys()):
            model = PortableModel.from_row(row)
            models[row.run_id] = ServingModel(row.run_id, model, model.signature)
    for run in _collect_run_rows(
        store, "training_runs", set(run_ids) - models.keys(), _has_pipeline()
    ):
        pipeline = PipelineModel.load(store.path(run.model_path))
        models[run.run_id] = ServingModel(run.run_id, pipeline, dict(run.signature))
    return models


def iter_model_batches(
    store: Warehouse, runs_df: DataFrame
) -> Iterator[dict[str, Model]]:
    """Yield the stored models for ``runs_df`` in batches of at most ``MODELS_PER_PASS``."""
    run_ids = (
        run_id for (run_id,) in runs_df.select("run_id").distinct().toLocalIterator()
    )
    while batch := list(islice(run_ids, MODELS_PER_PASS)):
        yield {
            run_id: loaded.model for run_id, loaded in load_models(store, batch).items()
        }


def get_saved_run_ids(store: Warehouse) -> DataFrame:
    """Return the ``run_id`` of every model that is saved and not archived."""
    pipeline_runs_df = store.read_or_empty("training_runs").filter(_has_pipeline())
    return (
        store.read_or_empty("saved_models")
        .select("run_id")
        .union(pipeline_runs_df.select("run_id"))
    )


def _collect_run_rows(
    store: Warehouse, table: str, run_ids: set[str], condition: Column | bool = True
) -> list[Row]:
    if not run_ids:
        return []
    return (
        store.read_or_empty(table)
        .filter(col("run_id").isin(*run_ids) & condition)
        .collect()
    )


def _has_pipeline() -> Column:
    return has_model() & (param(_SAVED_AS_PARAM) == _PIPELINE_FORMAT)
