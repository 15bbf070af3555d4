"""Streaming jobs that score incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, unix_micros, when

from scorewatch.models.applying import score_by_run
from scorewatch.operators.cleaning import prepare_scoring
from scorewatch.operators.monitoring import build_monitoring_rows, summarize_run
from scorewatch.sources.local import collect_bounded
from scorewatch.sources.schemas import DOUBLE, SCHEMAS, STRING
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PREDICTION, PURCHASES, FeatureSpec
from scorewatch.streaming.job import StreamingJob
from scorewatch.tracking.artifacts import ServingModel, load_models, get_servable_runs
from scorewatch.tracking.runs import RUN_ORDER_COLUMNS

MAX_PUBLISHED_MODELS = 100_000


class RequestScoring(StreamingJob):
    """Scores requests with a fixed model and appends a monitoring row for each micro-batch."""

    def __init__(
        self,
        requests_df: DataFrame,
        folder: str,
        model: ServingModel,
        source_name: str,
        spec: FeatureSpec = PURCHASES,
    ) -> None:
        scored_df = model.score(prepare_scoring(requests_df, spec, ["received_at"]))
        super().__init__(scored_df, folder)
        self.predictions = self._table("predictions", scored_df.schema)
        self.monitoring = self._table("monitoring", SCHEMAS["monitor_history"])
        self._names = model.run_id, source_name, self.predictions.location

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.predictions.append(batch_df, batch_id)
        summary = summarize_run(self.predictions.read_version(batch_id), *self._names)
        self.monitoring.append(build_monitoring_rows(summary), batch_id)

    def read(self) -> DataFrame:
        return self.predictions.read()


class RefreshingScoring(StreamingJob):
    """Scores each request with the latest saved model whose run had ended by its arrival time.

    The store is re-read for every micro-batch, so new models are picked up without a restart.
    Requests received before the first model get a null ``run_id`` and ``prediction``.
    """

    def __init__(
        self,
        requests_df: DataFrame,
        folder: str,
        store: Warehouse,
        spec: FeatureSpec = PURCHASES,
    ) -> None:
        cleaned_df = prepare_scoring(requests_df, spec, ["received_at"])
        super().__init__(cleaned_df, folder)
        schema = (
            cleaned_df.schema.toNullable().add("run_id", STRING).add(PREDICTION, DOUBLE)
        )
        self.predictions = self._table("predictions", schema)
        self._store = store

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_time = unix_micros("received_at")
        min_time, max_time = batch_df.agg(
            F.min(arrival_time), F.max(arrival_time)
        ).first()
        activation_times = (
            {} if min_time is None else self._takeovers(min_time, max_time)
        )
        run_id_cases = [
            when(arrival_time >= active_from, run_id)
            for run_id, active_from in activation_times.items()
        ]
        routed_df = batch_df.withColumn(
            "run_id", coalesce(*run_id_cases, lit(None).cast(STRING))
        )
        models = {
            run_id: loaded.model
            for run_id, loaded in load_models(self._store, activation_times).items()
        }
        self.predictions.append(score_by_run(routed_df, models), batch_id)

    def _takeovers(self, min_time: int, max_time: int) -> dict[str, int]:
        """Map each run that serves during the time range to its activation time, newest first.

        A run that ends at the same time as a newer run, or after it, never serves.
        """
        published_df = (
            get_servable_runs(self._store)
            .filter(unix_micros("end_time") <= max_time)
            .orderBy(*map(desc, RUN_ORDER_COLUMNS))
            .select("run_id", unix_micros("end_time"))
        )
        activation_times: dict[str, int] = {}
        covered_from = max_time + 1
        for run_id, active_from in collect_bounded(
            published_df, MAX_PUBLISHED_MODELS, "saved models"
        ):
            if max(active_from, min_time) < covered_from:
                activation_times[run_id] = covered_from = active_from
        return activation_times

    def read(self) -> DataFrame:
        return self.predictions.read()
