"""Streaming jobs that incrementally update monitoring metrics and drift status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, when

from scorewatch.functions.drift import DEFAULT_LIMITS, DriftLimits
from scorewatch.functions.times import utc_hour
from scorewatch.operators.cleaning import require_columns
from scorewatch.operators.drift import (
    PREVIOUS,
    pack_run_struct,
    build_drift_status_columns,
    get_latest_and_baseline_runs,
)
from scorewatch.operators.encoding import CategoryLookup, category_counts
from scorewatch.operators.monitoring import compute_prediction_stats
from scorewatch.operators.ordered import get_max_row_per_group
from scorewatch.operators.quality import compute_request_quality
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.scratch import cached
from scorewatch.spec import PURCHASES, FeatureSpec
from scorewatch.streaming.job import StreamingJob


class HourlyStats(StreamingJob):
    """Aggregates prediction statistics by table and UTC hour, with one small state row per group."""

    output_mode = "update"
    _KEYS = ("pred_table", "hour_start")

    def __init__(self, log_df: DataFrame, folder: str) -> None:
        hourly_df = compute_prediction_stats(
            log_df, ["pred_table", utc_hour("scored_at").alias("hour_start")]
        )
        super().__init__(hourly_df, folder)
        self._hours = self._keyed_table(
            "hours", hourly_df.schema, self._KEYS, self._most_complete
        )

    def _most_complete(self, hourly_df: DataFrame) -> DataFrame:
        return get_max_row_per_group(hourly_df, self._KEYS, ["row_count"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the batch is consumed, so force it even for a skipped replay.
        with cached(batch_df) as updates_df:
            updates_df.count()
            self._hours.merge(updates_df, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()


class DriftState(StreamingJob):
    """Tracks each table's drift status relative to its first and previous runs.

    The state is just three runs and a run count per table, stored alongside the drift status.
    Each micro-batch is pre-aggregated to the same form before any shuffle.
    """

    def __init__(
        self, history_df: DataFrame, folder: str, limits: DriftLimits = DEFAULT_LIMITS
    ) -> None:
        run = col("run")
        run_states_df = pack_run_struct(history_df, ["pred_table"]).select(
            "pred_table",
            lit(1).cast("long").alias("run_count"),
            run.alias("first"),
            run.alias("latest"),
            when(lit(False), run).alias("previous"),
        )
        super().__init__(run_states_df, folder)
        self._limits = limits
        self._verdicts = self._table("verdicts", self._judge(run_states_df).schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        states_df = batch_df.unionByName(
            self._verdicts.read().select(*batch_df.columns)
        )
        totals_df = states_df.groupBy("pred_table").agg(
            F.sum("run_count").alias("run_count"), F.min("first").alias("first")
        )
        runs = inline(array_compact(array("latest", "previous")))
        recent_runs_df = get_latest_and_baseline_runs(
            states_df.select("pred_table", runs), PREVIOUS, ["pred_table"]
        )
        merged_df = totals_df.join(
            recent_runs_df.withColumnRenamed("baseline", "previous"), "pred_table"
        )
        self._verdicts.replace(self._judge(merged_df), batch_id)

    def _judge(self, states_df: DataFrame) -> DataFrame:
        latest_timestamp = col("latest.timestamp_utc").alias("latest_timestamp")
        return states_df.select(
            "*", latest_timestamp, *build_drift_status_columns("latest", self._limits)
        )

    def read(self) -> DataFrame:
        return self._verdicts.read().drop("first", "latest", "previous")


class InputQuality(StreamingJob):
    """Maintains daily counts of requests that are malformed, late or contain unseen categories."""

    _KEYS = ("test_table", "received_day")

    def __init__(
        self,
        requests_df: DataFrame,
        folder: str,
        train_df: DataFrame,
        spec: FeatureSpec = PURCHASES,
    ) -> None:
        required_columns = ["test_table", "requested_at", "received_at", *spec.features]
        require_columns(requests_df, required_columns)
        super().__init__(requests_df.select(*required_columns), folder)
        self._spec = spec
        counts_df = category_counts(train_df, spec.categorical)
        self._known = CategoryLookup(counts_df, spec.categorical, "row_count")
        empty_df = create_local_dataframe(
            requests_df.sparkSession, [], requests_df.schema
        )
        schema = compute_request_quality(empty_df, self._known, spec).schema
        self._days = self._keyed_table("days", schema, self._KEYS, self._add_up)

    def _add_up(self, daily_df: DataFrame) -> DataFrame:
        count_columns = [name for name in daily_df.columns if name not in self._KEYS]
        return daily_df.groupBy(*self._KEYS).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.merge(
            compute_request_quality(batch_df, self._known, self._spec), batch_id
        )

    def read(self) -> DataFrame:
        return self._days.read()
