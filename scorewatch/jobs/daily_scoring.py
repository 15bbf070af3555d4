"""Resumable daily scoring, partitioned by request arrival date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from scorewatch.functions.drift import DEFAULT_LIMITS, DriftLimits, DistributionShift
from scorewatch.functions.times import utc_day
from scorewatch.operators.cleaning import prepare_scoring
from scorewatch.operators.monitoring import compute_prediction_stats
from scorewatch.sources.local import collect_bounded
from scorewatch.sources.schemas import DATE, STRING, SUMMARY_FIELDS, record
from scorewatch.sources.versioned import VersionedTable
from scorewatch.spec import PURCHASES, FeatureSpec
from scorewatch.tracking.artifacts import ServingModel

MAX_DAYS = 100_000
_DAY = "score_day"


class DailyScoring:
    """Writes predictions partitioned by UTC day, and one monitoring row per day, to ``folder``.

    The monitoring row is written after the predictions and marks the day as complete.
    Completed days are not reprocessed, so callers must only pass requests for days that have ended.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: ServingModel,
        spec: FeatureSpec = PURCHASES,
    ) -> None:
        self.predictions = VersionedTable(
            spark, f"{folder}/predictions", partition_by=_DAY
        )
        self.monitoring = VersionedTable(
            spark,
            f"{folder}/monitoring",
            record(score_day=DATE, run_id=STRING, **SUMMARY_FIELDS),
        )
        self._model, self._spec = model, spec

    def catch_up(self, requests_df: DataFrame, days_per_pass: int = 31) -> None:
        """Process pending days in batches, oldest first. An interruption loses at most one batch."""
        days = self.open_days(requests_df)
        for start in range(0, len(days), days_per_pass):
            self.write_predictions(requests_df, days[start : start + days_per_pass])
            self.record(days[start : start + days_per_pass])

    def open_days(self, requests_df: DataFrame) -> list[date]:
        """Return the days that have requests but no monitoring row."""
        days_df = requests_df.select(utc_day("received_at").alias(_DAY)).distinct()
        pending_df = days_df.join(self.monitoring.read(), _DAY, "left_anti")
        return sorted(
            day for (day,) in collect_bounded(pending_df, MAX_DAYS, "days to score")
        )

    def write_predictions(self, requests_df: DataFrame, days: Sequence[date]) -> None:
        """Score the requests for ``days`` and overwrite only those partitions."""
        # Filter on the raw timestamp column so predicate pushdown can skip other days' files.
        in_range = col("received_at").between(
            datetime.combine(min(days), time.min, timezone.utc),
            datetime.combine(max(days), time.max, timezone.utc),
        )
        scoring_df = (
            prepare_scoring(requests_df, self._spec, ["received_at"])
            .withColumn(_DAY, utc_day("received_at"))
            .filter(in_range & col(_DAY).isin(*days))
        )
        self.predictions.replace(self._model.score(scoring_df))

    def record(self, days: Sequence[date]) -> None:
        """Append any missing monitoring rows for ``days``, computed from the stored predictions."""
        predictions_df = self.predictions.read().filter(col(_DAY).isin(*days))
        stats_df = compute_prediction_stats(predictions_df, [_DAY, "run_id"])
        self.monitoring.append(stats_df.join(self.monitoring.read(), _DAY, "left_anti"))

    def report(self, limits: DriftLimits = DEFAULT_LIMITS) -> DataFrame:
        """Return daily monitoring rows with a drift status, using the first day as the baseline."""
        monitoring_df = self.monitoring.read()
        baseline = monitoring_df.select(
            F.min(struct(_DAY, "pred_mean", "pred_stddev"))
        ).scalar()
        return (
            monitoring_df.withColumn("first", baseline)
            .withColumn(
                "status", DistributionShift.between("pred", "first.pred").status(limits)
            )
            .drop("first")
        )
