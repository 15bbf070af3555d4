"""Streaming jobs that track actual paid amounts as they are reported, corrected and retracted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode

from scorewatch.functions.numbers import is_finite
from scorewatch.functions.times import HOUR, micros_between, period_number
from scorewatch.operators.accuracy import PAID, newest_outcomes
from scorewatch.operators.cleaning import require_columns
from scorewatch.operators.joins import SkewAwareLookup, two_way_salted_join
from scorewatch.operators.monitoring import filter_finite_predictions
from scorewatch.sources.local import collect_bounded
from scorewatch.sources.schemas import DOUBLE, LONG, record
from scorewatch.sources.scratch import cached, checkpoint
from scorewatch.spec import PREDICTION
from scorewatch.streaming.job import StreamingJob

MAX_PERIODS = 100_000
_PREDICTION_COLUMNS = ("request_id", "batch_id", PREDICTION, "scored_at")
_OUTCOME_COLUMNS = ("request_id", "outcome_id", PAID, "reported_at")
_MATCH_SCHEMA = record(
    request_id=LONG,
    batch_id=LONG,
    outcome_id=LONG,
    prediction=DOUBLE,
    purchase=DOUBLE,
    residual=DOUBLE,
)


class CurrentLabels(StreamingJob):
    """Maintains the latest paid amount for each request.

    Retractions are kept as tombstones and filtered out on read, so that an older, late-arriving
    outcome cannot restore a retracted label.
    """

    def __init__(self, outcomes: DataFrame, folder: str) -> None:
        require_columns(outcomes, _OUTCOME_COLUMNS)
        outcome_events = outcomes.select(*_OUTCOME_COLUMNS)
        super().__init__(outcome_events, folder)
        self._labels = self._keyed_table(
            "labels", outcome_events.schema, ["request_id"], newest_outcomes
        )

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        self._labels.merge(batch_df, epoch_id)

    def read(self) -> DataFrame:
        return self._labels.read().filter(is_finite(PAID))


class OutcomeMatching(StreamingJob):
    """Joins each prediction to the outcomes reported up to ``within_hours`` after it.

    Either side may be arbitrarily late, so a stream-stream join could never evict its state.
    Instead both sides are stored in a table partitioned into periods as long as the match window.
    Each micro-batch scans its own and adjacent periods once, filtering to its own request IDs,
    and executors hold no state.
    """

    def __init__(
        self,
        prediction_log: DataFrame,
        outcomes: DataFrame,
        folder: str,
        within_hours: int = 168,
    ) -> None:
        require_columns(prediction_log, _PREDICTION_COLUMNS)
        require_columns(outcomes, _OUTCOME_COLUMNS)
        self._window = within_hours * HOUR
        prediction_events = filter_finite_predictions(prediction_log).select(
            *_PREDICTION_COLUMNS
        )
        outcome_events = outcomes.filter(is_finite(PAID)).select(*_OUTCOME_COLUMNS)
        events = prediction_events.unionByName(
            outcome_events, allowMissingColumns=True
        ).withColumn(
            "period", period_number(coalesce("scored_at", "reported_at"), self._window)
        )
        super().__init__(events, folder)
        self._events = self._table("events", events.schema, partition_by="period")
        self._matches = self._table("matches", _MATCH_SCHEMA)

    def process(self, batch_df: DataFrame, epoch_id: int) -> None:
        with cached(batch_df) as batch_events:
            stored_events = self._stored_events_of(batch_events)
            stored_outcome_ids = _filter_outcomes(stored_events).select("outcome_id")
            deduplicated_outcomes = (
                _filter_outcomes(batch_events)
                .distinct()
                .join(stored_outcome_ids, "outcome_id", "left_anti")
            )
            with cached(deduplicated_outcomes) as new_outcomes:
                new_predictions = _filter_predictions(batch_events)
                matches = self._match(
                    new_predictions,
                    _filter_outcomes(stored_events).unionByName(new_outcomes),
                )
                late_matches = self._match(
                    _filter_predictions(stored_events), new_outcomes
                )
                # Write matches first: they must be computed before this micro-batch is stored.
                self._matches.append(matches.union(late_matches), epoch_id)
                self._events.append(
                    _cluster_by_period(new_predictions.unionByName(new_outcomes)),
                    epoch_id,
                )
        self._events.fold(_cluster_by_period)

    def _stored_events_of(self, batch_events: DataFrame) -> DataFrame:
        periods = collect_bounded(
            batch_events.select("period").distinct(), MAX_PERIODS, "periods"
        )
        periods_to_scan = {
            period + offset for (period,) in periods for offset in (-1, 0, 1)
        }
        stored_events = self._events.read().filter(col("period").isin(*periods_to_scan))
        request_lookup = SkewAwareLookup(
            batch_events.select("request_id").distinct(), ["request_id"]
        )
        return checkpoint(request_lookup.join(stored_events, "left_semi"))

    def _match(self, predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Join predictions to outcomes within the match window and compute residuals.

        Including the period in the join key limits fan-out for requests with a long history.
        """
        candidate_period = explode(array(col("period") - 1, "period")).alias("period")
        prediction_events = predictions.select(*_PREDICTION_COLUMNS, "period")
        outcome_events = outcomes.select(*_OUTCOME_COLUMNS, candidate_period)
        return (
            two_way_salted_join(
                prediction_events, outcome_events, ["request_id", "period"]
            )
            .filter(micros_between("scored_at", "reported_at").between(0, self._window))
            .withColumn("residual", col(PAID) - col(PREDICTION))
            .select(*_MATCH_SCHEMA.names)
        )

    def read(self) -> DataFrame:
        return self._matches.read()


def _cluster_by_period(events: DataFrame) -> DataFrame:
    """Rebalance by period to avoid small files, and sort partitions by period and request ID."""
    return events.hint("rebalance", "period").sortWithinPartitions(
        "period", "request_id"
    )


def _filter_predictions(events: DataFrame) -> DataFrame:
    return events.filter(col("outcome_id").isNull())


def _filter_outcomes(events: DataFrame) -> DataFrame:
    return events.filter(col("outcome_id").isNotNull())
