"""Factories for streaming jobs on standard warehouse tables, each with its own output directory."""

from __future__ import annotations

from collections.abc import Callable

from scorewatch.sources.warehouse import Warehouse
from scorewatch.streaming.job import StreamingJob
from scorewatch.streaming.monitoring import DriftState, HourlyStats, InputQuality
from scorewatch.streaming.outcomes import CurrentLabels, OutcomeMatching
from scorewatch.streaming.scoring import RefreshingScoring, RequestScoring
from scorewatch.tracking.artifacts import load_latest_model

JobFactory = Callable[[Warehouse, str], StreamingJob]


def request_scoring(data: Warehouse, folder: str) -> RequestScoring:
    source = "score_requests"
    return RequestScoring(data.stream(source), folder, load_latest_model(data), source)


def refreshing_scoring(data: Warehouse, folder: str) -> RefreshingScoring:
    return RefreshingScoring(data.stream("score_requests"), folder, data)


def hourly_stats(data: Warehouse, folder: str) -> HourlyStats:
    return HourlyStats(data.stream("prediction_log"), folder)


def drift_state(data: Warehouse, folder: str) -> DriftState:
    return DriftState(data.stream("monitor_history"), folder)


def input_quality(data: Warehouse, folder: str) -> InputQuality:
    return InputQuality(
        data.stream("score_requests"), folder, data.read("train_purchases")
    )


def outcome_matching(data: Warehouse, folder: str) -> OutcomeMatching:
    return OutcomeMatching(
        data.stream("prediction_log"), data.stream("purchase_outcomes"), folder
    )


def current_labels(data: Warehouse, folder: str) -> CurrentLabels:
    return CurrentLabels(data.stream("purchase_outcomes"), folder)


STREAMS: dict[str, JobFactory] = {
    "request-scoring": request_scoring,
    "refreshing-scoring": refreshing_scoring,
    "hourly-stats": hourly_stats,
    "drift-state": drift_state,
    "input-quality": input_quality,
    "outcome-matching": outcome_matching,
    "current-labels": current_labels,
}
