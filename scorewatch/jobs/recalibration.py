"""Recalibrate logged predictions against actual paid amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorewatch.models.calibration import apply_corrections, learn_corrections
from scorewatch.operators.accuracy import pair_with_outcomes
from scorewatch.operators.monitoring import cast_predictions
from scorewatch.sources.versioned import VersionedTable
from scorewatch.spec import PREDICTION


def recalibrate(log: DataFrame, outcomes: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``corrections`` and ``predictions`` tables in ``folder``; return the latter."""
    corrections, predictions = (
        VersionedTable(log.sparkSession, f"{folder}/{name}")
        for name in ("corrections", "predictions")
    )
    raw_predictions = cast_predictions(log).select(
        "request_id", "batch_id", "run_id", PREDICTION
    )
    corrections.replace(
        learn_corrections(pair_with_outcomes(raw_predictions, outcomes))
    )
    predictions.replace(apply_corrections(raw_predictions, corrections.read()))
    return predictions.read()
