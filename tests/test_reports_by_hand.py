"""Tests for evaluation reports, using cases small enough to verify by hand."""

import math
from datetime import timedelta

import pytest

from scorewatch.plans import accuracy, drift, tracking
from tests.awkward import START
from tests.support import append_parquet_file, assert_rows_equal, constant_model


@pytest.mark.parametrize("repeats", [1, 9])
def test_challenger_backtest_deduplicates_logged_requests(spark, store, repeats):
    for table in ("saved_models", "training_runs"):
        append_parquet_file(store.root, table, [constant_model("challenger", 2.0)])
    predictions_by_run = {
        "mixed": [1, 3, 3],
        "always_off": [3, 3],
        "sharp": [0, 1, 0],
        "lone": [9],
    }
    log_rows = [
        {"run_id": run_id, "request_id": request_id, "prediction": prediction}
        for run_id, predictions in predictions_by_run.items()
        for request_id, prediction in enumerate(predictions)
    ]
    append_parquet_file(
        store.root, "prediction_log", log_rows * repeats + log_rows[:1] * repeats
    )
    append_parquet_file(
        store.root,
        "purchase_outcomes",
        [{"request_id": x, "purchase": 0} for x in range(3)],
    )
    # The challenger reduces squared error by -3, 5, 5 for "mixed" and -4, -3, -4 for "sharp".
    assert_rows_equal(
        tracking.challenger_backtest(spark, store.root),
        [
            ("mixed", 3, math.sqrt(19 / 3), 2.0, 7 / 8, "undecided"),
            ("always_off", 2, 3.0, 2.0, None, "challenger_better"),
            ("sharp", 3, math.sqrt(1 / 3), 2.0, -11.0, "served_better"),
            ("lone", 1, 9.0, 2.0, None, "undecided"),
        ],
    )


def test_outcome_delay_counts_only_valid_pairs_and_elapsed_horizons(spark, store):
    batch = {"pred_table": "web", "batch_id": 1, "scored_at": START}
    predictions = enumerate([5.0, 5.0, 5.0, None, 5.0])
    log_rows = [
        batch | {"request_id": request_id, "prediction": amount}
        for request_id, amount in predictions
    ]
    append_parquet_file(store.root, "prediction_log", log_rows)
    # Outcomes: on time, corrected on day 3, retracted on day 8, and one with a null prediction.
    outcome_events = [
        (0, 1, 7.0),
        (1, 0, 7.0),
        (1, 3, 8.0),
        (2, 0, 7.0),
        (2, 8, None),
        (3, 0, 7.0),
    ]
    outcomes = [
        {
            "request_id": request_id,
            "reported_at": START + timedelta(days=days),
            "purchase": amount,
        }
        for request_id, days, amount in outcome_events
    ]
    append_parquet_file(store.root, "purchase_outcomes", outcomes)
    report_df = accuracy.outcome_delay_by_batch(spark, store.root)
    assert_rows_equal(report_df, [("web", 1, 5, 0.2, 0.4, None, 0.8, 0.4)])


def test_drift_alerts_are_grouped_by_model_change(spark, store):
    runs = [
        ("a", 100.0),
        ("a", 101.0),
        ("b", 150.0),
        ("b", 75.0),
        ("c", 75.0),
        ("c", 75.0),
    ]
    history = [
        {
            "pred_table": "web",
            "timestamp_utc": str(i),
            "run_id": run_id,
            "pred_mean": mean,
        }
        for i, (run_id, mean) in enumerate(runs)
    ]
    append_parquet_file(store.root, "monitor_history", history)
    assert_rows_equal(
        drift.drift_by_model_change(spark, store.root), [("web", 2, 1, 3, 1)]
    )
