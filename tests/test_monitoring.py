"""Tests for prediction statistics and the monitoring table."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import SparkRuntimeException

from scorewatch.errors import SchemaError
from scorewatch.jobs.monitoring import append_monitoring, backfill
from scorewatch.operators.monitoring import (
    compute_prediction_stats,
    check_schedule_health,
)
from scorewatch.plans.monitoring_sql import MONITOR_BACKFILL
from scorewatch.sources.tables import open_table
from tests.support import assert_matches_sql, assert_rows_equal, create_df

NOW = datetime(2025, 1, 9, 0, 0, 0, 999_999, timezone.utc)


def test_missing_prediction_column_error_lists_available_columns(spark):
    with pytest.raises(
        SchemaError, match=r"\['prediction'\]; found \['Prediction', 'id'\]"
    ):
        compute_prediction_stats(create_df(spark, "Prediction double, id long", []))


def test_string_predictions_must_be_numeric(spark):
    df = create_df(
        spark, "prediction string", [(" 1 ",), ("3",), ("5e0",), (None,), ("n/a",)]
    )
    assert_rows_equal(compute_prediction_stats(df.limit(4)), [(4, 3.0, 2.0, 1.0, 5.0)])
    with pytest.raises(SparkRuntimeException, match="not a number: n/a"):
        compute_prediction_stats(df).collect()


@pytest.mark.parametrize("location", ["widened_monitoring", "{folder}/monitoring"])
def test_append_monitoring_supports_null_statistics_and_extra_columns(
    spark, store, location
):
    monitoring_table = open_table(
        spark, location.format(folder=store.root), merge_schema=True
    )
    predictions_table = store.table("predictions")
    predictions_table.append(create_df(spark, "prediction double", [(None,)]))
    append_monitoring(monitoring_table, predictions_table, "run", "requests", now=NOW)
    predictions_table.append(create_df(spark, "prediction double", [(2.0,)]))
    append_monitoring(
        monitoring_table, predictions_table, "run", "requests", {"region": "north"}, NOW
    )

    metadata = "2025-01-09T00:00:00Z", "run", "requests", predictions_table.location
    assert_rows_equal(
        monitoring_table.read(),
        [
            (*metadata, 1, None, None, None, None, None),
            (*metadata, 2, 2.0, None, 2.0, 2.0, "north"),
        ],
    )


def test_backfill_is_idempotent(awkward_data, store):
    log_df = awkward_data.read("prediction_log")
    monitoring_table = store.table("monitoring", True)
    for df in (log_df.filter("batch_id < 4"), log_df, log_df):
        backfill(monitoring_table, df)
    assert_matches_sql(monitoring_table.read(), MONITOR_BACKFILL, awkward_data.root)


def test_schedule_health_reports_overdue_runs_and_volume_changes(spark):
    runs = {
        "steady": [(6, 100), (7, 100), (8, 140)],
        "silent": [(1, 100), (2, 100), (3, 100)],
        "shrunk": [(6, 100), (7, 100), (8, 10)],
        "new": [(1, 100)],
    }
    rows = [
        (name, f"2025-01-0{day}T00:00:00Z", row_count)
        for name in runs
        for day, row_count in runs[name]
    ]
    history_df = create_df(
        spark, "pred_table string, timestamp_utc string, row_count long", rows
    )
    schedule_rows = [(name, 0) for name in runs] + [(list(runs)[-1], 1)]
    schedules_df = create_df(
        spark, "pred_table string, interval_seconds long", schedule_rows
    )
    assert_rows_equal(
        check_schedule_health(history_df, schedules_df.limit(0), 3, 0.5, NOW).select(
            "pred_table", "status"
        ),
        zip(runs, ["ok", "overdue", "volume_changed", "skipped"]),
    )
    assert_rows_equal(
        check_schedule_health(history_df, schedules_df, 3, 0.5, NOW).select(
            "pred_table", "status"
        ),
        zip(runs, ["ok", "overdue", "volume_changed", "overdue"]),
    )
