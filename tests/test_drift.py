"""Tests for drift detection edge cases and `assert_no_drift`."""

import pytest

from scorewatch.errors import DriftError
from scorewatch.functions.drift import DriftLimits
from scorewatch.operators.drift import assert_no_drift, check_drift
from tests.support import INF, NAN, create_df

SCHEMA = "timestamp_utc string, run_id string, pred_mean double, pred_stddev double"


def run_drift_check(spark, daily_stats, *drift_args):
    rows = [
        (f"2024-01-0{day}T00:00:00Z", "run", *stats)
        for day, stats in enumerate(daily_stats, 1)
    ]
    return check_drift(create_df(spark, SCHEMA, reversed(rows)), *drift_args).first()


@pytest.mark.parametrize(
    ("figures", "mode", "status"),
    [
        ([], "first", "skipped"),
        ([(8.0, 1.0)], "first", "ok"),
        ([(8.0, 1.0)], "previous", "skipped"),
        ([(8.0, 1.0), (16.0, 1.0), (16.0, 1.0)], "first", "drift_detected"),
        ([(8.0, 1.0), (16.0, 1.0), (16.0, 1.0)], "previous", "ok"),
        ([(0.0, None), (9.0, 9.0)], "first", "ok"),
        ([(NAN, 1.0), (9.0, NAN)], "first", "ok"),
    ],
)
def test_drift_status(spark, figures, mode, status):
    assert run_drift_check(spark, figures, mode).status == status


def test_change_equal_to_threshold_is_not_drift(spark):
    report = run_drift_check(
        spark, [(8.0, 4.0), (9.0, 5.0)], "first", DriftLimits(0.125, 0.25)
    )
    assert (report.status, report.mean_pct_change, report.reasons) == (
        "ok",
        0.125,
        None,
    )
    assert_no_drift(report)


@pytest.mark.parametrize(
    ("latest", "reasons"),
    [
        ((-120.0, 16.0), "mean_pct_change=0.200 exceeds 0.150"),
        ((-100.0, 21.0), "std_pct_change=0.312 exceeds 0.250"),
        (
            (1e6, INF),
            "mean_pct_change=-10001.000 exceeds 0.150, std_pct_change=inf exceeds 0.250",
        ),
    ],
)
def test_assert_no_drift_raises_with_reasons(spark, latest, reasons):
    with pytest.raises(DriftError) as exc_info:
        assert_no_drift(run_drift_check(spark, [(-100.0, 16.0), latest]))
    assert str(exc_info.value) == f"DRIFT DETECTED: {reasons}"


def test_assert_no_drift_accepts_skipped_check(spark):
    report = run_drift_check(spark, [(8.0, 1.0)], "previous")
    assert (report.reasons, report.latest_timestamp) == ("insufficient_history", None)
    assert_no_drift(report)


def test_runs_with_same_timestamp_are_distinct(spark):
    rows = [
        ("2024-01-01T00:00:00Z", "b", 1.0, 1.0),
        ("2024-01-01T00:00:00Z", "a", 2.0, 1.0),
    ]
    report = check_drift(create_df(spark, SCHEMA, rows), "previous").first()
    assert (report.latest_pred_mean, report.baseline_pred_mean) == (1.0, 2.0)


def test_unknown_baseline_mode_raises(spark):
    with pytest.raises(ValueError, match="Unknown baseline mode 'median'"):
        run_drift_check(spark, [], "median")


def test_external_history_does_not_require_run_id(spark):
    schema = SCHEMA.replace("run_id", "their_run")
    rows = [
        ("2024-01-01T00:00:00Z", "b", 1.0, 1.0),
        ("2024-01-01T00:00:00Z", "a", 2.0, 1.0),
    ]
    with pytest.raises(DriftError, match="mean_pct_change=1.000"):
        assert_no_drift(check_drift(create_df(spark, schema, rows)).first())
