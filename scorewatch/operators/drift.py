"""Detect drift by comparing the latest monitoring run with the first or previous run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, when

from scorewatch.errors import DriftError
from scorewatch.functions.drift import (
    DEFAULT_LIMITS,
    DRIFT_DETECTED,
    DriftLimits,
    DistributionShift,
)
from scorewatch.operators.cleaning import require_columns
from scorewatch.operators.ordered import get_top_n_per_group

FIRST = "first"
PREVIOUS = "previous"
BASELINE_MODES = (FIRST, PREVIOUS)
# Timestamps have second precision, so the remaining columns act as tie-breakers.
RUN_ORDER = ("timestamp_utc", "run_id", "pred_mean", "pred_stddev")


def pack_run_struct(history: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Pack each monitoring row into a ``run`` struct that sorts chronologically.

    ``run_id`` is optional because externally produced histories may not have it.
    """
    order_cols = [
        name for name in RUN_ORDER if name != "run_id" or name in history.columns
    ]
    require_columns(history, [*group_cols, *order_cols])
    return history.select(*group_cols, struct(*order_cols).alias("run"))


def compute_run_shift(current_col: str, baseline_col: str) -> DistributionShift:
    """Compute the prediction distribution shift between two run struct columns."""
    return DistributionShift.between(f"{current_col}.pred", f"{baseline_col}.pred")


def check_baseline_mode(baseline_mode: str) -> str:
    """Validate the baseline mode so a typo cannot silently select the wrong baseline run."""
    if baseline_mode not in BASELINE_MODES:
        raise ValueError(
            f"Unknown baseline mode {baseline_mode!r}; use one of {BASELINE_MODES}"
        )
    return baseline_mode


def get_latest_and_baseline_runs(
    history: DataFrame, baseline_mode: str = FIRST, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``latest`` and ``baseline`` runs for each group, or null where none exists.

    A single run is its own baseline in ``first`` mode and has no baseline in ``previous`` mode.
    """
    check_baseline_mode(baseline_mode)
    runs = pack_run_struct(history, group_cols)
    baseline = F.min("run")
    if baseline_mode == PREVIOUS:
        newest_first = desc("run")
        runs = (
            get_top_n_per_group(runs, group_cols, [newest_first], 2)
            if group_cols
            else runs.orderBy(newest_first).limit(2)
        )
        baseline = when(count("*") == 2, baseline)
    return runs.groupBy(*group_cols).agg(
        F.max("run").alias("latest"), baseline.alias("baseline")
    )


def check_drift(
    history: DataFrame,
    baseline_mode: str = FIRST,
    limits: DriftLimits = DEFAULT_LIMITS,
    pred_table: str | None = None,
) -> DataFrame:
    """Return a single-row drift report for the history, optionally filtered to ``pred_table``."""
    if pred_table is not None:
        history = history.filter(col("pred_table") == pred_table)
    shift = compute_run_shift("latest", "baseline")
    is_skipped = col("baseline").isNull()
    return _mask_incomplete_pairs(
        get_latest_and_baseline_runs(history, baseline_mode)
    ).select(
        shift.status(limits, is_skipped).alias("status"),
        lit(baseline_mode).alias("baseline_mode"),
        *_latest_and_baseline_columns("timestamp_utc", "timestamp"),
        *_latest_and_baseline_columns("pred_mean", "pred_mean"),
        shift.mean_change.alias("mean_pct_change"),
        *_latest_and_baseline_columns("pred_stddev", "pred_stddev"),
        shift.std_change.alias("std_pct_change"),
        when(is_skipped, "insufficient_history")
        .otherwise(shift.reasons(limits))
        .alias("reasons"),
    )


def assert_no_drift(report: Row) -> None:
    """Raise ``DriftError`` if drift was detected. Passing and skipped checks do not raise."""
    if report.status == DRIFT_DETECTED:
        raise DriftError(f"DRIFT DETECTED: {report.reasons}")


def check_drift_by_job(jobs: DataFrame, history: DataFrame) -> DataFrame:
    """Check each scheduled job's table for drift using the job's baseline mode and limits.

    Unknown modes fall back to ``first`` so one misconfigured job cannot block the other checks.
    """
    monitored_history = history.join(jobs, "pred_table", "left_semi")
    first_mode_pairs, previous_mode_pairs = (
        get_latest_and_baseline_runs(
            monitored_history, mode, ["pred_table"]
        ).withColumn("mode_used", lit(mode))
        for mode in BASELINE_MODES
    )
    run_pairs = _mask_incomplete_pairs(
        first_mode_pairs.unionByName(previous_mode_pairs)
    )
    mode_used = when(col("baseline_mode") == PREVIOUS, PREVIOUS).otherwise(FIRST)
    limits = DriftLimits(
        coalesce("max_mean_pct_change", lit(DEFAULT_LIMITS.mean)),
        coalesce("max_std_pct_change", lit(DEFAULT_LIMITS.stddev)),
    )
    shift = compute_run_shift("latest", "baseline")
    return (
        jobs.withColumn("mode_used", mode_used)
        .join(run_pairs, ["pred_table", "mode_used"], "left")
        .select(
            "job_id",
            "pred_table",
            "mode_used",
            *_latest_and_baseline_columns("timestamp_utc", "timestamp"),
            *shift.columns("mean_pct_change", "std_pct_change"),
            shift.status(limits, col("baseline").isNull()).alias("status"),
        )
    )


def build_drift_status_columns(run_col: str, limits: DriftLimits) -> list[Column]:
    """Build change and status columns comparing ``run_col`` with ``first`` and ``previous``."""
    columns = []
    for mode in BASELINE_MODES:
        shift = compute_run_shift(run_col, mode)
        columns += shift.columns(f"{mode}_mean_change", f"{mode}_std_change")
        columns.append(shift.status(limits, col(mode).isNull()).alias(f"{mode}_status"))
    return columns


def _mask_incomplete_pairs(run_pairs: DataFrame) -> DataFrame:
    """Set ``latest`` to null when there is no baseline, so skipped checks report no metrics."""
    return run_pairs.withColumn(
        "latest", when(col("baseline").isNotNull(), col("latest"))
    )


def _latest_and_baseline_columns(field: str, suffix: str) -> list[Column]:
    return [
        col(f"{run_col}.{field}").alias(f"{run_col}_{suffix}")
        for run_col in ("latest", "baseline")
    ]
