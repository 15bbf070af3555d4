"""Drift detection based on changes in mean and standard deviation relative to a baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    format_string,
    isnan,
    lit,
    nullif,
    replace,
    try_divide,
    when,
)

OK = "ok"
DRIFT_DETECTED = "drift_detected"
SKIPPED = "skipped"


@dataclass(frozen=True)
class DriftLimits:
    """Maximum allowed relative changes, as fractions. Pass columns for per-row limits."""

    mean: float | Column = 0.15
    stddev: float | Column = 0.25


DEFAULT_LIMITS = DriftLimits()


def relative_change(current: Column, baseline: Column) -> Column:
    """Return ``(current - baseline) / baseline``, or null if either is null or the baseline is 0."""
    return try_divide(current - baseline, baseline)


def exceeds(change: Column, limit: float | Column) -> Column:
    """Return whether the absolute change is strictly greater than ``limit``.

    Null and NaN yield false. NaN needs an explicit check because Spark sorts it above every number.
    """
    return coalesce(~isnan(change) & (F.abs(change) > limit), lit(False))


@dataclass(frozen=True)
class DistributionShift:
    """Relative changes in mean and standard deviation."""

    mean_change: Column
    std_change: Column

    @classmethod
    def between(cls, current_prefix: str, baseline_prefix: str) -> DistributionShift:
        """Compare the current and baseline ``<prefix>_mean`` and ``<prefix>_stddev`` columns."""
        return cls(
            relative_change(
                F.col(f"{current_prefix}_mean"), F.col(f"{baseline_prefix}_mean")
            ),
            relative_change(
                F.col(f"{current_prefix}_stddev"), F.col(f"{baseline_prefix}_stddev")
            ),
        )

    def columns(self, mean_alias: str, std_alias: str) -> list[Column]:
        """Return both change columns with the given aliases."""
        return [self.mean_change.alias(mean_alias), self.std_change.alias(std_alias)]

    def drifted(self, limits: DriftLimits) -> Column:
        """Return whether either change exceeds its limit. The result is never null."""
        return exceeds(self.mean_change, limits.mean) | exceeds(
            self.std_change, limits.stddev
        )

    def status(self, limits: DriftLimits, skip_if: Column | None = None) -> Column:
        """Return the drift status string. ``skip_if`` marks rows with no baseline as skipped."""
        drift_status = when(self.drifted(limits), DRIFT_DETECTED).otherwise(OK)
        return (
            drift_status
            if skip_if is None
            else when(skip_if, SKIPPED).otherwise(drift_status)
        )

    def reasons(self, limits: DriftLimits) -> Column:
        """Return a message listing the exceeded limits, mean first, or null if there are none."""
        messages = (
            _breach_message("mean_pct_change", self.mean_change, limits.mean),
            _breach_message("std_pct_change", self.std_change, limits.stddev),
        )
        return nullif(concat_ws(", ", *messages), lit(""))


def _breach_message(metric: str, change: Column, limit: float | Column) -> Column:
    format_args = _format_three_decimals(change), _format_three_decimals(lit(limit))
    return when(
        exceeds(change, limit), format_string(f"{metric}=%s exceeds %s", *format_args)
    )


def _format_three_decimals(col: Column) -> Column:
    """Format with half-even rounding and ``inf`` as Python does, unlike Java's ``%.3f``."""
    formatted = call_function("format_number", col, lit("0.000"))
    return replace(formatted, lit("∞"), lit("inf"))
