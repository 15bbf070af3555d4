"""Backtest drift checks over the full run history of each predictions table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from scorewatch.functions.drift import (
    DEFAULT_LIMITS,
    DriftLimits,
    DistributionShift,
    exceeds,
)
from scorewatch.functions.numbers import finite_or_null
from scorewatch.operators.drift import (
    BASELINE_MODES,
    pack_run_struct,
    build_drift_status_columns,
    compute_run_shift,
)
from scorewatch.operators.ordered import (
    count_before,
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
    with_trailing_aggregates,
)
from scorewatch.sources.local import create_local_dataframe


def build_ordered_history(history: DataFrame) -> DataFrame:
    """Return each ``run`` with its per-table ``run_no`` and ``first`` and ``previous`` runs."""
    runs = with_running_aggregates(
        pack_run_struct(history, ["pred_table"]),
        ["pred_table"],
        ["run"],
        earlier_runs=count_before(),
        first=min_before("run"),
        previous=max_before("run"),
    )
    return runs.select(
        "pred_table",
        (col("earlier_runs") + 1).alias("run_no"),
        "run",
        coalesce("first", "run").alias("first"),
        "previous",
    )


def replay_drift_checks(
    history: DataFrame, limits: DriftLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the drift check result as of each run, in both baseline modes."""
    return build_ordered_history(history).select(
        "pred_table",
        "run_no",
        "run.timestamp_utc",
        *build_drift_status_columns("run", limits),
    )


def find_drift_episodes(
    history: DataFrame, limits: DriftLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Group consecutive runs that drift from their table's first run into episodes."""
    is_drifting = col("drifting")
    was_drifting = col("was_drifting")
    episode_runs = (
        build_ordered_history(history)
        .select(
            "pred_table",
            "run_no",
            "run.timestamp_utc",
            compute_run_shift("run", "first").drifted(limits).alias("drifting"),
            compute_run_shift("previous", "first")
            .drifted(limits)
            .alias("was_drifting"),
        )
        .filter(is_drifting | was_drifting)
    )
    # The filter keeps only drifting runs and the recovery run that ends each episode.
    numbered_runs = with_running_aggregates(
        episode_runs,
        ["pred_table"],
        ["run_no"],
        cleared=sum_before((~is_drifting).cast("int")),
    )
    timestamp = col("timestamp_utc")
    return numbered_runs.groupBy(
        "pred_table", (col("cleared") + 1).alias("episode_no")
    ).agg(
        F.min(timestamp).alias("started_at"),
        F.max(when(is_drifting, timestamp)).alias("last_seen_at"),
        count_if(is_drifting).alias("run_count"),
        F.max(when(~is_drifting, timestamp)).alias("cleared_at"),
    )


def count_alerts_by_cause(
    history: DataFrame, limits: DriftLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count each table's run-over-run checks and alerts, split by whether the model changed.

    Alerts with an unchanged model suggest input drift; otherwise the release is the likely cause.
    """
    model_changed = col("run.run_id") != col("previous.run_id")
    is_alert = compute_run_shift("run", "previous").drifted(limits)
    return (
        build_ordered_history(history)
        .groupBy("pred_table")
        .agg(
            count_if(model_changed).alias("model_change_checks"),
            count_if(model_changed & is_alert).alias("model_change_alerts"),
            count_if(~model_changed).alias("same_model_checks"),
            count_if(~model_changed & is_alert).alias("same_model_alerts"),
        )
    )


def check_rolling_drift(
    history: DataFrame, window_size: int, limits: DriftLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Check each run for drift against the average of the preceding ``window_size`` runs."""
    runs = with_trailing_aggregates(
        build_ordered_history(history),
        ["pred_table"],
        "run_no",
        window_size,
        baseline_mean=avg(finite_or_null(col("run.pred_mean"))),
        baseline_stddev=avg(finite_or_null(col("run.pred_stddev"))),
    )
    no_baseline = coalesce("baseline_mean", "baseline_stddev").isNull()
    return runs.select(
        "pred_table",
        "run_no",
        "run.timestamp_utc",
        "baseline_mean",
        "baseline_stddev",
        DistributionShift.between("run.pred", "baseline")
        .status(limits, no_baseline)
        .alias("status"),
    )


def sweep_drift_thresholds(
    history: DataFrame, mean_limits_pct: Sequence[int], std_limits_pct: Sequence[int]
) -> DataFrame:
    """Count the historical checks that would fail for each baseline mode and threshold pair.

    Checks are pre-aggregated by the highest thresholds they exceed, so the threshold grid is
    crossed with a few rows per table instead of the full history.
    """
    checks = []
    for mode in BASELINE_MODES:
        shift = compute_run_shift("run", mode)
        checks.append(
            struct(
                lit(mode).alias("baseline_mode"),
                col(mode).isNotNull().alias("possible"),
                _max_exceeded_threshold(shift.mean_change, mean_limits_pct).alias(
                    "mean_breach"
                ),
                _max_exceeded_threshold(shift.std_change, std_limits_pct).alias(
                    "std_breach"
                ),
            )
        )
    counts = (
        build_ordered_history(history)
        .select("pred_table", inline(array(*checks)))
        .groupBy("pred_table", "baseline_mode", "mean_breach", "std_breach")
        .agg(count_if("possible").alias("checks"))
    )
    zero_count_rows = [{"baseline_mode": mode, "checks": 0} for mode in BASELINE_MODES]
    is_alert = (col("mean_breach") >= col("mean_limit_pct")) | (
        col("std_breach") >= col("std_limit_pct")
    )
    return (
        counts.unionByName(
            create_local_dataframe(
                counts.sparkSession, zero_count_rows, counts.schema.toNullable()
            )
        )
        .withColumn("mean_limit_pct", explode(lit(list(mean_limits_pct))))
        .withColumn("std_limit_pct", explode(lit(list(std_limits_pct))))
        .groupBy("baseline_mode", "mean_limit_pct", "std_limit_pct")
        .agg(
            F.sum("checks").alias("check_count"),
            F.sum(when(is_alert, col("checks")).otherwise(0)).alias("alert_count"),
            count_distinct(when(is_alert, col("pred_table"))).alias("tables_alerted"),
        )
    )


def _max_exceeded_threshold(change: Column, limits_pct: Sequence[int]) -> Column:
    return array_max(
        F.filter(lit(list(limits_pct)), lambda pct: exceeds(change, pct / 100))
    )
