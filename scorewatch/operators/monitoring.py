"""Prediction summary statistics: monitoring table rows and their breakdowns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    raise_error,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType

from scorewatch.functions.drift import OK, SKIPPED, exceeds, relative_change
from scorewatch.functions.numbers import finite_or_null, is_finite, parse_number
from scorewatch.functions.stats import SUMMARY_COLUMNS, prediction_summary
from scorewatch.functions.times import HOUR, micros_between, format_utc_timestamp
from scorewatch.operators.cleaning import mask_non_finite, require_columns
from scorewatch.operators.joins import broadcast_if_small
from scorewatch.spec import PREDICTION

BATCH_KEYS = ("pred_table", "batch_id")
MONITORING_COLUMNS = (
    "timestamp_utc",
    "run_id",
    "test_table",
    "pred_table",
    *SUMMARY_COLUMNS,
)
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def batch_window() -> WindowSpec:
    """Return a per-table window ordered by batch ID, for DataFrames with one row per batch."""
    return Window.partitionBy("pred_table").orderBy("batch_id")


def cast_predictions(df: DataFrame) -> DataFrame:
    """Cast ``prediction`` to double. Unlike with features, a non-numeric string fails the job."""
    require_columns(df, [PREDICTION])
    value = col(PREDICTION)
    if not isinstance(df.schema[PREDICTION].dataType, StringType):
        return df.withColumn(PREDICTION, value.cast("double"))
    parse_error = raise_error(concat(lit("Prediction is not a number: "), value))
    return df.withColumn(
        PREDICTION, when(value.isNotNull(), coalesce(parse_number(value), parse_error))
    )


def filter_finite_predictions(df: DataFrame) -> DataFrame:
    """Return the rows with a finite prediction."""
    return cast_predictions(df).filter(is_finite(PREDICTION))


def compute_prediction_stats(
    predictions: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute the row count, mean, sample standard deviation, minimum and maximum in one pass."""
    return cast_predictions(predictions).groupBy(*by).agg(*prediction_summary())


def compute_stats_by_segment(
    predictions: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Compute prediction statistics for every grouping set in the cube of ``segments``.

    ``rolled_up`` is the grouping ID: one bit per rolled-up column, with the first column as the
    most significant bit.
    """
    rolled_up = grouping_id().cast("int").alias("rolled_up")
    cube = (
        cast_predictions(predictions)
        .cube(*segments)
        .agg(rolled_up, *prediction_summary())
    )
    return cube.select("rolled_up", *segments, *SUMMARY_COLUMNS)


def summarize_run(
    predictions: DataFrame, run_id: str, test_table: str, pred_table: str
) -> DataFrame:
    """Return a scoring run's statistics with its model run ID and input and output table names."""
    metadata = {"run_id": run_id, "test_table": test_table, "pred_table": pred_table}
    return compute_prediction_stats(predictions).withColumns(
        {key: lit(metadata[key]) for key in metadata}
    )


def summarize_batches(prediction_log: DataFrame) -> DataFrame:
    """Return one monitoring row per batch, timestamped with its latest ``scored_at``."""
    return (
        cast_predictions(prediction_log)
        .groupBy(*BATCH_KEYS)
        .agg(
            format_utc_timestamp(F.max("scored_at")).alias("timestamp_utc"),
            F.max("run_id").alias("run_id"),
            F.max("test_table").alias("test_table"),
            *prediction_summary(),
        )
    )


def summarize_finite_batches(prediction_log: DataFrame) -> DataFrame:
    """Like ``summarize_batches``, but treat NaN and infinite predictions as null."""
    return summarize_batches(
        mask_non_finite(cast_predictions(prediction_log), [PREDICTION])
    )


def build_monitoring_rows(
    summaries: DataFrame,
    extra: Mapping[str, object] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Add the job timestamp and any ``extra`` literals or columns to the summaries."""
    extra = extra or {}
    timestamp = format_utc_timestamp(lit(now or datetime.now(timezone.utc)))
    new_columns = {"timestamp_utc": timestamp} | {
        name: lit(value) for name, value in extra.items()
    }
    return summaries.withColumns(new_columns).select(
        *dict.fromkeys([*MONITORING_COLUMNS, *extra])
    )


def compute_monthly_rollup(history: DataFrame) -> DataFrame:
    """Roll up monitoring rows into pooled prediction statistics per table and month.

    The variance is computed around the monthly mean in a second pass, because the one-pass formula
    loses precision when runs are nearly equal.
    """
    month_keys = ["pred_table", "run_month"]
    row_count = col("row_count")
    mean = col("pred_mean")
    runs = history.filter((row_count > 0) & is_finite(mean)).withColumn(
        "run_month", substring("timestamp_utc", 1, len("YYYY-MM"))
    )
    monthly_means = runs.groupBy(*month_keys).agg(
        (F.sum(row_count * mean) / F.sum(row_count)).alias("month_mean")
    )
    ss_within = (row_count - 1) * F.pow(
        zeroifnull(finite_or_null(col("pred_stddev"))), 2
    )
    ss_between = row_count * F.pow(mean - col("month_mean"), 2)
    return (
        runs.join(broadcast_if_small(monthly_means), month_keys)
        .groupBy(*month_keys)
        .agg(
            count("*").alias("run_count"),
            F.sum(row_count).alias("row_count"),
            F.max("month_mean").alias("pred_mean"),
            sqrt(try_divide(F.sum(ss_within + ss_between), F.sum(row_count) - 1)).alias(
                "pred_stddev"
            ),
            F.min(finite_or_null(col("pred_min"))).alias("pred_min"),
            F.max(finite_or_null(col("pred_max"))).alias("pred_max"),
        )
    )


def check_schedule_health(
    history: DataFrame,
    schedules: DataFrame,
    overdue_factor: float,
    max_volume_change: float,
    now: datetime | None = None,
) -> DataFrame:
    """Flag tables whose scoring is overdue or whose latest run had an unusual row count.

    The drift check detects neither, as it needs a run and only looks at prediction values. A table
    is overdue after ``overdue_factor`` times its expected interval: the smallest positive
    ``interval_seconds`` in ``schedules`` for the ``pred_table``, or else the average interval
    between its runs. ``now`` defaults to the time of the latest run across all tables.
    """
    runs = history.withColumn("time", col("timestamp_utc").try_cast("timestamp"))
    reference_time = lit(now) if now else runs.select(F.max("time")).scalar()
    latest = F.max(struct("timestamp_utc", "row_count"))
    prior_run_count = count("*") - 1
    prior_row_count = F.sum("row_count") - latest["row_count"]
    volume_change = relative_change(col("latest_rows"), col("usual_rows"))
    status = (
        when(col("silent_hours") > overdue_factor * col("usual_gap_hours"), "overdue")
        .when(col("run_count") == 1, SKIPPED)
        .when(exceeds(volume_change, max_volume_change), "volume_changed")
        .otherwise(OK)
    )
    hours_covered = micros_between(F.min("time"), F.max("time")) / HOUR
    interval = col("interval_seconds")
    scheduled = (
        schedules.filter(interval > 0)
        .groupBy("pred_table")
        .agg(F.min(interval).alias("plan"))
    )
    return (
        runs.groupBy("pred_table")
        .agg(
            count("*").alias("run_count"),
            latest["timestamp_utc"].alias("latest_timestamp"),
            latest["row_count"].alias("latest_rows"),
            try_divide(prior_row_count, prior_run_count).alias("usual_rows"),
            try_divide(hours_covered, prior_run_count).alias("usual_gap_hours"),
            F.max("time").alias("time"),
        )
        .join(scheduled, "pred_table", "left")
        .withColumn("usual_gap_hours", coalesce(col("plan") / 3600, "usual_gap_hours"))
        .withColumn("silent_hours", micros_between("time", reference_time) / HOUR)
        .withColumn("status", status)
        .drop("time", "plan")
    )


def estimate_distinct_ids(
    prediction_log: DataFrame, id_columns: Mapping[str, str]
) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts of the given ID columns.

    Each ``id_columns`` entry maps a name to a column and produces ``batch_<name>`` and
    ``<name>_so_far``. The log is scanned once; cumulative counts come from merging the per-batch
    HyperLogLog sketches.
    """
    sketches = prediction_log.groupBy(*BATCH_KEYS).agg(
        count("*").alias("row_count"),
        *(
            _distinct_sketch(col(column)).alias(name)
            for name, column in id_columns.items()
        ),
    )
    window = batch_window()
    return sketches.select(
        *BATCH_KEYS,
        "row_count",
        *(
            _estimate_cardinality(col(name)).alias(f"batch_{name}")
            for name in id_columns
        ),
        *(
            _estimate_cardinality(hll_union_agg(name).over(window)).alias(
                f"{name}_so_far"
            )
            for name in id_columns
        ),
    )


def _distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch, hashing values first because it would skip empty strings."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes the estimate independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
