"""Validate each scoring batch before it overwrites a predictions table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from scorewatch.functions.drift import (
    DEFAULT_LIMITS,
    DriftLimits,
    DistributionShift,
    relative_change,
)
from scorewatch.operators.joins import SkewAwareLookup
from scorewatch.operators.monitoring import BATCH_KEYS, summarize_finite_batches
from scorewatch.operators.ordered import get_max_row_per_group
from scorewatch.sources.schemas import DOUBLE, LONG, STRING, record
from scorewatch.sources.versioned import VersionedTable

PUBLISHED = "published"
HELD_EMPTY = "held_empty"
HELD_DRIFT = "held_drift"
_BATCH_STATS_FIELDS = {"batch_id": LONG, "pred_mean": DOUBLE, "pred_stddev": DOUBLE}
_DECISION_FIELDS = {
    **_BATCH_STATS_FIELDS,
    "baseline_batch_id": LONG,
    "status": STRING,
    "reasons": STRING,
}


class BatchPublishing:
    """Stores each table's latest published batch, quarantined batches and decisions in ``folder``.

    Each run commits its decisions first, then writes the quarantine and live tables under the same
    version number. The next run replays those two writes, a no-op unless they were interrupted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, log_schema: StructType
    ) -> None:
        self.decisions = VersionedTable(
            spark, f"{folder}/decisions", record(pred_table=STRING, **_DECISION_FIELDS)
        )
        self.live = VersionedTable(
            spark,
            f"{folder}/live",
            log_schema.toNullable().add("table_key", LONG),
            "table_key",
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            log_schema.toNullable().add("reasons", STRING),
        )

    def publish(self, log: DataFrame, limits: DriftLimits = DEFAULT_LIMITS) -> None:
        """Publish or quarantine each batch in ``log`` that has no decision yet."""
        if self.decisions.exists():
            self.carry_out(log)
        self.decide(log, limits)
        self.carry_out(log)

    def decide(self, log: DataFrame, limits: DriftLimits = DEFAULT_LIMITS) -> None:
        """Evaluate new batches in order, each against its table's latest published batch."""
        decisions = self.decisions.read()
        batch_stats = struct(*_BATCH_STATS_FIELDS)
        new_rows = SkewAwareLookup(decisions.select(*BATCH_KEYS), BATCH_KEYS).join(
            log, "left_anti"
        )
        pending_batches = (
            summarize_finite_batches(new_rows)
            .groupBy("pred_table")
            .agg(sort_array(collect_list(batch_stats)).alias("batches"))
        )
        baselines = _get_latest_published(decisions).select(
            "pred_table", batch_stats.alias("baseline")
        )
        new_decisions = inline(
            _evaluate_batches_in_order(col("batches"), col("baseline"), limits)
        )
        with_baselines = pending_batches.join(baselines, "pred_table", "left")
        self.decisions.append(with_baselines.select("pred_table", new_decisions))

    def carry_out(self, log: DataFrame) -> None:
        """Apply the latest decisions to the quarantine and live tables."""
        version = self.decisions.newest_number()
        decisions = self.decisions.read_version(version)
        rejected = decisions.filter(col("status") != PUBLISHED).select(
            *BATCH_KEYS, "reasons"
        )
        self.quarantine.append(SkewAwareLookup(rejected, BATCH_KEYS).join(log), version)
        published = SkewAwareLookup(
            _get_latest_published(decisions).select(*BATCH_KEYS), BATCH_KEYS
        ).join(log)
        self.live.replace(
            published.withColumn("table_key", xxhash64("pred_table")), version
        )

    def read(self, pred_table: str) -> DataFrame:
        """Return the latest published batch of ``pred_table``."""
        partition = self.live.read().filter(
            col("table_key") == xxhash64(lit(pred_table))
        )
        return partition.drop("table_key")

    def report(self) -> DataFrame:
        """Return each decision with its batch's current live and quarantined row counts."""
        report = self.decisions.read().drop("reasons")
        for count_col, table in {
            "live_rows": self.live,
            "quarantined_rows": self.quarantine,
        }.items():
            counts = table.read().groupBy(*BATCH_KEYS).agg(count("*").alias(count_col))
            report = report.join(counts, list(BATCH_KEYS), "left").fillna(
                0, [count_col]
            )
        return report


def _get_latest_published(decisions: DataFrame) -> DataFrame:
    return get_max_row_per_group(
        decisions.filter(col("status") == PUBLISHED), ["pred_table"], ["batch_id"]
    )


def _evaluate_batches_in_order(
    batches: Column, baseline: Column, limits: DriftLimits
) -> Column:
    """Return the decisions for a table's batches. Only published batches update the baseline."""
    decisions_type = ArrayType(record(**_DECISION_FIELDS))

    def evaluate_batch(acc: Column, batch: Column) -> Column:
        stat_names = ("pred_mean", "pred_stddev")
        shift = DistributionShift(
            *(relative_change(batch[name], acc.baseline[name]) for name in stat_names)
        )
        is_empty = batch.pred_mean.isNull()
        status = when(is_empty, HELD_EMPTY).when(shift.drifted(limits), HELD_DRIFT)
        reasons = when(is_empty, "no usable predictions").otherwise(
            shift.reasons(limits)
        )
        batch_stats = (batch[name] for name in _BATCH_STATS_FIELDS)
        decision = struct(
            *batch_stats, acc.baseline.batch_id, status.otherwise(PUBLISHED), reasons
        )
        return struct(
            when(status.isNull(), batch).otherwise(acc.baseline).alias("baseline"),
            concat(acc.decisions, array(decision).cast(decisions_type)).alias(
                "decisions"
            ),
        )

    initial = struct(
        baseline.alias("baseline"), array().cast(decisions_type).alias("decisions")
    )
    return aggregate(batches, initial, evaluate_batch).decisions
