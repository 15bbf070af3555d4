"""Model version aliases, stored as a change log in which each alias's latest row is current."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    stack,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from scorewatch.errors import ModelNotFoundError
from scorewatch.functions.times import parse_utc_timestamp
from scorewatch.operators.joins import salted_join
from scorewatch.operators.ordered import (
    get_max_row_per_group,
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
)
from scorewatch.sources.scratch import checkpoint
from scorewatch.sources.warehouse import Warehouse
from scorewatch.tracking.artifacts import ServingModel, load_model

SERVING_ALIAS = "serving"
VERSION_KEYS = ["model_name", "model_version"]
_ALIAS_KEYS = ["model_name", "alias_name"]
_EPOCH = datetime.fromtimestamp(0, timezone.utc)
_MAX_TIMESTAMP = 2**63 - 1


def get_serving_versions(store: Warehouse) -> DataFrame:
    """Return each model's serving ``model_version`` (nullable) and its ``run_id``, if known."""
    changes_df = store.read_or_empty("model_aliases").filter(
        col("alias_name") == SERVING_ALIAS
    )
    current_df = get_max_row_per_group(
        changes_df, ["model_name"], ["set_at", "change_id"]
    )
    versions_df = store.read_or_empty("model_versions")
    return current_df.join(versions_df, VERSION_KEYS, "left").select(
        *VERSION_KEYS, "run_id"
    )


def load_serving_model(store: Warehouse, model_name: str) -> ServingModel:
    """Load the serving version of a registered model."""
    serving_row = (
        get_serving_versions(store).filter(col("model_name") == model_name).first()
    )
    if serving_row is None or serving_row.run_id is None:
        raise ModelNotFoundError(
            f"No version of {model_name!r} with a known run is serving"
        )
    return load_model(store, serving_row.run_id)


def set_serving_versions(store: Warehouse, versions: Mapping[str, int]) -> None:
    """Point each model's serving alias at the given version, skipping unchanged aliases."""
    current_df = get_serving_versions(store).filter(
        col("model_name").isin(list(versions))
    )
    changed_versions = sorted(
        set(versions.items())
        - set(map(tuple, current_df.select(*VERSION_KEYS).collect()))
    )
    if not changed_versions:
        return
    max_exprs = F.max("change_id"), F.max(unix_micros("set_at"))
    last_id, last_time = (
        store.read_or_empty("model_aliases").agg(*max_exprs).fillna(0).first()
    )
    # Guard against clock skew: this change must sort last even if another writer's clock was ahead.
    set_at = max(datetime.now(timezone.utc), _EPOCH + timedelta(microseconds=last_time))
    records = [
        {
            "change_id": change_id,
            **dict(zip(VERSION_KEYS, version)),
            "alias_name": SERVING_ALIAS,
            "set_at": set_at,
        }
        for change_id, version in enumerate(changed_versions, start=last_id + 1)
    ]
    store.append_records("model_aliases", records)


def build_alias_timeline(
    aliases_df: DataFrame, versions_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return each alias change, excluding no-ops, with its validity period and scoring usage."""
    periods_df = _build_validity_periods(aliases_df.dropDuplicates(["change_id"]))
    periods_df = checkpoint(
        salted_join(
            periods_df,
            versions_df.select(*VERSION_KEYS, "run_id"),
            VERSION_KEYS,
            "left",
        )
    )
    return periods_df.join(
        _compute_period_usage(periods_df, history_df), "change_id", "left"
    ).select(
        "change_id",
        *_ALIAS_KEYS,
        "model_version",
        "previous_version",
        "change_kind",
        "valid_from",
        "valid_to",
        "run_id",
        *(zeroifnull(name).alias(name) for name in ("scoring_runs", "rows_scored")),
    )


def _build_validity_periods(changes_df: DataFrame) -> DataFrame:
    version = col("model_version")
    previous_version = col("previous_version")
    order_columns = ["set_at", "change_id"]
    previous_change = max_before(struct(*order_columns, version))
    effective_changes_df = (
        with_running_aggregates(
            changes_df, _ALIAS_KEYS, order_columns, before=previous_change
        )
        .withColumn("previous_version", col("before.model_version"))
        .filter(~version.eqNullSafe(previous_version))
        .withColumns(
            {"_age": -unix_micros("set_at"), "_rank": bitwise_not("change_id")}
        )
    )
    change_kind = (
        when(version.isNull(), "removed")
        .when(previous_version.isNull(), "set")
        .when(version > previous_version, "promotion")
        .otherwise("rollback")
    )
    periods_df = with_running_aggregates(
        effective_changes_df,
        _ALIAS_KEYS,
        ["_age", "_rank"],
        valid_to=min_before("set_at"),
    )
    return periods_df.withColumns(
        {"change_kind": change_kind, "valid_from": col("set_at")}
    )


def _compute_period_usage(periods_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute each period's usage as its run's cumulative totals at the end minus at the start.

    Both totals come from a single timeline per run, so the cost scales with the sum of the
    period and scoring run counts rather than their product.
    """
    boundaries = stack(
        lit(2),
        *(unix_micros("valid_from"), lit(-1)),
        *(coalesce(unix_micros("valid_to"), lit(_MAX_TIMESTAMP)), lit(1)),
    )
    boundaries_df = periods_df.select(
        "run_id", "change_id", boundaries.alias("time", "sign")
    ).dropna()
    event_time = unix_micros(parse_utc_timestamp("timestamp_utc")).alias("time")
    scoring_events_df = history_df.select(
        "run_id", event_time, "row_count", lit(1).alias("runs")
    ).dropna()
    timeline_df = with_running_aggregates(
        boundaries_df.unionByName(scoring_events_df, allowMissingColumns=True),
        ["run_id"],
        ["time", "runs"],
        scoring_runs=sum_before("runs"),
        rows_scored=sum_before("row_count"),
    )
    totals = (
        F.sum(col("sign") * col(name)).alias(name)
        for name in ("scoring_runs", "rows_scored")
    )
    return timeline_df.dropna(subset="change_id").groupBy("change_id").agg(*totals)
