"""Serving lookups of logged predictions by user and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from scorewatch.operators.joins import SkewAwareLookup
from scorewatch.operators.monitoring import filter_finite_predictions
from scorewatch.operators.ordered import max_before, sum_before, with_running_aggregates
from scorewatch.spec import PREDICTION

USER_PRODUCT_KEYS = ("user_id", "product_id")


def select_servable_predictions(prediction_log: DataFrame) -> DataFrame:
    """Select finite predictions with non-null keys, in the current predictions table's schema."""
    return (
        filter_finite_predictions(prediction_log)
        .dropna(subset=list(USER_PRODUCT_KEYS))
        .select(*USER_PRODUCT_KEYS, PREDICTION, "scored_at", "batch_id", "request_id")
        .withColumn("first_scored_at", col("scored_at"))
    )


def current_predictions(candidates: DataFrame) -> DataFrame:
    """Return the latest servable prediction and first scoring time for each user-product pair.

    The output is also valid input, so merging loads is idempotent and order-independent.
    """
    latest = F.max(struct("scored_at", "batch_id", "request_id", PREDICTION))
    return (
        candidates.groupBy(*USER_PRODUCT_KEYS)
        .agg(latest.alias("newest"), F.min("first_scored_at").alias("first_scored_at"))
        .select(*USER_PRODUCT_KEYS, "newest.*", "first_scored_at")
        .select(*candidates.columns)
    )


def join_predictions_as_of(requests: DataFrame, prediction_log: DataFrame) -> DataFrame:
    """Join each request to the latest prediction for its user-product pair as of ``received_at``.

    The as-of join unions requests and predictions into one timeline per pair, so its cost scales
    with the sum of their counts rather than the product. Predictions for unrequested pairs and
    requests with a null join key are excluded from the timeline.
    """
    has_join_keys = isnotnull("user_id") & isnotnull("product_id")
    request_events = requests.filter(has_join_keys).select(
        "request_id",
        *USER_PRODUCT_KEYS,
        col("received_at").alias("time"),
        lit(True).alias("is_request"),
    )
    prediction_events = (
        SkewAwareLookup(
            request_events.select(*USER_PRODUCT_KEYS).distinct(), USER_PRODUCT_KEYS
        )
        .join(select_servable_predictions(prediction_log), "left_semi")
        .groupBy(*USER_PRODUCT_KEYS, col("scored_at").alias("time"))
        .agg(count("*").alias("matches"), F.max(PREDICTION).alias(PREDICTION))
        .withColumn("is_request", lit(False))
    )
    candidate = when(
        ~col("is_request"), struct(col("time").alias("scored_at"), PREDICTION)
    )
    timeline = with_running_aggregates(
        request_events.unionByName(prediction_events, allowMissingColumns=True),
        USER_PRODUCT_KEYS,
        ["time", "is_request"],
        match_count=sum_before("matches"),
        newest=max_before(candidate),
    )
    matched_df = timeline.filter("is_request").select(
        "request_id",
        *USER_PRODUCT_KEYS,
        "match_count",
        f"newest.{PREDICTION}",
        "newest.scored_at",
    )
    unmatched_df = requests.filter(~has_join_keys).select(
        "request_id", *USER_PRODUCT_KEYS, lit(0).alias("match_count")
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
