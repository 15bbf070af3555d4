"""Cleaning, auditing, sampling and splitting the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorewatch.operators import cleaning, quality, sampling
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PURCHASES

SCHEDULED_ROW_CAP = 200_000
TRIAL_ROW_CAP = 1_000


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safely cast numeric training columns and drop ID columns to prevent data leakage."""
    return cleaning.prepare_training(Warehouse(spark, data_dir).read("train_purchases"))


def clean_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select IDs and features from the scoring requests, safely casting numeric columns."""
    return cleaning.prepare_scoring(Warehouse(spark, data_dir).read("score_requests"))


def numeric_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit data loss from safe casts in each numeric column of the training and scoring tables."""
    warehouse = Warehouse(spark, data_dir)
    columns_by_table = {
        "train_purchases": (*PURCHASES.numeric, PURCHASES.label),
        "score_requests": PURCHASES.numeric,
    }
    training_audit, scoring_audit = (
        quality.audit_numeric_casts(warehouse.read(name), columns).select(
            lit(name).alias("table_name"), "*"
        )
        for name, columns in columns_by_table.items()
    )
    return training_audit.unionByName(scoring_audit)


def quarantine_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected training rows separately; return the rejected rows with reasons."""
    warehouse = Warehouse(spark, data_dir)
    workspace = warehouse.workspace()
    accepted, rejected = quality.quarantine(warehouse.read("train_purchases"))
    workspace.table("training").append(accepted)
    workspace.table("quarantine").append(rejected)
    return workspace.read("quarantine").select("record_id", "purchase", "reason")


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw deterministic, unbiased training samples at the scheduled and trial row limits."""
    training = Warehouse(spark, data_dir).read("train_purchases")
    return sampling.draw_nested_samples(
        training.select("record_id", "product_id", "purchase"),
        [SCHEDULED_ROW_CAP, TRIAL_ROW_CAP],
    )


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to the training or validation set using an 80/20 hash split."""
    training = Warehouse(spark, data_dir).read("train_purchases")
    return sampling.hash_split(
        training.select("record_id", "product_id"), ["record_id"]
    )
