"""Accuracy queries that compare logged predictions with actual purchase amounts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from scorewatch.operators import accuracy
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PURCHASES

REPORT_HORIZON_DAYS = (1, 7, 30)
WORST_PRODUCTS = 100
BAND_CONFIDENCE = Fraction(9, 10)
BOOTSTRAP_RESAMPLES = 200


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared over all predictions that have an outcome."""
    return accuracy.regression_metrics(_read_prediction_outcome_pairs(spark, data_dir))


def accuracy_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per batch to track the accuracy of served predictions over time."""
    warehouse = Warehouse(spark, data_dir)
    return accuracy.accuracy_by_batch(
        warehouse.read("prediction_log"), warehouse.read("purchase_outcomes")
    )


def outcome_delay_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's outcome reporting delay, to show when its error metrics are reliable."""
    warehouse = Warehouse(spark, data_dir)
    prediction_log = warehouse.read("prediction_log")
    outcomes = warehouse.read("purchase_outcomes")
    return accuracy.outcome_delay(prediction_log, outcomes, REPORT_HORIZON_DAYS)


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and bias per served model and user segment."""
    return accuracy.accuracy_by_segment(
        _read_prediction_outcome_pairs(spark, data_dir), PURCHASES.categorical
    )


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual purchase amounts per model and prediction decile."""
    return accuracy.calibration_deciles(_read_prediction_outcome_pairs(spark, data_dir))


def worst_predicted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 products that contribute most to the total squared error."""
    return accuracy.worst_products(
        _read_prediction_outcome_pairs(spark, data_dir), WORST_PRODUCTS
    )


def prediction_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-batch coverage of the 90% prediction interval from the previous batch."""
    return accuracy.interval_coverage(
        _read_prediction_outcome_pairs(spark, data_dir), BAND_CONFIDENCE
    )


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's RMSE with a 95% bootstrap confidence interval.

    The interval helps distinguish real differences from noise.
    """
    return accuracy.rmse_interval(
        _read_prediction_outcome_pairs(spark, data_dir), BOOTSTRAP_RESAMPLES
    )


def _read_prediction_outcome_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return accuracy.pair_with_outcomes(
        warehouse.read("prediction_log"), warehouse.read("purchase_outcomes")
    )
