"""Feature imputation, encoding, vector assembly and input drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorewatch.models.preprocessing import TreePreprocessing
from scorewatch.operators import cleaning, encoding, hashing, imputing, input_drift
from scorewatch.sources.scratch import new_folder
from scorewatch.sources.warehouse import Warehouse
from scorewatch.spec import PURCHASES

CANDIDATE_HASH_DIMS = (16, 64, 256, 1024, 16384, 262144)
_FILLED = [name + imputing.IMPUTED_SUFFIX for name in PURCHASES.numeric]
_VECTOR = ("width", "slots", "slot_values")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric training features with their means, as the linear model does."""
    training = _read_training_features(spark, data_dir)
    return imputing.impute_mean(training, training, PURCHASES.numeric).select(
        "record_id", *_FILLED
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric request features with exact training medians, as the tree model does."""
    requests = _read_request_features(spark, data_dir)
    training = _read_training_features(spark, data_dir)
    imputed = imputing.impute_median(requests, training, PURCHASES.numeric)
    return imputed.select("request_id", *_FILLED)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categorical request features with the training modes, as the tree model does."""
    requests = _read_request_features(spark, data_dir)
    training = _read_training_features(spark, data_dir)
    imputed = imputing.impute_mode(requests, training, PURCHASES.categorical)
    return imputed.select("request_id", *PURCHASES.categorical)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training category with its one-hot index and row count."""
    return encoding.build_category_dictionary(
        _read_training_features(spark, data_dir), PURCHASES.categorical
    )


def one_hot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode requests using the training dictionary, ignoring unseen categories."""
    dictionary = category_dictionary(spark, data_dir)
    encoded = encoding.one_hot_encode(
        _read_request_features(spark, data_dir), dictionary, PURCHASES.categorical
    )
    return encoded.select("request_id", "width", "slots")


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each training row's categorical features into a sparse vector."""
    hashed = hashing.hash_features(
        _read_training_features(spark, data_dir), PURCHASES.categorical
    )
    return hashed.select("record_id", "slots", "slot_values")


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories and training rows with collisions at each candidate hash dimension."""
    training = _read_training_features(spark, data_dir)
    return hashing.build_collision_report(
        training, PURCHASES.categorical, CANDIDATE_HASH_DIMS
    )


def assemble_linear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the linear model's feature vector for each labelled row.

    Hashed categorical features come first, followed by imputed numeric features.
    """
    raw = Warehouse(spark, data_dir).read("train_purchases")
    labelled = cleaning.labelled_rows(raw, keep=["record_id"])
    imputed = imputing.impute_mean(labelled, labelled, PURCHASES.numeric)
    vectors = encoding.assemble_features(
        hashing.hash_features(imputed, PURCHASES.categorical), _FILLED
    )
    return vectors.select("record_id", *_VECTOR, PURCHASES.label)


def assemble_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each request's tree model feature vector with a saved and reloaded preprocessor."""
    preprocessor_dir = new_folder(spark)
    TreePreprocessing.fit(_read_training_features(spark, data_dir), PURCHASES).save(
        preprocessor_dir
    )
    vectors = TreePreprocessing.load(spark, preprocessor_dir).transform(
        _read_request_features(spark, data_dir)
    )
    return vectors.select("request_id", *_VECTOR)


def numeric_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scoring table's numeric features for mean and stddev drift against training."""
    training = _read_training_features(spark, data_dir)
    requests = _read_request_features(spark, data_dir)
    return input_drift.compute_numeric_drift(training, requests, PURCHASES.numeric)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scoring table's unseen categories and total variation distance from training."""
    training = _read_training_features(spark, data_dir)
    requests = _read_request_features(spark, data_dir)
    return input_drift.compute_category_drift(training, requests, PURCHASES.categorical)


def _read_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Warehouse(spark, data_dir).read("train_purchases")
    return cleaning.select_features(raw, PURCHASES, ["record_id"])


def _read_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Warehouse(spark, data_dir).read("score_requests")
    return cleaning.select_features(raw, PURCHASES, ["request_id", "test_table"])
