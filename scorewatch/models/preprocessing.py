"""The tree model's preprocessing, persisted as a standalone artifact for downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scorewatch.operators.encoding import (
    assemble_features,
    build_category_dictionary,
    one_hot_encode,
)
from scorewatch.operators.imputing import (
    fill_categorical_columns,
    fill_numeric_columns,
    learn_medians,
    get_modes_from_counts,
)
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import DOUBLE, STRING, record
from scorewatch.spec import FeatureSpec


@dataclass(frozen=True)
class TreePreprocessing:
    """Median and mode imputation plus one-hot encoding, with the dictionary kept as a DataFrame.

    A categorical feature that was always null in training has the mode ``None``.
    """

    medians: Mapping[str, float]
    modes: Mapping[str, str | None]
    dictionary: DataFrame

    @classmethod
    def fit(cls, training: DataFrame, spec: FeatureSpec) -> TreePreprocessing:
        medians = learn_medians(training, spec.numeric)
        dictionary_df = build_category_dictionary(training, spec.categorical)
        return cls(
            medians,
            dict.fromkeys(spec.categorical) | get_modes_from_counts(dictionary_df),
            dictionary_df,
        )

    def save(self, path: str) -> None:
        schema = record(
            **dict.fromkeys(self.modes, STRING), **dict.fromkeys(self.medians, DOUBLE)
        )
        fills_df = create_local_dataframe(
            self.dictionary.sparkSession, [{**self.modes, **self.medians}], schema
        )
        self.dictionary.write.parquet(f"{path}/dictionary")
        fills_df.write.parquet(f"{path}/fills")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreePreprocessing:
        fills_df = spark.read.parquet(f"{path}/fills")
        fill_values = fills_df.first()
        return cls(
            {
                name: fill_values[name]
                for name, dtype in fills_df.dtypes
                if dtype == "double"
            },
            {
                name: fill_values[name]
                for name, dtype in fills_df.dtypes
                if dtype == "string"
            },
            spark.read.parquet(f"{path}/dictionary"),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and encode a cleaned DataFrame, adding ``width``, ``slots`` and ``slot_values``."""
        modes = {name: mode for name, mode in self.modes.items() if mode is not None}
        imputed_df = fill_numeric_columns(
            fill_categorical_columns(df, modes), self.medians
        )
        return assemble_features(
            one_hot_encode(imputed_df, self.dictionary, list(self.modes)),
            list(self.medians),
        )
