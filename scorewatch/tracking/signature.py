"""Infer and validate model signatures: the names and types of input and output columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    count_if,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
    zeroifnull,
)

from scorewatch.errors import SchemaError
from scorewatch.models.applying import Model
from scorewatch.operators.cleaning import require_columns
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import BOOLEAN, INT, STRING, record
from scorewatch.spec import PREDICTION

EXAMPLE_ROWS = 5
SIGNATURE_SCHEMA = record(
    run_id=STRING,
    direction=STRING,
    column_no=INT,
    column_name=STRING,
    data_type=STRING,
    is_optional=BOOLEAN,
)


@dataclass(frozen=True)
class TrainingInput:
    """Column metadata and a few example rows from a model's training data."""

    columns: list[dict[str, Any]]
    examples: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> TrainingInput:
        example_rows = [row.asDict() for row in df.take(EXAMPLE_ROWS)]
        examples_df = create_local_dataframe(
            df.sparkSession, example_rows, df.schema
        ).coalesce(1)
        return cls(_build_signature_entries(df, "input"), examples_df)

    def signature(self, model: Model) -> list[dict[str, Any]]:
        """Return the input columns and the output column inferred by scoring the examples."""
        predictions_df = model.transform(self.examples).select(PREDICTION)
        return [*self.columns, *_build_signature_entries(predictions_df, "output")]


def _build_signature_entries(df: DataFrame, direction: str) -> list[dict[str, Any]]:
    """Build one signature entry per column, marking columns that contain nulls as optional."""
    null_counts = df.agg(*(count_if(isnull(name)) for name in df.columns)).first()
    return [
        dict(
            zip(
                SIGNATURE_SCHEMA.names[1:],
                (direction, i + 1, name, dtype, null_counts[i] > 0),
            )
        )
        for i, (name, dtype) in enumerate(infer_signature(df).items())
    ]


def infer_signature(df: DataFrame) -> dict[str, str]:
    """Map each column of ``df`` to its type name, such as string, long or double."""
    return {field.name: field.dataType.typeName() for field in df.schema}


def check_schema(df: DataFrame, signature: Mapping[str, str]) -> None:
    """Raise an error if a signature column is missing from ``df`` or has the wrong type."""
    require_columns(df, list(signature))
    actual_types = infer_signature(df)
    type_mismatches = [
        f"{name} is {actual_types[name]} instead of {expected_type}"
        for name, expected_type in signature.items()
        if actual_types[name] != expected_type
    ]
    if type_mismatches:
        raise SchemaError(
            f"Input does not match the model's signature: {', '.join(type_mismatches)}"
        )


def signature_report(runs_df: DataFrame, input_schema: Mapping[str, str]) -> DataFrame:
    """Report whether ``input_schema`` is compatible with the signature of each run with a model."""
    type_map = map_from_arrays(
        lit(list(input_schema)), lit(list(input_schema.values()))
    )

    def is_missing(entry: Column) -> Column:
        return try_element_at(type_map, entry["feature"]).isNull()

    def has_type_mismatch(entry: Column) -> Column:
        actual_type = try_element_at(type_map, entry["feature"])
        return actual_type.isNotNull() & ~actual_type.eqNullSafe(entry["data_type"])

    missing_count, mismatch_count = (
        zeroifnull(array_size(F.filter("signature", predicate)))
        for predicate in (is_missing, has_type_mismatch)
    )
    compatibility = (
        when(zeroifnull(array_size("signature")) == 0, "no_signature")
        .when(missing_count + mismatch_count == 0, "compatible")
        .otherwise("incompatible")
    )
    return runs_df.dropna(subset="model_path").select(
        "run_id",
        missing_count.alias("missing_count"),
        mismatch_count.alias("mistyped_count"),
        compatibility.alias("verdict"),
    )
