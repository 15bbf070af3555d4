"""Validate, clean and cast raw tables into typed model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from scorewatch.errors import SchemaError
from scorewatch.functions.numbers import finite_or_null, is_finite, parse_number
from scorewatch.spec import PURCHASES, FeatureSpec


def require_columns(rows: DataFrame, required_cols: Sequence[str]) -> None:
    """Raise ``SchemaError`` listing all missing columns (case-sensitive) before any job runs."""
    actual_cols = rows.columns
    if missing_cols := [name for name in required_cols if name not in actual_cols]:
        raise SchemaError(
            f"Missing required columns {missing_cols}; found {actual_cols}"
        )


def clean_cast(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double. Malformed strings become null; NaN and infinities are kept."""
    string_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    }
    return rows.withColumns(
        {
            name: (
                parse_number(col(name))
                if name in string_cols
                else col(name).try_cast("double")
            )
            for name in columns
        }
    )


def select_features(
    rows: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns unchanged, followed by the features cast to string or double."""
    require_columns(rows, [*spec.features, *keep])
    categorical_cols = [col(name).cast("string") for name in spec.categorical]
    return clean_cast(
        rows.select(*keep, *categorical_cols, *spec.numeric), spec.numeric
    )


def prepare_training(
    rows: DataFrame, spec: FeatureSpec = PURCHASES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the features and label. Drop IDs so they cannot leak into a model."""
    cleaned = clean_cast(select_features(rows, spec, [*keep, spec.label]), [spec.label])
    return cleaned.select(*keep, *spec.features, spec.label)


def prepare_scoring(
    rows: DataFrame, spec: FeatureSpec = PURCHASES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select any ID columns present, followed by the ``keep`` columns and the typed features."""
    id_cols = [name for name in spec.ids if name in rows.columns and name not in keep]
    return select_features(rows, spec, [*id_cols, *keep])


def mask_non_finite(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinities with null so missing values have a single representation."""
    return rows.withColumns({name: finite_or_null(col(name)) for name in columns})


def labelled_rows(
    rows: DataFrame, spec: FeatureSpec = PURCHASES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return cleaned training rows with a finite label, setting non-finite features to null."""
    labelled = prepare_training(rows, spec, keep).filter(is_finite(spec.label))
    return mask_non_finite(labelled, spec.numeric)
