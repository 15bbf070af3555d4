"""Helpers for building test data and comparing results."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewatch.models.portable import PortableModel
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import SCHEMAS
from scorewatch.sources.warehouse import Warehouse

NAN = math.nan
INF = math.inf


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def append_parquet_file(
    data_dir: Path | str, table_name: str, records: Sequence[Mapping]
) -> None:
    """Append one Parquet file to a standard warehouse table in ``data_dir``."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(records), to_arrow_schema(SCHEMAS[table_name])
    )
    # Write then rename atomically so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def saved_models(warehouse: Warehouse) -> dict[str, PortableModel]:
    return {
        row.run_id: PortableModel.from_row(row)
        for row in warehouse.read("saved_models").collect()
    }


def constant_model(run_id: str, prediction: float) -> dict:
    """Build a ``saved_models`` row for a model that always returns ``prediction``."""
    empty_fields = dict.fromkeys(["fills", "terms", "nodes"], [])
    return {
        "run_id": run_id,
        "model_type": "linear",
        "intercept": prediction,
        **empty_fields,
    }


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL query in DuckDB over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by a key that tolerates floating-point error."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted(map(tuple, rows), key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, within float tolerance and treating NaNs as equal."""
    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _is_close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: Path | str) -> None:
    expected = run_sql(query, data_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        # Scale slightly to move round numbers away from rounding boundaries.
        return (2,) if math.isnan(value) else (1, float(f"{value * 1.000000123:.7g}"))
    return (1, value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, (list, tuple)) and expected is not None:
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected
