"""A warehouse directory that stores tables under their standard names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scorewatch.sources import scratch
from scorewatch.sources.local import create_local_dataframe
from scorewatch.sources.schemas import SCHEMAS
from scorewatch.sources.tables import MAX_FILES_PER_TRIGGER, ParquetTable


@dataclass(frozen=True)
class Warehouse:
    """Resolves each table name to the Parquet file or directory ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, merge_schema: bool = False) -> ParquetTable:
        return ParquetTable(self.spark, self.path(f"{name}.parquet"), merge_schema)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a standard table, or return an empty DataFrame if it does not exist yet."""
        table = self.table(name)
        if not table.exists():
            return create_local_dataframe(self.spark, [], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(table.location)

    def append_records(self, name: str, records: Sequence[Mapping[str, Any]]) -> None:
        """Append a small number of records to a standard table as a single file."""
        self.table(name).append(
            create_local_dataframe(self.spark, records, SCHEMAS[name]).coalesce(1)
        )

    def stream(self, name: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
        return self.table(name).stream(SCHEMAS[name], max_files)

    def workspace(self, *table_names: str) -> Warehouse:
        """Create a warehouse in the shared scratch directory and copy the given tables into it."""
        workspace = Warehouse(self.spark, scratch.new_folder(self.spark))
        for name in table_names:
            workspace.table(name).append(self.read(name))
        return workspace
