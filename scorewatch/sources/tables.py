"""A common interface for catalog tables and path-based tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorewatch.sources import files
from scorewatch.sources.versioned import VersionedTable

# Split a large backlog into micro-batches so that an interruption loses only the current batch.
MAX_FILES_PER_TRIGGER = 10_000


class Table(Protocol):
    """Interface for tables that jobs read from or append to."""

    location: str

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...


class ReplaceableTable(Table, Protocol):
    """A table that also supports a full overwrite."""

    def replace(self, df: DataFrame) -> None: ...


@dataclass(frozen=True)
class CatalogTable:
    """A table registered in the session catalog, in any format the cluster supports."""

    spark: SparkSession
    location: str
    table_format: str = "parquet"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.location)

    def read(self) -> DataFrame:
        return self.spark.table(self.location)

    def append(self, df: DataFrame) -> None:
        """Append rows, first creating the table or adding new columns if needed."""
        if self.exists():
            existing_df = self.read()
            if new_fields := [
                field for field in df.schema if field.name not in existing_df.columns
            ]:
                columns_ddl = StructType(new_fields).toNullable().toDDL()
                self.spark.sql(
                    f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({columns_ddl})",
                    args={"name": self.location},
                )
            df = existing_df.limit(0).unionByName(df, allowMissingColumns=True)
        df.write.saveAsTable(self.location, self.table_format, mode="append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. Atomicity depends on the table format."""
        df.write.saveAsTable(self.location, self.table_format, mode="overwrite")


@dataclass(frozen=True)
class ParquetTable:
    """An append-only table backed by a plain Parquet file or directory.

    Enable ``merge_schema`` for tables that gain columns over time. It makes Spark read every
    file's footer, so leave it off for large inputs.
    """

    spark: SparkSession
    location: str
    merge_schema: bool = False

    def exists(self) -> bool:
        """Return whether data exists, ignoring temporary files from a failed first write."""
        return files.is_file(self.spark, self.location) or bool(
            files.glob(self.spark, f"{self.location}/[^_.]*")
        )

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.location, mergeSchema=self.merge_schema)

    def append(self, df: DataFrame) -> None:
        df.write.parquet(self.location, mode="append")

    def stream(
        self, schema: StructType, max_files: int = MAX_FILES_PER_TRIGGER
    ) -> DataFrame:
        """Stream the files with an explicit schema, up to ``max_files`` per micro-batch.

        Columns missing from the existing files are dropped from the schema, so that column
        validation fails before the stream starts instead of Spark filling them with nulls.
        """
        if self.exists():
            existing_columns = self.read().columns
            schema = StructType(
                [field for field in schema if field.name in existing_columns]
            )
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", max_files
        )
        if files.is_file(self.spark, self.location):
            # The file source accepts only directories and globs, so match a single file by glob.
            return reader.parquet(f"{self.location[:-1]}[{self.location[-1]}]")
        return reader.parquet(self.location)


def open_table(
    spark: SparkSession,
    location: str,
    table_format: str = "parquet",
    merge_schema: bool = False,
) -> Table:
    """Open ``location`` as a path if it contains a slash, otherwise as a catalog table name."""
    table = open_replaceable_table(spark, location, table_format)
    if isinstance(table, VersionedTable) and not table.exists():
        return ParquetTable(spark, location, merge_schema)
    return table


def open_replaceable_table(
    spark: SparkSession, location: str, table_format: str = "parquet"
) -> ReplaceableTable:
    """Like ``open_table``, for outputs that each run overwrites. Paths use ``VersionedTable``."""
    if "/" in location:
        return VersionedTable(spark, location)
    return CatalogTable(spark, location, table_format)
