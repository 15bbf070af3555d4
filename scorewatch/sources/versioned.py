"""Versioned Parquet tables with atomic writes.

Each write is staged in a hidden directory and then moved into place, so an interrupted job leaves
the previous data readable, and a job can read the table it is overwriting. Superseded data is
cleaned up right after each write, which also hides it from plain Parquet readers: it is deleted
if this run wrote it, and otherwise archived in ``_retired``. Concurrent writers are not
supported.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from scorewatch.errors import ScorewatchError
from scorewatch.sources import files
from scorewatch.sources.local import create_local_dataframe

RETIRED = "_retired"
# Compacting fewer writes than this is not worth the overhead of a Spark job.
LEAST_FOLDED_WRITES = 4
_STAGING = "_staging"
_VERSION = "table_version"
_MARKER = "_COMPLETE"
_FOLDS_FROM = "_FOLDS_FROM_"
_APPEND = "append"
_FOLD = "fold"
_REPLACE = "replace"
_BUCKET = "key_bucket"

Rewrite = Callable[[DataFrame], DataFrame]


class _Version(NamedTuple):
    number: int
    kind: str
    folder: str


class _PartitionWrite(NamedTuple):
    """One write's output for a single partition, or for the whole table if unpartitioned."""

    version: _Version
    partition: str

    @property
    def folder(self) -> str:
        return self.version.folder + self.partition


@dataclass(frozen=True)
class VersionedTable:
    """A directory of numbered versions, optionally partitioned by one date or integer column.

    Providing a ``schema`` allows the table to be read while it is still empty.
    """

    spark: SparkSession
    location: str
    schema: StructType | None = None
    partition_by: str | None = None
    _own_writes: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        return bool(self._versions())

    def newest_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self._versions()), default=-1)

    def read(self) -> DataFrame:
        return self._read(self.live_folders())

    def read_version(self, number: int) -> DataFrame:
        """Read the rows written by the given version, unless they have been superseded."""
        return self._read([v.folder for v in self._versions() if v.number == number])

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append rows. A ``number`` at or below the latest is skipped, so replays are idempotent."""
        self._write_once(df, _APPEND, number, ())

    def replace(
        self,
        df: DataFrame,
        number: int | None = None,
        partitions: Iterable[date | int] = (),
    ) -> None:
        """Overwrite the table or, if it is partitioned, only the partitions present in ``df``.

        The listed ``partitions`` are overwritten even if that leaves them empty.
        """
        markers = [f"/{self.partition_by}={value}/{_MARKER}" for value in partitions]
        self._write_once(df, _REPLACE, number, markers)
        self._retire()

    def fold(self, transform: Rewrite) -> None:
        """Compact each partition's most recent writes into one, applying ``transform``.

        A write is compacted with all later writes once their combined size reaches its own. This
        keeps both the number of writes per partition and the write amplification logarithmic.
        """
        versions = self._versions()
        if len(versions) < LEAST_FOLDED_WRITES or versions[-1].kind != _APPEND:
            return
        groups = [
            group
            for parts in self.live_parts().values()
            if (group := self._due_for_folding(parts))
        ]
        if groups:
            compacted_df = transform(
                self._read([part.folder for group in groups for part in group])
            )
            markers = [
                f"{first.partition}/{_FOLDS_FROM}{first.version.number}"
                for first, *_ in groups
            ]
            self._write(compacted_df, _FOLD, versions[-1].number, markers)
            self._retire()

    def live_folders(self) -> list[str]:
        """Return the directories that make up the current snapshot."""
        return [part.folder for parts in self.live_parts().values() for part in parts]

    def live_parts(self) -> dict[str, list[_PartitionWrite]]:
        """Map each partition value to its writes that have not been superseded, oldest first."""
        compacted_from = {}
        for marker in files.glob(self.spark, f"{self._any_part}/{_FOLDS_FROM}*"):
            folder, name = posixpath.split(marker)
            compacted_from[folder] = int(name.removeprefix(_FOLDS_FROM))
        by_partition = defaultdict(list)
        for part in self._parts():
            cutoff = (
                0
                if part.version.kind == _REPLACE
                else compacted_from.get(part.folder, math.inf)
            )
            live_parts = by_partition[part.partition.rpartition("=")[2]]
            while live_parts and live_parts[-1].version.number >= cutoff:
                live_parts.pop()
            live_parts.append(part)
        return by_partition

    @property
    def _any_part(self) -> str:
        partition_glob = f"/{self.partition_by}=*" if self.partition_by else ""
        return f"{self.location}/{_VERSION}=*{partition_glob}"

    def _versions(self) -> list[_Version]:
        """List committed versions, oldest first. A compaction reuses the prior append's number."""
        versions = []
        for marker in files.glob(self.spark, f"{self.location}/{_VERSION}=*/{_MARKER}"):
            folder = posixpath.dirname(marker)
            number, kind, _attempt_id = folder.rpartition("=")[2].split("-")
            versions.append(_Version(int(number), kind, folder))
        return sorted(versions)

    def _parts(self) -> list[_PartitionWrite]:
        if self.partition_by is None:
            return [_PartitionWrite(version, "") for version in self._versions()]
        committed = {version.folder: version for version in self._versions()}
        split_paths = map(posixpath.split, files.glob(self.spark, self._any_part))
        return sorted(
            _PartitionWrite(committed[parent], f"/{name}")
            for parent, name in split_paths
            if parent in committed
        )

    def _due_for_folding(
        self, parts: Sequence[_PartitionWrite]
    ) -> Sequence[_PartitionWrite]:
        sizes = [files.size(self.spark, part.folder) for part in parts]
        for start in range(len(parts) - LEAST_FOLDED_WRITES + 1):
            if sum(sizes[start + 1 :]) >= sizes[start]:
                return parts[start:]
        return []

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            if self.schema is None:
                raise ScorewatchError(f"Nothing has been written to {self.location}")
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.option("basePath", self.location)
        if self.schema is None:
            return reader.parquet(*folders).drop(_VERSION)
        return reader.schema(self.schema).parquet(*folders).select(*self.schema.names)

    def _write_once(
        self, df: DataFrame, kind: str, number: int | None, markers: Iterable[str]
    ) -> None:
        next_number = self.newest_number() + 1
        if number is None or number >= next_number:
            self._write(df, kind, next_number if number is None else number, markers)

    def _write(
        self, df: DataFrame, kind: str, number: int, markers: Iterable[str]
    ) -> None:
        name = f"{_VERSION}={number:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        staging_path = f"{self.location}/{_STAGING}/{name}"
        target_path = f"{self.location}/{name}"
        df.write.parquet(staging_path, partitionBy=self.partition_by)
        for marker in markers:
            files.create_file(self.spark, staging_path + marker)
        files.move(self.spark, staging_path, target_path)
        # Directory moves are not atomic on object stores, so the marker is what commits the write.
        files.create_file(self.spark, f"{target_path}/{_MARKER}")
        self._own_writes.add(name)

    def _retire(self) -> None:
        """Delete or archive superseded data, oldest first, including any an interrupted run left."""
        live_parts = {part for parts in self.live_parts().values() for part in parts}
        live_versions = {part.version for part in live_parts}
        stale_partitions = defaultdict(list)
        for part in set(self._parts()) - live_parts:
            stale_partitions[part.version].append(part.partition)
        for version in self._versions()[:-1]:
            name = posixpath.basename(version.folder)
            for partition in (
                stale_partitions[version] if version in live_versions else [""]
            ):
                if name in self._own_writes:
                    files.remove(self.spark, version.folder + partition)
                else:
                    archive_path = (
                        f"{self.location}/{RETIRED}/{name}{partition.replace('/', '-')}"
                    )
                    files.move(self.spark, version.folder + partition, archive_path)


class KeyedTable:
    """A merge-on-read table with one row per key, whose upsert cost scales with the batch size.

    ``reduce`` aggregates its input to one row per key, and must give the same result however the
    rows are batched. Each batch is appended to hash buckets by key, and a bucket is compacted only
    once its newer writes are as large as the write before them. The bucket count must not change
    for an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        reduce: Rewrite,
        buckets: int = 16,
    ) -> None:
        bucketed_schema = schema.toNullable().add(_BUCKET, "long")
        self.table = VersionedTable(
            spark, location, bucketed_schema, partition_by=_BUCKET
        )
        self._bucket = pmod(xxhash64(*keys), lit(buckets))
        self._reduce = reduce

    def merge(self, batch_df: DataFrame, number: int | None = None) -> None:
        """Upsert a batch by key. A replayed version ``number`` is skipped."""
        self.table.append(self._bucketed(batch_df), number)
        self.table.fold(self._bucketed)

    def read(self) -> DataFrame:
        """Return the current row for each key, reducing only buckets with uncompacted writes."""
        uncompacted_buckets = [
            int(bucket)
            for bucket, parts in self.table.live_parts().items()
            if len(parts) > 1
        ]
        df = self.table.read()
        is_uncompacted = col(_BUCKET).isin(uncompacted_buckets)
        reduced_df = self._reduce(df.filter(is_uncompacted).drop(_BUCKET))
        return df.filter(~is_uncompacted).drop(_BUCKET).unionByName(reduced_df)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        reduced_df = self._reduce(df.drop(_BUCKET))
        return reduced_df.withColumn(_BUCKET, self._bucket).hint("rebalance", _BUCKET)
