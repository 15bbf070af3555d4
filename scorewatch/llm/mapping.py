"""Apply a kernel to the rows of a DataFrame using ``mapInArrow``, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewatch.llm.kernels.batches import (
    to_record_batches,
    split_batch,
    iter_with_memory_release,
)

Batches = Iterator[pa.RecordBatch]


def map_column(
    df: DataFrame,
    source_col: str,
    kernel: Callable[[pa.Array], Sequence],
    output_ddl: str,
    keep_source: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to a text or list column and append the columns defined by ``output_ddl``.

    The kernel receives a few megabytes at a time, and returns one value per row for each output
    column. ``source_col`` is dropped unless ``keep_source`` is set.
    """
    passthrough_fields = [
        field for field in df.schema if keep_source or field.name != source_col
    ]
    new_fields = StructType.fromDDL(output_ddl)
    schema = StructType([*passthrough_fields, *new_fields])
    types = to_arrow_schema(new_fields).types

    def apply_kernel(batches: Batches) -> Batches:
        for batch in iter_with_memory_release(batches):
            for chunk in split_batch(batch, source_col):
                new_cols = map(pa.array, kernel(chunk.column(source_col)), types)
                passthrough_cols = (
                    chunk.column(field.name) for field in passthrough_fields
                )
                yield pa.record_batch([*passthrough_cols, *new_cols], schema.names)

    return df.mapInArrow(apply_kernel, schema)


def flat_map(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Apply ``kernel`` to each record batch of ``df`` and return the yielded tuples as rows."""
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(batches: Batches) -> Batches:
        for batch in iter_with_memory_release(batches):
            yield from to_record_batches(kernel(batch), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)
