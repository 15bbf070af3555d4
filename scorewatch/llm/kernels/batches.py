"""Helpers for reading and building Arrow batches in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_SIZE = 2 * 1024 * 1024
ROWS_PER_BATCH = 1_000


def iter_utf8(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch, then release unused Arrow memory that a reused worker would retain."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def split_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``PORTION_SIZE`` text bytes or list elements in ``column``."""
    values = batch.column(column)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // PORTION_SIZE
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(offsets, values)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stream tuples into record batches without loading all rows into memory."""
    rows = iter(rows)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema)
