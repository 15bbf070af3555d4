"""Per-partition aggregations over the leaves of candidate trees, used in boosting.

A partition holds pre-aggregated cells: combinations of imputed feature values, each with a row
count (``ROWS``) and a label sum (``TOTAL``). A leaf is defined by a mask over each feature's bins.
This module runs on executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewatch.models.forest import WORD_BITS, Forest, pack_bits

ROWS, TOTAL = "_rows", "_total"


@dataclass(frozen=True)
class Bins:
    """The categories and upper bin edges available as split points.

    Each feature has one extra bin for all remaining values.
    """

    categories: Mapping[str, Sequence[str]]
    thresholds: Mapping[str, Sequence[float]]

    @property
    def sizes(self) -> list[int]:
        return [
            len(split_points) + 1
            for split_points in {**self.categories, **self.thresholds}.values()
        ]

    def codes(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return per-feature bin indices with shape (features, cells)."""
        categorical_codes = [
            pc.index_in(batch[name], pa.array(categories, batch[name].type)).fill_null(
                len(categories)
            )
            for name, categories in self.categories.items()
        ]
        numeric_codes = [
            np.searchsorted(edges, batch[name])
            for name, edges in self.thresholds.items()
        ]
        return np.stack([*categorical_codes, *numeric_codes]).astype(np.uint8)


class Chunk(NamedTuple):
    """Bin codes, row counts and residual sums for a batch of cells, read by each pass of a block."""

    codes: np.ndarray
    rows: np.ndarray
    residual: np.ndarray

    @classmethod
    def unpack(cls, codes: bytes, row_counts: bytes, residual: bytes) -> Chunk:
        counts = np.frombuffer(row_counts)
        codes_by_feature = np.frombuffer(codes, np.uint8).reshape(-1, len(counts))
        return cls(codes_by_feature, counts, np.frombuffer(residual))


def residuals(
    batch: pa.RecordBatch, intercept: float, forests: Sequence[Forest]
) -> np.ndarray:
    """Return each cell's residual sum under the current ensemble."""
    predictions = sum((forest.predict(batch) for forest in forests), intercept)
    return batch[TOTAL].to_numpy() - batch[ROWS].to_numpy() * predictions


class Leaves:
    """Leaf membership lookup, with one bitmask of up to ``WORD_BITS`` disjoint leaves per tree."""

    def __init__(self, bins: Bins, bin_masks: Sequence[Sequence[np.ndarray]]) -> None:
        membership = np.zeros((sum(bins.sizes), len(bin_masks), WORD_BITS), bool)
        for tree_idx, leaves in enumerate(bin_masks):
            membership[:, tree_idx, : len(leaves)] = np.transpose(leaves)
        self._masks = np.split(
            pack_bits(membership)[:, :, 0], np.cumsum(bins.sizes)[:-1]
        )
        self._leaves_before = np.cumsum([0, *map(len, bin_masks)])

    def histograms(self, chunk: Chunk) -> Iterator[np.ndarray]:
        """Yield one histogram per feature: row counts, then residual sums, by leaf and bin."""
        bitmasks = self._words(chunk)
        cell_idx, tree_idx = np.nonzero(bitmasks)
        leaf_idx = self._leaves_before[tree_idx] + np.bitwise_count(
            bitmasks[cell_idx, tree_idx] - np.uint32(1)
        )
        stats = chunk.rows[cell_idx], chunk.residual[cell_idx]
        for codes, masks in zip(chunk.codes, self._masks):
            flat_idx, size = leaf_idx * len(masks) + codes[
                cell_idx
            ], self._leaves_before[-1] * len(masks)
            yield np.concatenate(
                [np.bincount(flat_idx, weights, size) for weights in stats], dtype=float
            )

    def overlaps(self, chunk: Chunk) -> Iterator[np.ndarray]:
        """Yield a flattened matrix per tree, with one column per leaf. Requires all its leaves.

        The first row holds the leaves' residual sums. Each remaining row corresponds to a leaf of
        this or a later tree, and counts the data rows that fall into both leaves.
        """
        leaf_indices = np.bitwise_count(self._words(chunk) - np.uint32(1))
        leaves_by_tree = np.ascontiguousarray(leaf_indices.T, dtype=np.uint16)
        row_offsets = leaves_by_tree * WORD_BITS
        for tree_idx, leaves in enumerate(leaves_by_tree):
            overlap_counts = (
                np.bincount(offsets + leaves, chunk.rows, WORD_BITS**2)
                for offsets in row_offsets[tree_idx:]
            )
            yield np.concatenate(
                [np.bincount(leaves, chunk.residual, WORD_BITS), *overlap_counts]
            )

    def _words(self, chunk: Chunk) -> np.ndarray:
        bitmasks = self._masks[0].take(chunk.codes[0], axis=0)
        for codes, masks in zip(chunk.codes[1:], self._masks[1:]):
            bitmasks &= masks.take(codes, axis=0)
        return bitmasks
