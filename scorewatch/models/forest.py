"""Regression trees applied to a batch of rows at a time.

This module runs inside tasks, so it imports nothing from the rest of the package.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BITS = 32

Batch = pa.RecordBatch | pa.Table


class Node(NamedTuple):
    tree_no: int
    node_no: int
    feature: str | None = None
    category: str | None = None
    threshold: float | None = None
    left_no: int | None = None
    right_no: int | None = None
    leaf_value: float | None = None


class Forest:
    """Trees as lookup tables, in the manner of QuickScorer (Lucchese et al., 2015).

    Every leaf is one bit, and every tree starts a new word of bits. The values of a feature fall
    into the few classes that the splits tell apart, and each class has a mask of the leaves that
    it does not rule out. The leaves that a row reaches are the bits that all of its masks share.

    ``leaves`` lists the leaf behind each bit, or ``None`` where a word has bits to spare.
    """

    def __init__(self, nodes: Sequence[Node], fills: Mapping[str, str | float]) -> None:
        self._fills = dict(fills)
        self.leaves, splits = _flatten_tree(nodes)
        thresholds = defaultdict(set)
        categories = defaultdict(set)
        for node, _, _ in splits:
            if node.category is None:
                thresholds[node.feature].add(node.threshold)
            else:
                categories[node.feature].add(node.category)
        self.thresholds = {name: sorted(found) for name, found in thresholds.items()}
        self._categories = {name: sorted(found) for name, found in categories.items()}

        is_leaf = np.array([leaf is not None for leaf in self.leaves], dtype=bool)
        allowed = {
            name: np.tile(is_leaf, (len(points) + 1, 1))
            for name, points in (self.thresholds | self._categories).items()
        }
        for node, left_leaves, right_leaves in splits:
            goes_left = self._inputs_by_class(node) <= node.threshold
            allowed[node.feature][goes_left, right_leaves] = False
            allowed[node.feature][~goes_left, left_leaves] = False
        self._all_leaves = pack_bits(is_leaf)
        self._masks = {name: pack_bits(table) for name, table in allowed.items()}
        self._values = np.array(
            [leaf.leaf_value if leaf else 0.0 for leaf in self.leaves]
        )

    def __getstate__(self) -> dict:
        """Tasks need the tables only."""
        return {name: value for name, value in vars(self).items() if name != "leaves"}

    def reached_bits(self, rows: Batch) -> np.ndarray:
        """Per row and word, the bit of the leaf reached; ``WORD_BITS`` if it is in another word."""
        return np.bitwise_count(self._shared_bits(rows) - np.uint32(1))

    def predict(self, rows: Batch) -> np.ndarray:
        """Each row's sum of one leaf value per tree."""
        values = np.pad(self._values.reshape(-1, WORD_BITS), [(0, 0), (0, 1)])
        word_starts = np.arange(0, values.size, WORD_BITS + 1)
        return values.take(self.reached_bits(rows) + word_starts).sum(axis=1)

    def totals_by_range(self, rows: Batch, feature: str) -> np.ndarray:
        """The sum of all predictions if a numeric feature lay in each range of its thresholds."""
        rows_by_leaf = _unpack_bits(self._shared_bits(rows, ignored=feature)).sum(
            axis=0, dtype="u4"
        )
        masks = self._masks.get(feature, self._all_leaves[np.newaxis])
        return _unpack_bits(masks) @ (rows_by_leaf * self._values)

    def shapley_values(self, rows: Batch, baseline: Batch) -> dict[str, np.ndarray]:
        """Per feature and row, its exact share in the difference from one ``baseline`` row.

        A mix of the two rows reaches a leaf if it takes some a features from the row and some b
        from the baseline. Each of the former gains (a - 1)! b! / (a + b)! of the leaf's value, and
        each of the latter loses a! (b - 1)! / (a + b)! of it.
        """
        own, usual = (
            {
                name: masks[self._classes(batch, name)]
                for name, masks in self._masks.items()
            }
            for batch in (rows, baseline)
        )
        reachable = np.tile(self._all_leaves, (rows.num_rows, 1))
        for name in self._masks:
            reachable &= own[name] | usual[name]
        row, leaf = np.nonzero(_unpack_bits(reachable))
        from_row = {
            name: 1 - _unpack_bits(masks)[0, leaf] for name, masks in usual.items()
        }
        from_baseline = {
            name: 1 - _unpack_bits(masks)[row, leaf] for name, masks in own.items()
        }
        a, b = (
            sum(needed.values(), np.zeros_like(row))
            for needed in (from_row, from_baseline)
        )
        factorial = np.cumprod([1.0, *range(1, (a + b).max(initial=0) + 1)])
        stake = self._values[leaf] * factorial[a] * factorial[b] / factorial[a + b]
        gain = stake / np.maximum(a, 1)
        loss = stake / np.maximum(b, 1)
        return {
            name: np.bincount(
                row, from_row[name] * gain - from_baseline[name] * loss, len(rows)
            )
            for name in self._masks
        }

    def _shared_bits(self, rows: Batch, ignored: str | None = None) -> np.ndarray:
        shared = np.tile(self._all_leaves, (rows.num_rows, 1))
        for name, masks in self._masks.items():
            if name != ignored:
                shared &= masks.take(self._classes(rows, name), axis=0)
        return shared

    def _classes(self, rows: Batch, feature: str) -> np.ndarray:
        """The last class holds the numbers above all thresholds, or all other text and null."""
        values = rows[feature]
        if values.null_count and feature in self._fills:
            values = values.fill_null(self._fills[feature])
        if feature in self.thresholds:
            return np.searchsorted(self.thresholds[feature], values.to_numpy())
        known = pa.array(self._categories[feature], values.type)
        return pc.index_in(values, known).fill_null(len(known)).to_numpy()

    def _inputs_by_class(self, node: Node) -> np.ndarray:
        if node.category is None:
            return np.array([*self.thresholds[node.feature], np.inf])
        return np.array(
            [text == node.category for text in (*self._categories[node.feature], None)]
        )


def _flatten_tree(
    nodes: Sequence[Node],
) -> tuple[list[Node | None], list[tuple[Node, slice, slice]]]:
    """The leaves from left to right, and each split with the leaves on either side of it."""
    by_number = {(node.tree_no, node.node_no): node for node in nodes}
    leaves, splits = [], []

    def descend(tree_no: int, node_no: int) -> slice:
        node = by_number[tree_no, node_no]
        start = len(leaves)
        if node.leaf_value is None:
            splits.append(
                (node, descend(tree_no, node.left_no), descend(tree_no, node.right_no))
            )
        else:
            leaves.append(node)
        return slice(start, len(leaves))

    for tree_no in sorted({node.tree_no for node in nodes}):
        descend(tree_no, 0)
        leaves.extend([None] * (-len(leaves) % WORD_BITS))
    return leaves, splits


def pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u4")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little")
