"""Histogram-based training of multiple candidate trees at once.

Each pass over the data computes histograms for all candidates, and splits the few highest-gain
leaves of each. The first candidate may use any split. The others use random subsets of the splits,
so that they find structure the first would only reach in later rounds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from scorewatch.models.forest import Node
from scorewatch.models.partition import Bins, Leaves

CANDIDATES = 24
MAX_LEAVES = 31
SPLITS_PER_PASS = 6
FEATURE_SAMPLE_FRACTION = 0.6
SPLIT_SAMPLE_FRACTION = 0.8


@dataclass(frozen=True)
class SplitConstraints:
    """Limits on depth, leaf size and gain that a split must satisfy."""

    max_depth: int
    min_leaf_rows: int
    least_gain: float


@dataclass(eq=False)
class Leaf:
    """A leaf with its bin mask (``admits``) and, once evaluated, its best split (``test``)."""

    node_no: int
    depth: int
    admits: np.ndarray
    histogram: np.ndarray | None = None
    gain: float = 0.0
    test: int = 0


class CandidateTree:
    """A tree grown leaf-wise. Bins define its threshold and category equality splits."""

    def __init__(
        self,
        bins: Bins,
        split_mask: np.ndarray,
        constraints: SplitConstraints,
        root_histogram: np.ndarray,
    ) -> None:
        self._tests = _list_candidate_splits(bins)
        self._rules = constraints
        self._usable = split_mask & [split is not None for split in self._tests]
        self._feature_no = np.repeat(np.arange(len(bins.sizes)), bins.sizes)
        self._is_range = self._feature_no >= len(bins.categories)
        self._splits: list[Node] = []
        self.leaves = [Leaf(0, 0, np.ones(len(split_mask), bool))]
        self.rate(self.leaves[0], root_histogram)

    def nodes(self, tree_no: int, values: Sequence[float]) -> list[Node]:
        """Return the tree's nodes, assigning ``values`` to its ``leaves`` in order."""
        leaf_values = zip(self.leaves, values)
        leaf_nodes = [
            Node(tree_no, leaf.node_no, leaf_value=float(value))
            for leaf, value in leaf_values
        ]
        return [split._replace(tree_no=tree_no) for split in self._splits] + leaf_nodes

    def split_best(self) -> list[tuple[Leaf, Leaf, Leaf]]:
        """Split the highest-gain leaves.

        Returns (parent, smaller child, larger child) for each split whose children can still grow.
        """
        ranked = sorted(self.leaves, key=lambda leaf: -leaf.gain)
        max_splits = min(SPLITS_PER_PASS, MAX_LEAVES - len(self.leaves))
        splits = [self._split(leaf) for leaf in ranked[:max_splits] if leaf.gain]
        if len(self.leaves) == MAX_LEAVES:
            return []
        return [split for split in splits if split[1].depth < self._rules.max_depth]

    def rate(self, leaf: Leaf, histogram: np.ndarray) -> None:
        """Find a leaf's best split from its per-bin row counts and residual sums."""
        totals = histogram[:, self._feature_no == 0].sum(axis=1, keepdims=True)
        # Each feature's bins sum to the leaf totals, so one cumulative sum covers all features.
        cumulative = histogram.cumsum(axis=1) - totals * self._feature_no
        counts, residual_sums = np.where(self._is_range, cumulative, histogram)
        other_counts = totals[0] - counts
        centred_sums = residual_sums - counts * totals[1] / totals[0]
        is_valid = self._usable & (
            np.minimum(counts, other_counts) >= self._rules.min_leaf_rows
        )
        # Cast to float32 so that rounding error does not break ties between equally good splits.
        gains = (
            is_valid
            * centred_sums**2
            * totals[0]
            / np.maximum(counts * other_counts, 1)
        ).astype(np.float32)
        if gains.max() > self._rules.least_gain:
            leaf.histogram, leaf.gain, leaf.test = (
                histogram,
                gains.max(),
                int(gains.argmax()),
            )

    def _split(self, parent: Leaf) -> tuple[Leaf, Leaf, Leaf]:
        split_bin = parent.test
        bin_indices = np.arange(len(parent.admits))
        feature_mask = self._feature_no == self._feature_no[split_bin]
        goes_left = (
            bin_indices <= split_bin
            if self._is_range[split_bin]
            else bin_indices != split_bin
        )
        child_ids = 2 * len(self._splits) + 1, 2 * len(self._splits) + 2
        children = [
            Leaf(node_no, parent.depth + 1, parent.admits & (side_mask | ~feature_mask))
            for node_no, side_mask in zip(child_ids, (goes_left, ~goes_left))
        ]
        self._splits.append(
            Node(0, parent.node_no, *self._tests[split_bin], *child_ids)
        )
        parent_idx = self.leaves.index(parent)
        self.leaves[parent_idx : parent_idx + 1] = children
        children.sort(
            key=lambda child: parent.histogram[0, feature_mask & child.admits].sum()
        )
        return parent, *children


def grow_candidates(
    bins: Bins,
    constraints: SplitConstraints,
    compute_histograms: Callable[[Leaves], np.ndarray],
    seed: Sequence[int],
) -> list[CandidateTree]:
    """Grow the candidate trees for one block.

    ``compute_histograms`` returns each leaf's histogram in one pass over the data. Only the smaller
    child of a split is aggregated; the larger is derived by histogram subtraction from the parent.
    """
    rng = np.random.default_rng(seed)
    full_mask = np.ones(sum(bins.sizes), bool)
    split_masks = [
        full_mask,
        *(_sample_split_mask(bins, rng) for _ in range(CANDIDATES - 1)),
    ]
    (root_histogram,) = compute_histograms(Leaves(bins, [[full_mask]]))
    candidates = [
        CandidateTree(bins, mask, constraints, root_histogram) for mask in split_masks
    ]
    for _ in range(MAX_LEAVES):
        splits_by_tree = {
            tree: splits for tree in candidates if (splits := tree.split_best())
        }
        if splits_by_tree:
            bin_masks = [
                [smaller.admits for _, smaller, _ in tree_splits]
                for tree_splits in splits_by_tree.values()
            ]
            histograms = iter(compute_histograms(Leaves(bins, bin_masks)))
            for tree, splits in splits_by_tree.items():
                for (parent, smaller, larger), histogram in zip(splits, histograms):
                    tree.rate(smaller, histogram)
                    tree.rate(larger, parent.histogram - histogram)
    return candidates


def _sample_split_mask(bins: Bins, rng: np.random.Generator) -> np.ndarray:
    feature_mask = rng.permutation(len(bins.sizes)) < FEATURE_SAMPLE_FRACTION * len(
        bins.sizes
    )
    return np.repeat(feature_mask, bins.sizes) & (
        rng.random(sum(bins.sizes)) < SPLIT_SAMPLE_FRACTION
    )


def _list_candidate_splits(bins: Bins) -> list[tuple[str, str | None, float] | None]:
    """Return (feature, category, threshold) for each bin, or ``None`` for a feature's last bin."""
    splits = []
    for name, categories in bins.categories.items():
        splits += [*((name, category, 0.5) for category in categories), None]
    for name, thresholds in bins.thresholds.items():
        splits += [*((name, None, threshold) for threshold in thresholds), None]
    return splits
