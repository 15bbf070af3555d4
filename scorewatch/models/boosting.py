"""Gradient boosting with squared-error loss, using all rows for every split and leaf value.

Growing trees sequentially on a cluster costs one job per level, or thousands of passes per model.
This module instead groups rounds into blocks that take about eight passes each:

1. Grow 24 candidate trees in parallel, using histograms aggregated over all partitions.
2. In one more pass, sum the residuals per leaf and count the rows shared by each pair of leaves.

These statistics give each candidate's exact gain and its effect on the residuals of all other
candidates. Every round in the block can therefore select the best candidate and compute its leaf
values and errors without rescanning the data. The statistics have a fixed size and are independent
of the partitioning.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    var_pop,
    xxhash64,
    zip_with,
)

from scorewatch.models.binning import MAX_BINS, learn_thresholds, select_top_categories
from scorewatch.models.forest import WORD_BITS, Forest, Node
from scorewatch.models.growth import (
    MAX_LEAVES,
    CandidateTree,
    SplitConstraints,
    grow_candidates,
)
from scorewatch.models.partition import ROWS, TOTAL, Bins, Chunk, Leaves, residuals
from scorewatch.models.portable import TREES, PortableModel
from scorewatch.operators.imputing import (
    fill_categorical_columns,
    fill_numeric_columns,
    learn_medians,
    compute_modes,
)
from scorewatch.session import run_concurrently
from scorewatch.sources.scratch import cached, checkpoint
from scorewatch.spec import PREDICTION, SEED, FeatureSpec

ROUNDS_PER_BLOCK = 50
# Partitions should be large enough to justify task overhead, yet finish a pass within seconds.
LEAST_PARTITION_CELLS = 10_000
MOST_PARTITION_CELLS = 500_000
# Number of partial sums merged at a time during tree aggregation on the executors.
FAN_IN = 16

_SIDE, _PART = "_side", "_part"
_TRAINING, _VALIDATION = 0, 1
# A split that explains less than this fraction of the label variance is floating-point noise.
_NEGLIGIBLE = 1e-12


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the boosted trees, which have at most 31 leaves each.

    Boosting stops early once the best tree's gain falls below ``least_signal`` times the expected
    gain of the same number of leaves on pure noise. Set it to 0 to always run ``max_rounds``.
    """

    max_rounds: int = 300
    learning_rate: float = 0.08
    max_depth: int = MAX_LEAVES
    min_leaf_rows: int = 20
    least_signal: float = 2.0

    def __post_init__(self) -> None:
        if min(self.max_rounds, self.max_depth, self.min_leaf_rows) < 1:
            raise ValueError(
                f"Rounds, depth and rows per leaf must be at least 1: {self}"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError(f"The learning rate must be above 0 and at most 1: {self}")


class Round(NamedTuple):
    """The tree from one boosting round, and the model's errors after adding it."""

    nodes: list[Node]
    signal: float
    train_rmse: float
    validation_rmse: float | None = None


@dataclass(frozen=True)
class Booster:
    """Preprocessed labelled data that can be reused across fits; see ``prepare_boosting``.

    ``start`` is the base model that trees are added to. If it is the mean label, ``offset`` holds
    that mean; otherwise its predictions are already subtracted from the cell totals and ``offset``
    is 0. The arrays have one entry per dataset: training, then validation if present.
    """

    cells: DataFrame
    partitions: int
    categorical: Sequence[str]
    thresholds: Mapping[str, Sequence[float]]
    start: PortableModel
    offset: float
    row_counts: np.ndarray
    start_mse: np.ndarray

    def rounds(self, settings: TreeSettings) -> Iterator[Round]:
        """Lazily yield up to ``max_rounds`` boosting rounds."""
        return itertools.islice(self._endless_rounds(settings), settings.max_rounds)

    def model(self, rounds: Sequence[Round]) -> PortableModel:
        """Return the base model extended with the trees from ``rounds``."""
        new_nodes = sorted(
            node for boosting_round in rounds for node in boosting_round.nodes
        )
        return replace(self.start, nodes=[*self.start.nodes, *new_nodes])

    def _endless_rounds(self, settings: TreeSettings) -> Iterator[Round]:
        forests: list[Forest] = []
        mse = self.start_mse
        tree_ids = itertools.count(
            max((node.tree_no + 1 for node in self.start.nodes), default=0)
        )
        bins = self._choose_bins(forests, settings)
        while True:
            candidates, sums = self._prepare_block(bins, forests, settings)
            block_values = np.zeros((len(candidates), WORD_BITS))
            for _ in range(ROUNDS_PER_BLOCK):
                best_idx, gain_per_leaf = sums.best_candidate()
                # On pure noise, the expected gain per leaf is roughly the MSE.
                signal = gain_per_leaf / mse[_TRAINING] if mse[_TRAINING] else 0.0
                leaf_values = (
                    settings.learning_rate * sums.mean_residuals()[_leaves_of(best_idx)]
                )
                sse_reduction = sums.add_to_model(_leaves_of(best_idx), leaf_values)
                mse = np.maximum(mse - sse_reduction / self.row_counts, 0)
                block_values[best_idx] += leaf_values
                nodes = candidates[best_idx].nodes(next(tree_ids), leaf_values)
                yield Round(nodes, signal, *np.sqrt(mse).tolist())
            trees = (
                tree.nodes(i, block_values[i]) for i, tree in enumerate(candidates)
            )
            selected_trees = itertools.compress(trees, block_values.any(axis=1))
            forests.append(Forest(list(itertools.chain(*selected_trees)), {}))
            if MAX_BINS in map(len, bins.categories.values()):
                bins = self._choose_bins(forests, settings)

    def _prepare_block(
        self, bins: Bins, forests: Sequence[Forest], settings: TreeSettings
    ) -> tuple[list[CandidateTree], _LeafSums]:
        """Grow candidate trees on the residuals of ``forests`` and compute leaf statistics."""
        min_gain = _NEGLIGIBLE * self.start_mse[_TRAINING] * self.row_counts[_TRAINING]
        constraints = SplitConstraints(
            settings.max_depth, settings.min_leaf_rows, min_gain
        )
        with cached(self._chunks(bins, forests)) as chunks:
            histogram_fn = partial(
                self._histograms, chunks.filter(col(_SIDE) == _TRAINING), bins
            )
            candidates = grow_candidates(
                bins, constraints, histogram_fn, [SEED, len(forests)]
            )
            leaves = Leaves(
                bins, [[leaf.admits for leaf in tree.leaves] for tree in candidates]
            )
            sums = _LeafSums(len(self.row_counts), len(candidates) * WORD_BITS)
            for (dataset, candidate), overlaps in self._add_up(
                chunks, leaves.overlaps
            ).items():
                sums.include(dataset, candidate, overlaps)
        return candidates, sums

    def _choose_bins(self, forests: Sequence[Forest], settings: TreeSettings) -> Bins:
        """Build the bins, ranking categories by gain on the residuals if there are too many."""
        offset = self.offset

        def compute_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for cells in batches:
                residual = pa.array(residuals(cells, offset, forests))
                yield cells.set_column(
                    cells.schema.get_field_index(TOTAL), TOTAL, residual
                )

        train_df = self.cells.filter(col(_SIDE) == _TRAINING)
        residuals_df = train_df.mapInArrow(compute_residuals, train_df.schema)
        categories = select_top_categories(
            residuals_df, self.categorical, settings.min_leaf_rows
        )
        return Bins(categories, self.thresholds)

    def _chunks(self, bins: Bins, forests: Sequence[Forest]) -> DataFrame:
        """Pack bin codes and residuals into chunks, so earlier trees are scored once per block."""
        offset = self.offset

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dataset in batch[_SIDE].unique().to_pylist():
                    cells = batch.filter(pc.equal(batch[_SIDE], dataset))
                    residual = residuals(cells, offset, forests)
                    chunk = Chunk(bins.codes(cells), cells[ROWS].to_numpy(), residual)
                    packed = {
                        name: [array.tobytes()]
                        for name, array in chunk._asdict().items()
                    }
                    yield pa.record_batch(
                        {_SIDE: [dataset], _PART: cells[_PART][:1], **packed}
                    )

        schema = (
            f"{_SIDE} long, {_PART} int, codes binary, rows binary, residual binary"
        )
        return self.cells.mapInArrow(pack, schema)

    def _histograms(self, chunks: DataFrame, bins: Bins, leaves: Leaves) -> np.ndarray:
        """Compute each leaf's row count and residual sum per bin."""
        sums = self._add_up(chunks, leaves.histograms)
        by_feature = [
            sums[_TRAINING, i].reshape(2, -1, n) for i, n in enumerate(bins.sizes)
        ]
        return np.concatenate(by_feature, axis=2).swapaxes(0, 1)

    def _add_up(
        self, chunks: DataFrame, stats_fn: Callable[[Chunk], Iterable[np.ndarray]]
    ) -> dict[tuple[int, int], np.ndarray]:
        """Sum the arrays from ``stats_fn`` over all chunks in one pass, by dataset and position.

        Uses tree aggregation so that no single process receives many partial sums. Only the final
        totals are collected, and their size does not depend on the number of partitions.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = defaultdict(float)
            for row in (row for batch in batches for row in batch.to_struct_array()):
                dataset, partition_id, *packed = row.as_py().values()
                for position, stats in enumerate(stats_fn(Chunk.unpack(*packed))):
                    partial_sums[dataset, position, partition_id] += stats
            if partial_sums:
                columns = [*map(list, zip(*partial_sums)), list(partial_sums.values())]
                yield pa.record_batch(columns, [_SIDE, "position", _PART, "sums"])

        schema = f"{_SIDE} long, position long, {_PART} long, sums array<double>"
        sums = chunks.mapInArrow(sum_partition, schema)
        n_groups = self.partitions
        total = _sum_of_arrays("sums", _PART).alias("sums")
        while n_groups > 1:
            n_groups = math.ceil(n_groups / FAN_IN)
            sums = sums.groupBy(
                _SIDE, "position", (col(_PART) % n_groups).alias(_PART)
            ).agg(total)
        totals = defaultdict(float)
        for dataset, position, _, stats in zip(*sums.toArrow().columns):
            totals[dataset.as_py(), position.as_py()] += stats.values.to_numpy()
        return totals


class _LeafSums:
    """Residual sums per candidate leaf and shared row counts per leaf pair, for each dataset."""

    def __init__(self, num_datasets: int, num_leaves: int) -> None:
        self._residuals = np.zeros((num_datasets, num_leaves))
        self._shared = np.zeros((num_datasets, num_leaves, num_leaves))
        # The diagonal holds each leaf's row count. It is a view, so it reflects later updates.
        self._sizes = self._shared.diagonal(axis1=1, axis2=2)

    def include(self, dataset: int, candidate: int, sums: np.ndarray) -> None:
        """Accumulate the output of ``Leaves.overlaps`` for one candidate."""
        leaves = _leaves_of(candidate)
        matrix = sums.reshape(-1, WORD_BITS)
        self._residuals[dataset, leaves] += matrix[0]
        self._shared[dataset, leaves.start :, leaves] += matrix[1:]
        self._shared[dataset, leaves, leaves.stop :] += matrix[1 + WORD_BITS :].T

    def mean_residuals(self) -> np.ndarray:
        return self._residuals[_TRAINING] / np.maximum(self._sizes[_TRAINING], 1)

    def best_candidate(self) -> tuple[int, float]:
        """Return the index of the candidate with the highest gain, and its gain per leaf."""
        leaf_gains = self.mean_residuals() * self._residuals[_TRAINING]
        gains = leaf_gains.reshape(-1, WORD_BITS).sum(axis=1)
        # Compare in single precision so that floating-point noise does not break ties.
        best = int(gains.astype(np.float32).argmax())
        return best, gains.max() / np.count_nonzero(
            self._sizes[_TRAINING, _leaves_of(best)]
        )

    def add_to_model(self, leaves: slice, values: np.ndarray) -> np.ndarray:
        """Subtract a tree's leaf values from all residuals; return each dataset's SSE reduction."""
        sse_reduction = (
            2 * self._residuals[:, leaves] - self._sizes[:, leaves] * values
        ) @ values
        self._residuals -= self._shared[:, :, leaves] @ values
        return sse_reduction


def prepare_boosting(
    train_df: DataFrame,
    spec: FeatureSpec,
    validation_df: DataFrame | None = None,
    start: PortableModel | None = None,
) -> Booster:
    """Impute, aggregate and checkpoint labelled data for boosting.

    If ``start`` is given, it is the base model and supplies the fill values. Otherwise boosting
    starts from the mean label, with median and mode imputation. Rows with identical features are
    aggregated into one cell before the shuffle, which gives the same trees under squared-error loss
    and avoids hot keys. ``validation_df`` is evaluated in the same passes but never trained on.
    """
    spark = train_df.sparkSession
    df = train_df.withColumn(_SIDE, lit(_TRAINING))
    if validation_df is not None:
        df = df.unionByName(validation_df.withColumn(_SIDE, lit(_VALIDATION)))
    if start is None:
        numeric_fills, categorical_fills = run_concurrently(
            spark,
            lambda: learn_medians(train_df, spec.numeric),
            lambda: compute_modes(train_df, spec.categorical),
        )
    else:
        numeric_fills = start.number_fills
        categorical_fills = start.text_fills
        df = start.transform(df).withColumn(
            spec.label, col(spec.label) - col(PREDICTION)
        )
    df = fill_numeric_columns(
        fill_categorical_columns(df, categorical_fills), numeric_fills
    )

    key = xxhash64(*spec.features)
    aggs = count("*"), avg(spec.label), var_pop(spec.label), approx_count_distinct(key)
    dataset_stats = sorted(df.groupBy(_SIDE).agg(*aggs).collect())
    _, counts, means, variances, cell_counts = np.array(dataset_stats).T
    offset = 0.0 if start else float(means[_TRAINING])
    num_partitions = max(
        min(
            spark.sparkContext.defaultParallelism,
            int(cell_counts.sum()) // LEAST_PARTITION_CELLS,
        ),
        math.ceil(cell_counts.sum() / MOST_PARTITION_CELLS),
    )
    cells = checkpoint(
        df.groupBy(_SIDE, *spec.features)
        .agg(count("*").cast("double").alias(ROWS), F.sum(spec.label).alias(TOTAL))
        .repartition(num_partitions, key)
        .withColumn(_PART, spark_partition_id())
    )
    thresholds = learn_thresholds(cells.filter(col(_SIDE) == _TRAINING), spec.numeric)
    start = start or PortableModel(TREES, offset, numeric_fills, categorical_fills)
    mse = variances + (means - offset) ** 2
    return Booster(
        cells, num_partitions, spec.categorical, thresholds, start, offset, counts, mse
    )


def _sum_of_arrays(name: str, order: str) -> Column:
    """Sum a small number of arrays elementwise within each group.

    Direct addition keeps row counts exact, unlike a sum derived from a running mean. Sorting by
    ``order`` makes floating-point rounding of the other statistics deterministic.
    """
    arrays = sort_array(collect_list(struct(order, name)))[name]
    zeros = array_repeat(lit(0.0), F.max(size(name)))
    return aggregate(arrays, zeros, lambda acc, x: zip_with(acc, x, lambda a, b: a + b))


def _leaves_of(candidate: int) -> slice:
    return slice(candidate * WORD_BITS, (candidate + 1) * WORD_BITS)
