"""Spherical-cap LSH filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A code randomly rotates a vector and splits it into a few blocks, each with its own random codebook.
Every combination of one codeword per block defines a direction, and a vector passes a direction's
filter if their inner product exceeds a threshold. The product structure allows searching millions
or billions of directions with only a few thousand inner products.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewatch.llm.kernels.batches import list_array

FILTERS_PER_CODE = 2
# Fewer blocks give less correlated directions and so need fewer filters, but larger codebooks.
MOST_WORDS = 2_048
# Shorter vectors are padded: in low dimensions, small caps would separate even similar vectors.
_LEAST_LENGTH = 64
_TRIAL_PAIRS = 500
_TRIAL_SUCCESSES = 100
_SCORES_AT_ONCE = 1_000_000


class ProductCodes:
    """Product codes sized to miss at most ``miss_rate`` of the vector pairs at ``min_cosine``."""

    def __init__(
        self,
        dim: int,
        n_directions: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
    ) -> None:
        rng = np.random.default_rng(seed)
        n_blocks = max(2, math.ceil(math.log(n_directions, MOST_WORDS)))
        n_codewords = round(n_directions ** (1 / n_blocks))
        block_dim = math.ceil(max(dim, _LEAST_LENGTH) / n_blocks)
        self._seed = seed
        self._width = n_blocks * block_dim
        codebooks = _l2_normalise(
            rng.normal(size=(n_blocks, n_codewords, block_dim))
        ) / math.sqrt(n_blocks)
        self._books = codebooks.astype(np.float32)
        self.threshold = _cap_height(
            FILTERS_PER_CODE / n_codewords**n_blocks, self._width
        )
        collision_prob = self._chance_of_sharing(min_cosine, rng)
        self.codes = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))

    def filters(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the ids of the filters that each unit vector passes, across all codes."""
        step = max(1, _SCORES_AT_ONCE // self._books.shape[1])
        rows, filter_ids = [], []
        for start in range(0, len(vectors), step):
            for code in range(self.codes):
                row, direction = self.list_decode(
                    self.scores(vectors[start : start + step], code)
                )
                rows.append(row + start)
                filter_ids.append(direction * self.codes + code)
        rows = np.concatenate(rows)
        filter_ids = np.concatenate(filter_ids)
        ends = np.bincount(rows, minlength=len(vectors)).cumsum()
        return np.split(filter_ids[rows.argsort(kind="stable")], ends[:-1])

    def scores(self, vectors: np.ndarray, code: int) -> np.ndarray:
        """Return inner products indexed by block, vector and codeword.

        The unit vectors are first rotated using random sign flips and Hartley transforms.
        """
        rotated = np.pad(vectors, [(0, 0), (0, self._width - vectors.shape[1])])
        for signs in np.random.default_rng([self._seed, code]).choice(
            [-1, 1], (3, self._width)
        ):
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        blocks = np.stack(
            np.split(rotated.astype(np.float32), len(self._books), axis=1)
        )
        return blocks @ self._books.transpose(0, 2, 1)

    def list_decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find all (vector, direction) pairs above the threshold, pruning infeasible branches."""
        max_scores = scores.max(axis=2)
        row = np.arange(scores.shape[1])
        direction = np.zeros_like(row)
        total = np.zeros(len(row))
        for block in range(len(scores)):
            cutoff = self.threshold - total - max_scores[block + 1 :].sum(axis=0)[row]
            branch, codeword = np.nonzero(
                scores[block, row] >= cutoff[:, None].astype(np.float32)
            )
            row = row[branch]
            direction = direction[branch] * scores.shape[2] + codeword
            total = total[branch] + scores[block, row, codeword]
        return row, direction

    def _chance_of_sharing(self, cosine: float, rng: np.random.Generator) -> float:
        """Return a conservative Monte Carlo estimate of one code's collision probability.

        After a random rotation, it depends only on the angle between the vectors.
        """
        collisions = trials = 0
        while collisions < _TRIAL_SUCCESSES:
            first, ortho = _l2_normalise(
                rng.normal(size=(2, _TRIAL_PAIRS, self._width))
            )
            ortho = _l2_normalise(
                ortho - first * (first * ortho).sum(axis=1, keepdims=True)
            )
            second = cosine * first + math.sqrt(1 - cosine**2) * ortho
            hits = [
                set(zip(*self.list_decode(self.scores(x, 0)))) for x in (first, second)
            ]
            collisions += len({row for row, _ in hits[0] & hits[1]})
            trials += _TRIAL_PAIRS
        return (collisions - math.sqrt(collisions)) / trials


class FilterBank:
    """Normalises embeddings of any dimension and assigns them to filters."""

    def __init__(
        self, n_directions: int, min_cosine: float, miss_rate: float, seed: int
    ) -> None:
        self._settings = n_directions, min_cosine, miss_rate, seed
        self._by_length: dict[int, ProductCodes] = {}

    def __call__(self, embeddings: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return unit vectors and filter ids; both empty for null, zero or non-finite vectors."""
        dims = pc.list_value_length(embeddings).fill_null(0).to_numpy()
        unit_vectors = [np.empty(0)] * len(dims)
        filters = [np.empty(0)] * len(dims)
        for dim in set(dims.tolist()) - {0}:
            if dim not in self._by_length:
                self._by_length[dim] = ProductCodes(dim, *self._settings)
            rows = np.flatnonzero(dims == dim)
            values = embeddings.take(rows).flatten().to_numpy(zero_copy_only=False)
            vectors = values.astype(np.float64).reshape(-1, dim)
            max_abs = np.abs(vectors).max(axis=1)
            is_valid = np.isfinite(max_abs) & (max_abs > 0)
            vectors = _l2_normalise(vectors[is_valid] / max_abs[is_valid, None])
            hits = self._by_length[dim].filters(vectors)
            for row, vector, filter_ids in zip(rows[is_valid], vectors, hits):
                unit_vectors[row], filters[row] = vector, filter_ids
        return list_array(unit_vectors, np.float64), list_array(filters, np.int64)


def verify_tiles(
    batch: pa.RecordBatch, min_cosine: float
) -> Iterator[tuple[int, int, int]]:
    """Compare each row's two blocks and yield (vec_id, degree, min connected id) for matches."""
    for left, right in zip(batch["members"], batch["other_members"]):
        (left_ids, left_vecs), (right_ids, right_vecs) = _unpack_members(
            left
        ), _unpack_members(right)
        adjacency = (left_vecs @ right_vecs.T >= min_cosine) & (
            left_ids[:, None] != right_ids
        )
        if adjacency.any():
            left_roots, right_roots = _propagate_min_ids(adjacency, left_ids, right_ids)
            yield from _linked_rows(left_ids, adjacency.sum(axis=1), left_roots)
            if left_ids.min() != right_ids.min():
                yield from _linked_rows(right_ids, adjacency.sum(axis=0), right_roots)
            else:
                yield from (
                    (a, 0, b) for a, b in zip(right_ids.tolist(), right_roots.tolist())
                )


def _unpack_members(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = members.values.flatten()
    return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)


def _propagate_min_ids(
    adjacency: np.ndarray, left_roots: np.ndarray, right_roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum id along the edges of a bipartite graph until convergence."""
    while True:
        neighbour_min = np.where(adjacency, right_roots, left_roots[:, None]).min(
            axis=1
        )
        left_roots = np.minimum(left_roots, neighbour_min)
        neighbour_min = np.where(adjacency, left_roots[:, None], right_roots).min(
            axis=0
        )
        if (neighbour_min >= right_roots).all():
            return left_roots, right_roots
        right_roots = np.minimum(right_roots, neighbour_min)


def _linked_rows(
    ids: np.ndarray, degrees: np.ndarray, roots: np.ndarray
) -> Iterator[tuple]:
    return zip(*(column[degrees > 0].tolist() for column in (ids, degrees, roots)))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _cap_height(fraction: float, dim: int) -> float:
    """Return the inner product threshold exceeded by the given fraction of all directions."""
    heights = np.linspace(1, -1, 200_001)
    tail_mass = ((1 - heights**2) ** ((dim - 3) / 2)).cumsum()
    return float(heights[tail_mass.searchsorted(fraction * tail_mass[-1])])
