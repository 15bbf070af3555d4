"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from scorewatch.llm.kernels.batches import iter_utf8, list_array
from scorewatch.llm.kernels.words import combine, sliding_window_reduce, word_hashes

UNIVERSE_BITS = 22
_SHINGLE_BATCH_SIZE = 512


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a text after lowercasing ASCII letters."""
    hashes = word_hashes(text.lower().split())
    shingles = np.sort(sliding_window_reduce(hashes, min(width, len(hashes))))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def draw_permutations(n_hashes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate both permutations, padding the second with its own prefix to avoid wraparound."""
    rng = np.random.default_rng(seed)
    universe = np.arange(2**UNIVERSE_BITS, dtype=np.int32)
    initial_perm = rng.permutation(universe)
    circulant_perm = rng.permutation(universe)
    return initial_perm, np.concatenate(
        [circulant_perm, circulant_perm[: n_hashes - 1]]
    )


def signature(
    shingles: np.ndarray, initial_perm: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Compute the signature: entry k is the minimum under the second permutation shifted by k."""
    indices = initial_perm[shingles >> (64 - UNIVERSE_BITS)]
    chunks = (
        indices[i : i + _SHINGLE_BATCH_SIZE]
        for i in range(0, len(indices), _SHINGLE_BATCH_SIZE)
    )
    return reduce(np.minimum, (shifts[chunk].min(axis=0) for chunk in chunks))


def sign(
    texts: pa.Array,
    width: int,
    bands: int,
    rows: int,
    permutations: tuple[np.ndarray, np.ndarray],
) -> tuple[list[int], list[bytes], pa.ListArray]:
    """Return each text's shingle set size, a 128-bit digest of the set and one key per LSH band."""
    initial_perm, circulant_perm = permutations
    shifts = sliding_window_view(circulant_perm, bands * rows)
    sets = [shingle_set(text, width) for text in iter_utf8(texts)]
    signatures = np.zeros((len(sets), bands * rows), np.uint64)
    for row, shingles in enumerate(sets):
        if len(shingles):
            signatures[row] = signature(shingles, initial_perm, shifts)
    band_keys = np.arange(1, bands + 1, dtype=np.uint64)
    for band_row in range(rows):
        band_keys = combine(band_keys, signatures[:, band_row::rows])
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return (
        [len(shingles) for shingles in sets],
        digests,
        list_array(list(band_keys), np.int64),
    )
