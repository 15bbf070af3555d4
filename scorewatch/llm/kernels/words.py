"""Hashing of words and word sequences. Words are whitespace-delimited, as in ``bytes.split``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return (first ^ (first >> 29)) * _HASH_MULTIPLIER + second


def sliding_window_reduce(
    values: np.ndarray, width: int, reducer=combine
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values
