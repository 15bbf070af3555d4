"""Brute-force reference implementations that share no code with the corpus operators under test."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations

import numpy as np


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def sliding_windows(words: Sequence, window_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def remove_duplicate_spans(
    texts: Mapping[int, str | None], window_size: int
) -> dict[int, list[bytes]]:
    """Return each document's words, excluding those in any window duplicated in the corpus."""
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    window_counts = Counter(
        window
        for words in words_by_doc.values()
        for window in sliding_windows(words, window_size)
    )
    deduplicated = {}
    for doc_id, words in words_by_doc.items():
        starts = [
            pos
            for pos, window in enumerate(sliding_windows(words, window_size))
            if window_counts[window] > 1
        ]
        duplicate_positions = {
            pos for start in starts for pos in range(start, start + window_size)
        }
        deduplicated[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
    return deduplicated


def get_shingles(text: str | None) -> set[tuple]:
    words = [word.lower() for word in split_words(text)]
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def find_jaccard_pairs(texts: Mapping[int, str | None]) -> list[tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles
        for doc_id, text in texts.items()
        if (shingles := get_shingles(text))
    }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]


def find_cosine_pairs(
    rows: Iterable[tuple], min_cosine: float
) -> list[tuple[int, int]]:
    """Return ID pairs of same-label (id, vector, label) rows with similarity >= ``min_cosine``."""
    normalized_rows = [
        (vec_id, np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None and vector and None not in vector
        if np.isfinite(vector).all() and any(vector)
    ]
    pairs = combinations(normalized_rows, 2)
    return [
        (a[0], b[0]) for a, b in pairs if a[2] == b[2] and a[1] @ b[1] >= min_cosine
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def apply_bpe_merges(word: bytes, merges: Sequence[tuple[bytes, bytes]]) -> list[bytes]:
    """Tokenize a word by applying each BPE merge in order, from left to right."""
    tokens = [bytes([byte]) for byte in word]
    for left, right in merges:
        pos = 0
        while pos < len(tokens):
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [left + right]
            pos += 1
    return tokens


def minimax_partition_size(sizes: Sequence[int], max_partitions: int) -> int:
    """Minimise the largest partition over all contiguous splits into at most ``max_partitions``."""

    @cache
    def min_max_size(start: int, remaining: int) -> int:
        if remaining == 1 or start == len(sizes):
            return sum(sizes[start:])
        split_points = range(start + 1, len(sizes) + 1)
        return min(
            max(sum(sizes[start:stop]), min_max_size(stop, remaining - 1))
            for stop in split_points
        )

    return min_max_size(0, max_partitions)


def ngram_losses(
    tokens_by_doc: Mapping[int, Sequence[int]],
    target_ids: Collection[int],
    vocabulary_size: int,
    order: int,
    smoothing: float,
) -> dict[int, list[float]]:
    """Return each document's bits per token under leave-one-out target and background models."""

    def get_ngrams(doc_id: int) -> list[list[tuple]]:
        cyclic_tokens = [*tokens_by_doc[doc_id], "end"]
        return [
            [
                tuple(
                    cyclic_tokens[(pos - offset) % len(cyclic_tokens)]
                    for offset in range(n)
                )
                for n in range(order + 1)
            ]
            for pos in range(len(cyclic_tokens))
        ]

    def count_ngrams(doc_ids: Iterable[int]) -> Counter:
        return Counter(
            ngram
            for doc_id in doc_ids
            for ngrams in get_ngrams(doc_id)
            for ngram in ngrams
        )

    def compute_token_loss(
        ngrams: list[tuple], counts: Counter, weight: float
    ) -> float:
        probability = 1 / (vocabulary_size + 1)
        for ngram in ngrams[1:]:
            ngram_count = weight * counts[ngram]
            context_count = weight * counts[ngram[1:]]
            probability = (ngram_count + smoothing * probability) / (
                context_count + smoothing
            )
        return -math.log2(probability)

    losses = {}
    for doc_id in tokens_by_doc:
        train_ids = tokens_by_doc.keys() - {doc_id}
        models = count_ngrams(train_ids & set(target_ids)), count_ngrams(train_ids)
        weights = [models[0][()] / max(counts[()], 1) for counts in models]
        losses[doc_id] = [
            np.mean(
                [
                    compute_token_loss(ngrams, *weighted_model)
                    for ngrams in get_ngrams(doc_id)
                ]
            ).item()
            for weighted_model in zip(models, weights)
        ]
    return losses
