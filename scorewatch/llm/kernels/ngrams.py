"""Count and score the token n-grams of one block of documents.

An n-gram is encoded as an integer whose digits are its 1-based token ids; 0 is the empty n-gram,
which holds the total token count. Each document is treated as a circular sequence joined by a
boundary token, so an n-gram's count equals the number of times it occurs as a context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewatch.llm.kernels.batches import split_batch

COUNTS_SCHEMA = pa.schema(dict.fromkeys(["ngram", "target", "background"], pa.int64()))


@dataclass(frozen=True)
class NgramScheme:
    """Encoding and smoothing settings shared by the target and background models."""

    vocabulary_size: int
    order: int
    smoothing: float

    def __post_init__(self):
        if self.order < 1 or (self.vocabulary_size + 2) ** self.order >= 2**63:
            raise ValueError(f"N-grams of order {self.order} do not fit into a long")

    def pack(self, token_ids: pa.ListArray) -> list[bytes]:
        """Serialise each token list using the smallest integer type that fits the vocabulary."""
        values = token_ids.values.to_numpy().astype(self._dtype)
        return [
            ids.tobytes()
            for ids in np.split(values, token_ids.offsets.to_numpy())[1:-1]
        ]

    def count(self, docs: pa.Table) -> pa.Table:
        """Count each n-gram in the block's target documents and in all of its documents."""
        counts = COUNTS_SCHEMA.empty_table()
        for in_target, ngrams in self._portions(docs):
            groups = {
                flag: list(compress(ngrams, in_target == flag))
                for flag in set(in_target)
            }
            partial_counts = [
                self._tally(group, flag) for flag, group in groups.items()
            ]
            counts = _merge_counts(pa.concat_tables([counts, *partial_counts]))
        return counts

    def losses(self, docs: pa.Table, counts: pa.Table) -> pa.Table:
        """Return each document's leave-one-out loss under both models, in bits per token."""
        counts = counts.sort_by("ngram")
        totals = np.stack(
            [counts["target"].to_numpy(), counts["background"].to_numpy()]
        )
        held_out = np.zeros(len(counts), np.int64)
        lengths = []
        bits = []
        for in_target, ngrams in self._portions(docs):
            indices = pc.index_in(
                np.hstack(ngrams).ravel(), counts["ngram"].combine_chunks()
            )
            ends = np.cumsum([by_order.shape[1] for by_order in ngrams])
            by_doc = np.hsplit(
                indices.to_numpy().astype(int).reshape(self.order, -1), ends[:-1]
            )
            for is_target_doc, rows in zip(in_target, by_doc):
                np.add.at(held_out, rows.ravel(), 1)
                held_out[0] = rows.shape[1]
                lengths.append(rows.shape[1] - 1)
                bits.append(
                    self._bits(rows, totals, held_out, np.array([[is_target_doc], [1]]))
                )
                held_out[rows] = 0
        names = ["doc_id", "n_tokens", "target_loss", "background_loss"]
        return pa.table([docs["doc_id"], lengths, *np.transpose(bits)], names)

    @property
    def _dtype(self) -> np.dtype:
        return np.min_scalar_type(self.vocabulary_size)

    def _portions(
        self, docs: pa.Table
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield the ``in_target`` flags and n-grams for each chunk of documents."""
        for batch in docs.to_batches():
            for chunk in split_batch(batch, "tokens"):
                in_target = chunk["in_target"].to_numpy(zero_copy_only=False)
                yield in_target, [
                    self._ngrams(packed) for packed in chunk["tokens"].to_pylist()
                ]

    def _ngrams(self, packed: bytes) -> np.ndarray:
        """Return the n-grams ending at each token (column), by increasing order (row)."""
        digits = np.append(np.frombuffer(packed, self._dtype), self.vocabulary_size) + 1
        by_order = [digits]
        while len(by_order) < self.order:
            by_order.append(
                _circular_shift(by_order[-1]) * (self.vocabulary_size + 2) + digits
            )
        return np.array(by_order)

    def _tally(self, doc_ngrams: list[np.ndarray], in_target: bool) -> pa.Table:
        ngrams, counts = np.unique(np.hstack(doc_ngrams), return_counts=True)
        ngrams = np.append(0, ngrams)
        counts = np.append(counts.sum() // self.order, counts)
        return pa.table([ngrams, counts * in_target, counts], schema=COUNTS_SCHEMA)

    def _bits(
        self,
        rows: np.ndarray,
        totals: np.ndarray,
        held_out: np.ndarray,
        in_model: np.ndarray,
    ) -> np.ndarray:
        """Return one document's bits per token under both models, using interpolated smoothing.

        Each order is smoothed towards the next lower one, and unigrams towards a uniform prior.
        """
        context_counts = totals[:, :1] - in_model * held_out[0]
        # Scale the background down to the target's size so that smoothing affects both equally.
        weight = context_counts[0] / np.maximum(context_counts, 1)
        prob = 1 / (self.vocabulary_size + 1)
        context_counts = weight * context_counts
        for order_rows in rows:
            counts = weight * (
                totals.take(order_rows, axis=1) - in_model * held_out[order_rows]
            )
            prob = (counts + self.smoothing * prob) / (context_counts + self.smoothing)
            context_counts = _circular_shift(counts)
        return -np.log2(prob).mean(axis=1)


def _circular_shift(values: np.ndarray) -> np.ndarray:
    """Rotate the values one position to the right along the last axis."""
    return np.concatenate([values[..., -1:], values[..., :-1]], axis=-1)


def _merge_counts(counts: pa.Table) -> pa.Table:
    """Merge sorted runs of partial counts, summing by n-gram."""
    ngrams = counts["ngram"].to_numpy()
    order = ngrams.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(ngrams[order], prepend=-1))
    sums = (
        np.add.reduceat(counts[name].to_numpy()[order], starts)
        for name in COUNTS_SCHEMA.names[1:]
    )
    return pa.table([ngrams[order[starts]], *sums], schema=COUNTS_SCHEMA)
