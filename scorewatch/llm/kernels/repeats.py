"""Per-document kernels for finding and removing duplicate passages.

Positions are word offsets. A window is ``min_words`` consecutive words, and its anchor is its
minimum-hash shingle of just over half that length. Identical windows thus have the same anchor at
the same offset, while neighbouring windows usually share one (winnowing; Schleimer et al., 2003).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from scorewatch.llm.kernels.batches import iter_utf8, list_array
from scorewatch.llm.kernels.words import combine, sliding_window_reduce, word_hashes

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class Windows:
    """The anchor and within-document duplicate flags for each window of a document."""

    anchor_hash: np.ndarray
    anchor_position: np.ndarray
    repeated: np.ndarray
    first_of_its_kind: np.ndarray


@dataclass(frozen=True)
class RepeatSearch:
    """Seed-and-extend search for duplicate passages of at least ``min_words`` words."""

    min_words: int

    @property
    def anchor_words(self) -> int:
        """Anchor length in words, chosen so that a shared passage's anchors touch or overlap."""
        return self.min_words // 2 + 1

    @property
    def reach(self) -> int:
        """Maximum number of words that a window can extend beyond its anchor."""
        return self.min_words - self.anchor_words

    def anchors(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return anchor hashes and positions per text, using each window's first occurrence."""
        hashes, positions = [], []
        for text in iter_utf8(texts):
            windows = self._windows(text.split())
            position = windows.anchor_position[windows.first_of_its_kind]
            is_new_anchor = np.diff(position, prepend=-1) > 0
            hashes.append(windows.anchor_hash[windows.first_of_its_kind][is_new_anchor])
            positions.append(position[is_new_anchor])
        return list_array(hashes, np.int64), list_array(positions, np.int32)

    def findings(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Extend each document's ``seeds`` and yield (found_in, doc_id, start, stop, window)."""
        texts = iter_utf8(batch["text"])
        for doc_id, text, seeds in zip(
            batch["doc_id"].to_pylist(), texts, batch["seeds"]
        ):
            for span in self._extend_seeds(doc_id, text.split(), seeds.as_py() or ()):
                yield doc_id, *span

    def _extend_seeds(
        self, doc_id: int, words: list[bytes], seeds: Sequence[dict]
    ) -> Iterator[tuple]:
        """Yield duplicate spans here and in the sources, then unresolved windows with digests."""
        windows = self._windows(words)
        matched, crowded = np.zeros((2, len(windows.repeated)), bool)
        for seed in seeds:
            offset = seed["start"] - seed["shift"]
            start, stop = _extend_match(
                words, seed["excerpt"].split(), offset, seed["first"]
            )
            if stop - start >= self.min_words:
                matched[start : stop - self.min_words + 1] = True
                yield seed["source_id"], start + seed["shift"], stop + seed[
                    "shift"
                ], None
            if seed["crowded"]:
                low, high = windows.anchor_position.searchsorted(
                    [seed["first"], seed["last"] + 1]
                )
                crowded[low:high] = True
        for start, stop in _find_true_runs(matched | windows.repeated).tolist():
            yield doc_id, start, stop + self.min_words - 1, None
        for start in np.flatnonzero(
            crowded & ~matched & windows.first_of_its_kind
        ).tolist():
            stop = start + self.min_words
            yield doc_id, start, stop, xxhash.xxh3_128_digest(
                b" ".join(words[start:stop])
            )

    def _windows(self, words: list[bytes]) -> Windows:
        shingles = sliding_window_reduce(word_hashes(words), self.anchor_words)
        sort_keys = shingles & ~_POSITION_MASK | np.arange(
            len(shingles), dtype=np.uint64
        )
        position = (
            sliding_window_reduce(sort_keys, self.reach + 1, np.minimum)
            & _POSITION_MASK
        ).astype(np.int64)
        hashes = combine(shingles[: len(position)], shingles[self.reach :])
        order = hashes.argsort(kind="stable")
        ties = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
        has_earlier_copy, has_later_copy = np.zeros((2, len(hashes)), bool)
        has_earlier_copy[order[ties + 1]] = has_later_copy[order[ties]] = True
        return Windows(
            shingles[position],
            position,
            has_earlier_copy | has_later_copy,
            ~has_earlier_copy,
        )


def excerpts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield (doc_id, start, stop, words) for each of a document's requested ``ranges``."""
    texts = iter_utf8(batch["text"])
    for doc_id, text, ranges in zip(
        batch["doc_id"].to_pylist(), texts, batch["ranges"]
    ):
        words = text.split()
        for start, stop in ranges.as_py():
            yield doc_id, start, stop, b" ".join(words[start:stop])


def cut_out(text: bytes, ranges: Sequence[Sequence[int]]) -> dict:
    """Remove the words in ``ranges`` and return the text, word counts and merged removed spans.

    Each span is removed with its trailing whitespace, or its leading whitespace if it ends the text.
    """
    if not ranges:
        return {"text": text, "n_words": len(text.split()), "n_removed": 0, "spans": []}
    word_bounds = _find_true_runs(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)])
    removed = np.zeros(len(word_bounds), bool)
    for start, stop in ranges:
        removed[start:stop] = True
    offsets = np.concatenate([[0], word_bounds[1:, 0], [len(text)]])
    cleaned = b"".join(
        text[start:stop] for start, stop in offsets[_find_true_runs(~removed)].tolist()
    )
    return {
        "text": cleaned.rstrip() if removed[-1] else cleaned,
        "n_words": len(word_bounds),
        "n_removed": int(removed.sum()),
        "spans": list(map(tuple, _find_true_runs(removed).tolist())),
    }


def _extend_match(
    words: list[bytes], excerpt: list[bytes], offset: int, seed: int
) -> tuple[int, int]:
    """Return the longest range around ``seed`` that matches ``excerpt`` aligned at ``offset``."""
    low = max(offset, 0)
    high = min(offset + len(excerpt), len(words))
    start = stop = seed
    while start > low and words[start - 1] == excerpt[start - 1 - offset]:
        start -= 1
    while stop < high and words[stop] == excerpt[stop - offset]:
        stop += 1
    return start, stop


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the (start, stop) indices of every run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
