"""Cross-parsing: split texts into the longest phrases that occur in a language sample.

Fewer phrases mean a lower cross-entropy between the text and the language (Ziv and Merhav, 1993).
Texts are parsed in full, as fixed-size lanes processed in lockstep. Each lane starts a new phrase.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, islice, zip_longest

import numpy as np

LANE_BYTES = 256
EXCERPT_BYTES = 128
_PADDING, _UNSEEN = 0, 1
_ONLY_LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton of a language sample, stored as (state, byte, next state) rows."""

    name: str
    sample_bytes: int
    arcs: np.ndarray

    def bits(self, columns: bytes) -> np.ndarray:
        """Return each lane's cost in bits. A phrase encodes a sample offset or a literal byte."""
        symbol_map, table, start = self._parsing_table()
        symbols = np.frombuffer(columns.translate(symbol_map), np.uint8).reshape(
            LANE_BYTES, -1
        )
        state = np.full(symbols.shape[1], start, np.int32)
        phrase_counts = np.zeros(symbols.shape[1], np.int16)
        for column in symbols:
            transition = table.take(state + column)
            phrase_counts += transition < 0
            state = np.abs(transition)
        return phrase_counts * math.log2(self.sample_bytes + 256)

    def _parsing_table(self) -> tuple[bytes, np.ndarray, int]:
        """Return the byte-to-symbol map, the transition table and the start state's offset.

        The table maps (state, symbol) to the next row's offset, negated where a phrase begins.
        Lanes start in an appended sentinel state with no arcs, and reset to it on an unseen byte.
        """
        source, byte, target = self.arcs.T
        alphabet = np.flatnonzero(np.bincount(byte))
        symbol_map = np.full(256, _UNSEEN, np.uint8)
        symbol_map[0], symbol_map[alphabet] = _PADDING, np.arange(len(alphabet)) + 2
        width = len(alphabet) + 2
        sentinel = int(target.max()) + 1
        restart = np.full(width, -sentinel * width, np.int32)
        restart[_PADDING] = sentinel * width
        restart[symbol_map[byte[source == 0]]] = -target[source == 0] * width
        table = np.tile(restart, sentinel + 1)
        table[source * width + symbol_map[byte]] = target * width
        return symbol_map.tobytes(), table, sentinel * width


def normalise(text: bytes) -> bytes:
    """Lowercase the text and collapse each run of non-letter ASCII characters into one space."""
    lowered = text.decode(errors="replace").lower().encode()
    return b" ".join(lowered.translate(_ONLY_LETTERS).split())


def draw_sample(texts: Iterable[bytes], sample_bytes: int, seed: int) -> bytes:
    """Sample about ``sample_bytes`` of distinct random excerpts, round-robin across the texts."""
    rng = random.Random(seed)
    n_excerpts = max(1, sample_bytes // EXCERPT_BYTES)
    excerpts = []
    for text in map(normalise, texts):
        starts = range(0, len(text), EXCERPT_BYTES)
        starts = rng.sample(starts, min(n_excerpts, len(starts)))
        excerpts.append([text[start : start + EXCERPT_BYTES] for start in starts])
    interleaved = filter(None, chain.from_iterable(zip_longest(*excerpts)))
    return b"\n".join(islice(dict.fromkeys(interleaved), n_excerpts))


def suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the arcs of the suffix automaton, whose paths are exactly the sample's substrings."""
    arcs: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], 0
    for byte in sample:
        state, last = last, len(arcs)
        arcs.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in arcs[state]:
            arcs[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = arcs[state][byte]
        if length[target] > length[state] + 1:
            clone = len(arcs)
            arcs.append(dict(arcs[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and arcs[state][byte] == target:
                arcs[state][byte] = clone
                state = suffix_link[state]
    rows = [
        (state, *arc) for state, outgoing in enumerate(arcs) for arc in outgoing.items()
    ]
    return np.array(rows, np.int32)


def cross_parse(texts: Iterable[bytes], models: Sequence[LanguageModel]) -> np.ndarray:
    """Return the encoding cost in bits for each language (row) and text (column)."""
    normalised = [normalise(text) for text in texts]
    n_lanes = [len(text) // LANE_BYTES + 1 for text in normalised]
    padded = b"".join(
        text.ljust(n * LANE_BYTES, b"\0") for text, n in zip(normalised, n_lanes)
    )
    columns = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.tobytes()
    lane_offsets = np.cumsum([0, *n_lanes[:-1]])
    return np.array(
        [np.add.reduceat(model.bits(columns), lane_offsets) for model in models]
    )
