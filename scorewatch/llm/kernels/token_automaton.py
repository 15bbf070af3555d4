"""A deterministic automaton that accepts exactly the token sequences which BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from one state that accepts any bytes, and applies two rules per merge ``u v``:

- wherever there is an arc ``u``, add an arc ``uv`` to the target of ``v``;
- redirect the arcs ``u`` to a copy of their target without the arc ``v``.

All arcs of a token share one target state, and a state has arcs for nearly all tokens, so the table
stores only the missing arcs. Arcs are numbered so that each token is followed by the tokens that
later merges derive from it. The arcs removed by a merge therefore form one contiguous range.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

START = 0
NO_TOKEN = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """The DFA's transition tables, and a trie for finding the arcs whose labels match the input."""

    arc_numbers: np.ndarray
    targets: np.ndarray
    missing_ranges: np.ndarray
    trie_rows: np.ndarray
    trie_parents: np.ndarray
    trie_tokens: np.ndarray

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        flat_indices = states * len(self.targets) + self.arc_numbers[tokens]
        ranges = self.missing_ranges
        return ranges.searchsorted(flat_indices.astype(ranges.dtype), "right") % 2 == 0

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical BPE encoding of its concatenated bytes."""
        return bool(
            self.has_arc(self.targets[tokens[:-1]], np.array(tokens[1:], int)).all()
        )

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Encode each word ``data[offsets[i]:offsets[i + 1]]`` as tokens; no word may be empty."""
        last_token, token_start = self._paths(data, offsets)
        is_token_end = np.zeros(len(data) + 1, bool)
        ends, word_starts = offsets[1:], offsets[:-1]
        while len(ends):
            is_token_end[ends] = True
            ends = token_start[ends]
            unfinished = ends > word_starts
            ends = ends[unfinished]
            word_starts = word_starts[unfinished]
        token_offsets = np.cumsum(is_token_end, dtype=np.int32)
        return pa.ListArray.from_arrays(
            token_offsets[offsets], last_token[is_token_end]
        )

    def _paths(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token and its start offset in the unique encoding of each word prefix.

        All words are processed in lockstep, one byte at a time. A cursor traverses the trie from
        each position and stores the DFA state at that starting position.
        """
        last_token = np.full(len(data) + 1, NO_TOKEN, np.int32)
        token_start = np.zeros(len(data) + 1, np.int64)
        zeros = np.zeros(len(offsets) - 1, np.int64)
        cursors = np.array(
            [offsets[:-1], offsets[:-1], offsets[1:], zeros, zeros + START]
        )
        while cursors.size:
            _, pos, _, node, _ = cursors
            child = self.trie_rows[node] + data[pos]
            has_child = self.trie_parents[child] == node
            node[:], pos[:] = child, pos + 1
            start, pos, end, node, state = cursors = cursors.compress(has_child, axis=1)
            token = self.trie_tokens[node]
            candidates = np.flatnonzero(token != NO_TOKEN)
            accepted = candidates[self.has_arc(state[candidates], token[candidates])]
            token_end, token = pos[accepted], token[accepted]
            last_token[token_end], token_start[token_end] = token, start[accepted]
            new_cursors = [
                token_end,
                token_end,
                end[accepted],
                np.zeros_like(token_end),
                self.targets[token],
            ]
            cursors = np.concatenate([cursors, new_cursors], axis=1)
            cursors = cursors.compress(cursors[1] < cursors[2], axis=1)
        return last_token, token_start


def compile_merges(
    vocab: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> TokenAutomaton:
    """Build the automaton. Each merge must join bytes or earlier results into a new token."""
    subtree_size = dict.fromkeys(vocab, 1)
    for left, right in reversed(merges):
        subtree_size[left] += subtree_size[left + right]

    arc_number = {}
    unassigned_end = {}
    next_number = 0
    for label in (bytes([byte]) for byte in range(256)):
        arc_number[label] = next_number
        next_number = unassigned_end[label] = next_number + subtree_size[label]

    # A state is represented by the sorted boundaries of its missing arc ranges.
    target: dict[bytes, tuple[int, ...]] = dict.fromkeys(arc_number, ())
    for left, right in merges:
        merged = left + right
        if merged in arc_number or left not in arc_number or right not in arc_number:
            raise ValueError(
                f"The merge of {left!r} and {right!r} is repeated or comes too early"
            )
        removed_range = (arc_number[right], unassigned_end[right])
        unassigned_end[merged] = unassigned_end[left]
        arc_number[merged] = unassigned_end[left] = (
            unassigned_end[left] - subtree_size[merged]
        )
        if left in target and right in target:
            state = target[left]
            index = bisect_right(state, arc_number[right])
            if index % 2 == 0:
                target[merged] = target[right]
                target[left] = state[:index] + removed_range + state[index:]
    return TokenAutomaton(
        *_build_transition_tables(vocab, arc_number, target),
        *_build_trie({x: vocab[x] for x in target}),
    )


def _build_transition_tables(
    vocab: Mapping[bytes, int],
    arc_number: Mapping[bytes, int],
    target: Mapping[bytes, tuple[int, ...]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arc numbers and targets by token id, and all missing ranges as sorted flat indices."""
    width = max(vocab.values()) + 1
    state_ids = {(): START}
    arc_numbers = np.zeros(width, np.int64)
    targets = np.zeros(width, np.int64)
    for label, state in target.items():
        arc_numbers[vocab[label]] = arc_number[label]
        targets[vocab[label]] = state_ids.setdefault(state, len(state_ids))
    dtype = np.min_scalar_type(len(state_ids) * width)
    ranges = [
        np.array(state, dtype) + index * width for state, index in state_ids.items()
    ]
    return arc_numbers, targets, np.concatenate(ranges)


def _build_trie(vocab: Mapping[bytes, int]) -> np.ndarray:
    """Build a double-array trie of (base, parent, token). A child, if any, is ``base + byte``."""
    children = defaultdict(set)
    for label in vocab:
        for end, byte in enumerate(label):
            children[label[:end]].add(byte)
    node, base, next_free = {b"": 0}, {}, 256
    for prefix, child_bytes in children.items():
        base[prefix] = next_free - min(child_bytes)
        next_free = base[prefix] + max(child_bytes) + 1
        node.update(
            (prefix + bytes([byte]), base[prefix] + byte) for byte in child_bytes
        )
    entries = [
        (base.get(text, 0), node[text[:-1]], vocab.get(text, NO_TOKEN)) for text in node
    ]
    table = np.full((3, next_free + 256), -1, np.int32)
    table[:, list(node.values())] = np.array(entries).T
    return table
