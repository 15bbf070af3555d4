"""Byte-level BPE pre-tokenization, encoding and decoding built on the token automaton."""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorewatch.llm.kernels.token_automaton import TokenAutomaton

REMEMBERED_WORDS = 400_000
# The automaton takes one step per byte of the longest word, so words over this size are chunked.
PIECE_BYTES = 1_024
OTHER, LETTER, NUMBER, BLANK = range(4)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class Tokenizer:
    """A compiled vocabulary. ``labels`` maps each token id to its bytes."""

    automaton: TokenAutomaton
    labels: pa.BinaryArray
    special_ids: Mapping[str, int]
    character_kinds: np.ndarray

    def split(self, texts: Sequence[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Pre-tokenize texts and return a flat array of words with each text's offsets into it."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        special_spans = self._special_spans(texts, text_offsets)
        boundaries = np.zeros(len(joined) + 1, bool)
        boundaries[
            [*text_offsets, *(offset for span in special_spans for offset in span)]
        ] = True
        starts = _word_starts(joined, boundaries, self.character_kinds)
        for start, stop in special_spans:
            starts[start + 1 : stop] = False
        starts = np.flatnonzero(starts)

        data = joined.encode() + b"\0"
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        buffers = [
            None,
            pa.py_buffer(byte_offsets[starts].astype(np.int32)),
            pa.py_buffer(data),
        ]
        words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers)
        return words, starts.searchsorted(text_offsets)

    def decode(self, token_ids: pa.ListArray) -> list[str | None]:
        """Decode token ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.labels)))
        labels = pa.ListArray.from_arrays(
            np.cumsum(
                [0, *token_ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
            ),
            self.labels.take(valid_ids).fill_null(b""),
            mask=token_ids.is_null(),
        )
        raw_texts = pc.binary_join(labels, b"").to_pylist()
        return [
            None if text is None else text.decode(errors="replace")
            for text in raw_texts
        ]

    def _special_spans(
        self, texts: Sequence[str], offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self.special_ids:
            return []
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile("|".join(map(re.escape, longest_first)))
        return [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(offsets, texts)
            for match in pattern.finditer(text)
        ]


class Encoder:
    """Text encoder that caches tokens per word and runs the automaton only on cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        special_ids = tokenizer.special_ids
        self._words = pa.array([token.encode() for token in special_ids], pa.binary())
        self._tokens = pa.array(
            [[token_id] for token_id in special_ids.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = self._tokenizer.split(texts.to_pylist())
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        lookup = pa.concat_arrays(
            [self._tokens, self._encode_words(dict_array.dictionary[n_cached:])]
        )
        # Frequent words tend to appear early, so cache the first words seen.
        cache_limit = len(self._tokenizer.special_ids) + REMEMBERED_WORDS
        self._words, self._tokens = (
            dict_array.dictionary[:cache_limit],
            lookup[:cache_limit],
        )
        tokens = lookup.take(dict_array.indices[n_cached:])
        return pa.ListArray.from_arrays(
            tokens.offsets.take(text_offsets), tokens.values
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        is_long = pc.binary_length(words).to_numpy() > PIECE_BYTES
        encoded_short = self._run_automaton(words.filter(~is_long).to_pylist())
        encoded_long = [
            self._encode_in_pieces(word) for word in words.filter(is_long).to_pylist()
        ]
        original_order = is_long.argsort(kind="stable").argsort()
        return pa.concat_arrays(
            [encoded_short, pa.array(encoded_long, encoded_short.type)]
        ).take(original_order)

    def _encode_in_pieces(self, word: bytes) -> list[int]:
        """Encode a long word in chunks and merge the token sequences.

        A growing window around each chunk boundary is re-encoded until the automaton accepts it.
        """

        @cache
        def reencode(*tokens: int) -> list[int]:
            raw_bytes = b"".join(
                self._tokenizer.labels[token].as_py() for token in tokens
            )
            return self._run_automaton([raw_bytes])[0].as_py() if tokens else []

        chunks = [
            word[start : start + PIECE_BYTES]
            for start in range(0, len(word), PIECE_BYTES)
        ]
        merged, *remaining = self._run_automaton(chunks).to_pylist()
        for chunk_tokens in remaining:
            for width in (2**exponent - 1 for exponent in count()):
                prefix_len = max(0, len(merged) - width)
                suffix = (
                    reencode(*merged[prefix_len:], *chunk_tokens[:width])
                    + chunk_tokens[width:]
                )
                if self._tokenizer.automaton.accepts(
                    merged[max(0, prefix_len - 1) : prefix_len] + suffix
                ):
                    break
            merged[prefix_len:] = suffix
        return merged

    def _run_automaton(self, words: Sequence[bytes]) -> pa.ListArray:
        data = np.frombuffer(b"".join(words), np.uint8)
        return self._tokenizer.automaton.encode(data, np.cumsum([0, *map(len, words)]))


def character_kinds() -> np.ndarray:
    """Classify every Unicode code point as a letter, number, whitespace or other."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    characters = pa.array(code_points.view("<U1"), pa.string())
    kinds = np.full(len(code_points), OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        BLANK: pc.utf8_is_space,
    }
    for kind, predicate in predicates.items():
        kinds[predicate(characters).to_numpy(zero_copy_only=False)] = kind
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    kinds[0x1C:0x20] = OTHER
    return kinds


def _word_starts(
    text: str, boundaries: np.ndarray, kind_by_code_point: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, at hard boundaries and wherever the character kind changes.

    Words never cross a hard boundary. The last whitespace character before a word is split from
    its run, and becomes part of that word if it is a plain space. An apostrophe that starts a word
    is grouped with a following English contraction suffix.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = kind_by_code_point[code_points]
    starts = boundaries.copy()
    starts[1:-1] |= kinds[1:] != kinds[:-1]
    last_whitespace = np.flatnonzero(
        (kinds[:-1] == BLANK) & (kinds[1:] != BLANK) & ~boundaries[1:-1]
    )
    starts[last_whitespace] = True
    starts[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False
    for pos in np.flatnonzero((code_points == ord("'")) & starts[:-1]).tolist():
        contraction = _CONTRACTION.match(text, pos)
        if contraction and not boundaries[pos + 1 : contraction.end()].any():
            starts[pos + 1], starts[contraction.end()] = False, True
    return starts
