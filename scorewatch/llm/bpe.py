"""Byte-level BPE encoding and decoding using a tokenization automaton.

The merges are compiled once into lookup tables that are shipped to the tasks. Table size depends
only on the vocabulary. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from scorewatch.llm.frames import select_texts
from scorewatch.llm.kernels.byte_level import Encoder, Tokenizer, character_kinds
from scorewatch.llm.kernels.token_automaton import compile_merges
from scorewatch.llm.mapping import map_column

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Bytes that map to their own code point in a vocabulary file; the rest are numbered from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load and compile a ``tokenizers`` byte-level BPE file, by default from ``TOKENIZER_DIR``.

    Truncation, padding and post-processing are not applied. Any other setting that would change
    the tokens raises a ``ValueError``.
    """
    return _compile_tokenizer(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full text of each row and return ``doc_id`` and ``token_ids``.

    Null or empty text produces no tokens, and special tokens map to their own ids. Every input row
    is returned, including those with a null or duplicate id. Other columns are ignored.
    """
    encoder = Encoder(tokenizer)
    return map_column(
        sanitize_texts(docs),
        "text",
        lambda texts: [encoder.encode(texts)],
        "token_ids array<int>",
    )


def encoded_lengths(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize like ``encode``, but return ``n_tokens`` instead of the token ids."""
    encoder = Encoder(tokenizer)

    def count_tokens(texts: pa.Array) -> list[pa.Array]:
        return [encoder.encode(texts).value_lengths()]

    return map_column(sanitize_texts(docs), "text", count_tokens, "n_tokens long")


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text``, including special tokens.

    A null list decodes to null. Null and unknown ids are skipped.
    """
    return map_column(
        encoded.select("doc_id", "token_ids"),
        "token_ids",
        lambda token_ids: [tokenizer.decode(token_ids)],
        "text string",
        keep_source=True,
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run the equivalent of ``encode`` then ``decode`` in a single Python process per task."""
    encoder = Encoder(tokenizer)

    def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, list[str]]:
        token_ids = encoder.encode(texts)
        return token_ids, tokenizer.decode(token_ids)

    output_schema = "token_ids array<int>, text string"
    return map_column(sanitize_texts(docs), "text", encode_and_decode, output_schema)


def sanitize_texts(docs: DataFrame) -> DataFrame:
    """Select ids and texts, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


@lru_cache(maxsize=4)
def _compile_tokenizer(path: Path) -> Tokenizer:
    config = json.loads(path.read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_by_code_point = dict(enumerate(non_printable_bytes, start=0x100))

    def to_bytes(token: str) -> bytes:
        return token.translate(byte_by_code_point).encode("latin-1")

    model = config["model"]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocab = {
        to_bytes(token): i
        for token, i in model["vocab"].items()
        if token not in special_ids
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    automaton = compile_merges(
        vocab, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
    )
    bytes_by_id = {i: token for token, i in vocab.items()}
    bytes_by_id |= {i: token.encode() for token, i in special_ids.items()}
    labels = pa.array(
        [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)], pa.binary()
    )
    return Tokenizer(automaton, labels, special_ids, character_kinds())


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in config["added_tokens"] for flag in flags)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported")
