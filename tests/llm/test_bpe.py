"""Tests for the tokenization automaton against reference BPE and the tokenizers library."""

import json
import sys
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, pre_tokenizers

from scorewatch.llm import bpe, queries
from scorewatch.llm.kernels import byte_level
from scorewatch.llm.kernels.byte_level import Encoder
from scorewatch.llm.kernels.token_automaton import compile_merges
from tests.llm.brute_force import apply_bpe_merges
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, read_texts
from tests.support import assert_rows_equal, create_df, get_query_plan

BYTES = [bytes([byte]) for byte in range(256)]
FRAGMENTS = [
    *" \n\t'aZ7é漢🙂.\x85\x1c\xa0",
    "  ",
    "'s",
    "'ll",
    "re",
    "<|endoftext|>",
    "<|",
]
examples = settings(max_examples=150, deadline=None, database=None, derandomize=True)


@examples
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_automaton_matches_reference_bpe(merge_indices):
    tokens, merges = [b"a", b"b"], []
    for left_idx, right_idx in merge_indices:
        left = tokens[left_idx % len(tokens)]
        right = tokens[right_idx % len(tokens)]
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocab = BYTES + tokens[2:]
    automaton = compile_merges(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    words = [
        bytes(word) for length in (1, 2, 3, 7) for word in product(b"ab", repeat=length)
    ]
    data = np.frombuffer(b"".join(words), np.uint8)
    encoded = automaton.encode(data, np.cumsum([0, *map(len, words)])).to_pylist()
    actual_tokens = [[vocab[token_id] for token_id in ids] for ids in encoded]
    assert actual_tokens == [apply_bpe_merges(word, merges) for word in words]


def test_rejects_out_of_order_merges():
    token_to_id = {
        token: token_id for token_id, token in enumerate([*BYTES, b"ab", b"abc"])
    }
    with pytest.raises(ValueError, match="comes too early"):
        compile_merges(token_to_id, [(b"ab", b"c"), (b"a", b"b")])


@examples
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_matches_library_and_round_trips(tokenizer, library_ids, texts):
    encoded = Encoder(tokenizer).encode(pa.array(texts))
    assert encoded.to_pylist() == [library_ids(text) for text in texts]
    assert tokenizer.decode(encoded) == texts


def test_matches_library_on_full_vocabulary(tokenizer, library, library_ids):
    shuffled_ids = (
        np.random.default_rng(0).permutation(library.get_vocab_size()).tolist()
    )
    text = library.decode(shuffled_ids, skip_special_tokens=False)
    assert Encoder(tokenizer).encode(pa.array([text])).to_pylist() == [
        library_ids(text)
    ]
    assert tokenizer.decode(pa.array([shuffled_ids])) == [text]


@pytest.mark.parametrize(
    ("kind", "pattern"),
    [
        (byte_level.LETTER, r"\p{L}"),
        (byte_level.NUMBER, r"\p{N}"),
        (byte_level.BLANK, r"\s"),
    ],
)
def test_character_classes_match_library(tokenizer, kind, pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    runs = pre_tokenizers.Split(Regex(f"[^{pattern}]+"), "removed").pre_tokenize_str(
        all_chars
    )
    expected = [ord(character) for run, _ in runs for character in run]
    assert np.flatnonzero(tokenizer.character_kinds == kind).tolist() == expected


@pytest.mark.parametrize("piece_bytes", [3, byte_level.PIECE_BYTES])
def test_chunked_long_words_match_library(
    tokenizer, library_ids, monkeypatch, piece_bytes
):
    monkeypatch.setattr(byte_level, "PIECE_BYTES", piece_bytes)
    runs = [
        " " + unit * 100 * piece_bytes for unit in ("a", "abc", "-", " ", "0", "漢")
    ]
    texts = [*runs, generate_text(1, 20 * piece_bytes).replace(" ", "") + " short"]
    assert Encoder(tokenizer).encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_full_word_cache_does_not_affect_encoding(tokenizer, library_ids, monkeypatch):
    monkeypatch.setattr(byte_level, "REMEMBERED_WORDS", 5)
    encoder = Encoder(tokenizer)
    for text in (generate_text(1, 30), generate_text(1, 60) + "<|endoftext|>"):
        assert encoder.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_edge_case_rows_round_trip_without_shuffle(
    odd_docs, no_docs, tokenizer, library_ids
):
    decoded_df = bpe.decode(bpe.encode(odd_docs, tokenizer), tokenizer)
    assert_rows_equal(
        decoded_df,
        [(doc_id, library_ids(text), text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    assert_rows_equal(bpe.round_trip(odd_docs, tokenizer), decoded_df)
    assert "Exchange" not in get_query_plan(decoded_df)
    assert bpe.decode(bpe.encode(no_docs, tokenizer), tokenizer).isEmpty()


def test_handles_invalid_utf8_and_token_ids(spark, tokenizer, library_ids):
    # Synthetic input: the 0xFF byte is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    assert bpe.encode(invalid_df, tokenizer).first().token_ids == library_ids("a�")
    rows = [(1, None), (2, []), (3, [64, None, -1, 10**6, 65])]
    decoded_df = bpe.decode(
        create_df(spark, "doc_id long, token_ids array<int>", rows), tokenizer
    )
    assert_rows_equal(decoded_df.drop("token_ids"), [(1, None), (2, ""), (3, "ab")])


def test_rejects_unsupported_tokenizer_config(vocabulary_file, tmp_path):
    config = json.loads(vocabulary_file.read_text()) | {"normalizer": {"type": "NFC"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.load_tokenizer(str(tmp_path / "other.json"))


def test_query_digests_match_library(spark, small_dir, library_ids):
    def compute_digests(text: str) -> tuple:
        ids = library_ids(text)
        ids_csv = ",".join(map(str, ids))
        return (
            len(ids),
            sha256(ids_csv.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in read_texts(small_dir).items()
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, small_dir), expected)
