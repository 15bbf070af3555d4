"""Tests for cross-parsing against naive substring search and language ID on held-out labels."""

import math
import random
import zlib

import pytest
from pyspark.sql.functions import lit

from scorewatch.errors import TooLargeError
from scorewatch.llm import queries
from scorewatch.llm.kernels.cross_parsing import (
    LANE_BYTES,
    LanguageModel,
    cross_parse,
    suffix_automaton,
)
from scorewatch.llm.language_id import (
    identify_languages,
    fit_language_models,
    load_languages,
    save_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_text,
    read_rows,
)
from tests.support import assert_rows_equal, create_df

GREEK_TEXT = "καλημέρα κόσμε και καλή συνέχεια σε όλους "


def count_phrases(text: bytes, sample: bytes) -> int:
    count, phrase = 0, b"?"
    for byte in text:
        phrase += bytes([byte])
        if phrase not in sample:
            count, phrase = count + 1, bytes([byte])
    return count


def labelled(spark, rows):
    return create_df(spark, "doc_id long, text string, lang string", rows)


def test_cross_parse_matches_greedy_phrase_count():
    rng = random.Random(1)
    sample = bytes(rng.choices(b"aabc", k=500))
    texts = [
        bytes(rng.choices(b"aaabbcx", k=length)) for length in (1, 255, 256, 257, 2000)
    ]
    (bits,) = cross_parse(
        texts, [LanguageModel("abc", len(sample), suffix_automaton(sample))]
    )
    for text, phrase_count in zip(texts, bits / math.log2(len(sample) + 256)):
        chunks = [
            text[offset : offset + LANE_BYTES]
            for offset in range(0, len(text), LANE_BYTES)
        ]
        assert phrase_count == pytest.approx(
            sum(count_phrases(chunk, sample) for chunk in chunks)
        )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = collect_by_id(queries.language_id(spark, medium_dir))
    rows = read_rows(medium_dir, "documents")
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    n_correct = sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    )
    assert n_correct >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_fits_and_predicts_on_edge_case_rows(spark, odd_docs):
    extra_df = labelled(
        spark, [(30, GREEK_TEXT, "el"), (31, "12", "digits"), (32, "unlabelled", None)]
    )
    train_df = odd_docs.withColumn("lang", lit("xx")).unionByName(extra_df, True)
    models = fit_language_models(train_df, sample_bytes=4096)
    assert [model.name for model in models] == ["el", "xx"]
    assert models[1].sample_bytes < 4200

    predictions_df = identify_languages(odd_docs, models)
    expected = [
        (doc_id, "und" if doc_id in (0, 1, 2, 5) else "xx")
        for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(predictions_df.drop("score"), expected)
    mostly_greek_df = documents(
        spark, {1: f"{generate_text(4, 2000)} {GREEK_TEXT * 2000}"}
    )
    assert identify_languages(mostly_greek_df, models).first().lang_pred == "el"


def test_save_and_load_preserves_predictions(spark, tmp_path):
    models = fit_language_models(
        labelled(spark, [(1, GREEK_TEXT, "el"), (2, generate_text(1, 50), "xx")])
    )
    save_languages(spark, models, f"{tmp_path}/languages")
    unseen_df = documents(spark, {3: "καλή μέρα", 4: generate_text(2, 9)})
    predictions = identify_languages(
        unseen_df, load_languages(spark, f"{tmp_path}/languages")
    ).collect()
    assert_rows_equal(predictions, identify_languages(unseen_df, models))
    assert {row.doc_id: row.lang_pred for row in predictions} == {3: "el", 4: "xx"}


def test_handles_ties_single_language_and_language_limit(spark):
    same_text_df = labelled(spark, [(1, "same words", "b"), (2, "same words", "a")])
    models = fit_language_models(same_text_df)
    assert identify_languages(same_text_df, models).first()[1:] == ("a", 0.0)
    assert identify_languages(same_text_df, models[1:]).first()[1:] == ("b", 1.0)
    with pytest.raises(TooLargeError, match="at most 1 languages"):
        fit_language_models(same_text_df, max_languages=1)


def test_handles_empty_input(spark, no_docs):
    assert fit_language_models(labelled(spark, [])) == []
    assert identify_languages(no_docs, []).isEmpty()
    assert_rows_equal(
        identify_languages(documents(spark, {1: "text"}), []), [(1, "und", 0.0)]
    )
