"""Tests for seed-and-extend substring deduplication against brute-force window counting."""

import random

import pytest

from scorewatch.llm import queries, queries_sql
from scorewatch.llm.substrings import MIN_WORDS, remove_repeats
from tests.llm.brute_force import remove_duplicate_spans, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import assert_matches_sql, get_query_plan


def assert_matches_brute_force(rows_by_id: dict, texts: dict, width: int) -> None:
    expected = remove_duplicate_spans(texts, width)
    assert {
        doc_id: split_words(row.text) for doc_id, row in rows_by_id.items()
    } == expected
    for doc_id, row in rows_by_id.items():
        assert (
            row.n_words
            == len(split_words(texts[doc_id]))
            == row.n_removed + len(expected[doc_id])
        )
        assert row.n_removed == sum(span.stop - span.start for span in row.spans)


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 9000), (4, 12), (13, 2)])
def test_matches_brute_force_on_random_repeats(spark, as_if_large, width, vocabulary):
    rng = random.Random(width)
    texts = {
        doc_id: " ".join(
            str(rng.randrange(vocabulary)) for _ in range(rng.randrange(70))
        )
        for doc_id in range(50)
    }
    rows_by_id = collect_by_id(remove_repeats(documents(spark, texts), width))
    assert_matches_brute_force(rows_by_id, texts, width)
    assert any(0 < row.n_removed < row.n_words for row in rows_by_id.values())


def test_removes_frequent_passage_excerpts_with_single_text_shuffle(spark, as_if_large):
    rng = random.Random(1)
    passage = generate_text(0, 90).split()
    texts = {0: " ".join(passage[30:55])}
    for doc_id in range(1, 300):
        start = rng.randrange(60)
        excerpt = " ".join(passage[start : start + rng.randrange(20, 50)])
        texts[doc_id] = (
            f"{generate_text(doc_id % 200 + 1, 12)} {excerpt} {generate_text(1000 + doc_id, 20)}"
        )
    deduped_df = remove_repeats(documents(spark, texts))
    assert_matches_brute_force(collect_by_id(deduped_df), texts, MIN_WORDS)
    final_plan = get_query_plan(deduped_df).split("Initial Plan")[0].splitlines()
    assert sum("ReusedExchange" in line and "text#" in line for line in final_plan) == 2


def test_handles_length_threshold_periodic_text_and_whitespace(spark):
    below_threshold = generate_text(1, MIN_WORDS - 1)
    at_threshold = generate_text(2, MIN_WORDS)
    texts = {
        1: f"  a\t{below_threshold}  b\n",
        2: f"c {below_threshold} d",
        3: f"Title\n\n{at_threshold}\nend  of\ttext\n",
        4: "start\n" + at_threshold.replace(" ", " \r\n"),
        5: at_threshold.upper(),
        6: f"{generate_text(3, 40)} between {generate_text(3, 40)}",
        7: "la " * MIN_WORDS,
        8: "before " + "na " * (MIN_WORDS + 1),
        9: "tic tac toe " * 5000 + "after",
    }
    rows_by_id = collect_by_id(remove_repeats(documents(spark, texts)))
    expected_changes = {
        3: "Title\n\nend  of\ttext\n",
        4: "start",
        6: "between",
        8: "before",
        9: "after",
    }
    assert {
        doc_id: row.text for doc_id, row in rows_by_id.items()
    } == texts | expected_changes
    assert rows_by_id[6].spans == [(0, 40), (41, 81)]


def test_handles_edge_case_rows(odd_docs):
    rows_by_id = collect_by_id(remove_repeats(odd_docs))
    assert_matches_brute_force(rows_by_id, EDGE_CASE_TEXTS, MIN_WORDS)
    assert (rows_by_id[0].text, rows_by_id[7].text, rows_by_id[8].text) == (
        "",
        "",
        EDGE_CASE_TEXTS[8],
    )


def test_compares_and_preserves_invalid_utf8_as_raw_bytes(spark):
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'FF20FE20FF') AS text")
    assert remove_repeats(invalid_df, 1).selectExpr("hex(text)").first()[0] == "FE"


def test_handles_empty_input(no_docs):
    assert remove_repeats(no_docs).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.substring_dedup(spark, medium_dir)
    assert_matches_sql(result_df, queries_sql.UNREPEATED_WORDS, medium_dir)
