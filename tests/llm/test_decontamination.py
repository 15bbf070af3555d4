"""Tests for detecting verbatim and perturbed benchmark items. All questions are synthetic."""

import pytest

from scorewatch.llm import decontamination, queries
from scorewatch.llm.decontamination import find_leaks, flag_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_rows,
    read_texts,
)
from tests.support import assert_rows_equal, create_df, get_query_plan

TEMPLATE = (
    "{0} walks {2} {4} to school and {1} walks {3} {4} to the market. "
    "How much further than {1} does {5} walk?"
)
QUESTION = TEMPLATE.format("Ada", "Ben", 12, 7, "km", "Ada")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (9, QUESTION),
    (2, "what colour is a ripe lemon?"),
    (3, "Yes, it is."),
    (4, None),
    (5, ", ".join(map(str, range(20)))),
    (None, generate_text(1, 60)),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return create_df(spark, "item_id long, text string", rows)


@pytest.mark.parametrize(
    "filter_words", [decontamination.FILTER_WORDS, 1], ids=["roomy", "full"]
)
def test_detects_only_copies_and_consistent_variants(
    spark, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "FILTER_WORDS", filter_words)
    snippets = {
        1: QUESTION,
        2: QUESTION.upper().replace(" ", " \n"),
        3: QUESTION.lower().replace(".", ""),
        4: TEMPLATE.format("Zoë", "Ravi", "1,250.5", "three", "miles", "Zoë"),
        5: " ".join(QUESTION.split()[:14]),
        6: "What colour is a ripe lemon",
        7: " ".join(map(str, range(20))),
        11: TEMPLATE.format("Zoë", "Ravi", 5, 3, "miles", "Omar"),
        12: " ".join(QUESTION.split()[:12]),
        13: "Yes, it is. What colour is a ripe pear?",
        14: " ".join(map(str, range(50, 90))),
    }
    texts = {
        doc_id: f"{generate_text(doc_id + 99, 30)} {text} {generate_text(doc_id + 50, 9)}"
        for doc_id, text in snippets.items()
    }
    leaks_df = find_leaks(documents(spark, texts), items(spark))
    assert_rows_equal(
        leaks_df,
        [
            *((doc_id, 1, 30, 22, True) for doc_id in (1, 2, 3)),
            (4, 1, 30, 22, False),
            (5, 1, 30, 14, True),
            (6, 2, 30, 6, True),
            (7, 5, 30, 20, True),
        ],
    )


def test_handles_edge_case_rows(spark, odd_docs):
    suffix = " ".join(EDGE_CASE_TEXTS[10].split()[-20:])
    expected = {
        doc_id: (doc_id, False, 0, None, None, None) for doc_id in EDGE_CASE_TEXTS
    }
    expected |= {doc_id: (doc_id, True, 1, None, 60, True) for doc_id in (-7, 7)}
    expected[10] = (10, True, 2, 20, 20, True)
    benchmark_df = items(spark, [*BENCHMARK_ITEMS, (21, suffix), (20, suffix + "!")])
    assert_rows_equal(flag_contamination(odd_docs, benchmark_df), expected.values())


def test_handles_empty_input(spark, no_docs):
    assert flag_contamination(no_docs, items(spark)).isEmpty()
    (row,) = flag_contamination(
        documents(spark, {1: QUESTION}), items(spark, [])
    ).collect()
    assert not row.contaminated


def test_query_flags_contaminated_documents_without_python_udfs(spark, medium_dir):
    questions = [row["text"] for row in read_rows(medium_dir, "benchmark")]
    flagged_df = queries.benchmark_contamination(spark, medium_dir)
    assert {
        doc_id: row.contaminated for doc_id, row in collect_by_id(flagged_df).items()
    } == {
        doc_id: any(question in text for question in questions)
        for doc_id, text in read_texts(medium_dir).items()
    }
    assert "Arrow" not in get_query_plan(flagged_df)
