"""Tests for the corpus pipeline with injected data issues. All texts are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, generate_text
from tests.support import assert_rows_equal, create_df, get_query_plan

PASSAGE = generate_text(90, 55)
QUESTION = generate_text(91, 20)


def write_tables(spark, data_dir, labels, **tables) -> str:
    tables["labels"] = create_df(spark, "doc_id long, quality int", labels)
    tables["benchmark"] = create_df(spark, "item_id long, text string", [(1, QUESTION)])
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path, library_ids):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in range(1, 9)}
    dirty_texts = {
        10: generate_text(10, 80).replace(" ", "$$$ "),
        11: generate_text(11, 70).replace(" ", "$$$ "),
        12: clean_texts[1],
        13: clean_texts[2] + " with a new ending",
        14: f"{generate_text(14, 60)} {PASSAGE}",
        15: f"{PASSAGE} {generate_text(15, 60)}",
        16: PASSAGE,
        17: f"{generate_text(17, 60)} {QUESTION}",
    }
    docs_df = create_df(
        spark, "doc_id long, text string", (clean_texts | dirty_texts).items()
    )
    data_dir = write_tables(
        spark, tmp_path, [(1, 1), (3, 1), (4, 1), (10, 0)], documents=docs_df
    )
    expected_texts = clean_texts | {
        14: generate_text(14, 60),
        15: generate_text(15, 60),
    }
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "token_ids"),
        [(doc_id, library_ids(text)) for doc_id, text in expected_texts.items()],
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    docs_df = create_df(
        spark, "doc_id long, text string", [(1, "a"), (2, "b"), (3, "c")]
    )
    argv = [write_tables(spark, tmp_path, [], documents=docs_df), f"{tmp_path}/out"]
    stage_calls = []

    def run_first_stage(spark, docs_df, data_dir):
        stage_calls.append("first")
        return docs_df.filter("doc_id > 1")

    def run_second_stage(spark, docs_df, data_dir):
        stage_calls.append("second")
        should_fail = lit(stage_calls.count("second") == 1)
        return docs_df.filter(
            when(should_fail, raise_error("stopped")).otherwise(col("doc_id") > 2)
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv, spark)
    corpus_pipeline.main(argv, spark)

    assert stage_calls == ["first", "second", "second"]
    report = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert [line[:2] for line in report] == [["first", "2"], ["second", "1"]]
    assert_rows_equal(spark.read.parquet(report[-1][2]), [(3, "c")])


def test_passage_removal_updates_only_text_and_length(spark):
    rows = [
        (1, f"über {PASSAGE}", "de", 999),
        (2, f"{PASSAGE} b", None, 0),
        (3, None, "en", None),
    ]
    docs_df = create_df(
        spark, "doc_id long, text string, lang string, n_chars long", rows
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "unused")
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduped_df, [(1, "über", "de", 4), (2, "b", None, 1), rows[2]])
    assert (
        get_query_plan(deduped_df).split("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("rows", ["odd_docs", "no_docs"])
def test_preserves_schema_for_edge_case_and_empty_input(spark, request, tmp_path, rows):
    docs_df = request.getfixturevalue(rows)
    data_dir = write_tables(spark, tmp_path, [])
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
    assert collect_by_id(docs_df).keys() == (
        EDGE_CASE_TEXTS.keys() - {4, 7} if rows == "odd_docs" else set()
    )
