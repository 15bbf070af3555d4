"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = """
    _salt _key row count size group shard slot score features token_ids n_tokens n_words n_removed
    kept component_id words shapes key width at item_id block tokens ranges rejected_id place
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no word spans with text from other seeds."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


# The edge-case rows deduplicated to one text per ID, as seen by operators that require IDs.
EDGE_CASE_TEXTS = {
    -7: generate_text(1, 60),
    0: None,
    1: "",
    2: " \t\r\n\x0b\x0c ",
    3: "one",
    4: "ONE",
    5: "1234 ... 5678",
    6: "Größe naïve 漢字 🙂\x00  fin",
    7: generate_text(1, 60),
    8: generate_text(2, 50),
    9: "z " + generate_text(3, 40),
    10: generate_text(4, 60_000),
    2**62: "x" * 3_000,
}
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS.items(),
    (8, EDGE_CASE_TEXTS[8]),
    (9, "a lesser text"),
    (None, generate_text(2, 50)),
]


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", texts.items())


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create null, empty, long and duplicate texts, with duplicate/null IDs and conflicting columns."""
    docs_df = create_df(spark, "doc_id long, text string", EDGE_CASE_ROWS)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("clash")))


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_texts(data_dir: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
