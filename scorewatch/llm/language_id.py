"""Language identification by cross-parsing documents against a labelled sample of each language."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, when
from pyspark.sql.types import BinaryType

from scorewatch.functions.draws import uniform
from scorewatch.llm.frames import (
    deduplicate_by_id,
    checkpoint_and_clean_shuffles,
    select_texts,
)
from scorewatch.llm.kernels.batches import iter_utf8
from scorewatch.llm.kernels.cross_parsing import (
    LanguageModel,
    cross_parse,
    draw_sample,
    suffix_automaton,
)
from scorewatch.llm.mapping import map_column
from scorewatch.operators.ordered import get_top_n_per_group
from scorewatch.sources.local import collect_bounded, create_local_dataframe
from scorewatch.sources.schemas import LONG, STRING, record
from scorewatch.spec import SEED

UNDETERMINED = "und"
SAMPLE_ROWS = 512
SAMPLE_BYTES = 64 * 1024
MAX_LANGUAGES = 300
_AUTOMATA_SCHEMA = record(name=STRING, size=LONG, arcs=BinaryType())


def fit_language_models(
    labelled_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> list[LanguageModel]:
    """Fit one suffix automaton per ``lang`` value, each in its own task.

    Each language's sample takes ``sample_bytes`` from at most ``sample_rows`` documents, selected
    by a hash of the id. The automaton can be up to 36 times the size of the sample. Raises
    ``TooLargeError`` if there are more than ``max_languages`` languages. Rows with a null id, a
    null language or no letters are ignored, and duplicate ids resolve to the greatest row.
    """
    valid_df = labelled_df.select("doc_id", "lang", "text").filter(
        isnotnull("lang") & _has_letter()
    )
    valid_df = deduplicate_by_id(valid_df)
    sampled_ids = _sample_ids_per_language(
        checkpoint_and_clean_shuffles(valid_df.drop("text")), sample_rows, max_languages
    )

    def fit_model(key: tuple, docs: pa.Table) -> pa.Table:
        sample = draw_sample(
            iter_utf8(docs.sort_by("doc_id")["text"]), sample_bytes, SEED
        )
        arcs = suffix_automaton(sample).tobytes()
        return pa.table(
            {"name": [key[0].as_py()], "size": [len(sample)], "arcs": [arcs]}
        )

    models_df = (
        valid_df.join(broadcast(sampled_ids), "doc_id", "left_semi")
        .groupBy("lang")
        .applyInArrow(fit_model, _AUTOMATA_SCHEMA)
    )
    return _deserialize_languages(models_df.collect())


def save_languages(
    spark: SparkSession, models: Sequence[LanguageModel], path: str
) -> None:
    """Write one Parquet row per model to a new directory, for reuse on unlabelled corpora."""
    rows = [
        {"name": model.name, "size": model.sample_bytes, "arcs": model.arcs.tobytes()}
        for model in models
    ]
    create_local_dataframe(spark, rows, _AUTOMATA_SCHEMA).write.parquet(path)


def load_languages(
    spark: SparkSession, path: str, max_languages: int = MAX_LANGUAGES
) -> list[LanguageModel]:
    """Load the models written by ``save_languages``, sorted by language name."""
    models_df = spark.read.schema(_AUTOMATA_SCHEMA).parquet(path)
    return _deserialize_languages(
        collect_bounded(models_df, max_languages, "languages")
    )


def identify_languages(docs: DataFrame, models: Sequence[LanguageModel]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row's full text, without a shuffle.

    Predicts the language with the lowest phrase count, weighted by sample size; ties go to the
    first model. ``score`` is the relative cost margin over the runner-up: 0 for a tie, and 1 if
    there is only one model. Texts that are null or have no letters get ``und`` with a score of 0,
    as do all texts if ``models`` is empty. Every input row produces an output row, including those
    with null or duplicate ids. Other columns are ignored.
    """
    names = np.array([*(model.name for model in models), UNDETERMINED], object)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        best_index = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        if models and is_valid.any():
            bits = cross_parse(iter_utf8(texts.drop_null()), models)
            best, runner_up, *_ = *np.sort(bits, axis=0), np.inf
            best_index[is_valid], score[is_valid] = (
                bits.argmin(axis=0),
                1 - best / runner_up,
            )
        return names[best_index], score

    texts_df = select_texts(docs).withColumn("text", when(_has_letter(), col("text")))
    return map_column(texts_df, "text", predict, "lang_pred string, score double")


def _deserialize_languages(rows: Sequence[Row]) -> list[LanguageModel]:
    return [
        LanguageModel(name, size, np.frombuffer(arcs, np.int32).reshape(-1, 3))
        for name, size, arcs in sorted(rows)
    ]


def _sample_ids_per_language(
    ids_df: DataFrame, n: int, max_languages: int
) -> DataFrame:
    """Select the ``n`` lowest-hash ids per language, prefiltering to rank about twice that many."""
    counts_df = ids_df.groupBy("lang").count()
    count_rows = [
        row.asDict() for row in collect_bounded(counts_df, max_languages, "languages")
    ]
    joined_df = ids_df.join(
        broadcast(
            create_local_dataframe(ids_df.sparkSession, count_rows, counts_df.schema)
        ),
        "lang",
    )
    sample_key = uniform(SEED, "doc_id")
    return get_top_n_per_group(
        joined_df.filter(sample_key < (2 * n + 100) / col("count")),
        ["lang"],
        [sample_key],
        n,
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
