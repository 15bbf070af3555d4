"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Rows with a null ``doc_id`` are dropped by the first filtering stage, and near-deduplication keeps
one row per id. Null text is treated as empty but remains null in the output. Empty input produces
empty output, and text is never truncated.
"""

from __future__ import annotations

import argparse
import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, sha2, size, when

from scorewatch.llm import bpe
from scorewatch.llm.decontamination import find_leaks
from scorewatch.llm.frames import deduplicate_by_id, exclude_ids
from scorewatch.llm.minhash import near_duplicates
from scorewatch.llm.quality import classify_quality
from scorewatch.llm.substrings import remove_repeats
from scorewatch.session import build_session
from scorewatch.sources import files
from scorewatch.sources.scratch import new_folder, repartition_if_small
from scorewatch.sources.warehouse import Warehouse

_FINISHED = "_FINISHED"


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Empty texts are scored like any other. Rows with the same score or id are kept or dropped
    together. Nothing is filtered unless the labels contain both classes.
    """
    scored_df = classify_quality(docs, Warehouse(spark, sf_dir).read("labels"))
    return exclude_ids(docs, scored_df.filter(col("predicted") == 0))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Texts with no words are not treated as duplicates and are kept. For duplicate ids, the row with
    the lexicographically largest text is used.
    """
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, near_duplicates(docs).filter(~col("kept")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, update ``n_chars``, and drop documents emptied as a result.

    All occurrences are removed, so no tie-breaker is needed. Documents with no duplicate passages,
    including empty ones, are unchanged. Duplicate ids keep the lexicographically largest text.
    """
    docs = deduplicate_by_id(docs)
    deduped_df = remove_repeats(docs)
    # The text comes from deduped_df, so the other side of the join only needs a not-null flag.
    metadata_df = docs.withColumn("text", isnotnull("text"))
    is_modified = deduped_df.n_removed > 0
    updates = {"text": when(metadata_df.text, deduped_df.text)}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_modified, length(deduped_df.text)).otherwise(
            metadata_df.n_chars
        )
    columns = [
        updates.get(name, metadata_df[f"`{name}`"]).alias(name) for name in docs.columns
    ]
    return (
        metadata_df.join(deduped_df, "doc_id")
        .filter(~is_modified | (deduped_df.n_removed < deduped_df.n_words))
        .select(columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Empty texts are kept, and an empty benchmark filters nothing. Rows with the same id are kept or
    dropped together, based on their lexicographically largest text.
    """
    return exclude_ids(
        docs, find_leaks(docs, Warehouse(spark, sf_dir).read("benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text and add a checksum of the decoded text for round-trip validation.

    Returns one row per input row, including duplicates. Null or empty text yields no tokens.
    """
    return bpe.round_trip(docs, bpe.load_tokenizer()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing stage outputs to shared scratch space."""
    *_, tokens_path = write_stages(spark, sf_dir, new_folder(spark)).values()
    return spark.read.parquet(tokens_path)


def write_stages(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, str]:
    """Run the stages not yet completed in ``folder`` and return each stage's output path.

    An interrupted run resumes after its last completed stage, so each corpus needs its own folder.
    Each attempt writes to a unique path; partial output is neither read nor deleted.
    """
    docs = Warehouse(spark, sf_dir).read("documents")
    output_paths = {}
    for name, stage in STAGES:
        if markers := files.glob(spark, f"{folder}/{name}/*/{_FINISHED}"):
            output_paths[name] = posixpath.dirname(markers[0])
        else:
            output_paths[name] = f"{folder}/{name}/{uuid.uuid4().hex}"
            stage(spark, repartition_if_small(docs), sf_dir).write.parquet(
                output_paths[name]
            )
            files.create_file(spark, f"{output_paths[name]}/{_FINISHED}")
        docs = spark.read.parquet(output_paths[name])
    return output_paths


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="the folder for this corpus's results")
    args = parser.parse_args(arguments)
    spark = spark or build_session("corpus pipeline")
    for name, path in write_stages(spark, args.data_dir, args.output_dir).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
