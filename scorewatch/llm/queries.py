"""Predefined queries that apply the corpus operators to the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from scorewatch.llm import bpe
from scorewatch.llm.cross_entropy import cross_entropy_difference
from scorewatch.llm.decontamination import flag_contamination
from scorewatch.llm.embedding_dedup import near_duplicate_vectors
from scorewatch.llm.language_id import identify_languages, fit_language_models
from scorewatch.llm.minhash import near_duplicates
from scorewatch.llm.quality import classify_quality
from scorewatch.llm.sharding import shard_documents
from scorewatch.llm.substrings import remove_repeats
from scorewatch.llm.token_counts import length_histogram
from scorewatch.sources.scratch import repartition_if_small
from scorewatch.sources.warehouse import Warehouse

SHARDS = 16


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 words or more, and hash the remaining words."""
    cleaned = remove_repeats(_read_documents(spark, data_dir))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, then hash the token ids and the decoded text."""
    decoded = bpe.round_trip(_read_documents(spark, data_dir), bpe.load_tokenizer())
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus into 16 shards balanced by byte size, keeping identical texts together."""
    return shard_documents(Warehouse(spark, data_dir).read("documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labeled high-quality and non-toxic."""
    target_labels = (
        Warehouse(spark, data_dir).read("labels").filter("quality = 1 AND toxic = 0")
    )
    return cross_entropy_difference(
        _read_documents(spark, data_dir), target_labels, bpe.load_tokenizer()
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and tokens kept after truncation."""
    return length_histogram(_read_documents(spark, data_dir), bpe.load_tokenizer())


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    return near_duplicate_vectors(
        repartition_if_small(Warehouse(spark, data_dir).read("embeddings"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    warehouse = Warehouse(spark, data_dir)
    return flag_contamination(warehouse.read("documents"), warehouse.read("benchmark"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    held_out = _in_fold(2, of=4)
    language_models = fit_language_models(
        Warehouse(spark, data_dir).read("documents").filter(~held_out)
    )
    predictions = identify_languages(_read_documents(spark, data_dir), language_models)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    held_out = _in_fold(0, of=5)
    labels = Warehouse(spark, data_dir).read("labels").filter(~held_out)
    scored = classify_quality(_read_documents(spark, data_dir), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.75."""
    return near_duplicates(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(Warehouse(spark, data_dir).read("documents"))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
