"""Score documents by how much better a target model predicts them than a background model.

This is the cross-entropy difference of Moore and Lewis (2010). Both n-gram models use the same
subword vocabulary, order and smoothing, and neither is pruned, sampled or collected to one node:

1. Tokenize the documents and hash-partition them into blocks of bounded size.
2. Pre-aggregate n-gram counts per block, so even the most frequent n-gram emits one row per block.
3. Sum the counts per n-gram and shuffle the totals back to the originating blocks.
4. Score the documents in each block.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from scorewatch.llm.bpe import sanitize_texts
from scorewatch.llm.frames import deduplicate_by_id
from scorewatch.llm.kernels.byte_level import Encoder, Tokenizer
from scorewatch.llm.kernels.ngrams import NgramScheme
from scorewatch.llm.mapping import map_column

BLOCK_BYTES = 32 * 1024 * 1024
# Shuffle cost is quadratic in the task count, so above this cap a task processes several blocks.
MOST_TASKS_PER_CORE = 16
_ROW_OVERHEAD_BYTES = 64


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    tokenizer: Tokenizer,
    order: int = 2,
    smoothing: float = 100.0,
) -> DataFrame:
    """Return ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` for each document.

    The target model is trained on documents whose ``doc_id`` is in ``target_ids``, and the
    background model on all documents. Losses are in bits per token, including the end-of-text
    token. ``score`` is the target loss minus the background loss; lower means closer to the target.
    Scoring uses leave-one-out counts, so membership in the target set gives no advantage by itself.

    Null or empty text has no tokens and is scored on the end-of-text token alone. The score is 0
    if there is no other target document. Rows with a null id are dropped, duplicate ids keep the
    lexicographically greatest text, and other columns are ignored.
    """
    scheme = NgramScheme(len(tokenizer.labels), order, smoothing)
    texts = deduplicate_by_id(sanitize_texts(docs))
    n_blocks = _number_of_blocks(texts)
    n_tasks = min(
        n_blocks,
        MOST_TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = _partition_into_blocks(
        _encode_packed_tokens(texts, tokenizer, scheme), target_ids, n_blocks, n_tasks
    )

    def count_ngrams(key: tuple, block: pa.Table) -> pa.Table:
        counts = scheme.count(block)
        return counts.append_column("block", pa.repeat(key[0], len(counts)))

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return scheme.losses(block, counts)

    ngram_window = Window.partitionBy("ngram")
    counts = (
        blocks.groupBy("block")
        .applyInArrow(
            count_ngrams, "ngram long, target long, background long, block int"
        )
        .withColumns(
            {
                model: F.sum(model).over(ngram_window)
                for model in ("target", "background")
            }
        )
        .repartitionById(n_tasks, "block")
    )
    loss_schema = (
        "doc_id long, n_tokens long, target_loss double, background_loss double"
    )
    return (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score_block, loss_schema)
        .withColumn("score", col("target_loss") - col("background_loss"))
    )


def _number_of_blocks(texts: DataFrame) -> int:
    n_bytes = (
        texts.agg(F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / BLOCK_BYTES),
    )


def _encode_packed_tokens(
    texts: DataFrame, tokenizer: Tokenizer, scheme: NgramScheme
) -> DataFrame:
    encoder = Encoder(tokenizer)

    def encode_batch(batch: pa.Array) -> list[list[bytes]]:
        return [scheme.pack(encoder.encode(batch))]

    return map_column(texts, "text", encode_batch, "tokens binary")


def _partition_into_blocks(
    encoded: DataFrame, target_ids: DataFrame, n_blocks: int, n_tasks: int
) -> DataFrame:
    """Add ``block`` and ``in_target`` with one shuffle that spreads blocks evenly across tasks."""
    target_markers = target_ids.select(col("doc_id").cast("long")).distinct()
    return (
        encoded.unionByName(target_markers, allowMissingColumns=True)
        .withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int"))
        .repartitionById(n_tasks, "block")
        .withColumn(
            "in_target", count("*").over(Window.partitionBy("block", "doc_id")) > 1
        )
        .filter(col("tokens").isNotNull())
    )
