"""Corpus token counts and truncation statistics for any context length.

Tasks emit only a histogram of token lengths. It is exact but small: a corpus of n tokens has at
most sqrt(2n) distinct lengths. All other statistics are derived from its suffix sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when, zeroifnull

from scorewatch.llm.bpe import encoded_lengths
from scorewatch.llm.kernels.byte_level import Tokenizer
from scorewatch.operators.ordered import group_sum, sum_before, with_running_aggregates


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per token length ``n_tokens``, with its document count ``n_docs``.

    - ``docs_at_least`` and ``tokens_at_least`` are totals over documents of at least this length.
    - ``total_docs`` and ``total_tokens`` are corpus-wide totals.
    - ``quantile`` is the fraction of documents of at most this length.
    - ``tokens_kept`` is the token count after truncating every document to this length.

    Every row is counted regardless of its id, and null text has length 0. Empty input produces an
    empty histogram.
    """
    length = col("n_tokens")
    n_docs = col("n_docs")
    counts = (
        encoded_lengths(docs, tokenizer).groupBy(length).agg(count("*").alias("n_docs"))
    )
    running_totals = with_running_aggregates(
        counts.withColumn("shortness", -length),
        keys=[],
        order=["shortness"],
        longer_docs=sum_before(n_docs),
        longer_tokens=sum_before(n_docs * length),
        total_docs=group_sum(n_docs),
        total_tokens=group_sum(n_docs * length),
    )
    longer_docs = col("longer_docs")
    longer_tokens = col("longer_tokens")
    return running_totals.select(
        length,
        n_docs,
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + n_docs * length).alias("tokens_at_least"),
        "total_docs",
        "total_tokens",
        ((col("total_docs") - longer_docs) / col("total_docs")).alias("quantile"),
        (col("total_tokens") - longer_tokens + longer_docs * length).alias(
            "tokens_kept"
        ),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``docs_truncated``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit``."""
    limit = col("context_limit")
    exceeds_limit = col("n_tokens") > limit
    docs_truncated = zeroifnull(F.max(when(exceeds_limit, col("docs_at_least"))))
    tokens_lost = (
        zeroifnull(F.max(when(exceeds_limit, col("tokens_at_least"))))
        - docs_truncated * limit
    )
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            docs_truncated.alias("docs_truncated"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the minimum ``n_tokens`` covering at least each fraction (``share``) of documents."""
    return (
        histogram.withColumn(
            "share", explode(lit(list(probabilities)).cast("array<double>"))
        )
        .filter(col("quantile") >= col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
