"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    isnotnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
)

from scorewatch.operators.joins import broadcast_if_small
from scorewatch.sources.scratch import checkpoint

# Each salt takes one bit in a 64-bit mask.
SALT_BUCKETS = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select("doc_id", coalesce("text", lit("")).alias("text"))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` for each id.

    Ids are checked for duplicates first, to avoid shuffling the content when they are unique.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(content_col, row_struct.cast("string")))
    return df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def exclude_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose id is null or appears in ``rejected``.

    A small set of rejected ids is broadcast to avoid shuffling the text.
    """
    rejected_ids = broadcast_if_small(
        rejected.select(col("doc_id").alias("rejected_id"))
    )
    valid_docs = docs.filter(isnotnull("doc_id"))
    return valid_docs.join(
        rejected_ids, valid_docs["doc_id"] == rejected_ids["rejected_id"], "left_anti"
    )


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark delete its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_group_summary(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-``key`` aggregates to each row, keeping only groups that satisfy ``having``.

    Unlike a window function, this does not require a whole group in one task. Aggregates are
    partially computed before the shuffle and joined back with a salt derived from ``salt_by``.
    Each summary is replicated only for the salts its group uses, so small groups incur no
    unnecessary copies. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(SALT_BUCKETS)))
    summary = salted.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        bit_or(expr("shiftleft(1L, _salt)")).alias("_salts"),
        (lit(True) if having is None else having).alias("_wanted"),
    )
    replicated_summary = (
        summary.filter("_wanted")
        .withColumn("_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1))))
        .filter(getbit("_salts", "_salt") == 1)
    )
    return salted.join(replicated_summary, [key, "_salt"]).select(
        *df.columns, *aggregates
    )
