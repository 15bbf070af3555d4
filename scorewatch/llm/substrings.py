"""Exact substring deduplication using seed-and-extend matching.

1. Documents are joined on their winnowed anchors. Each occurrence of an anchor is paired only with
   the earliest one (its source), so a passage in n documents produces O(n) seeds, not O(n^2).
2. Seeds that are consecutive in both documents are chained, and the source excerpt around each
   chain is fetched. Matches are extended word by word in both directions and kept if long enough.
3. When an anchor occurs three or more times, two occurrences may have a longer match with each
   other than with the source. These few unresolved windows are compared by their 128-bit digests.

The earliest occurrence of a window either contains its anchor's source or is marked unresolved, so
no repeat is missed. The texts are shuffled once, and all three joins on them reuse that exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scorewatch.llm.frames import (
    deduplicate_by_id,
    checkpoint_and_clean_shuffles,
    select_texts,
    with_group_summary,
)
from scorewatch.llm.kernels.batches import (
    iter_utf8,
    split_batch,
    iter_with_memory_release,
)
from scorewatch.llm.kernels.repeats import RepeatSearch, cut_out, excerpts
from scorewatch.llm.mapping import flat_map, map_column
from scorewatch.operators.joins import salted_join

MIN_WORDS = 35
_WINDOW_SALT_BUCKETS = 4096
_REMOVAL_SCHEMA = "text binary, n_words long, n_removed long, spans array<struct<start: int, stop: int>>"


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once.

    All occurrences are removed, including repeats within a document. Words are split on ASCII
    whitespace and compared without normalization. Returns one row per ``doc_id`` with the remaining
    ``text``, the original ``n_words``, ``n_removed``, and the maximal removed ``spans`` as word
    ranges ``[start, stop)``. A text without repeats is returned unchanged, regardless of length.

    Null text has no words and is returned as an empty string. Rows with a null id are dropped,
    duplicate ids keep the lexicographically greatest text, and other columns are ignored.
    """
    if min_words < 1:
        raise ValueError("A repeat needs at least one word")
    search = RepeatSearch(min_words)
    texts = deduplicate_by_id(select_texts(docs))
    texts_with_seeds = texts.join(
        _seeds_with_excerpts(texts, _build_anchor_chains(texts, search)),
        "doc_id",
        "left",
    )
    candidates = flat_map(
        texts_with_seeds,
        search.findings,
        "found_in long, doc_id long, start int, stop int, window binary",
    )
    return _remove_ranges(
        texts.join(
            _collect_ranges_by_document(_find_repeated_ranges(candidates), "doc_id"),
            "doc_id",
            "left",
        )
    )


def _build_anchor_chains(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Chain consecutive anchors that have the same source and word offset (``shift``).

    Each chain spans anchor positions ``first`` to ``last``. ``start`` and ``stop`` bound the source
    words that its windows can cover.
    """
    anchor_arrays = map_column(
        texts, "text", search.anchors, "anchor array<long>, position array<int>"
    )
    anchors = checkpoint_and_clean_shuffles(anchor_arrays).select(
        "doc_id", inline(arrays_zip("anchor", "position"))
    )
    location = struct("doc_id", "position")
    position = col("position")
    shared_anchors = with_group_summary(
        anchors,
        "anchor",
        "doc_id",
        count("*") > 1,
        source=F.min(location),
        crowded=count("*") > 2,
    )
    seeds = shared_anchors.where(location != col("source")).withColumns(
        {"source_id": col("source.doc_id"), "shift": col("source.position") - position}
    )
    diagonal_keys = ("doc_id", "source_id", "shift")
    diagonal_window = Window.partitionBy(*diagonal_keys).orderBy(position)
    starts_new_chain = (
        position - lag(position).over(diagonal_window) > search.anchor_words
    )
    return checkpoint_and_clean_shuffles(
        seeds.withColumn("chain", count_if(starts_new_chain).over(diagonal_window))
        .groupBy(*diagonal_keys, "chain")
        .agg(
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            bool_or("crowded").alias("crowded"),
            greatest(F.min(position) + col("shift") - search.reach, lit(0)).alias(
                "start"
            ),
            (F.max(position) + col("shift") + search.min_words).alias("stop"),
        )
        .drop("chain")
    )


def _seeds_with_excerpts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Collect each document's chains with their source excerpts, extracting each excerpt once."""
    source_texts = texts.join(
        _collect_ranges_by_document(chains, "source_id"), "doc_id"
    )
    source_excerpts = flat_map(
        source_texts, excerpts, "source_id long, start int, stop int, excerpt binary"
    )
    seeds = salted_join(chains, source_excerpts, ["source_id", "start", "stop"])
    fields = [name for name in seeds.columns if name != "doc_id"]
    return seeds.groupBy("doc_id").agg(collect_list(struct(*fields)).alias("seeds"))


def _find_repeated_ranges(candidates: DataFrame) -> DataFrame:
    """Return the extended matches and any unresolved windows that occur more than once.

    Windows are first counted within salt buckets, then only the first row of each bucket is counted
    across buckets. ``candidates`` is scanned once, keeping it in the plan with the texts' exchange.
    """
    is_match = col("window").isNull()
    salt = pmod(xxhash64("found_in"), lit(_WINDOW_SALT_BUCKETS))
    bucket_window = Window.partitionBy("window", "lot")
    is_representative = ~is_match & (
        row_number().over(bucket_window.orderBy("found_in")) == 1
    )
    is_duplicate = count("*").over(bucket_window) > 1
    return (
        candidates.withColumn("lot", when(is_match, col("found_in")).otherwise(salt))
        .withColumns(
            {
                "repeat": is_match | is_duplicate,
                "lot": when(~is_representative, col("lot")),
            }
        )
        .withColumn("repeat", col("repeat") | is_duplicate)
        .where("repeat")
    )


def _collect_ranges_by_document(df: DataFrame, id_col: str) -> DataFrame:
    """Collect distinct ranges per document, bounded by its length and not its duplicate count."""
    ranges = collect_set(array("start", "stop")).alias("ranges")
    return df.groupBy(col(id_col).alias("doc_id")).agg(ranges)


def _remove_ranges(texts: DataFrame) -> DataFrame:
    """Remove ``ranges`` from each text with a scalar UDF, which preserves partitioning by id."""
    schema = StructType.fromDDL(_REMOVAL_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def remove_ranges_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(
            pa.record_batch(list(x), ["text", "ranges"]) for x in batches
        ):
            for chunk in split_batch(batch, "text"):
                rows = map(
                    cut_out, iter_utf8(chunk["text"]), chunk["ranges"].to_pylist()
                )
                yield pa.array(list(rows), arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    nondeterministic_udf = remove_ranges_udf.asNondeterministic()
    result = texts.select(
        "doc_id", nondeterministic_udf("text", "ranges").alias("cut")
    ).select("doc_id", "cut.*")
    return result.withColumn("text", col("text").cast("string"))
