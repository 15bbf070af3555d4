"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

The algorithm avoids all-pairs comparisons within a bucket:

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Each bucket's members are compared with a single pivot. This connects a cluster of near
   duplicates in time linear in its size.
3. If a bucket's non-pivot members still span multiple components, edges between them may be
   missing. An exact prefix filter generates only cross-component candidates for those members.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
)

from scorewatch.llm.components import connected_components, with_components
from scorewatch.llm.frames import (
    deduplicate_by_id,
    checkpoint_and_clean_shuffles,
    select_texts,
    with_group_summary,
)
from scorewatch.llm.kernels.batches import iter_utf8, list_array
from scorewatch.llm.kernels.circulant import draw_permutations, shingle_set, sign
from scorewatch.llm.mapping import map_column
from scorewatch.operators.joins import broadcast_if_small, salted_join
from scorewatch.spec import SEED


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH parameters. The defaults miss about one in a million pairs at the threshold."""

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 50
    rows_per_band: int = 5
    seed: int = SEED

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        return 100 * overlap.cast("long") >= self.min_percent * (
            size + other_size - overlap
        )


def near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the component's minimum
    id) and ``kept`` (true for the document with that id).

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle width
    yields one shingle; a null or blank text yields none and never matches. Every edge is verified
    against the full sets of 64-bit shingle hashes, regardless of text length.

    Rows with a null id are dropped, duplicate ids keep the lexicographically greatest text, and
    other columns are ignored.
    """
    texts = deduplicate_by_id(select_texts(docs))
    signatures = checkpoint_and_clean_shuffles(_signatures(texts, settings))
    non_empty = signatures.filter(col("n_shingles") > 0)
    duplicates = checkpoint_and_clean_shuffles(_copies(non_empty))
    members = checkpoint_and_clean_shuffles(
        _bucket_members(non_empty.join(duplicates, "doc_id", "left_anti"))
    )
    pivot_pairs = checkpoint_and_clean_shuffles(
        members.select("doc_id", col("pivot").alias("other_id")).distinct()
    )
    shingle_sets = checkpoint_and_clean_shuffles(
        _build_shingle_sets(texts, pivot_pairs, settings.shingle_words)
    )

    pivot_components = connected_components(
        _verify_pairs(pivot_pairs, shingle_sets, settings)
    )
    unresolved_docs = checkpoint_and_clean_shuffles(
        shingle_sets.join(
            _find_cross_component_docs(members, pivot_components), "doc_id"
        )
    )
    candidates = checkpoint_and_clean_shuffles(
        _prefix_candidates(unresolved_docs, settings)
    )
    cross_edges = _verify_pairs(candidates, unresolved_docs.drop("family"), settings)
    components = connected_components(
        pivot_components.union(cross_edges).union(duplicates)
    )
    return with_components(
        signatures.select("doc_id", "n_shingles"), "doc_id", components
    )


def _signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    signature_params = settings.shingle_words, settings.bands, settings.rows_per_band
    permutations = draw_permutations(
        settings.bands * settings.rows_per_band, settings.seed
    )
    broadcast_permutations = texts.sparkSession.sparkContext.broadcast(permutations)
    return map_column(
        texts,
        "text",
        lambda batch: sign(batch, *signature_params, broadcast_permutations.value),
        "n_shingles long, digest binary, buckets array<long>",
    )


def _copies(signatures: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the minimum id with an identical shingle set."""
    digests = signatures.select("doc_id", "digest")
    duplicates = with_group_summary(
        digests, "digest", "doc_id", count("*") > 1, first=F.min("doc_id")
    )
    return duplicates.filter(col("doc_id") != col("first")).select("doc_id", "first")


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``pivot`` for each non-pivot member of a bucket.

    Half of the buckets use their most central member as the pivot: the one with the most collisions
    across all its buckets. Among edited copies this is the original, which connects copies that are
    too dissimilar to match directly. The other buckets use the member with the fewest shingles,
    which has the same effect for texts that each add a few words to a common passage.
    """
    entries = signatures.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    collisions = with_group_summary(
        entries, "bucket", "doc_id", count("*") > 1, met=count("*")
    )
    centrality = F.sum("met").over(Window.partitionBy("doc_id"))
    size_key = col("n_shingles") * pmod("bucket", lit(2))
    ranked = checkpoint_and_clean_shuffles(
        collisions.withColumn("rank", struct(size_key, -centrality, "doc_id"))
    )
    members = with_group_summary(
        ranked, "bucket", "doc_id", pivot=min_by("doc_id", "rank")
    )
    return members.filter(col("doc_id") != col("pivot")).select(
        "bucket", "doc_id", "pivot"
    )


def _build_shingle_sets(texts: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """Build the full shingle set for each document in ``pairs``."""

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            list_array(
                [shingle_set(text, width) for text in iter_utf8(batch)], np.int64
            )
        ]

    ids = pairs.select(explode(array("doc_id", "other_id")).alias("doc_id")).distinct()
    candidate_texts = texts.join(broadcast_if_small(ids), "doc_id", "left_semi")
    return map_column(candidate_texts, "text", shingle_batch, "shingles array<long>")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep pairs that meet the Jaccard threshold. Salt both joins, as either key may be skewed."""
    joined = salted_join(
        checkpoint_and_clean_shuffles(salted_join(pairs, shingle_sets, ["doc_id"])),
        shingle_sets.toDF("other_id", "others"),
        ["other_id"],
    )
    overlap = F.size(array_intersect("shingles", "others"))
    sizes = (F.size(name).cast("long") for name in ("shingles", "others"))
    return joined.filter(settings.suffices(overlap, *sizes)).select(
        "doc_id", "other_id"
    )


def _find_cross_component_docs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``family`` from buckets whose non-pivot members span components."""
    labeled = with_components(members, "doc_id", components)
    labeled = labeled.select("bucket", "doc_id", col("component_id").alias("family"))
    cross_component = with_group_summary(
        labeled, "bucket", "doc_id", _has_multiple_components()
    )
    return cross_component.select("doc_id", "family").distinct()


def _prefix_candidates(
    unresolved_docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Find every cross-component pair that could meet the threshold, by its rarest shared shingle.

    Documents are first joined to per-component bounds, so no component is ever self-joined.
    """
    prefixes = checkpoint_and_clean_shuffles(_prefixes(unresolved_docs, settings))
    other_prefixes = prefixes.toDF(
        "shingle", "other_id", "other_family", "other_size", "other_rest"
    )
    component_bounds = other_prefixes.groupBy("shingle", "other_family").agg(
        F.min("other_size").alias("other_size"), F.max("other_rest").alias("other_rest")
    )
    can_match = settings.suffices(
        least("rest", "other_rest"), col("size"), col("other_size")
    )
    return (
        salted_join(prefixes, component_bounds, ["shingle"])
        .filter(can_match & (col("family") < col("other_family")))
        .drop("other_size", "other_rest")
        .join(other_prefixes, ["shingle", "other_family"])
        .filter(can_match)
        .select("doc_id", "other_id")
        .distinct()
    )


def _prefixes(unresolved_docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each document's shingles that could be the rarest shared in a cross-component match.

    ``rest`` counts the current shingle plus the more frequent ones, giving an upper bound on the
    pair's overlap. Boilerplate shared by many documents ranks last by rarity, so it generates no
    candidates unless it makes up most of a text.
    """
    size = F.size("shingles").cast("long").alias("size")
    entries = unresolved_docs.select("doc_id", "family", size, "shingles").select(
        explode("shingles").alias("shingle"), "doc_id", "family", "size"
    )
    shared_shingles = with_group_summary(
        entries, "shingle", "doc_id", _has_multiple_components(), docs=count("*")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("docs"), "shingle")
    return (
        shared_shingles.withColumn("rest", row_number().over(frequency_window))
        .filter(settings.suffices(col("rest"), col("size"), col("rest")))
        .drop("docs")
    )


def _has_multiple_components() -> Column:
    return F.min("family") != F.max("family")
