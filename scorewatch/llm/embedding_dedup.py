"""Cluster near-duplicate embeddings using spherical-cap filters and exact cosine similarity.

1. List-decode each vector to its filters. The code size scales with the largest label group, so
   the number of unrelated candidates per vector stays roughly constant as the data grows.
2. Pick a leader per filter and assign each vector to the cell of a nearby leader. Members of a
   tight cell lie within half the threshold angle of its leader, so every pair of them is linked.
   This lets groups of duplicates or near duplicates be counted without pairwise comparison.
3. Self-join the cells on their filters, using ids only. Verify cells that share a filter, and each
   loose cell against itself, with matrix products over bounded blocks. No pair is verified twice.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from scorewatch.llm.components import connected_components, with_components
from scorewatch.llm.frames import (
    deduplicate_by_id,
    checkpoint_and_clean_shuffles,
    with_group_summary,
)
from scorewatch.llm.kernels.cap_filters import FilterBank, verify_tiles
from scorewatch.llm.mapping import flat_map, map_column
from scorewatch.operators.joins import salted_join
from scorewatch.spec import SEED

MIN_COSINE = 0.93
MISS_RATE = 1e-4
BLOCK_VECTORS = 512
_DIRECTIONS_PER_VECTOR = 200
_LEAST_DIRECTIONS = 2**18
_ROUNDING_MARGIN = 1e-12


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Cluster near duplicates and return ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    ``component_id`` is the minimum id in the connected component, and ``kept`` marks that vector.
    Vectors are linked if they have the same ``label`` and dimension and their double-precision
    cosine similarity is at least ``min_cosine``. There are no false positives. The false negative
    rate is about ``miss_rate`` at the threshold and much lower for more similar pairs.

    A vector has no links if its label is null, or if it is null, empty, zero or has a null or
    non-finite element. Rows with a null id are dropped, duplicate ids keep the greatest embedding,
    and other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("The least cosine and the miss rate must lie between 0 and 1")
    deduplicated = deduplicate_by_id(
        embeddings.select("vec_id", "label", "embedding"), "vec_id", "embedding"
    )
    labelled = deduplicated.filter(isnotnull("label"))
    max_label_count = (
        labelled.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    n_directions = max(_LEAST_DIRECTIONS, _DIRECTIONS_PER_VECTOR * max_label_count)
    decoded = checkpoint_and_clean_shuffles(
        _decode_vectors(labelled, FilterBank(n_directions, min_cosine, miss_rate, seed))
    )
    vectors = decoded.drop("filters")
    filter_entries = checkpoint_and_clean_shuffles(_shared_filters(decoded))
    members = checkpoint_and_clean_shuffles(
        _assign_cells(filter_entries, vectors, min_cosine)
    )
    tiles = _build_tiles(
        _candidate_block_pairs(filter_entries, members), members.join(vectors, "vec_id")
    )
    verify = partial(verify_tiles, min_cosine=min_cosine)
    tight_cell_links = members.filter("cell.tight").select(
        "vec_id", col("size") - 1, "first"
    )
    links = checkpoint_and_clean_shuffles(
        flat_map(tiles, verify, "vec_id long, links long, root long").union(
            tight_cell_links
        )
    )
    link_counts = (
        deduplicated.select("vec_id", lit(0).alias("links"))
        .union(links.drop("root"))
        .groupBy("vec_id")
        .agg(F.sum("links").alias("n_links"))
    )
    return with_components(
        link_counts, "vec_id", connected_components(links.drop("links"))
    )


def _decode_vectors(labelled: DataFrame, bank: FilterBank) -> DataFrame:
    """Return ``unit`` vectors and their ``filters``.

    Only vectors of the same ``kind`` (label and dimension) are comparable.
    """
    decoded = map_column(
        labelled, "embedding", bank, "unit array<double>, filters array<long>"
    )
    kind = struct("label", size("unit").alias("length"))
    return decoded.select("vec_id", kind.alias("kind"), "unit", "filters")


def _shared_filters(decoded: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``filter`` and ``leader`` for filters that match more than one vector."""
    exploded = decoded.select("vec_id", "kind", explode("filters").alias("number"))
    filter_entries = exploded.select(
        "vec_id", xxhash64("kind", "number").alias("filter")
    )
    leader = min_by("vec_id", xxhash64("vec_id"))
    return with_group_summary(
        filter_entries, "filter", "vec_id", count("*") > 1, leader=leader
    )


def _assign_cells(
    filter_entries: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign each vector a ``cell`` with its ``size``, ``first`` id and number of ``blocks``."""
    max_angle = math.acos(min_cosine)
    candidate_leaders = salted_join(
        checkpoint_and_clean_shuffles(
            filter_entries.select("vec_id", "leader").distinct()
        ),
        vectors.toDF("leader", "leader_kind", "leader_unit"),
        ["leader"],
    ).join(vectors, "vec_id")
    cosine = when(col("kind") == col("leader_kind"), _dot("unit", "leader_unit"))
    is_tight = col("cosine") >= math.cos(max_angle / 2) + _ROUNDING_MARGIN
    candidate_cell = struct("leader", is_tight.alias("tight"))
    sort_key = when(
        col("cosine") >= math.cos(2 * max_angle), struct(~is_tight, xxhash64("leader"))
    )
    fallback_cell = struct(col("vec_id").alias("leader"), lit(True).alias("tight"))
    cells = checkpoint_and_clean_shuffles(
        candidate_leaders.withColumn("cosine", cosine)
        .groupBy("vec_id")
        .agg(coalesce(min_by(candidate_cell, sort_key), fallback_cell).alias("cell"))
    )
    cell_size = count("*")
    n_blocks = ceil(cell_size / BLOCK_VECTORS)
    return with_group_summary(
        cells, "cell", "vec_id", size=cell_size, first=F.min("vec_id"), blocks=n_blocks
    )


def _candidate_block_pairs(filter_entries: DataFrame, members: DataFrame) -> DataFrame:
    """Return each unordered pair of ``block`` and ``other_block`` that needs verification."""
    filter_cells = checkpoint_and_clean_shuffles(
        filter_entries.join(members, "vec_id")
        .select("filter", "cell", "blocks")
        .distinct()
    )
    cell = col("cell")
    other_cell = col("other_cell")
    block_pairs = (
        filter_cells.join(
            filter_cells.toDF("filter", "other_cell", "other_blocks"), "filter"
        )
        .filter((cell < other_cell) | ((cell == other_cell) & ~cell.tight))
        .drop("filter")
        .distinct()
        .withColumn("part", explode(sequence(lit(1), "blocks")))
        .hint("rebalance")
        .withColumn("other_part", explode(sequence(lit(1), "other_blocks")))
    )
    return block_pairs.select(
        _block(cell, col("part")).alias("block"),
        _block(other_cell, col("other_part")).alias("other_block"),
    ).filter(col("block") <= col("other_block"))


def _build_tiles(block_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ids and vectors of each block pair as ``members`` and ``other_members``."""
    block = _block(col("cell"), pmod(xxhash64("vec_id"), "blocks") + 1)
    block_members = members.groupBy(block.alias("block"), "kind").agg(
        collect_list(struct("vec_id", "unit")).alias("members")
    )
    return (
        block_pairs.join(block_members, "block")
        .join(
            block_members.toDF("other_block", "kind", "other_members"),
            ["other_block", "kind"],
        )
        .select("members", "other_members")
    )


def _block(cell: Column, part: Column) -> Column:
    return struct(cell.alias("cell"), part.alias("part"))


def _dot(first: str, second: str) -> Column:
    products = zip_with(first, second, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda total, product: total + product)
