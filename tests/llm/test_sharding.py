"""Tests for shard assignment against brute-force minimax partitioning."""

import random
import zlib
from collections import defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from scorewatch.llm import queries, sharding
from scorewatch.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.brute_force import minimax_partition_size
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, read_texts
from tests.support import assert_rows_equal, create_df, get_query_plan

SCHEMA = "doc_id long, size long, group string"


def shard_sizes(rows: list) -> list[int]:
    """Assert that shard and slot numbers are contiguous, then return the size of each shard."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(len(rows_by_shard)))
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(row.size for row in rows_by_shard[shard]) for shard in sorted(rows_by_shard)
    ]


@pytest.mark.parametrize(("shards", "page_entries"), [(1, 1024), (5, 4), (16, 1024)])
def test_minimizes_max_shard_size(spark, monkeypatch, shards, page_entries):
    monkeypatch.setattr(sharding, "PAGE_ENTRIES", page_entries)
    rng = random.Random(shards)
    groups = [None, *map(str, range(90))]
    rows = [
        (doc_id, int(rng.paretovariate(2) * 20), rng.choice(groups))
        for doc_id in range(200)
    ]
    assignments = (
        assign_shards(create_df(spark, SCHEMA, rows), shards)
        .orderBy("shard", "slot")
        .collect()
    )
    runs = [
        list(run) for _, run in groupby(assignments, lambda row: (row.group, row.shard))
    ]
    assert len(runs) == len({row.group for row in assignments})
    sizes = shard_sizes(assignments)
    group_sizes = [sum(row.size for row in run) for run in runs]
    assert (len(sizes), max(sizes)) == (
        shards,
        minimax_partition_size(group_sizes, shards),
    )


def test_colocates_hot_key_and_balances_other_shards_deterministically(
    spark, as_if_large
):
    df = create_df(
        spark,
        SCHEMA,
        [(doc_id, 10, str(doc_id if doc_id % 3 else 0)) for doc_id in range(9000)],
    )
    assignments = assign_shards(df, 8).collect()
    assert len({row.shard for row in assignments if row.group == "0"}) == 1
    *other_sizes, max_size = sorted(shard_sizes(assignments))
    assert (len(other_sizes), max_size) == (7, 30_000)
    assert max(other_sizes) <= 60_000 / 6
    assert_rows_equal(assign_shards(df.repartition(3), 8), assignments)


def test_no_empty_shards_given_enough_groups(spark):
    df = create_df(spark, SCHEMA, [(doc_id, 1, str(doc_id)) for doc_id in range(20)])
    assert sorted(shard_sizes(assign_shards(df, 16).collect())) == [1] * 12 + [2] * 4


def test_writes_edge_case_rows_in_slot_order(odd_docs, tmp_path):
    manifest_df = shard_documents(odd_docs, 16)
    rows_by_id = collect_by_id(manifest_df)
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert {doc_id: row[1:3] for doc_id, row in rows_by_id.items()} == {
        doc_id: (len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    }
    assert len(shard_sizes(rows_by_id.values())) == len(set(encoded_texts.values()))

    write_shards(odd_docs, manifest_df, str(tmp_path / "shards"))
    files = sorted(
        (tmp_path / "shards" / f"shard={rows_by_id[7].shard}").glob("*.parquet")
    )
    expected_ids = sorted([-7, 7], key=lambda doc_id: rows_by_id[doc_id].slot)
    assert pq.read_table(files)["doc_id"].to_pylist() == expected_ids


def test_handles_empty_input(no_docs):
    assert shard_documents(no_docs, 4).isEmpty()


def test_query_builds_sixteen_balanced_shards_without_python_udfs(spark, medium_dir):
    manifest_df = queries.minimax_shards(spark, medium_dir)
    rows_by_id = collect_by_id(manifest_df)
    texts = read_texts(medium_dir)
    sizes = shard_sizes(rows_by_id.values())
    assert (len(sizes), rows_by_id.keys()) == (16, texts.keys())
    assert max(sizes) < 1.05 * sum(sizes) / 16
    assert len(
        {(text, rows_by_id[doc_id].shard) for doc_id, text in texts.items()}
    ) == len(set(texts.values()))
    assert "Arrow" not in get_query_plan(manifest_df)
