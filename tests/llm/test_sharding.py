"""Tests for consistent hashing with bounded loads, checked against sequential key assignment."""

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mergeproof.llm.queries import shards
from mergeproof.llm.sharding import assign_shards, build_ring, write_shards
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    random_text,
    read_rows,
    with_colliding_columns,
)
from tests.support import to_multiset, get_physical_plan, table


def assert_balanced_and_contiguous(assigned, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in assigned.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    loads = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(loads) - min(loads) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_corpus_is_sharded_evenly(spark, corpus_dir):
    contents = {
        d["doc_id"]: (d["text"] or "").encode()
        for d in read_rows(corpus_dir, "documents")
    }
    expected = [
        (doc_id, len(payload) + 8, zlib.crc32(payload), "rows", None)
        for doc_id, payload in contents.items()
    ]
    assigned = shards(spark, corpus_dir)
    assert to_multiset(assigned.drop("shard", "slot")) == to_multiset(expected)
    assert_balanced_and_contiguous(assigned, 24)
    assert "Python" not in get_physical_plan(assigned)


def test_assigns_keys_clockwise_to_first_shard_with_capacity(spark):
    ring = build_ring(5, 4)
    docs = spark.range(1000).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("at")
    )
    rows = assign_shards(docs, 5, virtual_nodes=4).collect()
    arcs = [
        bisect_left(ring, row.at, key=lambda node: node.position) % len(ring)
        for row in rows
    ]
    loads, expected = Counter(), Counter()
    for arc in sorted(arcs, key=lambda arc: (ring[arc].replica, ring[arc].shard)):
        shard = next(
            node.shard for node in ring[arc:] + ring if loads[node.shard] < 200
        )
        loads[shard] += 1
        expected[arc, shard] += 1
    assert Counter((arc, row.shard) for arc, row in zip(arcs, rows)) == expected
    assert any(ring[arc].shard != shard for arc, shard in expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = spark.range(20_000).toDF("doc_id")

    def get_reassignments(slack: float) -> list[int]:
        layouts = [
            assign_shards(docs, num_shards, slack=slack) for num_shards in (24, 25)
        ]
        old, new = (dict(layout.drop("slot").collect()) for layout in layouts)
        return [shard for doc_id, shard in new.items() if shard != old[doc_id]]

    assert len(get_reassignments(0)) < 0.1 * 20_000
    assert set(get_reassignments(1)) == {24}


def test_shards_and_slots_are_independent_of_partitioning(spark):
    docs = spark.range(5000).toDF("doc_id")
    assert to_multiset(assign_shards(docs, 7)) == to_multiset(
        assign_shards(docs.repartition(3), 7)
    )


def test_balances_null_and_duplicate_keys_across_shards(any_size):
    rows = (
        [(None, None)] * 20
        + [(1, "same")] * 20
        + [(2, ""), (3, random_text(1, 20_000))]
    )
    assigned = assign_shards(
        with_colliding_columns(table(DOCS_SCHEMA, *rows), "SHARD", "arc"), 4
    )
    assert to_multiset(assigned.select("doc_id", "text")) == to_multiset(rows)
    assert_balanced_and_contiguous(assigned, 4)
    assert_columns_preserved(assigned)


def test_part_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 2), str(tmp_path / "out"), 10
    )
    files = sorted((tmp_path / "out").glob("shard=1/part=*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(spark.range(1).toDF("doc_id"), 0)
