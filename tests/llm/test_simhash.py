"""Tests for SimHash fingerprints and near-duplicate groups, checked against an all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mergeproof.llm.anchors import (
    assign_anchors,
    candidate_pairs,
    split_skewed_anchors,
    find_near_duplicate_edges,
)
from mergeproof.llm.queries import near_duplicates
from mergeproof.llm.simhash import (
    as_hex,
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    simhash_groups,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    lowercase_ascii,
    random_text,
    read_rows,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset, table


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = split_words(lowercase_ascii(text or ""))
    starts = range(max(1, len(words) - width + 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + width]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in components else [root_id]
        components.setdefault(root_id, root_id)
        for doc_id in queue:
            for other_id, bits in fingerprints.items():
                if (
                    other_id not in components
                    and (bits ^ fingerprints[doc_id]).bit_count() <= max_distance
                ):
                    components[other_id] = root_id
                    queue.append(other_id)
    return components


def make_fingerprint_df(fingerprints: dict[int, int]):
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints.items()
    ]
    return table("doc_id long, fingerprint long", *signed_rows)


def flip_bits(bits: int, positions) -> int:
    return bits ^ sum(1 << position for position in positions)


def test_corpus_groups_match_brute_force(spark, corpus_dir):
    fingerprints = {
        d["doc_id"]: reference_fingerprint(d["text"])
        for d in read_rows(corpus_dir, "documents")
    }
    components = reference_components(fingerprints, 3)
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert to_multiset(near_duplicates(spark, corpus_dir)) == to_multiset(expected)


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprint_does_not_truncate_long_text(width):
    text = random_text(1, 70_000)
    actual = (
        table(DOCS_SCHEMA, (1, text))
        .select(as_hex(fingerprint(F.col("text"), width)))
        .first()[0]
    )
    assert actual == f"{reference_fingerprint(text, width):016x}"


def test_each_fingerprint_has_exactly_one_home_anchor(spark):
    members = assign_anchors(
        spark.range(3000).select(F.xxhash64("id").alias("fingerprint")), 3
    )
    home_counts = members.groupBy("fingerprint").agg(F.count_if("home").alias("homes"))
    assert to_multiset(home_counts.select("homes")) == {(1,): 3000}
    assert members.select("cell").distinct().count() == 4096


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_grouping_respects_hamming_distance_threshold(distance):
    rng, fingerprints = random.Random(distance), {}
    for pair in range(120):
        bit_range = rng.choice([range(23), range(23, 64), range(64)])
        fingerprints[2 * pair] = rng.getrandbits(64)
        fingerprints[2 * pair + 1] = flip_bits(
            fingerprints[2 * pair], rng.sample(bit_range, distance + pair % 2)
        )
    actual = group_fingerprints(make_fingerprint_df(fingerprints), distance).select(
        "doc_id", "component_id"
    )
    assert dict(actual.collect()) == reference_components(fingerprints, distance)


def test_splitting_skewed_anchors_preserves_connected_components():
    rng = random.Random(5)
    center = rng.getrandbits(64)
    fingerprints = {
        doc_id: flip_bits(center, rng.sample(range(21, 64), 3 + doc_id % 2))
        for doc_id in range(250)
    }
    actual = group_fingerprints(make_fingerprint_df(fingerprints), cell_rows=2000)
    expected = reference_components(fingerprints, 3)
    assert dict(actual.select("doc_id", "component_id").collect()) == expected
    assert 1 < len(set(expected.values())) < 200


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_near_duplicates_stay_colocated_after_anchor_split(distance):
    rng, fingerprints = random.Random(distance), {}
    for pair in range(400):
        anchor_bits = rng.sample(range(23), pair % (distance + 1))
        other_bits = rng.sample(range(23, 64), distance - len(anchor_bits))
        fingerprints[2 * pair] = rng.getrandbits(64)
        fingerprints[2 * pair + 1] = flip_bits(
            fingerprints[2 * pair], anchor_bits + other_bits
        )
    pairs_df = make_fingerprint_df(fingerprints).selectExpr(
        "fingerprint", "doc_id DIV 2 AS pair"
    )
    members = assign_anchors(pairs_df.select("fingerprint"), distance)
    skewed_cells = members.selectExpr("cell", "1000000 AS pieces").distinct()
    split_members = split_skewed_anchors(members, skewed_cells, distance).join(
        pairs_df, "fingerprint"
    )
    is_colocated = F.expr("count(*) = 2 AND bool_or(home) AS meets")
    colocated_pairs = (
        split_members.groupBy("cell", "pair").agg(is_colocated).filter("meets")
    )
    assert {row.pair for row in colocated_pairs.collect()} == set(range(400))


def test_splitting_anchors_increases_row_count_by_under_50_percent(spark):
    members = assign_anchors(
        spark.range(3000).select(F.xxhash64("id").alias("fingerprint")), 3
    )
    split_members = split_skewed_anchors(
        members, members.selectExpr("cell", "8 AS pieces").distinct(), 3
    )
    assert split_members.count() < 1.5 * members.count()


def test_unrelated_fingerprints_in_large_cell_produce_few_candidate_pairs():
    bits = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    home_indices = np.arange(3000)
    assert sum(
        len(left) for left, _ in candidate_pairs(bits, home_indices, 4)
    ) < 30 * len(home_indices)


def test_candidates_include_all_near_duplicate_pairs_in_dense_cell():
    bits = np.arange(4096, dtype=np.uint64) << 52
    home_indices = np.arange(0, 4096, 2)
    is_candidate = np.zeros((4096, 4096), bool)
    blocks = list(candidate_pairs(bits, home_indices, 4))
    for left, right in blocks:
        is_candidate[left, right] = True
    assert is_candidate[home_indices][
        np.bitwise_count(bits[home_indices, None] ^ bits) <= 3
    ].all()
    assert len(blocks) > 4


def test_dense_cluster_produces_spanning_tree_instead_of_all_pairs(spark):
    fingerprints = spark.range(1024).select(F.shiftleft("id", 30).alias("fingerprint"))
    assert find_near_duplicate_edges(fingerprints, 3).count() == 1023


def test_grouping_handles_null_ids_missing_text_and_duplicate_rows():
    duplicates = [(None, "a b c"), (4, "A  b\nC"), (4, "A  b\nC")]
    docs = table(DOCS_SCHEMA, *duplicates, (None, "z"), (2, None), (1, ""))
    actual = simhash_groups(docs).select("doc_id", "component_id")
    assert to_multiset(actual) == to_multiset(
        [(None, 4), (4, 4), (4, 4), (None, None), (2, 1), (1, 1)]
    )


def test_deduplication_keeps_one_row_per_group(any_size):
    text = random_text(1, 3000)
    other_text = random_text(2, 80)
    expected = [(3, text), (7, other_text), (None, other_text), (8, None)]
    rows = [*expected, (3, text), (5, f"{text} more"), (9, "")]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(table(DOCS_SCHEMA, *rows), "fingerprint", "leads")
    )
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(expected)
    assert_columns_preserved(deduplicated)
