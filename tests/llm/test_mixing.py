"""Tests for source mixing: water-filling targets and resampling to meet them."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from mergeproof.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_copies,
    water_fill,
)
from mergeproof.llm.queries import source_mix
from mergeproof.llm.text import word_count
from tests.llm.support import (
    assert_columns_preserved,
    read_rows,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset, get_physical_plan, table

WEIGHTS_SCHEMA = "source string, weight double"
DOC_SIZES_SCHEMA = "doc_id long, source string, n long"


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        level = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: 3 * sizes[s] for s in uncapped if weights[s] * level > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: weights[source] * level for source in uncapped}
        capped |= newly_capped


def test_corpus_mix_matches_reference_targets(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    mix = source_mix(spark, corpus_dir)
    word_counts = [(doc["doc_id"], len(split_words(doc["text"]))) for doc in docs]
    assert to_multiset(mix.select("doc_id", "size")) == to_multiset(word_counts)
    by_source = defaultdict(list)
    for row in mix.collect():
        by_source[row.source].append(row)
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
    for source, rows in by_source.items():
        deviation = abs(sum(row.taken for row in rows) - targets[source])
        assert deviation <= max(row.size for row in rows) / 2
    assert targets[None] == 3 * sizes[None]
    assert "Python" not in get_physical_plan(mix)


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(100, [6, 30, 64, 0, 0]), (10_000, [6, 30, 264, 0, 0]), (0, [0] * 5)],
)
def test_water_fill_redistributes_excess_within_source_caps(budget, targets):
    rows = [(2, 5.0), (10, 1.0), (88, 1.0), (0, 9.0), (50, 0.0)]
    allocation = water_fill(table("source_size long, weight double", *rows), budget, 3)
    assert [row.target for row in allocation.collect()] == targets


def test_large_source_meets_target_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id < 9000, 'a', 'b') AS source"
    )
    weights = table(WEIGHTS_SCHEMA, ("a", 4.0), ("b", 1.0))
    size = F.col("doc_id") % 7

    def build_plan(df, seed):
        return plan_copies(df, weights, size, seed=seed)

    baseline = build_plan(docs, 1)
    deviations = baseline.groupBy("source").agg(
        F.sum(size * F.col("copies")) - F.max("target")
    )
    assert all(abs(deviation) <= 3 for _, deviation in deviations.collect())
    assert set(to_multiset(baseline.select("source", "copies"))) == {
        ("a", 2),
        ("a", 3),
        ("b", 0),
        ("b", 1),
    }
    assert (
        to_multiset(baseline)
        == to_multiset(build_plan(docs.repartition(5), 1))
        != to_multiset(build_plan(docs, 2))
    )


def test_skips_long_document_at_cutoff_in_favor_of_shorter_ones(spark, any_size):
    docs = spark.range(1020).selectExpr(
        "id AS doc_id", "string(id % 20) AS source", "IF(id < 20, 500, 10) AS n"
    )
    copy_plan = plan_copies(
        docs, assign_cyclic_weights(docs, [1]), F.col("n"), share=0.4
    )
    sampled_sizes = copy_plan.groupBy("source").agg(F.sum(F.col("n") * F.col("copies")))
    assert [size for _, size in sampled_sizes.collect()] == [400] * 20


@pytest.mark.parametrize("seed", [0, 1])
def test_small_sources_match_greedy_selection_in_hash_order(spark, seed):
    def select_greedily(rows: list, overshoot_factor: int) -> tuple:
        remaining = rows[0].target % rows[0].source_size
        selected = []
        for row in sorted(rows, key=lambda row: row.place):
            if row.n <= overshoot_factor * remaining:
                remaining = remaining - row.n
                selected = [*selected, row.place]
        return abs(remaining), selected

    docs = spark.range(9000).selectExpr(
        "id AS doc_id",
        "IF(id < 600, string(id % 20), 'large') AS source",
        "1 + 5000 DIV (1 + id * 37 % 101) AS n",
        f"shiftrightunsigned(xxhash64({seed}, id), 2) AS place",
    )
    copy_plan = plan_copies(
        docs, assign_cyclic_weights(docs, [1]), F.col("n"), share=0.05, seed=seed
    )
    by_source = defaultdict(list)
    for row in copy_plan.filter("source <> 'large'").collect():
        by_source[row.source].append(row)
    for rows in by_source.values():
        extra_copy_hashes = sorted(
            row.place for row in rows if row.copies > row.target // row.source_size
        )
        assert (
            extra_copy_hashes
            == min(select_greedily(rows, 1), select_greedily(rows, 2))[1]
        )


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last():
    docs = table("source string", *[(name,) for name in ["b", None, "B", "é", "", "b"]])
    weights = dict(assign_cyclic_weights(docs, [5, 2, 1]).collect())
    assert weights == {"": 5, "B": 2, "b": 1, "é": 5, None: 2}


def test_handles_edge_case_rows_and_weights(any_size):
    rows = [
        (None, None, 10),
        (1, "a", 5),
        (1, "a", 5),
        (2, "a", None),
        (3, "b", 30),
        (4, "c", -1),
    ]
    weights = table(
        WEIGHTS_SCHEMA, (None, 3.0), ("a", 2.0), ("a", None), ("a", 1.0), ("c", 1.0)
    )
    mixed = mix_sources(
        with_colliding_columns(table(DOC_SIZES_SCHEMA, *rows), "copies"),
        weights,
        F.col("n"),
    )
    assert to_multiset(mixed.select("doc_id", "source", "n")) == {
        rows[0]: 3,
        rows[1]: 4,
        rows[3]: 2,
    }
    assert_columns_preserved(mixed)


def test_word_count_does_not_truncate_long_text(spark):
    text = F.repeat(F.lit("é b\n"), 300_000)
    assert spark.range(1).select(word_count(text)).first()[0] == 600_000
