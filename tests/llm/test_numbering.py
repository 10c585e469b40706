"""Tests for distributed row numbering."""

from pyspark.sql import functions as F

from mergeproof.llm.numbering import assign_by_quota, with_row_index
from mergeproof.settings import HOT_KEY_ROWS
from tests.support import to_multiset, configured, max_partition_fraction, table


def test_row_index_follows_sort_order_across_partitions(spark):
    names = [None, "", "Z", "a", "é", "\uffff", "😀", *map(str, range(200))]
    df = table("name string", *[(name,) for name in names])
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        index_by_name = dict(
            with_row_index(df, F.col("name").asc_nulls_last(), "n").collect()
        )
    assert sorted(index_by_name, key=index_by_name.get) == [*sorted(names[1:]), None]
    assert sorted(index_by_name.values()) == list(range(len(names)))


def test_assigns_each_quota_slot_exactly_once(spark, any_size):
    df = spark.range(100).selectExpr(
        "IF(id < 70, 0, 2) AS kind", "xxhash64(id) AS draw"
    )
    quotas = [(0, 50, "a"), (2, 30, "b"), (0, 20, "c")]
    assigned = assign_by_quota(df, "kind", "draw", quotas, "lot string").select(
        "kind", "lot", "place"
    )
    assert to_multiset(assigned) == to_multiset(
        (kind, label, i) for kind, size, label in quotas for i in range(size)
    )


def test_distributes_identical_rows_across_partitions(spark):
    df = spark.range(6000).selectExpr("0 AS kind", "7L AS draw")
    with configured(spark, {HOT_KEY_ROWS: 100}):
        assigned = assign_by_quota(df, "kind", "draw", [(0, 6000, "all")], "lot string")
    assert sorted(row.place for row in assigned.collect()) == list(range(6000))
    assert max_partition_fraction(assigned) < 0.3
