"""Tests that every join strategy matches a plain join and that hot keys do not skew partitions."""

import random

import pytest
from pyspark.sql import functions as F

from mergeproof.operators.joins import (
    fits_broadcast_threshold,
    join_lookup,
    join_many,
    measured,
    prefilter_by_keys,
)
from mergeproof.settings import BROADCAST_BYTES, BROADCAST_ROWS, HOT_KEY_ROWS
from mergeproof.sources.sinks import write_folder
from tests.support import (
    to_multiset,
    configured,
    max_partition_fraction,
    get_physical_plan,
    table,
)

ROWS = [(random.Random(n).choice([1, 1, 1, 2, 3, 4, None]), n) for n in range(60)]
LOOKUP_ENTRIES = {1: "one", 2: None, 5: "five", None: "never"}
MATCHED_ROWS = [row for row in ROWS if row[0] in (1, 2)]
UNMATCHED_ROWS = [row for row in ROWS if row not in MATCHED_ROWS]
JOINED_ROWS = [(key, n, LOOKUP_ENTRIES[key]) for key, n in MATCHED_ROWS]
EXPECTED_BY_JOIN_TYPE = {
    "semi": MATCHED_ROWS,
    "anti": UNMATCHED_ROWS,
    "inner": JOINED_ROWS,
    "left": [*JOINED_ROWS, *[(*row, None) for row in UNMATCHED_ROWS]],
}


@pytest.mark.parametrize("how", EXPECTED_BY_JOIN_TYPE)
def test_join_lookup_matches_plain_join(how, any_size):
    lookup_df = table("key bigint, name string", *LOOKUP_ENTRIES.items())
    joined_df = join_lookup(
        table("key int, n int", *ROWS).repartition(4), lookup_df, "key", how
    )
    assert to_multiset(joined_df) == to_multiset(EXPECTED_BY_JOIN_TYPE[how])


@pytest.mark.parametrize("how", ["left", "anti"])
def test_small_input_prefilters_large_lookup_with_semi_join(spark, how):
    small_df = table("id int", (3,), (3,), (-1,), (None,))
    large_df = spark.range(1_000_000)
    joined_df = join_lookup(
        small_df, large_df.selectExpr("id", "id * 2 AS twice"), "id", how
    )
    assert "LeftSemi" in get_physical_plan(joined_df)
    expected_left = [(3, 6), (3, 6), (-1, None), (None, None)]
    assert to_multiset(joined_df) == to_multiset(
        expected_left if how == "left" else [(-1,), (None,)]
    )


def test_broadcasts_only_within_byte_threshold(spark):
    df = spark.range(5_000)
    with configured(
        spark, {BROADCAST_BYTES: 1_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "Broadcast" in get_physical_plan(join_lookup(df, spark.range(10), "id"))
        assert "Broadcast" not in get_physical_plan(
            join_lookup(df, spark.range(5_000), "id")
        )


def test_small_file_over_row_limit_is_not_broadcast(spark, tmp_path):
    df = spark.range(1_000_000)
    keys_df = write_folder(spark.range(5_000), f"{tmp_path}/a key list")
    for row_limit, join_strategy in [
        (5_000, "BroadcastHashJoin"),
        (4_999, "SortMergeJoin"),
    ]:
        with configured(spark, {BROADCAST_BYTES: 100_000, BROADCAST_ROWS: row_limit}):
            assert join_strategy in get_physical_plan(
                join_lookup(df, keys_df, "id", "anti")
            )


def test_filtered_table_fits_broadcast_threshold_once_measured(spark):
    filtered_df = spark.range(1_000_000).filter("id < 5")
    assert not fits_broadcast_threshold(filtered_df)
    assert fits_broadcast_threshold(measured(filtered_df))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_join_lookup_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    skewed_df = spark.range(0, 90_000, 1, 32).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS id"
    )
    with configured(spark, {HOT_KEY_ROWS: 1_000, "spark.sql.shuffle.partitions": 16}):
        joined_df = join_lookup(
            skewed_df, spark.range(90_000).selectExpr("id", "id AS found"), "id"
        )
        assert joined_df.count() == 90_000
        assert max_partition_fraction(joined_df.filter("id <=> found")) < 0.15


def test_join_many_returns_all_pairs_for_duplicate_keys(any_size):
    right_rows = [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, "d")]
    joined_df = join_many(
        table("key int, n int", *ROWS), table("key int, s string", *right_rows), "key"
    )
    expected = [
        (key, n, s)
        for key, n in ROWS
        for right_key, s in right_rows
        if key and key == right_key
    ]
    assert to_multiset(joined_df) == to_multiset(expected)


def test_join_many_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(400).select(F.lit(1).alias("key"))
    with configured(
        spark, {HOT_KEY_ROWS: 2_500, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = join_many(skewed_df, skewed_df, "key")
        assert joined_df.count() == 400 * 400
        assert max_partition_fraction(joined_df) < 0.2


def test_prefilter_retains_all_rows_with_matching_keys(spark):
    df = table("key int, n int", *ROWS)
    keys_df = table("key bigint", (2,), (None,))
    assert to_multiset(prefilter_by_keys(df, keys_df, "key")) == to_multiset(
        row for row in ROWS if row[0] in (2, None)
    )
    with configured(spark, {BROADCAST_BYTES: 0}):
        assert prefilter_by_keys(df, keys_df, "key") is df
