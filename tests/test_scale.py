"""Tests for shuffles, scan pruning and scratch cleanup on large tables."""

import re
from pathlib import Path

from mergeproof.operators.compare import Comparison
from mergeproof.operators.exceptions import sample_per_column
from mergeproof.plans.migration import Migration
from mergeproof.plans.rulebook import CUSTOMER
from mergeproof.settings import BROADCAST_BYTES
from mergeproof.streaming.accounts import check_arriving_accounts
from mergeproof.streaming.fixed import StaticTable
from mergeproof.streaming.uploads import record_events
from tests.support import (
    make_account,
    to_multiset,
    configured,
    get_physical_plan,
    table,
    write_exports,
    write_rows,
)

# Only the manually maintained mapping sheets fit under this broadcast threshold.
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES: 8192,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def shuffled_columns(df) -> list[str]:
    """Return the input columns of each shuffle in the physical plan."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))


def test_full_customer_rows_are_shuffled_once(spark, large_exports):
    with configured(spark, NO_BROADCAST_SETTINGS):
        shuffles = shuffled_columns(Migration(spark, large_exports).expected(CUSTOMER))
    assert sum("full_name" in columns for columns in shuffles) == 1


def test_skips_matching_rows_when_mismatched_keys_exceed_broadcast_limit(as_if_large):
    expected_df = table("key int, value string", *[(n, "same") for n in range(10)])
    actual_df = table(
        "key int, value string", *[(n, "same" if n else "other") for n in range(10)]
    )
    narrowed = Comparison(expected_df, actual_df, "key").narrowed()
    assert to_multiset(narrowed.expected.union(narrowed.actual)) == to_multiset(
        [(0, "same"), (0, "other")]
    )


def test_samples_hot_key_without_generating_all_pairs(spark):
    expected_df = spark.range(100_000).selectExpr(
        "1 AS key", "id AS a", "id % 2 AS b", "id AS clean"
    )
    actual_df = expected_df.selectExpr("key", "-1 - a AS a", "7 AS b", "clean")
    exceptions_df = Comparison(expected_df, actual_df, "key").enough_exceptions(100)
    assert exceptions_df.count() == 100 * 100 + 2 * 100
    sample_df = sample_per_column(exceptions_df, 100)
    assert to_multiset(sample_df.select("column_name")) == {("a",): 100, ("b",): 100}
    column_a_filter = (
        "column_name = 'a' AND int(expected_value) >= 0 AND int(actual_value) < 0"
    )
    assert sample_df.filter(column_a_filter).distinct().count() == 100


def test_static_table_is_computed_once_and_never_shuffled(spark, run, as_if_large):
    df = spark.range(1000).selectExpr("id", "-id AS payload")
    initial_table = StaticTable(spark, run, "stream/fixed/numbers", "id", lambda: df)
    spark.sql(f"DROP TABLE {initial_table.table}")
    reloaded_table = StaticTable(
        spark, run, "stream/fixed/numbers", "id", lambda: df.limit(0)
    )
    matched_df = reloaded_table.rows_for(table("id long", (5,), (5,), (70,), (None,)))
    assert not any("payload" in columns for columns in shuffled_columns(matched_df))
    assert "Bucketed: true" in get_physical_plan(
        matched_df
    ) and "LessThanOrEqual(id,70)" in get_physical_plan(matched_df)
    assert to_multiset(matched_df) == to_multiset([(5, -5), (70, -70)])


def test_batch_prunes_history_partitions_to_adjacent_hours(tmp_path):
    schema = "upload_id long, record_key string, period long"
    for batch_no in range(3):
        record_events(
            table(schema, (batch_no, "a", 100 * batch_no)), str(tmp_path), batch_no
        )
    events_df = record_events(table(schema, (None, "a", 101)), str(tmp_path), 3)
    assert re.search(
        r"PartitionFilters: \[batch_no#\d+L IN \((1,3|3,1)\)",
        get_physical_plan(events_df),
    )
    assert to_multiset(events_df) == to_multiset([(1, "a", 100), (None, "a", 101)])


def test_batch_cleans_up_scratch_tables(spark, run, tmp_path):
    exports = write_exports(tmp_path, data2_account=[make_account("1")])
    write_rows(tmp_path / "inbox/0.parquet", "combined_account", [make_account("1")])
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("step-*"))
    check_arriving_accounts(spark, exports, str(tmp_path / "inbox"), run)
    assert set(scratch_dir.glob("step-*")) == paths_before
