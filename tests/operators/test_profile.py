"""Tests for exact and approximate column statistics."""

from decimal import Decimal

from mergeproof.operators import sketches
from mergeproof.operators.profile import (
    count_changes,
    profile_columns,
    snapshot_columns,
)
from tests.support import to_multiset, table


def test_profile_computes_string_metrics_only_for_string_columns():
    df = table("Name string, n int", ("😀😀", 1), (" ", 1), ("", None), (None, None))
    assert to_multiset(profile_columns(df)) == to_multiset(
        [("name", 4, 1, 3, 2, 2), ("n", 4, 2, 1, None, None)]
    )


def test_empty_table_returns_one_row_per_column():
    empty_df = table("name string")
    assert to_multiset(profile_columns(empty_df)) == to_multiset(
        [("name", 0, 0, 0, 0, None)]
    )
    assert to_multiset(sketches.estimate_cardinalities(empty_df)) == to_multiset(
        [("name", 0, 0)]
    )


def test_each_value_is_counted_in_exactly_one_change_category():
    pairs = [("a", "a"), (None, None), (None, "a"), ("a", None), ("a", None), ("a", "")]
    df = table("value string, later string", *pairs)
    df = df.withColumn("before", snapshot_columns(df, "value")).withColumn(
        "value", df.later
    )
    assert to_multiset(count_changes(df, "value", "before")) == to_multiset(
        [("value", 2, 1, 2, 1)]
    )


def test_quantiles_preserve_decimals_beyond_double_precision():
    amounts = [
        Decimal("9999999999999990.00") + Decimal(cents) / 100 for cents in range(100)
    ]
    df = table(
        "ccy string, amount decimal(18,2)", *[(None, str(value)) for value in amounts]
    )
    quantiles_df = sketches.estimate_quantiles(df, "ccy", "amount", [1, 50, 99])
    assert to_multiset(quantiles_df) == to_multiset(
        (None, percentile, 100, amounts[percentile - 1]) for percentile in (1, 50, 99)
    )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    case_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 60 = 1 THEN 'x' WHEN id % 300 = 2 THEN 'y'"
    df = spark.range(90_000).selectExpr(f"{case_expr} ELSE string(id) END AS phone")
    frequent_df = sketches.estimate_frequent_values(df, "phone", 100)
    counts = dict(frequent_df.select("frequent_value", "count_estimate").collect())
    assert counts.keys() == {"", "x"}
    assert abs(counts[""] - 30_000) <= 450 and abs(counts["x"] - 1_500) <= 450
