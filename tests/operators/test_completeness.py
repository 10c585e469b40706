"""Tests for missing and surplus keys, exception summaries and amount reconciliation."""

from decimal import Decimal

from mergeproof.operators import completeness, exceptions
from mergeproof.operators.amounts import compare_amount_text, control_totals
from tests.support import to_multiset, table


def keys(*values):
    return table("key string", *zip(values))


def get_completeness_counts(expected_df, actual_df):
    key_counts_df = completeness.count_rows_by_key(expected_df, actual_df, "key")
    return [
        row["count"]
        for row in completeness.compute_completeness_metrics(key_counts_df).collect()
    ]


def test_row_counts_include_duplicates_and_key_counts_are_distinct():
    assert get_completeness_counts(
        keys("a", "a", "b", "b"), keys("a", "c", "c", "d", "A")
    ) == [2, 1, 3, 5, 4]


def test_null_keys_on_both_sides_are_not_matched_missing_or_surplus():
    assert get_completeness_counts(keys(None), keys(None, None)) == [0, 0, 0, 2, 1]


def test_empty_tables_have_zero_counts():
    assert get_completeness_counts(keys(), keys()) == [0] * 5


def test_finds_missing_keys_surplus_keys_and_matched_rows():
    expected_df = keys("a", "a", "b", None)
    key_counts_df = completeness.count_rows_by_key(
        expected_df, keys("a", "a", "c"), "key"
    )
    missing_df = completeness.missing_keys(key_counts_df)
    assert to_multiset(missing_df) == to_multiset([("b",), (None,)])
    assert to_multiset(completeness.surplus_keys(key_counts_df)) == to_multiset(
        [("c",)]
    )
    assert to_multiset(
        completeness.filter_matched_rows(expected_df, missing_df)
    ) == to_multiset([("a",), ("a",)])


def test_sample_limit_applies_per_column(spark):
    exceptions_df = spark.range(5_000).selectExpr(
        "id", "IF(id < 3, 'rare', 'flooded') AS column_name"
    )
    sample = to_multiset(exceptions.sample_per_column(exceptions_df, 10))
    assert sorted(name for _, name in sample) == ["flooded"] * 10 + ["rare"] * 3
    assert (
        to_multiset(exceptions.sample_per_column(exceptions_df.repartition(3), 10))
        == sample
    )


def test_mismatch_patterns_count_distinct_keys_and_sort_nulls_first():
    rows = [
        (1, "c", "a", "b"),
        (1, "c", "a", "b"),
        (2, "c", None, "b"),
        (3, "c", "z", "b"),
    ]
    schema = "key int, column_name string, expected_value string, actual_value string"
    patterns_df = exceptions.top_mismatch_patterns(
        table(schema, *rows, (4, "c", "z", "b")), "key", 2
    )
    assert to_multiset(patterns_df) == to_multiset(
        [("c", "z", "b", 2, 1), ("c", None, "b", 1, 2)]
    )


def test_amount_strings_are_compared_numerically(any_size):
    string_rows = [
        (1, "1,255.5"),
        (2, "NIL"),
        (3, None),
        (4, None),
        (5, "7"),
        (5, "7"),
        (6, "NIL"),
    ]
    numeric_rows = [(1, 1255.5), (1, 0), (2, None), (3, None), (4, 1), (5, 8), (5, 8)]
    expected_df = table("key int, amount string", *string_rows)
    actual_df = table("key int, amount decimal(18,2)", *numeric_rows)
    assert to_multiset(
        compare_amount_text(expected_df, actual_df, "key", "amount")
    ) == to_multiset(
        [(2, "NIL", None, None, "unreadable"), (4, None, None, 1, "differs")]
        + [(5, "7", 7, 8, "differs")] * 2
    )


def test_control_totals_include_null_and_one_sided_groups():
    schema = "ccy string, amount decimal(18,2)"
    expected_df = table(schema, ("A", "0.10"), ("A", None), (None, "1"))
    totals_df = control_totals(expected_df, table(schema, (None, "2")), "ccy", "amount")
    assert to_multiset(totals_df) == to_multiset(
        [("A", 2, 0, Decimal("0.10"), 0), (None, 1, 1, 1, 2)]
    )
