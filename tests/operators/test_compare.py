"""Tests for value comparison, checked against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mergeproof.errors import SchemaError
from mergeproof.operators.compare import Comparison, compare_schemas, common_columns
from mergeproof.operators.versions import find_changed_rows, find_null_or_duplicate_keys
from mergeproof.settings import GROUP_ROWS
from tests.support import to_multiset, configured, table

SCHEMA = "key int, a string, b string, c string"


def random_rows(seed):
    rng = random.Random(seed)
    keys = [*range(40), *[7] * 15, None, None]
    values = ["x"] * 9 + ["y", "", None]
    return [(rng.choice(keys), *rng.choices(values, k=3)) for _ in range(70)]


EXPECTED, ACTUAL = random_rows(1), random_rows(2)
KEYS = {row[0] for row in EXPECTED + ACTUAL} - {None}


def get_values_for_key(rows, key, position):
    return [row[position] for row in rows if row[0] == key]


EXCEPTIONS = [
    (key, column, expected, actual)
    for key in KEYS
    for position, column in enumerate("abc", start=1)
    for expected in {*get_values_for_key(EXPECTED, key, position)}
    - {*get_values_for_key(ACTUAL, key, position)}
    for actual in get_values_for_key(ACTUAL, key, position)
]


def verdict_of(key):
    expected_count, actual_count = (
        len(get_values_for_key(rows, key, 0)) for rows in (EXPECTED, ACTUAL)
    )
    mismatched_columns = sorted({row[1] for row in EXCEPTIONS if row[0] == key})
    value_verdict = "mismatch" if mismatched_columns else "match"
    verdict = (
        "missing"
        if not actual_count
        else value_verdict if expected_count else "surplus"
    )
    return key, verdict, expected_count, actual_count, mismatched_columns


@pytest.fixture(params=[200, 4, 0], ids=["none crowded", "some crowded", "all crowded"])
def comparison(spark, request):
    with configured(spark, {GROUP_ROWS: request.param}):
        yield Comparison(table(SCHEMA, *EXPECTED), table(SCHEMA, *ACTUAL), "key")


def test_exceptions_and_verdicts_match_reference(comparison):
    assert to_multiset(comparison.exceptions()) == to_multiset(EXCEPTIONS)
    assert to_multiset(comparison.verdicts()) == to_multiset(map(verdict_of, KEYS))
    weighted_rows = comparison.weighted_exceptions().collect()
    assert to_multiset(
        row[:-1] for row in weighted_rows for _ in range(row.occurrences)
    ) == to_multiset(EXCEPTIONS)


def test_unmatched_values_are_counted(comparison):
    expected = {
        (
            key,
            column,
            value,
            get_values_for_key(EXPECTED, key, " abc".index(column)).count(value),
        )
        for key, column, value, _ in EXCEPTIONS
    }
    assert to_multiset(comparison.unmatched()) == to_multiset(expected)


def test_narrowed_comparison_preserves_all_exceptions(comparison):
    narrowed = comparison.narrowed()
    assert narrowed.expected.count() < len(EXPECTED)
    assert to_multiset(narrowed.exceptions()) == to_multiset(EXCEPTIONS)


def test_reordered_copy_has_no_exceptions(any_size):
    reversed_df = table(SCHEMA, *reversed(EXPECTED))
    assert (
        Comparison(table(SCHEMA, *EXPECTED), reversed_df, "key").exceptions().isEmpty()
    )


def test_hot_key_on_both_sides_avoids_cartesian_product(spark):
    expected_df = spark.range(100_000).selectExpr("1 AS key", "id AS n")
    actual_df = expected_df.withColumn("n", F.greatest("n", F.lit(1)))
    exceptions_df = Comparison(expected_df, actual_df, "key").exceptions()
    assert to_multiset(exceptions_df.groupBy("expected_value").count()) == to_multiset(
        [("0", 100_000)]
    )


def test_different_types_are_compared_by_value(spark):
    expected_df = spark.sql(
        "SELECT 1 AS key, 5 AS n, -0.0D AS zero, double('NaN') AS nan, '007' AS code,"
        " array(1, NULL) AS list, map('k', 1) AS pairs, X'FF' AS raw"
    )
    actual_df = spark.sql(
        "SELECT 1L AS KEY, 5.00 AS N, 0.0D AS zero, double('NaN') AS nan, 7 AS code,"
        " array(NULL, 1) AS list, map('k', 1) AS pairs, X'FE' AS raw"
    )
    comparison = Comparison(expected_df, actual_df, "key")
    assert to_multiset(comparison.narrowed().exceptions().drop("key")) == to_multiset(
        [("code", "007", "7"), ("list", "[1,null]", "[null,1]"), ("raw", "FF", "FE")]
    )


def test_partially_null_composite_key_is_ignored():
    schema = "branch string, number string, `the value` string"
    expected_df = table(schema, ("1", "23", "x"), ("1", None, "x"), ("12", "3", "x"))
    actual_df = table(schema, ("1", "23", "y"), ("1", None, "y"), ("12", "3", "x"))
    exceptions_df = Comparison(
        expected_df, actual_df, ["branch", "number"]
    ).exceptions()
    assert to_multiset(exceptions_df) == to_multiset(
        [("1", "23", "the value", "x", "y")]
    )


def test_compares_key_only_tables():
    comparison = Comparison(table("key int", (1,), (2,)), table("key int", (2,)), "key")
    verdicts_df = comparison.verdicts().select("key", "verdict")
    assert dict(verdicts_df.collect()) == {1: "missing", 2: "match"}
    assert comparison.narrowed().exceptions().isEmpty()


def test_column_list_is_validated_and_not_mutated():
    df = table(SCHEMA)
    columns = ["key", "A", "a", "b"]
    assert Comparison(df, df, "key", columns, ignore="B").columns == ["a"]
    assert columns == ["key", "A", "a", "b"]
    with pytest.raises(SchemaError, match="the actual table has no column b"):
        Comparison(df, df.drop("b"), "key", columns)


def test_column_names_match_case_insensitively():
    expected_df = table("B int, a int, mine int")
    actual_df = table("A string, b int, yours int")
    assert common_columns(expected_df, actual_df) == ["B", "a"]
    presence_df = compare_schemas(expected_df, actual_df).select(
        "column_name", "presence"
    )
    assert dict(presence_df.collect()) == {
        "a": "retyped",
        "b": "common",
        "mine": "only_expected",
        "yours": "only_actual",
    }


def test_full_rows_are_compared_as_multisets(any_size):
    expected_keys = {row[0] for row in EXPECTED} - {None}
    before, after = (
        Counter(row for row in rows if row[0] in expected_keys)
        for rows in (EXPECTED, ACTUAL)
    )
    expected = [
        (*row, before[row], after[row]) for row in (before - after) + (after - before)
    ]
    assert to_multiset(
        find_changed_rows(table(SCHEMA, *EXPECTED), table(SCHEMA, *ACTUAL), "key")
    ) == to_multiset(expected)


def test_distinguishes_exact_duplicates_from_distinct_versions(any_size):
    rows = [(1, "a"), (2, None), (2, None), (3, "a"), (3, "b"), (3, "b"), (None, "a")]
    result_df = find_null_or_duplicate_keys(
        table("key int, value string", *rows), "key"
    )
    assert to_multiset(result_df) == to_multiset([(2, 2, 1), (3, 3, 2), (None, 1, 1)])
