"""Tests for the column fill operators."""

from decimal import Decimal

import pytest

from mergeproof.errors import SchemaError
from mergeproof.operators import fill
from tests.support import to_multiset, table


@pytest.fixture
def rows():
    values = ("a", None, "x"), (None, "", "y"), ("c", "d", None)
    return table("one string, two string, source string", *values)


@pytest.mark.parametrize(
    "operator, argument, result",
    [
        (fill.fill_with_column, "source", [("x", "x"), ("y", "y"), (None, None)]),
        (fill.fill_nulls_with_column, "source", [("a", "x"), ("y", ""), ("c", "d")]),
        (
            fill.fill_not_nulls_with_column,
            "source",
            [("x", None), (None, "y"), (None, None)],
        ),
        (fill.fill_with_value, "0", [("0", "0")] * 3),
        (fill.fill_nulls_with_value, "0", [("a", "0"), ("0", ""), ("c", "d")]),
    ],
)
def test_accepts_single_column_or_column_list(rows, operator, argument, result):
    single_call_df = operator(rows, ["one", "two"], argument)
    chained_df = operator(operator(rows, "one", argument), "two", argument)
    assert single_call_df.columns == rows.columns
    assert (
        to_multiset(single_call_df.drop("source"))
        == to_multiset(chained_df.drop("source"))
        == to_multiset(result)
    )


def test_adds_missing_column(rows):
    assert fill.fill_with_value(rows, "new", 1).columns == [*rows.columns, "new"]


def test_fill_with_nulls_casts_to_string_unless_keep_type_is_set():
    df = table("day date", ("2024-03-09",))
    assert fill.fill_with_nulls(df, "day").dtypes == [("day", "string")]
    assert fill.fill_with_nulls(df, "day", keep_type=True).dtypes == [("day", "date")]
    assert fill.fill_with_nulls(df, "day").first() == (None,)


def test_fill_defaults_preserves_column_types():
    df = table("`a b` decimal(18,2), n int, flag string", (None, None, None))
    filled_df = fill.fill_defaults(df, {"a b": 0, "n": "7", "flag": "N"})
    assert filled_df.dtypes == df.dtypes
    assert filled_df.first() == (Decimal("0.00"), 7, "N")


def test_default_for_unknown_column_raises(rows):
    with pytest.raises(SchemaError, match="three"):
        fill.fill_defaults(rows, {"three": "N"})
