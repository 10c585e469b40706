"""Tests for replacing codes and keys using mapping tables."""

import pytest

from mergeproof.errors import SchemaError
from mergeproof.operators import mapping
from tests.support import to_multiset, table


@pytest.fixture
def sheet():
    chained = [("A", "B"), ("B", "C")]
    conflicting = [("D", "Z"), ("D", "Y"), ("D", None), ("D", "Y")]
    return table(
        "old string, new string", *chained, *conflicting, ("E", None), (None, "N")
    )


@pytest.fixture
def codes():
    return table(
        "was string, code string", *[(code, code) for code in [*"ABDEa", None]]
    )


def test_mapped_values_are_replaced_once(codes, sheet, any_size):
    mapped_df = mapping.map_values(codes, "code", sheet)
    expected = {"A": "B", "B": "C", "D": "Y", "E": None, "a": "a", None: None}
    assert to_multiset(mapped_df) == to_multiset(expected.items())


def test_renumber_falls_back_to_original_key(codes, sheet):
    expected = {"A": "B", "B": "C", "D": "Y", "E": "E", "a": "a", None: None}
    assert to_multiset(mapping.renumber(codes, "code", sheet)) == to_multiset(
        expected.items()
    )


def test_maps_multiple_columns_with_colliding_or_dotted_names(sheet):
    df = table("new string, `a.b` string, old string", ("A", "B", "D"))
    mapped_df = mapping.map_values(
        df, df.columns, sheet.select("new", "old"), "old", "new"
    )
    assert mapped_df.columns == df.columns
    assert mapped_df.first() == ("B", "C", "Y")


def test_large_integers_are_matched_exactly():
    df = table("n bigint", (2**53,), (2**53 + 1,))
    mapped_df = mapping.map_values(df, "n", table("old bigint, new bigint", (2**53, 1)))
    assert to_multiset(mapped_df) == to_multiset([(1,), (2**53 + 1,)])


def test_maps_numeric_column_with_string_mapping_table():
    mapping_df = table(
        "old string, new string", ("7", "seven"), ("008", "eight"), ("n/a", "none")
    )
    mapped_df = mapping.map_values(table("n int", (7,), (8,)), "n", mapping_df)
    assert to_multiset(mapped_df) == to_multiset([("seven",), ("8",)])


def test_unknown_column_raises(codes, sheet):
    with pytest.raises(SchemaError, match="country"):
        mapping.map_values(codes, "country", sheet)


def test_overrides_do_not_chain(codes):
    result_df = mapping.override_values(codes, "code", {"A": "B", "B": None})
    assert to_multiset(result_df.filter("NOT was <=> code")) == to_multiset(
        [("A", "B"), ("B", None)]
    )


def test_lookup_returns_null_for_unmatched_rows(any_size):
    entries = ("S", "I", "NEW2"), ("S", "I", "NEW1"), ("S", None, "NEVER")
    products_df = table("source string, owner string, target string", *entries)
    df = table("product string, owner string", ("S", "I"), ("S", "C"), ("S", None))
    join_keys = {"product": "source", "owner": "owner"}
    result_df = mapping.look_up(df, {"product": "target"}, products_df, join_keys)
    assert to_multiset(result_df) == to_multiset(
        [("NEW1", "I"), (None, "C"), (None, None)]
    )


def test_exact_duplicates_are_not_conflicts(sheet):
    conflicts_df = mapping.find_lookup_conflicts(sheet.union(sheet), "old", "new")
    assert to_multiset(conflicts_df) == to_multiset([("D", 8, 3, "Y")])
