"""Tests for the cleansing operators that disambiguate, truncate and sanitize values."""

from mergeproof.operators import cleanse
from tests.support import to_multiset, table


def test_characters_are_stripped_literally():
    df = table("text string", ("<a>~b;^c.]",), ("^^",), (None,))
    stripped_df = cleanse.strip_characters(df, "text", "<>~;^")
    assert to_multiset(stripped_df) == to_multiset([("abc.]",), ("",), (None,)])


def test_null_source_is_not_suffixed():
    result_df = cleanse.fill_with_suffixed(
        table("n string", ("7",), (None,)), "ref", "n", "_old"
    )
    assert to_multiset(result_df) == to_multiset([("7", "7_old"), (None, None)])


def test_merge_lines_truncates_only_when_first_line_is_not_null():
    cases = [
        ("ab", "c", "ab-c"),
        ("😀😀😀", "long", "😀😀😀-l"),
        ("too long", None, "too l"),
        ("", "c", "-c"),
        (None, "not cut", "-not cut"),
        (None, None, None),
    ]
    df = table("first string, second string, wanted string", *cases)
    merged_df = cleanse.merge_lines(df, "first", "second", "-", 5)
    assert [row.first for row in merged_df.collect()] == [
        expected for *_, expected in cases
    ]


def test_duplicate_names_are_suffixed_with_key(any_size):
    names = [("SHARED", "1"), ("SHARED", "2"), ("SHARED", None), ("shared", "3")]
    df = table("name string, key string", *names, (None, "4"), (None, "5"))
    result_df = cleanse.disambiguate(df, "name", "key", "_", 3)
    assert dict(result_df.select("key", "name").collect()) == {
        "1": "SHA_1",
        "2": "SHA_2",
        None: "SHA",
        "3": "shared",
        "4": None,
        "5": None,
    }


def test_composite_duplicates_must_match_on_every_column(any_size):
    unchanged_rows = [("AB", "C"), ("A", "BC"), ("X", None), ("X", None)]
    df = table("kind string, number string", *unchanged_rows, ("P", "1"), ("P", "1"))
    assert to_multiset(cleanse.blank_repeated(df, df.columns)) == to_multiset(
        [*unchanged_rows, *[(None, None)] * 2]
    )
    assert to_multiset(cleanse.find_duplicate_values(df, df.columns)) == to_multiset(
        [("P", "1", 2)]
    )
