"""Tests for tagging merged rows with their origin."""

import pytest

from mergeproof.errors import SchemaError
from mergeproof.operators.split import explode_origins, tag_origin
from tests.support import to_multiset, table


def keys(*values):
    return table("key string", *zip(values))


def test_tags_each_row_with_exactly_one_origin(any_size):
    merged_df = keys("1", "1", "01", "1 ", None)
    tagged_df = tag_origin(merged_df, keys("1", "1", None, "9"), "key", "old", "new")
    assert to_multiset(tagged_df) == to_multiset(
        [*[("1", "old")] * 2, ("01", "new"), ("1 ", "new"), (None, "new")]
    )


def test_composite_key_must_match_on_every_column():
    schema = "a string, b string"
    merged_df = table(schema, ("1", "23"), ("12", "3"), ("1", None))
    tagged_df = tag_origin(
        merged_df, table(schema, ("1", "23"), ("1", None)), ["a", "b"], "old", "new"
    )
    assert to_multiset(tagged_df.filter("origin = 'old'")) == to_multiset(
        [("1", "23", "old")]
    )


def test_explode_origins_handles_overlapping_and_unmatched_keys(any_size):
    keys_by_origin = {"left": keys("1", "2", "2", None), "right": keys("2", "3")}
    exploded_df = explode_origins(
        keys("1", "2", "3", "3", "4", None), keys_by_origin, "key"
    )
    assert to_multiset(exploded_df) == to_multiset(
        [("1", "left"), ("2", "left"), ("2", "right"), *[("3", "right")] * 2]
    )


def test_existing_origin_column_raises():
    with pytest.raises(SchemaError, match="already has"):
        tag_origin(table("key string, Origin string"), keys(), "key", "old", "new")
