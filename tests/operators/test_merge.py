"""Tests for upserting corrections into a table with null and duplicate keys."""

from mergeproof.operators.merge import ACTION_COLUMN, Merge
from tests.support import to_multiset, table

SCHEMA = "key int, value string"
SOURCE_ROWS = [(1, "a"), (2, None), (2, None), (3, "new"), (4, "a"), (5, "a"), (5, "a")]
AMBIGUOUS_ROWS = [(6, "a"), (6, None), (8, "a"), (8, "b"), (None, "a")]
TARGET_ROWS = [
    (1, "a"),
    (2, None),
    (3, "old"),
    (4, "a"),
    (4, "a"),
    (6, "x"),
    (6, "x"),
    (7, "x"),
]


def merge_into(target_df):
    return Merge(target_df, table(SCHEMA, *SOURCE_ROWS, *AMBIGUOUS_ROWS), "key")


def test_assigns_merge_action_to_each_key(any_size):
    merge = merge_into(table(SCHEMA, *TARGET_ROWS, (None, "x")))
    assert to_multiset(merge.merged()) == to_multiset(
        [
            (1, "a", "unchanged"),
            (2, None, "unchanged"),
            (3, "new", "updated"),
            (4, "a", "updated"),
            (5, "a", "inserted"),
            (6, "x", "held"),
            (6, "x", "held"),
            (7, "x", "surplus"),
            (None, "x", "surplus"),
        ]
    )
    assert to_multiset(merge.rejected()) == to_multiset(
        (key, value, "conflict" if key else "no_key") for key, value in AMBIGUOUS_ROWS
    )


def test_merge_is_idempotent():
    first_result = to_multiset(
        merge_into(table(SCHEMA, *TARGET_ROWS)).merged().drop(ACTION_COLUMN)
    )
    second_result = (
        merge_into(table(SCHEMA, *first_result.elements())).merged().collect()
    )
    assert to_multiset(row[:2] for row in second_result) == first_result
    assert {row[ACTION_COLUMN] for row in second_result} == {
        "unchanged",
        "held",
        "surplus",
    }
