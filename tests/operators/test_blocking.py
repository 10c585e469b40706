"""Tests for fuzzy matching with blocking, checked against an all-pairs comparison."""

import random

import pytest

from mergeproof.operators.blocking import find_similar_texts
from mergeproof.settings import BLOCK_PAIRS
from tests.brute_force import edit_distance
from tests.support import to_multiset, configured, table


def random_texts(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(8))) for _ in range(60)]
    return [(rng.choice([1, 1, 1, 2]), text) for text in texts]


@pytest.mark.parametrize("block_pairs", [10_000, 12], ids=["sparse", "crowded"])
def test_finds_all_similar_pairs(spark, block_pairs):
    left, right = random_texts(1), random_texts(2)
    expected = {
        (left_day, left_text, right_text, edit_distance(left_text, right_text))
        for left_day, left_text in left
        for right_day, right_text in right
        if left_day == right_day and edit_distance(left_text, right_text) <= 2
    }
    input_dfs = [
        table("day int, name string", *rows, (None, "a"), (1, None))
        for rows in (left, right)
    ]
    with configured(spark, {BLOCK_PAIRS: block_pairs}):
        assert to_multiset(
            find_similar_texts(*input_dfs, "day", "name", 2)
        ) == to_multiset(expected)
