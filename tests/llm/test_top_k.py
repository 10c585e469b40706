"""Tests for the top-k threshold algorithm, checked against brute-force scoring."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mergeproof.llm.queries import nearest_vectors
from mergeproof.llm.queries_sql import NEAREST_VECTORS_SQL
from mergeproof.llm.top_k import quantize, threshold_search, top_k
from tests.llm.support import assert_matches_duckdb, with_colliding_columns
from tests.support import to_multiset, table

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def reference_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query_vector in vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query_vector, v))
            for vec_id, v in vectors.items()
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_nearest_vectors_matches_duckdb(spark, corpus_dir):
    assert_matches_duckdb(
        nearest_vectors(spark, corpus_dir), corpus_dir, NEAREST_VECTORS_SQL
    )


@pytest.mark.parametrize("block_values", [60, 1 << 21])
def test_breaks_ties_by_smallest_id_for_any_block_size(block_values):
    rng = random.Random(1)
    vectors = {n - 30: [rng.randint(-2, 2) for _ in range(3)] for n in range(90)}
    df = with_colliding_columns(table(VECTORS_SCHEMA, *vectors.items()), "id", "score")
    assert to_multiset(top_k(df, df, 7, block_values=block_values)) == to_multiset(
        reference_top_k(vectors, 7)
    )


@pytest.mark.parametrize("size", [2**26, 2**30])
def test_scores_are_exact_beyond_float_precision(size):
    vectors = {n: [size + n % 3, size - n % 2, -size + n] for n in range(12)}
    df = table(VECTORS_SCHEMA, *vectors.items())
    assert to_multiset(top_k(df, df, 4)) == to_multiset(reference_top_k(vectors, 4))


def test_overflowing_scores_are_clamped_to_int64():
    extreme_df = table(
        "vec_id long, embedding array<float>", (1, [1e30]), (2, [-1e12]), (3, [1 / 64])
    )
    quantized_df = extreme_df.withColumn("embedding", quantize(F.col("embedding"), 64))
    result_df = top_k(quantized_df.filter("vec_id = 1"), quantized_df, 2)
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 3, 2**63 - 1), (1, 2, 2, -(2**63))]
    )


def test_skips_invalid_and_duplicate_rows_and_pads_short_vectors():
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [5, 5]}
    skipped_rows = [(None, [9, 9]), (5, None), (6, [9, None]), (4, [5, 5]), (4, [0, 7])]
    df = table(VECTORS_SCHEMA, *valid_vectors.items(), *skipped_rows)
    assert to_multiset(top_k(df, df, 20)) == to_multiset(
        reference_top_k(valid_vectors, 20)
    )


def test_supports_self_matches_and_empty_inputs():
    df = table(VECTORS_SCHEMA, (1, [2]), (2, [1]))
    empty_df = table(VECTORS_SCHEMA)
    assert to_multiset(top_k(df, df, 1, skip_own=False)) == to_multiset(
        [(1, 1, 1, 4), (2, 1, 1, 2)]
    )
    assert top_k(df, empty_df, 3).isEmpty() and top_k(empty_df, df, 3).isEmpty()


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(0)
    points = rng.integers(-999, 999, (20_000, 3))
    weights = rng.integers(-9, 9, (50, 3))
    encoded_scores, num_scored = threshold_search(weights, points, 5)
    assert (
        np.sort(encoded_scores // len(points)) == np.sort(weights @ points.T)[:, -5:]
    ).all()
    assert num_scored < 0.35 * len(points) * len(weights)


def test_early_termination_preserves_tie_breaking():
    rng = np.random.default_rng(1)
    for _ in range(300):
        num_points = rng.integers(1, 60)
        num_dims = rng.integers(1, 4)
        k = rng.integers(1, 6)
        points = rng.integers(-2, 3, (num_points, num_dims))
        weights = rng.integers(-1, 2, (2, num_dims))
        encoded_scores = weights @ points.T * num_points + np.arange(num_points)[::-1]
        assert (
            np.sort(threshold_search(weights, points, k)[0])
            == np.sort(encoded_scores)[:, -k:]
        ).all()
