"""Exact maximum inner product search using the threshold algorithm.

Candidates are sorted once per dimension. The sorted lists are scanned best-first, and each new
candidate is scored in full. The values at the current depth give an upper bound on the score of
any unseen candidate, and a query stops when that bound can't beat its k-th result.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.names import column
from mergeproof.operators.grouping import top_n_per_group
from mergeproof.settings import SHUFFLE_PARTITIONS
from mergeproof.sources.scratch import materialize

# Maximum number of vector components per candidate block. Query blocks hold a quarter of this.
BLOCK_VALUES = 1 << 21
# Smaller candidate blocks don't justify the overhead of a separate task.
_MIN_BLOCK_ROWS = 256
_SCORE_BATCH_SIZE = 1 << 20
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null unless all are finite."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors hold integers, so scores are exact, but are clamped to the int64 range. Ranks start at
    1, and ties go to the smaller id. ``skip_own`` excludes matches with the query's own id. Rows
    with a null id, vector or component are ignored, and duplicate ids keep only the greatest
    vector. Shorter vectors are zero-padded.

    Each pair of query and candidate blocks is searched within one task, so ``block_values`` bounds
    task memory. It does not affect the result.
    """
    query_df, num_queries, query_width = _prepare_vectors(
        queries, id_column, vector_column
    )
    candidate_df, num_candidates, candidate_width = _prepare_vectors(
        candidates, id_column, vector_column
    )
    width = max(query_width, candidate_width, 1)
    num_partitions = SHUFFLE_PARTITIONS.of(candidates)
    query_blocks = max(1, math.ceil(4 * num_queries * width / block_values))
    blocks_for_parallelism = min(
        num_partitions // query_blocks, num_candidates // _MIN_BLOCK_ROWS
    )
    candidate_blocks = max(
        1, math.ceil(num_candidates * width / block_values), blocks_for_parallelism
    )

    def group_by_tile(
        df: DataFrame,
        block_column: str,
        num_blocks: int,
        replica_column: str,
        num_replicas: int,
    ):
        bucketed_df = df.withColumn(
            block_column, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.repartition(num_partitions, "down", "across").groupBy(
            "down", "across"
        )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_block(
            tile_queries, tile_candidates.sort_by("id"), width, k, skip_own
        )

    tiles = group_by_tile(
        query_df, "down", query_blocks, "across", candidate_blocks
    ).cogroup(
        group_by_tile(candidate_df, "across", candidate_blocks, "down", query_blocks)
    )
    matches = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    top_matches = top_n_per_group(
        matches, "query_id", [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int]:
    """Materialize valid, deduplicated vectors and return them with their count and max length."""
    ids = column(id_column).cast("long")
    vectors = column(vector_column).cast("array<long>")
    vectors_df = df.select(ids.alias("id"), vectors.alias("vector"))
    valid_df = vectors_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    deduplicated_df = materialize(
        valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    )
    count, width = deduplicated_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return deduplicated_df, count, width or 0


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _select_exact_dtype(weights: np.ndarray, points: np.ndarray) -> type:
    """Return the fastest dtype that represents every ranking key exactly."""
    max_l1_norm = np.abs(weights, dtype=float).sum(axis=1).max()
    key_bound = (
        (max_l1_norm + 1) * (np.abs(points, dtype=float).max() + 1) * len(points)
    )
    return (
        np.float64 if key_bound < 2**52 else np.int64 if key_bound < 2**62 else object
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, width: int, k: int, skip_own: bool
) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), pa.array([], pa.int64()))
        )
    weights = _to_matrix(queries["vector"], width)
    points = _to_matrix(candidates["vector"], width)
    dtype = _select_exact_dtype(weights, points)
    rank_keys, _ = threshold_search(
        weights.astype(dtype), points.astype(dtype), k + skip_own
    )
    rank_keys = rank_keys if dtype is object else rank_keys.astype(np.int64)
    scores = np.clip(
        rank_keys.ravel() // len(points), _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)
    positions = len(points) - 1 - (rank_keys.ravel() % len(points)).astype(np.int64)
    matches = pa.table(
        {
            "query_id": np.repeat(queries["id"].to_numpy(), rank_keys.shape[1]),
            "vec_id": candidates["id"].to_numpy()[positions],
            "score": scores,
        }
    )
    return (
        matches.filter(pc.not_equal(matches["query_id"], matches["vec_id"]))
        if skip_own
        else matches
    )


def threshold_search(
    weights: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, int]:
    """Return the top ``k`` ranking keys per row of ``weights`` and the number of scores computed.

    For ``n`` points, a ranking key is ``score * n + (n - 1 - index)``, so the earlier point wins a
    tie. All queries scan the sorted lists in lockstep and share the candidates they find.
    """
    num_points = len(points)
    sorted_indices = np.argsort(points, axis=0, kind="stable")
    dimensions = np.arange(points.shape[1])
    positive_weights = np.maximum(weights, 0)
    negative_weights = np.minimum(weights, 0)

    def compute_rank_keys(
        query_indices: np.ndarray, point_indices: np.ndarray
    ) -> np.ndarray:
        return weights[query_indices] @ points[point_indices].T * num_points + (
            num_points - 1 - point_indices
        ).astype(points.dtype)

    active_queries = np.arange(len(weights))
    seen = np.arange(num_points) < k
    top_keys = compute_rank_keys(active_queries, np.flatnonzero(seen))
    num_scored = top_keys.size
    for start, depth in _iter_scan_ranges(num_points):
        if not len(active_queries) or seen.all():
            break
        high = sorted_indices[::-1][
            start:depth, (positive_weights[active_queries] != 0).any(axis=0)
        ]
        low = sorted_indices[
            start:depth, (negative_weights[active_queries] != 0).any(axis=0)
        ]
        new_indices = np.union1d(high[~seen[high]], low[~seen[low]])
        seen[new_indices] = True
        num_scored += len(active_queries) * len(new_indices)
        batch_size = max(k, _SCORE_BATCH_SIZE // len(active_queries))
        for offset in range(0, len(new_indices), batch_size):
            merged_keys = np.hstack(
                [
                    top_keys[active_queries],
                    compute_rank_keys(
                        active_queries, new_indices[offset : offset + batch_size]
                    ),
                ]
            )
            top_keys[active_queries] = np.partition(merged_keys, -k, axis=1)[:, -k:]
        threshold = (
            positive_weights[active_queries]
            @ points[sorted_indices[-depth], dimensions]
        )
        threshold += (
            negative_weights[active_queries]
            @ points[sorted_indices[depth - 1], dimensions]
        )
        upper_bound = threshold * num_points + (num_points - 1 - int(seen.argmin()))
        active_queries = active_queries[
            upper_bound > top_keys[active_queries].min(axis=1)
        ]
    return top_keys, num_scored


def _iter_scan_ranges(num_points: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` scan ranges. Depth grows by about 1.5x to limit the step count."""
    start = 0
    while start < num_points:
        depth = min(num_points, start + start // 2 + 1)
        yield start, depth
        start = depth
