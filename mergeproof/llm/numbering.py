"""Distributed row numbering that avoids sorting a whole group in a single task.

Each group is split into buckets. Buckets are numbered independently, then offset by the total row
count of the preceding buckets.
"""

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeproof.operators.joins import join_lookup
from mergeproof.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from mergeproof.sources.layout import row_position_hash
from mergeproof.sources.literals import create_literal_df
from mergeproof.sources.scratch import materialize

# Enough buckets per shuffle partition for hash partitioning to distribute them evenly.
_BUCKETS_PER_TASK = 8


def long_array(values: Sequence[int]) -> Column:
    """Return ``values`` as an array that is a single constant in the query plan, at any length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def group_sizes(df: DataFrame, group_column: str) -> dict[int, int]:
    """Collect the row count of each group. ``group_column`` must have low cardinality."""
    return dict(df.groupBy(group_column).count().collect())


def with_row_index(df: DataFrame, sort_key: Column, index_column: str) -> DataFrame:
    """Add a zero-based ``index_column`` ordered by ``sort_key``, which must be unique."""
    partitioned = df.repartitionByRange(sort_key).withColumn(
        "_slice", F.spark_partition_id()
    )
    bucketed = materialize(partitioned.withColumn("_group", F.lit(0)))
    numbered = _assign_row_numbers(bucketed, _count_bucket_rows(bucketed), sort_key)
    return numbered.select(*df.columns, F.col("_number").alias(index_column))


def assign_by_quota(
    df: DataFrame,
    group_column: str,
    hash_column: str,
    quotas: Iterable[tuple],
    payload_schema: str,
) -> DataFrame:
    """Assign the rows of each group to fixed-size quotas.

    ``group_column`` holds small non-negative integers, and ``hash_column`` determines the
    assignment order. Each quota is a ``(group, size, *payload)`` tuple whose payload matches
    ``payload_schema``. A group's quota sizes must sum to its row count. Each row gets its quota's
    payload columns and ``place``, its zero-based position within the quota.
    """
    sizes, ranges = Counter(), []
    for group_id, size, *payload in quotas:
        ranges.append((group_id, sizes[group_id], sizes[group_id] + size, *payload))
        sizes[group_id] += size
    schema = f"_lot_group int, _first bigint, _end bigint, {payload_schema}"
    quota_df = F.broadcast(create_literal_df(df.sparkSession, ranges, schema))
    bucketed = df.withColumns(
        {
            "_group": F.col(group_column),
            "_slice": _slice(df, group_column, hash_column, sizes),
        }
    )
    numbered = _assign_row_numbers(*_split_skewed_buckets(bucketed), F.col(hash_column))
    join_condition = F.expr(
        "_group = _lot_group AND _number >= _first AND _number < _end"
    )
    position = (F.col("_number") - F.col("_first")).alias("place")
    return numbered.join(quota_df, join_condition).select(
        *df.columns, *quota_df.columns[3:], position
    )


def _slice(
    df: DataFrame, group_column: str, hash_column: str, sizes: Counter
) -> Column:
    """Return each row's bucket id. A group's bucket count is proportional to its size."""
    balanced_size = sizes.total() // (_BUCKETS_PER_TASK * SHUFFLE_PARTITIONS.of(df))
    bucket_size = max(1, min(balanced_size, HOT_KEY_ROWS.of(df) // 2))
    bucket_counts = [
        math.ceil(sizes[i] / bucket_size) or 1 for i in range(max(sizes, default=0) + 1)
    ]
    return F.pmod(hash_column, F.get(long_array(bucket_counts), F.col(group_column)))


def _count_bucket_rows(bucketed: DataFrame) -> DataFrame:
    return bucketed.groupBy("_group", "_slice").agg(F.count("*").alias("_size"))


def _split_skewed_buckets(bucketed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt oversized buckets, and return the rows and the resulting bucket sizes.

    Only duplicate hashes cause skew, so the salt is derived from each row's storage position.
    """
    limit = HOT_KEY_ROWS.of(bucketed)
    sizes = materialize(_count_bucket_rows(bucketed))
    skewed = sizes.filter(F.col("_size") > limit)
    if skewed.isEmpty():
        return bucketed, sizes
    with_position = materialize(bucketed).withColumn("_place", row_position_hash())
    joined = join_lookup(with_position, materialize(skewed), ["_group", "_slice"])
    salt = F.coalesce(F.pmod("_place", F.ceil(F.col("_size") / limit)), F.lit(0))
    salted = joined.withColumn("_slice", F.col("_slice") + F.shiftleft(salt, 32))
    return salted, _count_bucket_rows(salted)


def _assign_row_numbers(
    bucketed: DataFrame, sizes: DataFrame, sort_key: Column
) -> DataFrame:
    running_total = F.sum("_size").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets = sizes.select(
        "_group", "_slice", (running_total - F.col("_size")).alias("_start")
    )
    rank = F.row_number().over(Window.partitionBy("_group", "_slice").orderBy(sort_key))
    ranked = bucketed.withColumn("_rank", rank)
    # The rows are already partitioned by bucket, so this join doesn't shuffle them again.
    joined = ranked.join(offsets.hint("shuffle_hash"), ["_group", "_slice"])
    return joined.withColumn("_number", F.col("_start") + F.col("_rank") - 1)
