"""Joins that handle data skew, where one key accounts for a large fraction of the rows.

A table is broadcast only after its size is checked. Above the threshold both sides are shuffled,
and hot keys are salted across many tasks. Adaptive query execution is not enough here: it
doesn't split a skewed join whose other side comes directly from an aggregation.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mergeproof.functions.conditions import all_not_null
from mergeproof.functions.names import (
    Names,
    quote_identifiers,
    as_list,
    column_types,
    quote_identifier,
    require_columns,
    build_select_list,
)
from mergeproof.functions.types import cast_sql, common_type
from mergeproof.operators.grouping import count_by_key
from mergeproof.settings import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    SHUFFLE_PARTITIONS,
)
from mergeproof.sources.layout import (
    row_position_hash,
    estimate_source_bytes,
    count_source_rows,
)
from mergeproof.sources.literals import create_literal_df
from mergeproof.sources.scratch import materialize

# Below this fraction of the broadcast threshold, a row count isn't worth the extra Spark job.
_TINY_TABLE_FRACTION = 1 / 16
# Expected number of sampled rows for a key at the hot key threshold. Sets the sample fraction.
_SAMPLE_HITS = 100
# Only the most frequent keys are salted; any other key has less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
# Salt buckets for a key at the hot key threshold; more frequent keys get proportionally more.
# This keeps the replicated lookup rows a tiny fraction of the joined rows.
_SALT_BUCKETS_AT_LIMIT = 16


def fits_broadcast_threshold(frame: DataFrame) -> bool:
    """Return whether the source files of ``frame`` are within the broadcast byte threshold."""
    return estimate_source_bytes(frame) <= BROADCAST_BYTES.of(frame)


def can_broadcast(frame: DataFrame) -> bool:
    """Return whether ``frame`` is small enough to broadcast, by both bytes and row count.

    File size alone is not enough, because a compressed key can take less than a byte.
    """
    size_bytes = estimate_source_bytes(frame)
    threshold = BROADCAST_BYTES.of(frame)
    if size_bytes > threshold:
        return False
    return size_bytes <= threshold * _TINY_TABLE_FRACTION or count_source_rows(
        frame
    ) <= BROADCAST_ROWS.of(frame)


def measured(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to get a reliable size estimate, unless it is already small.

    Intended for small results derived from large tables, so that they can still be broadcast.
    """
    return frame if fits_broadcast_threshold(frame) else materialize(frame)


def _join_key_sql(
    frame: DataFrame, other: DataFrame, on: Names, aliases: Names = ()
) -> list[str]:
    """Return SQL that casts the join key of ``frame`` to its common types with ``other``.

    ``aliases`` are the names that the key columns will have when the SQL is evaluated.
    """
    frame_types = column_types(frame)
    other_types = column_types(other)
    key_exprs = []
    for name, alias in zip(as_list(on), as_list(aliases or on), strict=True):
        dtype = frame_types[name.lower()]
        key_exprs.append(
            cast_sql(
                quote_identifier(alias),
                dtype,
                common_type(dtype, other_types[name.lower()]),
            )
        )
    return key_exprs


def _hash_key(key_exprs: list[str]) -> Column:
    return F.expr(f"xxhash64({', '.join(key_exprs)})")


def _equi_join_condition(left: list[str], right: list[str]) -> Column:
    return F.expr(" AND ".join(map("{} = {}".format, left, right)))


def _max_salt_buckets(frame: DataFrame) -> int:
    """Return the maximum salt buckets per key: enough to hash evenly across shuffle partitions."""
    return 4 * SHUFFLE_PARTITIONS.of(frame)


def _find_hot_keys(df: DataFrame, key_exprs: list[str]) -> list[Row]:
    """Return the hash and salt bucket count of each key with too many rows for one task.

    Sampling is sufficient: a misclassified key slows down a task but doesn't affect the result.
    """
    threshold = HOT_KEY_ROWS.of(df)
    sample_hits = min(threshold, _SAMPLE_HITS)
    sample_df = df.select(_hash_key(key_exprs).alias("key_hash")).sample(
        sample_hits / threshold, seed=0
    )
    hot_keys_df = (
        sample_df.groupBy("key_hash").count().filter(F.col("count") > sample_hits)
    )
    top_keys_df = hot_keys_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS)
    num_buckets = F.least(
        F.ceil(F.col("count") * _SALT_BUCKETS_AT_LIMIT / sample_hits),
        F.lit(_max_salt_buckets(df)),
    )
    return top_keys_df.select("key_hash", num_buckets).collect()


def _add_salt(
    frame: DataFrame, key_exprs: list[str], hot_keys: list[Row], salt_sql: str
) -> DataFrame:
    """Add the column defined by ``salt_sql``, which can use the key's bucket count ``_shares``."""
    bucket_counts_df = F.broadcast(
        create_literal_df(frame.sparkSession, hot_keys, "_hot_hash bigint, _shares int")
    )
    joined_df = frame.join(
        bucket_counts_df, _hash_key(key_exprs) == F.col("_hot_hash"), "left"
    ).fillna(1, "_shares")
    return joined_df.selectExpr(*quote_identifiers(frame.columns), salt_sql)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Names,
    how: str = "left",
    assign: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key. Null keys never match.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. The columns of ``df`` keep their order
    and are followed by the non-key lookup columns. With ``assign``, the lookup columns are omitted
    and the columns it names are overwritten or added, each from SQL evaluated on the joined row.
    """
    aliases = {name: f"_key{i}" for i, name in enumerate(as_list(on))}
    left_key = _join_key_sql(df, lookup_df, on)
    right_key = _join_key_sql(lookup_df, df, on, aliases.values())
    joined_df = _adaptive_join(
        df, lookup_df.withColumnsRenamed(aliases), left_key, right_key, how
    )
    if assign is None:
        return joined_df.drop(*aliases.values(), "_row_share", "_share")
    return joined_df.selectExpr(*build_select_list(df.columns, assign))


def _adaptive_join(
    df: DataFrame,
    lookup_df: DataFrame,
    left_key: list[str],
    right_key: list[str],
    how: str,
) -> DataFrame:
    """Join using the cheapest strategy that the sizes of both sides allow."""
    if can_broadcast(lookup_df):
        return df.join(
            F.broadcast(lookup_df), _equi_join_condition(left_key, right_key), how
        )
    within_byte_threshold = fits_broadcast_threshold(lookup_df)
    if can_broadcast(df):
        # The left side has few keys, so prefilter the lookup table to avoid shuffling all of it.
        filter_cols = [f"_asked{i}" for i in range(len(left_key))]
        filter_keys_df = F.broadcast(
            df.selectExpr(*left_key).toDF(*filter_cols).distinct()
        )
        lookup_df = lookup_df.join(
            filter_keys_df, _equi_join_condition(right_key, filter_cols), "semi"
        )
    elif hot_keys := _find_hot_keys(df, left_key):
        # Salt by input partition ID: unlike a hash of the values it separates identical rows,
        # and unlike a random number it stays the same when a task is retried.
        df = _add_salt(
            df, left_key, hot_keys, "spark_partition_id() % _shares AS _row_share"
        )
        lookup_df = _add_salt(
            lookup_df,
            right_key,
            hot_keys,
            "explode(sequence(0, _shares - 1)) AS _share",
        )
        left_key, right_key = [*left_key, "_row_share"], [*right_key, "_share"]
    if within_byte_threshold:
        # Force a sort-merge join: Spark checks only bytes and would broadcast too many rows.
        lookup_df = lookup_df.hint("merge")
    return df.join(lookup_df, _equi_join_condition(left_key, right_key), how)


def _distinct_keys(df: DataFrame, keys_df: DataFrame, on: Names) -> DataFrame:
    require_columns(df.columns, on)
    require_columns(keys_df.columns, on, "the key list")
    return keys_df.selectExpr(*quote_identifiers(on)).distinct()


def keep_matching(df: DataFrame, keys_df: DataFrame, on: Names) -> DataFrame:
    """Return the rows whose key is in ``keys_df`` (semi join). Null-key rows are dropped."""
    return join_lookup(df, _distinct_keys(df, keys_df, on), on, "semi")


def drop_matching(df: DataFrame, keys_df: DataFrame, on: Names) -> DataFrame:
    """Return the rows whose key is not in ``keys_df`` (anti join). Null-key rows are kept."""
    return join_lookup(df, _distinct_keys(df, keys_df, on), on, "anti")


def flag_matching(
    df: DataFrame, keys_df: DataFrame, on: Names, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's key is in ``keys_df``."""
    lookup_df = _distinct_keys(df, keys_df, on).selectExpr("*", "TRUE AS _listed")
    return join_lookup(df, lookup_df, on, assign={flag_col: "_listed IS NOT NULL"})


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, on: Names) -> DataFrame:
    """Return a superset of the rows whose key is in ``keys_df``, using null-safe matching.

    This reduces the input to a later shuffle. It never shuffles ``df`` itself, so all rows are
    kept if there are too many keys to broadcast.
    """
    hashes_df = keys_df.select(
        _hash_key(_join_key_sql(keys_df, df, on)).alias("_kept")
    ).distinct()
    if not can_broadcast(hashes_df):
        return df
    return df.join(
        F.broadcast(hashes_df),
        _hash_key(_join_key_sql(df, keys_df, on)) == F.col("_kept"),
        "semi",
    )


def join_many(left: DataFrame, right: DataFrame, on: Names) -> DataFrame:
    """Perform a many-to-many inner join, returning one row per matching pair.

    Hot keys are salted on both sides, forming a grid of bucket pairs distributed across tasks.
    """
    key = as_list(on)
    left, right = measured(left), measured(right)
    threshold = HOT_KEY_ROWS.of(left)
    key_counts_df = count_by_key(key, _left_rows=left, _right_rows=right).filter(
        all_not_null(key)
    )
    hot_keys_df = key_counts_df.filter(
        F.col("_left_rows").cast("double") * F.col("_right_rows") > threshold
    )
    if hot_keys_df.isEmpty():
        return left.join(right, key)

    def get_bucket_count(count_col: str) -> Column:
        return F.least(
            F.ceil(F.col(count_col) / math.isqrt(threshold)),
            F.lit(_max_salt_buckets(left)),
        )

    bucket_counts_df = hot_keys_df.withColumns(
        {
            "_across": get_bucket_count("_left_rows"),
            "_down": get_bucket_count("_right_rows"),
        }
    )
    bucket_counts_df = materialize(bucket_counts_df.drop("_left_rows", "_right_rows"))
    left_salted_df = _salt_and_replicate(
        left, bucket_counts_df, key, own="_across", other="_down"
    )
    right_salted_df = _salt_and_replicate(
        right, bucket_counts_df, key, own="_down", other="_across"
    )
    return left_salted_df.join(right_salted_df, [*key, "_across", "_down"]).drop(
        "_across", "_down"
    )


def _salt_and_replicate(
    df: DataFrame, bucket_counts_df: DataFrame, key: list[str], own: str, other: str
) -> DataFrame:
    """Assign each row one salt value in column ``own`` and replicate it for each in ``other``."""
    joined_df = join_lookup(
        materialize(df).withColumn("_place", row_position_hash()), bucket_counts_df, key
    )
    joined_df = joined_df.fillna(1, [own, other])
    salted_df = joined_df.withColumn(own, F.pmod("_place", F.col(own))).drop("_place")
    replicated_df = salted_df.withColumn(
        other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))
    )
    # Set the partition count explicitly, or AQE would coalesce the small input partitions.
    return replicated_df.repartition(
        _max_salt_buckets(df), *quote_identifiers(key), "_across", "_down"
    )
