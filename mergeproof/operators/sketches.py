"""Approximate statistics from sketches: fixed-size summaries that are shuffled instead of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeproof.functions.conditions import all_not_null
from mergeproof.functions.names import (
    Names,
    quote_identifiers,
    column,
    quote_identifier,
)
from mergeproof.operators.grouping import union_with_labels
from mergeproof.operators.joins import join_lookup, measured
from mergeproof.operators.profile import unpivot_as_strings
from mergeproof.settings import SHUFFLE_PARTITIONS
from mergeproof.sources.literals import create_literal_df

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14
# Keys are sharded across this many sketches; the sum of their estimates has an error of 0.1%.
_KEY_SHARDS = 64
# A KLL sketch of this size has a rank error below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384


def _merge_bucket(df: DataFrame) -> Column:
    """Return the bucket for a partial sketch merge, so no single task receives every sketch."""
    return F.spark_partition_id() % SHUFFLE_PARTITIONS.of(df)


def estimate_union_cardinalities(
    dfs: Mapping[str, DataFrame], key: Names, unions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the number of distinct non-null keys in each union of named DataFrames.

    Returns one row with a column per entry of ``unions``.
    """
    key_hash = F.xxhash64(*quote_identifiers(key)).alias("key_hash")
    hashed_dfs = {
        name: df.filter(all_not_null(key)).select(key_hash) for name, df in dfs.items()
    }
    shard = F.pmod("key_hash", F.lit(_KEY_SHARDS)).alias("shard")
    sketch = F.hll_sketch_agg("key_hash", _REGISTER_BITS).alias("sketch")
    sketches_df = (
        union_with_labels("frame", hashed_dfs).groupBy("frame", shard).agg(sketch)
    )
    merged_sketches = {
        name: F.hll_union_agg(F.when(F.col("frame").isin(*members), F.col("sketch")))
        for name, members in unions.items()
    }
    shard_estimates_df = sketches_df.groupBy("shard").agg(
        *[
            F.hll_sketch_estimate(union).alias(name)
            for name, union in merged_sketches.items()
        ]
    )
    return shard_estimates_df.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in unions]
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return a ``distinct_estimate`` and exact non-null ``filled_count`` per ``column_name``."""
    names = quote_identifiers(df.columns)
    hashes_df = df.select(
        _merge_bucket(df).alias("_relay"),
        *[
            F.expr(f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}")
            for name in names
        ],
    )
    summary_template = (
        "struct(count({0}) AS filled, hll_sketch_agg({0}, {1}) AS sketch) AS {0}"
    )
    summary_exprs = [
        F.expr(summary_template.format(name, _REGISTER_BITS)) for name in names
    ]
    partial_sketches_df = hashes_df.groupBy("_relay").agg(*summary_exprs)
    unpivoted_df = partial_sketches_df.unpivot("_relay", None, "column_name", "summary")
    stats_df = unpivoted_df.groupBy("column_name").agg(
        F.expr("sum(summary.filled) AS filled_count"),
        F.expr(
            "hll_sketch_estimate(hll_union_agg(summary.sketch)) AS distinct_estimate"
        ),
    )
    columns_df = create_literal_df(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    return columns_df.join(stats_df, "column_name", "left").fillna(0)


def estimate_frequent_values(
    df: DataFrame, columns: Names, inverse_support: int
) -> DataFrame:
    """Return values found in roughly ``1 / inverse_support`` or more of a column's non-null rows.

    Columns: ``column_name``, ``frequent_value``, ``count_estimate`` and the exact ``filled_count``.
    Every value at or above that frequency is returned, and none below half of it.
    """
    values_df = unpivot_as_strings(df, columns, "value").filter("value IS NOT NULL")
    # The count error is at most 3.5 / num_counters of the rows: under 10% of the threshold.
    num_counters = 40 * inverse_support
    bucketed_df = values_df.withColumn("_relay", _merge_bucket(df))
    partial_sketches_df = bucketed_df.groupBy("column_name", "_relay").agg(
        F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
        F.expr("count(*) AS filled"),
    )
    merged_sketch_sql = f"approx_top_k_combine(sketch, {num_counters})"
    top_k_df = partial_sketches_df.groupBy("column_name").agg(
        F.expr(
            f"approx_top_k_estimate({merged_sketch_sql}, {2 * inverse_support}) AS top"
        ),
        F.sum("filled").alias("filled_count"),
    )
    candidates_df = top_k_df.selectExpr(
        "column_name", "inline(top) AS (frequent_value, count_estimate)", "filled_count"
    )
    return candidates_df.filter(
        F.col("count_estimate") >= F.col("filled_count") * 0.75 / inverse_support
    )


def estimate_quantiles(
    df: DataFrame, by: Names, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the ``percentiles`` of ``value_col`` for each group ``by``.

    Columns: ``by``, ``percent_point``, the exact ``row_count`` and ``value_col``.
    Spark's sketch uses doubles, which lose precision for large amounts, so a second pass recovers
    the original value behind each estimate.
    """
    values_df = df.filter(all_not_null(value_col)).select(
        F.struct(*quote_identifiers(by)).alias("_group"),
        column(value_col).alias("_value"),
        column(value_col).cast("double").alias("_rough"),
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    grouped = values_df.withColumn("_relay", _merge_bucket(df)).groupBy(
        "_group", "_relay"
    )
    partial_sketches_df = grouped.agg(
        F.kll_sketch_agg_double("_rough", _QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    estimates_df = partial_sketches_df.groupBy("_group").agg(
        F.kll_sketch_get_quantile_double(merged_sketch, probabilities).alias("_marks"),
        F.kll_sketch_get_n_double(merged_sketch).alias("row_count"),
    )
    joined_df = join_lookup(values_df, measured(estimates_df), "_group", "inner")
    joined_df = joined_df.select("*", F.posexplode("_marks").alias("_point", "_mark"))
    # Rows below an estimate share one histogram bin; each value that rounds to it gets its own.
    value_at_estimate = F.expr("IF(_rough = _mark, _value, NULL) AS _value")
    up_to_estimate_df = joined_df.filter("_rough <= _mark")
    histogram_df = up_to_estimate_df.groupBy(
        "_group", "_point", "row_count", value_at_estimate
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("_group", "_point").orderBy("_value")
    )
    percentile = F.lit(list(percentiles))[F.col("_point")]
    ranked_df = histogram_df.withColumns(
        {"_reached": cumulative_count, "percent_point": percentile}
    )
    value_at_rank_sql = (
        "min(_value) FILTER (WHERE _reached * 100 >= row_count * percent_point)"
    )
    quantile_value = F.expr(f"coalesce({value_at_rank_sql}, max(_value))").alias(
        value_col
    )
    quantiles_df = ranked_df.groupBy(
        "_group", "_point", "percent_point", "row_count"
    ).agg(quantile_value)
    return quantiles_df.select(
        "_group.*", "percent_point", "row_count", quote_identifier(value_col)
    )
