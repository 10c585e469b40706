"""Unions, per-key counts and per-group ranking that tolerate skewed groups."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeproof.functions.names import (
    Names,
    quote_identifiers,
    as_list,
    column_types,
    quote_identifier,
    require_columns,
)
from mergeproof.functions.types import cast_sql, common_type
from mergeproof.settings import SHUFFLE_PARTITIONS


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending ``label_col`` with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def align_schemas(columns: Names, *dfs: DataFrame) -> list[DataFrame]:
    """Select ``columns`` from each DataFrame, with identical names and cast to common types."""
    schemas = [column_types(df) for df in dfs]
    for schema in schemas:
        require_columns(schema, columns)
    target_types = {
        name: reduce(common_type, [schema[name.lower()] for schema in schemas])
        for name in as_list(columns)
    }
    return [
        df.selectExpr(
            *[
                f"{cast_sql(quote_identifier(name), schema[name.lower()], target_type)} AS {quote_identifier(name)}"
                for name, target_type in target_types.items()
            ]
        )
        for df, schema in zip(dfs, schemas)
    ]


def count_by_key(key: Names, /, **dfs: DataFrame) -> DataFrame:
    """Return one row per key in any input, including null, with a row count column per input.

    Replaces a full outer join with a single shuffle. Partial aggregation means each task shuffles
    one row per key, regardless of how often the key occurs.
    """
    key_dfs = align_schemas(key, *dfs.values())
    combined = union_by_name(
        df.withColumn("_side", F.lit(side)) for side, df in enumerate(key_dfs)
    )
    counts = [
        F.expr(f"count_if(_side = {side})").alias(name) for side, name in enumerate(dfs)
    ]
    return combined.groupBy(*quote_identifiers(key)).agg(*counts)


def top_n_per_group(
    df: DataFrame,
    group_by: Names,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``order_by``, numbered from 1 in ``rank_col``.

    Groups are salted and ranked in two stages, so only the top rows of each salt bucket are
    shuffled to a single task.
    """
    group_cols = quote_identifiers(group_by)

    def take_top_n(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    salted = df.withColumn("_slice", F.spark_partition_id() % SHUFFLE_PARTITIONS.of(df))
    return take_top_n(
        take_top_n(salted, *group_cols, "_slice").drop("_slice"), *group_cols
    )
