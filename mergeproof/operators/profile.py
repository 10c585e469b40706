"""Compute exact statistics for every column of a table in one pass, regardless of column count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.names import (
    Names,
    quote_identifiers,
    as_list,
    column_types,
    quote_identifier,
    build_select_list,
)
from mergeproof.functions.types import canonical_string_sql
from mergeproof.sources.literals import create_literal_df


def unpivot_as_strings(
    df: DataFrame, columns: Names, value_col: str, keep: Names = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``column_name`` and a string ``value_col``, with ``keep`` as IDs."""
    types = column_types(df)
    id_cols = quote_identifiers(keep)
    string_exprs = {
        name: canonical_string_sql(quote_identifier(name), types[name.lower()])
        for name in as_list(columns)
    }
    return df.selectExpr(*build_select_list(keep, string_exprs)).unpivot(
        id_cols, None, "column_name", value_col
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``distinct_count`` per lowercase ``column_name``.

    String columns also get ``blank_count`` (empty or space-only values) and ``max_length``.
    Every column is listed even if the table is empty.
    """
    df = df.toDF(*map(str.lower, df.columns))
    value_counts_df = (
        unpivot_as_strings(df, df.columns, "value")
        .groupBy("column_name", "value")
        .count()
    )
    stats_df = value_counts_df.groupBy("column_name").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("sum(count) FILTER (WHERE trim(value) = '') AS blank_count"),
        F.expr("max(length(value)) AS max_length"),
    )
    column_info = [
        (field.name, field.dataType.simpleString() == "string") for field in df.schema
    ]
    columns_df = create_literal_df(
        df.sparkSession, column_info, "column_name string, is_text boolean"
    )
    return columns_df.join(stats_df, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(null_count, 0) AS null_count",
        "coalesce(distinct_count, 0) AS distinct_count",
        "IF(is_text, coalesce(blank_count, 0), NULL) AS blank_count",
        "IF(is_text, max_length, NULL) AS max_length",
    )


def snapshot_columns(df: DataFrame, columns: Names) -> Column:
    """Return the values of ``columns`` as a string array for later comparison."""
    types = column_types(df)
    string_exprs = [
        canonical_string_sql(quote_identifier(name), types[name.lower()])
        for name in as_list(columns)
    ]
    return F.expr(f"CAST(array({', '.join(string_exprs)}) AS ARRAY<STRING>)")


def count_changes(df: DataFrame, columns: Names, snapshot_col: str) -> DataFrame:
    """Count the ``kept``, ``filled``, ``blanked`` and ``replaced`` values per ``column_name``.

    ``snapshot_col`` holds an earlier result of ``snapshot_columns`` for the same ``columns``.
    """
    change_types = ["kept", "filled", "blanked", "replaced"]

    def classify_change(old: Column, new: Column) -> Column:
        change_index = (
            F.when(old.eqNullSafe(new), 0).when(old.isNull(), 1).when(new.isNull(), 2)
        )
        return change_index.otherwise(3).cast("tinyint")

    # Many rows share a change pattern, so aggregate first and explode only the distinct patterns.
    pattern = F.zip_with(
        snapshot_col, snapshot_columns(df, columns), classify_change
    ).alias("pattern")
    pattern_counts_df = df.select(pattern).groupBy("pattern").count()
    # With a plain posexplode, Spark would infer a filter that evaluates every pattern twice.
    exploded_df = pattern_counts_df.select(
        "count", F.posexplode_outer("pattern").alias("position", "fate")
    )
    counts_df = (
        exploded_df.groupBy("position")
        .pivot("fate", list(range(len(change_types))))
        .sum("count")
    )
    indexed_names = enumerate(as_list(columns))
    columns_df = create_literal_df(
        df.sparkSession, indexed_names, "position int, column_name string"
    )
    joined_df = columns_df.join(
        counts_df.toDF("position", *change_types), "position", "left"
    )
    return joined_df.drop("position").fillna(0)
