"""Replace codes and keys using mapping tables.

Mapping tables are maintained by hand, so they contain duplicate and conflicting entries. Each
operator first deduplicates its table to one row per key, taking the minimum non-null value. A
mapping therefore never changes the row count and never depends on row order.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.conditions import all_not_null
from mergeproof.functions.names import (
    Names,
    quote_identifiers,
    as_list,
    as_name_mapping,
    column,
    quote_identifier,
    require_columns,
)
from mergeproof.operators.joins import join_lookup


def deduplicate_lookup(table: DataFrame, by: Names, value_cols: Names) -> DataFrame:
    """Return one row per non-null key ``by``, with the minimum of each column in ``value_cols``.

    Either argument can be a mapping from output column name to column name in ``table``.
    """
    key_cols, value_cols = as_name_mapping(by), as_name_mapping(value_cols)
    require_columns(
        table.columns, [*key_cols.values(), *value_cols.values()], "the mapping table"
    )
    key_exprs = [
        F.expr(f"{quote_identifier(source)} AS {quote_identifier(name)}")
        for name, source in key_cols.items()
    ]
    min_exprs = [
        F.expr(f"min({quote_identifier(source)}) AS {quote_identifier(name)}")
        for name, source in value_cols.items()
    ]
    return (
        table.filter(all_not_null(key_cols.values()))
        .groupBy(*key_exprs)
        .agg(*min_exprs)
    )


def look_up(frame: DataFrame, columns: Names, table: DataFrame, by: Names) -> DataFrame:
    """Overwrite or add ``columns`` from the matching row of ``table``; unmatched rows get null.

    If the table uses different column names, pass ``columns`` and ``by`` as mappings to them.
    """
    require_columns(frame.columns, by)
    source_cols = as_name_mapping(columns)
    aliases = {name: f"_found{i}" for i, name in enumerate(source_cols)}
    lookup_df = deduplicate_lookup(
        table, by, {aliases[name]: source_cols[name] for name in source_cols}
    )
    return join_lookup(frame, lookup_df, by, assign=aliases)


def map_values(
    frame: DataFrame,
    columns: Names,
    table: DataFrame,
    old: str | None = None,
    new: str | None = None,
) -> DataFrame:
    """Replace values using ``table``, without chaining. Unmapped values and nulls are unchanged.

    A value that maps only to null becomes null. ``old`` and ``new`` name the table's key and
    replacement columns and default to its first two.
    """
    require_columns(frame.columns, columns)
    old = old or table.columns[0]
    new = new or table.columns[1]
    lookup_df = deduplicate_lookup(table, old, {"_new": new}).selectExpr(
        "*", "TRUE AS _listed"
    )
    # If the new values are strings, cast the old ones too, or Spark would coerce the new ones.
    is_string = lookup_df.schema["_new"].dataType.simpleString() == "string"
    for name in as_list(columns):
        fallback_sql = (
            f"CAST({quote_identifier(name)} AS STRING)"
            if is_string
            else quote_identifier(name)
        )
        assignments = {name: f"IF(_listed, _new, {fallback_sql})"}
        frame = join_lookup(
            frame, lookup_df.withColumnRenamed(old, name), name, assign=assignments
        )
    return frame


def renumber(
    frame: DataFrame,
    columns: Names,
    table: DataFrame,
    old: str | None = None,
    new: str | None = None,
) -> DataFrame:
    """Remap keys like ``map_values``, but keep the original key if it maps only to null."""
    new = new or table.columns[1]
    return map_values(frame, columns, table.filter(all_not_null(new)), old, new)


def override_values(
    frame: DataFrame, columns: Names, values: Mapping[Any, Any]
) -> DataFrame:
    """Replace values like ``map_values``, using a small dictionary instead of a table."""
    replacements = {}
    for name in as_list(columns):
        result = original = column(name)
        for old, new in values.items():
            result = F.when(original == old, new).otherwise(result)
        replacements[name] = result
    return frame.withColumns(replacements)


def find_lookup_conflicts(table: DataFrame, by: Names, value_col: str) -> DataFrame:
    """Return the non-null keys that map to multiple distinct values, counting null as a value.

    Columns: the key, ``row_count``, ``dest_count`` and ``chosen``, the value that lookups use.
    """
    key_cols = quote_identifiers(by)
    value_counts_df = (
        table.filter(all_not_null(by))
        .groupBy(*key_cols, quote_identifier(value_col))
        .count()
    )
    key_stats_df = value_counts_df.groupBy(*key_cols).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("dest_count"),
        F.min(quote_identifier(value_col)).alias("chosen"),
    )
    return key_stats_df.filter("dest_count > 1")
