"""Helpers that prevent name collisions between input columns and an operator's working columns.

An operator packs each input row into one struct, adds working columns alongside it, and unpacks
the struct at the end, so working columns can have any name. A result column replaces an input
column of the same name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.names import column

INPUT_ROW_COLUMN = "input_row"


def pack_input_columns(
    df: DataFrame, /, exclude: str = "", **working_columns: Column
) -> DataFrame:
    """Pack all columns except ``exclude`` into ``INPUT_ROW_COLUMN`` and add ``working_columns``."""
    input_columns = [
        column(name) for name in df.columns if name.lower() != exclude.lower()
    ]
    # Parquet can't store an empty struct, so a table's only column is never excluded.
    input_columns = input_columns or [column(exclude)]
    added_columns = [value.alias(name) for name, value in working_columns.items()]
    return df.select(F.struct(*input_columns).alias(INPUT_ROW_COLUMN), *added_columns)


def unpack_input_columns(
    df: DataFrame, /, *result_names: str, **result_exprs: Column
) -> DataFrame:
    """Restore the packed input columns and add the ``result_names`` and ``result_exprs`` columns."""
    input_names = df.schema[INPUT_ROW_COLUMN].dataType.names
    results = {name: F.col(name) for name in result_names} | result_exprs
    selected = {
        name.lower(): F.col(INPUT_ROW_COLUMN)[name].alias(name) for name in input_names
    }
    selected |= {name.lower(): value.alias(name) for name, value in results.items()}
    return df.select(*selected.values())


def null_safe_join_key(*values: Column) -> Column:
    """Combine ``values`` into a struct join key in which nulls compare equal."""
    return F.struct(
        *[value.alias(f"part{index}") for index, value in enumerate(values)]
    )
