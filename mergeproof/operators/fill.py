"""Fill columns with other columns, constants or nulls.

``columns`` accepts one or more names. Each operator fills all of them in a single projection.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.names import (
    Names,
    as_list,
    column,
    column_types,
    require_columns,
)


def fill_with_column(frame: DataFrame, columns: Names, source: str) -> DataFrame:
    """Overwrite or add ``columns`` with the values of ``source``, including nulls."""
    return frame.withColumns(dict.fromkeys(as_list(columns), column(source)))


def fill_with_value(frame: DataFrame, columns: Names, value: Any) -> DataFrame:
    """Overwrite or add ``columns`` with a constant."""
    return frame.withColumns(dict.fromkeys(as_list(columns), F.lit(value)))


def fill_with_nulls(
    frame: DataFrame, columns: Names, keep_type: bool = False
) -> DataFrame:
    """Overwrite or add ``columns`` with nulls, cast to string unless ``keep_type`` is set."""
    types = column_types(frame) if keep_type else {}
    return frame.withColumns(
        {
            name: F.lit(None).cast(types.get(name.lower(), "string"))
            for name in as_list(columns)
        }
    )


def fill_nulls_with_column(frame: DataFrame, columns: Names, source: str) -> DataFrame:
    """Replace nulls in ``columns`` with the row's ``source`` value."""
    fallback = column(source)
    return frame.withColumns(
        {name: F.coalesce(column(name), fallback) for name in as_list(columns)}
    )


def fill_not_nulls_with_column(
    frame: DataFrame, columns: Names, source: str
) -> DataFrame:
    """Replace non-null values in ``columns`` with the row's ``source`` value."""
    value = column(source)
    return frame.withColumns(
        {name: F.when(column(name).isNotNull(), value) for name in as_list(columns)}
    )


def fill_nulls_with_value(frame: DataFrame, columns: Names, value: Any) -> DataFrame:
    """Replace nulls in ``columns`` with a constant, preserving column types."""
    return fill_defaults(frame, dict.fromkeys(as_list(columns), value))


def fill_defaults(frame: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with the per-column values in ``defaults``, preserving column types."""
    require_columns(frame.columns, defaults)
    types = column_types(frame)
    return frame.withColumns(
        {
            name: F.coalesce(column(name), F.lit(value).cast(types[name.lower()]))
            for name, value in defaults.items()
        }
    )
