"""Helpers for quoting column names and validating required columns.

Name matching is case-insensitive, as in Spark.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from mergeproof.errors import SchemaError

Names = str | Iterable[str]


def as_list(names: Names) -> list[str]:
    """Normalize a single name or an iterable of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def as_name_mapping(names: Names) -> dict[str, str]:
    """Map column names to their names in another table, defaulting to an identity mapping."""
    return (
        dict(names)
        if isinstance(names, Mapping)
        else {name: name for name in as_list(names)}
    )


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so it can safely contain spaces or dots."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Names) -> list[str]:
    """Quote each name as a SQL identifier."""
    return [quote_identifier(name) for name in as_list(names)]


def build_select_list(columns: Names, assignments: Mapping[str, str]) -> list[str]:
    """Build a SELECT list in ``columns`` order, with ``assignments`` replacing or appending."""
    select_exprs = {name.lower(): quote_identifier(name) for name in as_list(columns)}
    select_exprs.update(
        {
            name.lower(): f"{sql} AS {quote_identifier(name)}"
            for name, sql in assignments.items()
        }
    )
    return list(select_exprs.values())


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return a column reference, treating ``name`` as a single literal identifier."""
    return F.col(quote_identifier(name))


def column_types(df: DataFrame) -> dict[str, DataType]:
    """Return each column's data type, keyed by lowercase column name."""
    return {field.name.lower(): field.dataType for field in df.schema}


def require_columns(
    available: Iterable[str], required: Names, table_label: str = "the table"
) -> None:
    """Raise a ``SchemaError`` naming ``table_label`` and any required columns it is missing."""
    available_lower = {name.lower() for name in available}
    missing = [
        name for name in as_list(required) if name.lower() not in available_lower
    ]
    if missing:
        raise SchemaError(f"{table_label} has no column {', '.join(missing)}")
