"""Tag the rows of a merged table with their source system."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.errors import SchemaError
from mergeproof.functions.names import Names, column_types
from mergeproof.operators.grouping import count_by_key
from mergeproof.operators.joins import flag_matching, join_lookup

ORIGIN_COLUMN = "origin"


def _require_no_origin_column(merged_df: DataFrame) -> None:
    if ORIGIN_COLUMN in column_types(merged_df):
        raise SchemaError(f"the table already has a column {ORIGIN_COLUMN}")


def tag_origin(
    merged_df: DataFrame, keys_df: DataFrame, key: Names, listed: str, unlisted: str
) -> DataFrame:
    """Add an ``origin`` column: ``listed`` if the row's key is in ``keys_df``, else ``unlisted``.

    Null keys never match, and duplicates in ``keys_df`` don't change the row count.
    """
    _require_no_origin_column(merged_df)
    flagged_df = flag_matching(merged_df, keys_df, key, ORIGIN_COLUMN)
    return flagged_df.withColumn(
        ORIGIN_COLUMN, F.when(F.col(ORIGIN_COLUMN), listed).otherwise(unlisted)
    )


def explode_origins(
    merged_df: DataFrame, keys_by_origin: Mapping[str, DataFrame], key: Names
) -> DataFrame:
    """Return each row once per key set that contains its key, with the set's name as ``origin``.

    The key sets may overlap or be incomplete, so rows can be duplicated or dropped. The sets are
    combined first, so the merged table is read and joined only once.
    """
    _require_no_origin_column(merged_df)
    origins = F.array_compact(
        F.array(*[F.when(F.col(name) > 0, name) for name in keys_by_origin])
    )
    origins_df = (
        count_by_key(key, **keys_by_origin)
        .withColumn(ORIGIN_COLUMN, origins)
        .drop(*keys_by_origin)
    )
    return join_lookup(merged_df, origins_df, key, "inner").withColumn(
        ORIGIN_COLUMN, F.explode(ORIGIN_COLUMN)
    )
