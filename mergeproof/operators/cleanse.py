"""Data cleansing to meet a target system's uniqueness, length and character constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.conditions import all_not_null
from mergeproof.functions.names import Names, quote_identifiers, as_list, column
from mergeproof.functions.text import concat_lines, remove_characters
from mergeproof.operators.joins import flag_matching, measured


def strip_characters(frame: DataFrame, columns: Names, characters: str) -> DataFrame:
    """Remove each of ``characters`` from ``columns``."""
    return frame.withColumns(
        {name: remove_characters(column(name), characters) for name in as_list(columns)}
    )


def fill_with_suffixed(
    frame: DataFrame, columns: Names, source: str, suffix: str
) -> DataFrame:
    """Overwrite or add ``columns`` with ``source`` followed by ``suffix``; null stays null."""
    suffixed = F.concat(column(source), F.lit(suffix))
    return frame.withColumns(dict.fromkeys(as_list(columns), suffixed))


def merge_lines(
    frame: DataFrame, columns: Names, source: str, separator: str, width: int
) -> DataFrame:
    """Append the ``source`` column to each of ``columns`` and truncate the result to ``width``.

    A null target value becomes the separator followed by ``source``, without truncation.
    """
    merged = {}
    for name in as_list(columns):
        line = concat_lines(column(name), column(source), separator)
        merged[name] = F.when(column(name).isNull(), line).otherwise(
            F.substring(line, 1, width)
        )
    return frame.withColumns(merged)


def find_duplicate_values(frame: DataFrame, columns: Names) -> DataFrame:
    """Return duplicated combinations of ``columns`` with ``row_count``, skipping any with nulls."""
    groups = frame.filter(all_not_null(columns)).groupBy(*quote_identifiers(columns))
    return groups.agg(F.count("*").alias("row_count")).filter("row_count > 1")


def flag_duplicates(frame: DataFrame, columns: Names, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that are duplicates on ``columns``.

    Aggregating and joining back, instead of counting over a window, avoids sending millions of
    rows that share a placeholder value to a single task.
    """
    return flag_matching(
        frame, measured(find_duplicate_values(frame, columns)), columns, flag_col
    )


def disambiguate(
    frame: DataFrame, columns: Names, source: str, separator: str, width: int
) -> DataFrame:
    """Truncate duplicate values to ``width`` and append the row's ``source`` value."""
    for name in as_list(columns):
        suffixed = F.concat_ws(
            separator, F.substring(column(name), 1, width), column(source)
        )
        new_value = F.when(F.col("_repeated"), suffixed).otherwise(column(name))
        frame = (
            flag_duplicates(frame, name, "_repeated")
            .withColumn(name, new_value)
            .drop("_repeated")
        )
    return frame


def blank_repeated(frame: DataFrame, columns: Names) -> DataFrame:
    """Set ``columns`` to null in all rows that are duplicates on those columns."""
    nullified = {
        name: F.when(~F.col("_repeated"), column(name)) for name in as_list(columns)
    }
    return (
        flag_duplicates(frame, columns, "_repeated")
        .withColumns(nullified)
        .drop("_repeated")
    )
