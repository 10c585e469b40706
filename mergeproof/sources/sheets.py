"""Read and write manually maintained mapping sheets as CSV files.

Codes are strings: leading zeros, surrounding whitespace, quotes, backslashes, line breaks and
values like ``NULL`` must all be preserved.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.errors import SchemaError
from mergeproof.functions.names import column, require_columns
from mergeproof.session import map_concurrently

# Source and destination code headers, as spelled in the standard sheets.
SHEET_HEADINGS = {
    "CURRENCY": ("data2_CODE", "data1_CODE"),
    "CATEGORY": ("data2_CATEGORY", "data1_CATEGORY"),
    "STATUS": ("data1 STATUS_CODE", "data1 STATUS CODE"),
}
REMARK_HEADING = "REMARK"

# Spreadsheet CSV dialect: quotes are escaped by doubling and backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_QUOTED_CELL = r'(?<![^,\r\n])"(?:[^"]++|"")*+"(?![^,\r\n])'
_OPENING_QUOTE = r'(?<![^,\r\n])"'


class Sheet(NamedTuple):
    """A CSV file or directory, with the headers of its source and destination code columns."""

    path: str
    old: str
    new: str


def resolve_sheet(name: str, sheet: str | Sheet) -> Sheet:
    """Resolve ``sheet`` to a ``Sheet``. A plain path is only accepted for a standard sheet."""
    if isinstance(sheet, Sheet):
        return sheet
    if name not in SHEET_HEADINGS:
        raise SchemaError(
            f"the {name} sheet needs the headings of its old and its new code"
        )
    return Sheet(sheet, *SHEET_HEADINGS[name])


def read_sheet(spark: SparkSession, name: str, sheet: str | Sheet) -> DataFrame:
    """Read a sheet as ``map_name, source_code, dest_code, remark``.

    Columns are matched by header in each file, in any order, and the remark column is optional.
    Empty cells become null, and rows where both codes are null are dropped. An unclosed quote,
    or a row whose field count differs from the header's, raises a ``SchemaError``.
    """
    sheet = resolve_sheet(name, sheet)
    dfs = [
        _read_file(spark, name, sheet._replace(path=path))
        for path in _list_validated_files(spark, sheet)
    ]
    return reduce(DataFrame.union, dfs).dropna(
        how="all", subset=["source_code", "dest_code"]
    )


def _list_validated_files(spark: SparkSession, sheet: Sheet) -> list[str]:
    """Validate and list the sheet's files. Spark's reader would silently accept malformed CSV."""
    content = F.regexp_replace("value", "^\ufeff", "")
    masked_content = F.regexp_replace(content, _QUOTED_CELL, "cell")
    lines = F.array_remove(F.split(masked_content, r"[\r\n]"), "")
    field_counts = F.array_distinct(
        F.transform(lines, lambda line: F.size(F.split(line, ",")))
    )
    raw_df = spark.read.text(sheet.path, wholetext=True)
    file_checks = raw_df.select(
        "_metadata.file_path",
        masked_content.rlike(_OPENING_QUOTE),
        F.size(field_counts),
    )
    valid_paths = []
    for path, has_unclosed_quote, num_distinct_counts in sorted(file_checks.collect()):
        if has_unclosed_quote:
            raise SchemaError(
                f"{path} has a quote that isn't closed at the end of its cell"
            )
        if num_distinct_counts > 1:
            raise SchemaError(
                f"{path} has lines with more or fewer cells than headings"
            )
        valid_paths.append(unquote(path))
    if not valid_paths:
        raise SchemaError(f"{sheet.path} holds no CSV file with headings")
    return valid_paths


def _read_file(spark: SparkSession, name: str, sheet: Sheet) -> DataFrame:
    df = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(sheet.path)
    require_columns(df.columns, [sheet.old, sheet.new], f"the {name} sheet")
    if REMARK_HEADING not in map(str.upper, df.columns):
        df = df.withColumn(REMARK_HEADING, F.lit(""))
    headers = {
        "source_code": sheet.old,
        "dest_code": sheet.new,
        "remark": REMARK_HEADING,
    }
    output_cols = [
        F.nullif(column(header), F.lit("")).alias(field)
        for field, header in headers.items()
    ]
    return df.select(F.lit(name).alias("map_name"), *output_cols)


def read_sheets(spark: SparkSession, sheets: Mapping[str, str | Sheet]) -> DataFrame:
    """Read the named sheets and union them into one mapping table."""
    sheet_dfs = map_concurrently(
        spark, lambda name: read_sheet(spark, name, sheets[name]), sheets
    )
    return reduce(DataFrame.union, sheet_dfs.values())


def write_sheet(code_mapping: DataFrame, name: str, sheet: str | Sheet) -> None:
    """Export one sheet of the mapping table to a CSV directory, using the sheet's headers."""
    path, source_header, dest_header = resolve_sheet(name, sheet)
    entries = code_mapping.filter(F.col("map_name") == name)
    output_df = entries.select("source_code", "dest_code", "remark").toDF(
        source_header, dest_header, REMARK_HEADING
    )
    output_df.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path, mode="overwrite")
