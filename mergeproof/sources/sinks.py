"""Write results to Parquet directories and catalog tables.

Every writer returns a DataFrame backed by the written files, so downstream steps read them
instead of recomputing the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mergeproof.functions.names import (
    quote_identifiers,
    quote_identifier,
    string_literal,
)
from mergeproof.sources.files import exists, qualify_path
from mergeproof.sources.literals import create_literal_df

BATCH_COLUMN = "batch_no"


def _build_writer(
    df: DataFrame, mode: str, files: int | None = None
) -> DataFrameWriter:
    if files is not None:
        df = df.repartition(files)
    # Restarts rely on the _SUCCESS marker, so write it even if the cluster disables it.
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    return writer.format("parquet").mode(mode)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_folder(
    df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Overwrite ``path`` with ``df``, or append to it with ``mode="append"``.

    ``files`` sets the number of output files at the cost of a shuffle; by default Spark chooses.
    """
    _build_writer(df, mode, files).save(path)
    return _read_back(df, path)


def ensure_database(spark: SparkSession, name: str, path: str) -> None:
    """Create the catalog database ``name`` at ``path`` if it doesn't exist."""
    if not spark.catalog.databaseExists(name):
        location = string_literal(qualify_path(spark, path))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {location}"
        )


def write_table(
    df: DataFrame, path: str, table: str, mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` to ``path`` and register it as the external table ``table``.

    The path and the table share the same files, written once, so they stay consistent.
    """
    _build_writer(df, mode).option(
        "path", qualify_path(df.sparkSession, path)
    ).saveAsTable(table)
    return _read_back(df, path)


def partition_folder(path: str, partition_col: str, value: str) -> str:
    """Return the directory that ``write_partitions`` uses for the given partition value."""
    return f"{path}/{partition_col}={value}"


def write_partitions(
    df: DataFrame,
    path: str,
    partition_col: str,
    values: Sequence[str],
    files: int | None = None,
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col``, overwriting all existing partitions.

    One Spark job writes all partitions, so the input is computed once and they succeed or fail
    together. Any entry in ``values`` with no rows still gets a readable, empty directory.
    """
    writer = _build_writer(df, "overwrite", files).option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(partition_col).save(path)
    for value in values:
        partition_path = partition_folder(path, partition_col, value)
        if not exists(df.sparkSession, partition_path):
            write_folder(df.drop(partition_col).limit(0), partition_path)
    return _read_back(df, path).selectExpr(*quote_identifiers(df.columns))


def append_batch(
    df: DataFrame, path: str, batch_no: int, *partition_cols: str
) -> DataFrame:
    """Append a batch to ``path``, partitioned by ``partition_cols`` and batch number.

    Rewriting a batch overwrites its partitions, so retries are idempotent.
    """
    writer = _build_writer(df.withColumn(BATCH_COLUMN, F.lit(batch_no)), "overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols, BATCH_COLUMN
    ).save(path)
    return read_batches(df.sparkSession, path, df.schema, [batch_no])


def read_batches(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batches: Sequence[int] | None = None,
) -> DataFrame:
    """Read all or selected batches, returning an empty DataFrame if ``path`` doesn't exist."""
    if not exists(spark, path):
        return create_literal_df(spark, [], schema)
    df = spark.read.schema(
        StructType([*schema, StructField(BATCH_COLUMN, LongType())])
    ).parquet(path)
    if batches is not None:
        df = df.filter(F.col(BATCH_COLUMN).isin(list(batches)))
    return df.selectExpr(*quote_identifiers(schema.names))
