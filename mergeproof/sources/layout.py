"""Source size estimates and repartitioning for tables with low scan parallelism."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeproof.settings import REPARTITION_BYTES

# Typical Parquet row group size. Larger tables split well without repartitioning.
_ROW_GROUP_BYTES = 128 * 1024 * 1024
# Partition count for a table at the REPARTITION_BYTES threshold; scales linearly with size.
_TASKS_AT_LIMIT = 8
# The shuffle is only worth its cost if it increases parallelism by more than this factor.
_MIN_PARALLELISM_GAIN = 3


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of the source files of ``df``, scaled to the selected columns.

    The estimate ignores rows dropped by filters or aggregations, and triggers no Spark job.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def count_source_rows(df: DataFrame) -> int:
    """Count the source rows of ``df`` from Parquet footers, falling back to ``df.count()``."""
    files = df.inputFiles()
    if files and all(path.endswith(".parquet") for path in files):
        df = df.sparkSession.read.schema("_unread int").parquet(*map(unquote, files))
    return df.count()


def row_position_hash() -> Column:
    """Hash the file name and row index. Separates duplicate rows and is stable across retries."""
    return F.xxhash64("_metadata.file_name", "_metadata.row_index")


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a Parquet-backed DataFrame if its scan uses too few cores.

    A row group is read by one task, and exports often have very few. The shuffle pays off before
    processing whole rows, but not when only a few columns are needed.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_source_bytes(df)
    min_bytes = REPARTITION_BYTES.of(df)
    if not min_bytes <= size_bytes < num_cores * _ROW_GROUP_BYTES:
        return df
    target_partitions = min(
        num_cores, _TASKS_AT_LIMIT * size_bytes // max(min_bytes, 1)
    )
    nonempty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(target_partitions, row_position_hash())
        if target_partitions > _MIN_PARALLELISM_GAIN * nonempty_partitions
        else df
    )
