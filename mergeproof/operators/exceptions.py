"""Sampling and aggregation of comparison exceptions for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.names import Names, quote_identifiers
from mergeproof.functions.text import classify_difference
from mergeproof.operators.grouping import top_n_per_group
from mergeproof.sources.literals import create_literal_df

# Placeholder written to every column of an exception report when there are no mismatches.
NO_EXCEPTIONS = "NO EXCEPTIONS"


def build_no_exceptions_row(exceptions: DataFrame) -> DataFrame:
    """Build a placeholder row so that an empty report is not mistaken for a failed job."""
    row = [NO_EXCEPTIONS] * len(exceptions.columns)
    return create_literal_df(exceptions.sparkSession, [row], exceptions.schema)


def sample_per_column(exceptions: DataFrame, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` exceptions per column, spread across keys."""
    mismatches = exceptions.filter(F.col("column_name") != NO_EXCEPTIONS)
    columns = quote_identifiers(exceptions.columns)
    hashed = mismatches.withColumn("_lot", F.xxhash64(*columns))
    sampled = top_n_per_group(hashed, "column_name", ["_lot", *columns], size, "_draw")
    return sampled.drop("_lot", "_draw")


def count_per_column(exceptions: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``count`` for every column that has exceptions."""
    return exceptions.groupBy("column_name").count()


def count_per_kind(weighted_exceptions: DataFrame) -> DataFrame:
    """Sum ``occurrences`` into ``exception_count`` per ``column_name`` and difference ``kind``."""
    kind = classify_difference(F.col("expected_value"), F.col("actual_value")).alias(
        "kind"
    )
    return weighted_exceptions.groupBy("column_name", kind).agg(
        F.sum("occurrences").alias("exception_count")
    )


def top_mismatch_patterns(exceptions: DataFrame, key: Names, n: int) -> DataFrame:
    """Return each column's top ``n`` expected/actual value pairs by number of affected keys."""
    pattern_cols = ["column_name", "expected_value", "actual_value"]
    counts = exceptions.groupBy(*pattern_cols).agg(
        F.count_distinct(*quote_identifiers(key)).alias("key_count")
    )
    order_by = [F.desc("key_count"), "expected_value", "actual_value"]
    return top_n_per_group(counts, "column_name", order_by, n, "pattern_rank")
