"""Completeness checks for missing and surplus records.

All results derive from one set of per-key row counts, so both tables are read and shuffled once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.conditions import all_not_null
from mergeproof.functions.names import Names, require_columns
from mergeproof.operators.grouping import count_by_key
from mergeproof.operators.joins import drop_matching

_COUNT_COLUMNS = ("expected_rows", "actual_rows")

# Predicate on key counts or verdicts that selects the keys present on both sides.
ON_BOTH_SIDES = "expected_rows > 0 AND actual_rows > 0"


def count_rows_by_key(expected: DataFrame, actual: DataFrame, key: Names) -> DataFrame:
    """Return ``expected_rows`` and ``actual_rows`` for each key on either side, including null."""
    require_columns(expected.columns, key, "the expected table")
    require_columns(actual.columns, key, "the actual table")
    return count_by_key(key, expected_rows=expected, actual_rows=actual)


def missing_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys present only in the expected table."""
    return key_counts.filter("actual_rows = 0").drop(*_COUNT_COLUMNS)


def surplus_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys present only in the actual table."""
    return key_counts.filter("expected_rows = 0").drop(*_COUNT_COLUMNS)


def filter_matched_rows(expected: DataFrame, missing: DataFrame) -> DataFrame:
    """Return the expected rows whose key is non-null and not in ``missing``.

    Missing keys are usually few, so they can still be broadcast when the set of matched keys is
    far too large for that.
    """
    return drop_matching(
        expected.filter(all_not_null(missing.columns)), missing, missing.columns
    )


def compute_completeness_metrics(key_counts: DataFrame) -> DataFrame:
    """Return five completeness metrics as rows of ``area`` and ``count``.

    The missing and surplus metrics count distinct keys, including null. The other three count
    rows, and a row with a null key never counts as correctly migrated.
    """
    key_cols = [name for name in key_counts.columns if name not in _COUNT_COLUMNS]
    expected = F.col("expected_rows")
    actual = F.col("actual_rows")
    metrics = {
        "CORRECTLY_MIGRATED": F.sum(
            F.when(all_not_null(key_cols) & (actual > 0), expected)
        ),
        "IN_SCOPE_NOT_MIGRATED": F.count_if(actual == 0),
        "MIGRATED_NOT_IN_SCOPE": F.count_if(expected == 0),
        "MIGRATED (extract)": F.sum(actual),
        "EXPECTED (transform)": F.sum(expected),
    }
    totals = key_counts.agg(
        *[F.coalesce(total, F.lit(0)).alias(name) for name, total in metrics.items()]
    )
    return totals.unpivot([], None, "area", "count")
