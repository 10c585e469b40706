"""Compare full rows: versions of a key within one table, or a table before and after a change.

Grouping by every column shuffles the full rows. To limit that cost, the relevant keys are found
first and, when there are few enough, the other rows are filtered out before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.conditions import all_not_null
from mergeproof.functions.names import Names, quote_identifiers
from mergeproof.operators.compare import Comparison
from mergeproof.operators.grouping import count_by_key
from mergeproof.operators.joins import (
    fits_broadcast_threshold,
    keep_matching,
    prefilter_by_keys,
)
from mergeproof.sources.scratch import materialize


def find_null_or_duplicate_keys(df: DataFrame, key: Names) -> DataFrame:
    """Return the null or duplicate keys, with their ``row_count`` and ``version_count``.

    The versions of a key are its distinct rows, compared with null-safe equality.
    """
    is_invalid_key = (F.col("row_count") > 1) | ~all_not_null(key)
    if not fits_broadcast_threshold(df):
        df = prefilter_by_keys(
            df, materialize(count_by_key(key, row_count=df).filter(is_invalid_key)), key
        )
    versions_df = df.groupBy(*quote_identifiers(df.columns)).agg(
        F.expr("count(*) AS _copies")
    )
    count_exprs = F.expr("sum(_copies) AS row_count"), F.expr(
        "count(*) AS version_count"
    )
    return (
        versions_df.groupBy(*quote_identifiers(key))
        .agg(*count_exprs)
        .filter(is_invalid_key)
    )


def find_changed_rows(
    before_df: DataFrame, after_df: DataFrame, key: Names
) -> DataFrame:
    """Return the distinct rows whose ``before_count`` and ``after_count`` differ.

    Only the columns and non-null keys of ``before_df`` are compared.
    """
    key_checks_df = Comparison(before_df, after_df, key, before_df.columns).check_keys()
    changed_keys_df = key_checks_df.filter(
        "expected_rows > 0 AND NOT (alike AND expected_rows = actual_rows)"
    )
    changed_keys_df = materialize(changed_keys_df)
    before_df, after_df = (
        keep_matching(df, changed_keys_df, key) for df in (before_df, after_df)
    )
    counts_df = count_by_key(
        before_df.columns, before_count=before_df, after_count=after_df
    )
    return counts_df.filter("before_count <> after_count")
