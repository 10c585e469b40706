"""Reconciliation of monetary amounts: free-text amount comparison and control totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.amounts import AMOUNT_TYPE, sum_amounts, parse_amount
from mergeproof.functions.conditions import all_not_null
from mergeproof.functions.names import Names, quote_identifiers, as_list, column
from mergeproof.operators.grouping import union_with_labels
from mergeproof.operators.joins import drop_matching, join_many
from mergeproof.sources.scratch import materialize


def _amount_join_key(amount: Column) -> Column:
    """Convert an amount to a null-safe join key."""
    return F.coalesce(amount.cast(AMOUNT_TYPE).cast("string"), F.lit("none"))


def compare_amount_text(
    expected: DataFrame, actual: DataFrame, key: Names, amount_col: str
) -> DataFrame:
    """Compare ``amount_col`` by value, where it is text in ``expected`` and numeric in ``actual``.

    Each distinct text that cannot be parsed (``unreadable``) or matches no actual amount for its
    key (``differs``) is joined to every actual row with that key. Returns the key columns,
    ``expected_text``, ``expected_amount``, ``actual_amount`` and ``problem``.
    """
    key_cols = quote_identifiers(key)
    text = F.col("expected_text")
    parsed = F.col("expected_amount")
    is_parseable = text.isNull() | parsed.isNotNull()
    expected_df = expected.filter(all_not_null(key)).select(
        *key_cols, column(amount_col).alias("expected_text")
    )
    expected_df = expected_df.withColumn("expected_amount", parse_amount(text))
    actual_df = actual.filter(all_not_null(key)).select(
        *key_cols, column(amount_col).alias("actual_amount")
    )
    actual_df = materialize(actual_df)
    unmatched = drop_matching(
        expected_df.withColumn(
            "_reading", F.when(is_parseable, _amount_join_key(parsed))
        ),
        actual_df.withColumn("_reading", _amount_join_key(F.col("actual_amount"))),
        [*as_list(key), "_reading"],
    )
    mismatches = join_many(
        materialize(unmatched.drop("_reading").distinct()), actual_df, key
    )
    return mismatches.withColumn(
        "problem", F.when(is_parseable, "differs").otherwise("unreadable")
    )


def control_totals(
    expected: DataFrame, actual: DataFrame, group_by: Names, amount_col: str
) -> DataFrame:
    """Compute each side's row count and exact sum of ``amount_col`` for every group on either side.

    Returns ``group_by``, ``expected_rows``, ``actual_rows``, ``expected_total`` and
    ``actual_total``. A union instead of a join avoids skew and special handling of null groups.
    """
    sides = {"expected": expected, "actual": actual}
    columns = quote_identifiers([*as_list(group_by), amount_col])
    combined = union_with_labels(
        "_side", {name: side.select(*columns) for name, side in sides.items()}
    )
    side_filters = {name: F.col("_side") == name for name in sides}
    amounts = {name: F.when(side_filters[name], column(amount_col)) for name in sides}
    return combined.groupBy(*quote_identifiers(group_by)).agg(
        *[F.count_if(side_filters[name]).alias(f"{name}_rows") for name in sides],
        *[sum_amounts(amounts[name]).alias(f"{name}_total") for name in sides],
    )
