"""Control totals for migrated accounts. These need no key matching, so they tolerate bad keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.amounts import TOTAL_TYPE
from mergeproof.operators.amounts import control_totals
from mergeproof.operators.compare import compare_schemas
from mergeproof.operators.grouping import union_with_labels, count_by_key
from mergeproof.operators.joins import join_lookup
from mergeproof.operators.mapping import renumber
from mergeproof.operators.profile import unpivot_as_strings, profile_columns
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import ACCOUNT
from mergeproof.sources.layout import repartition_if_needed

CODE_COLUMNS = [
    "account_type",
    "account_class",
    "acc_status",
    "ccy",
    "country_code",
    "dr_gl",
    "cr_gl",
    "frozen",
]


def balance_control_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile expected and actual balances per branch and per currency."""
    group_cols = ["ccy", "branch_code"]
    sides = Migration(spark, inputs).sides(ACCOUNT, *group_cols, "balance")
    branch_totals = control_totals(*sides, group_cols, "balance")
    metric_cols = [name for name in branch_totals.columns if name not in group_cols]
    totals = branch_totals.groupingSets([group_cols, ["ccy"]], *group_cols).agg(
        F.when(F.grouping("branch_code") == 1, "currency")
        .otherwise("branch")
        .alias("total_level"),
        *[F.sum(name).alias(name) for name in metric_cols],
    )
    difference = (F.col("actual_total") - F.col("expected_total")).cast(TOTAL_TYPE)
    return totals.select(
        "total_level", *group_cols, *metric_cols, difference.alias("difference")
    )


def customer_holdings_diff(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List customers whose migrated account count or total balance differs from expected."""
    migration = Migration(spark, inputs)
    expected = renumber(migration.in_scope(ACCOUNT), "cust_no", migration.new_numbers())
    actual = migration.actual(ACCOUNT, "cust_no", "balance")
    holdings = control_totals(expected, actual, "cust_no", "balance")
    return holdings.filter(
        "expected_rows <> actual_rows OR expected_total <> actual_total"
    )


def code_distribution_shift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare expected and actual account counts for each code value."""
    migration = Migration(spark, inputs)
    expected = migration.recode(migration.in_scope(ACCOUNT), *CODE_COLUMNS)
    # Code combinations have low cardinality, so aggregate before unpivoting.
    sides = {
        "expected_rows": expected,
        "actual_rows": migration.actual(ACCOUNT, *CODE_COLUMNS),
    }
    codes = unpivot_as_strings(
        count_by_key(CODE_COLUMNS, **sides), CODE_COLUMNS, "code", keep=sides
    )
    counts = codes.groupBy("column_name", "code").agg(
        *[F.sum(name).alias(name) for name in sides]
    )
    return counts.withColumn(
        "difference", F.col("actual_rows") - F.col("expected_rows")
    )


def column_profile_compare(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile every account column before and after the migration.

    Shows dropped columns, type changes, lost values and truncated strings.
    """
    migration = Migration(spark, inputs)
    sides = {
        "source": repartition_if_needed(migration.in_scope(ACCOUNT)),
        "migrated": migration.actual(ACCOUNT),
    }
    profiles = union_with_labels(
        "side", {name: profile_columns(df) for name, df in sides.items()}
    )
    schema_diff = compare_schemas(*sides.values()).selectExpr(
        "column_name",
        "IF(presence IN ('common', 'retyped'), presence, 'only_here') AS presence",
    )
    comparison = join_lookup(profiles, schema_diff, "column_name")
    return comparison.select("side", "column_name", "presence", *profiles.columns[2:])
