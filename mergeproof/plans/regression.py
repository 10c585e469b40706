"""Regression checks that the migration left data1's existing records unchanged."""

from pyspark.sql import DataFrame, SparkSession

from mergeproof.operators.compare import Comparison
from mergeproof.operators.versions import find_changed_rows
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.reconcile import PLAIN_HEADINGS, ReconciliationReports
from mergeproof.plans.rulebook import ACCOUNT, CUSTOMER
from mergeproof.plans.run import Run
from mergeproof.session import run_concurrently

# A record does not count as changed if only this column differs.
_IGNORED = "modified_at"


def reconcile_common_columns(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Return the changed values of existing data1 customers, comparing only shared columns.

    Writes these exceptions and a schema diff of the two tables.
    """
    migration = Migration(spark, inputs)
    before_df, after_df = migration.tables(
        "data1_customer", "combined_customer"
    ).values()
    reports = ReconciliationReports(
        run or Run.trial(spark), "data1_customer", PLAIN_HEADINGS
    )
    comparison = Comparison(before_df, after_df, CUSTOMER.key, ignore=_IGNORED)
    exceptions_df, _ = run_concurrently(
        spark,
        lambda: reports.exceptions(comparison.narrowed()),
        lambda: reports.columns(before_df, after_df),
    )
    return exceptions_df


def reconcile_composite_key(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Return the changed values of existing data1 accounts, keyed by branch and account number.

    Writes these exceptions and publishes the composite keys missing after the migration.
    """
    migration = Migration(spark, inputs)
    before_df, after_df = migration.tables("data1_account", "combined_account").values()
    reports = ReconciliationReports(
        run or Run.trial(spark), "data1_account", PLAIN_HEADINGS
    )
    comparison = Comparison(
        before_df, after_df, ["branch_code", ACCOUNT.key], before_df.columns, _IGNORED
    )
    keys_df = reports.keys(comparison)
    exceptions_df, _ = run_concurrently(
        spark,
        lambda: reports.exceptions(comparison.narrowed(keys_df)),
        lambda: reports.not_migrated(keys_df.drop("alike")),
    )
    return exceptions_df


def whole_row_diff(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the rows of existing data1 accounts whose occurrence count changed in the migration.

    Unlike the value comparison, this also detects added or dropped duplicate rows.
    """
    migration = Migration(spark, inputs)
    before_df, after_df = migration.tables("data1_account", "combined_account").values()
    return find_changed_rows(before_df.drop(_IGNORED), after_df, ACCOUNT.key)
