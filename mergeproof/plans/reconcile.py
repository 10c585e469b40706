"""Reconcile migrated data against the expected output and write the reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.names import Names, column
from mergeproof.operators.amounts import compare_amount_text
from mergeproof.operators.compare import Comparison, compare_schemas
from mergeproof.operators.completeness import (
    filter_matched_rows,
    compute_completeness_metrics,
    missing_keys,
    surplus_keys,
)
from mergeproof.operators.exceptions import (
    build_no_exceptions_row,
    count_per_column,
    sample_per_column,
)
from mergeproof.operators.grouping import union_by_name
from mergeproof.plans.extract import actual_folder, extract_actual
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import ACCOUNT, CUSTOMER, ENTITIES, Entity
from mergeproof.plans.run import Run
from mergeproof.plans.transform import transform_entity
from mergeproof.session import run_concurrently, map_concurrently
from mergeproof.sources.scratch import materialize

SAMPLE_SIZE = 100

# Column names for the expected and actual values. When reconciling a migration, the expected
# value is derived from data2 and the actual value is what data1 now holds.
PLAIN_HEADINGS = ("expected_value", "actual_value")
MOVE_HEADINGS = ("data2_value", "data1_value")

# Reports of a full reconciliation: those also registered as catalog tables, and folder-only ones.
PUBLISHED_REPORTS = (
    "in_scope_not_migrated",
    "migrated_not_in_scope",
    "completeness_counts",
    "sample",
    "grouped",
)
FOLDER_REPORTS = ("migrated", "exceptions")


class ReconciliationReports:
    """Writes the reports for one table in one run, under ``test/<table>``.

    Each report method overwrites its report and returns the stored result.
    """

    def __init__(self, run: Run, table: str, headings: Sequence[str] = MOVE_HEADINGS):
        self.run = run
        self.table = table
        self.headings = dict(zip(PLAIN_HEADINGS, headings, strict=True))

    def output(self, report: str) -> str:
        """Return a report's output path, relative to the run."""
        return f"test/{self.table}/{report}"

    def not_migrated(self, key_counts_df: DataFrame) -> DataFrame:
        """Publish the keys that were in scope but not migrated."""
        return self.run.publish(
            self.output("in_scope_not_migrated"), missing_keys(key_counts_df)
        )

    def not_in_scope(self, key_counts_df: DataFrame) -> DataFrame:
        """Publish the keys that were migrated but not in scope."""
        return self.run.publish(
            self.output("migrated_not_in_scope"), surplus_keys(key_counts_df)
        )

    def migrated(self, expected: DataFrame, missing: DataFrame) -> DataFrame:
        """Write the expected rows whose key was migrated."""
        return self.run.save(
            self.output("migrated"), filter_matched_rows(expected, missing)
        )

    def completeness(self, key_counts_df: DataFrame) -> DataFrame:
        """Publish the five completeness metrics."""
        metrics_df = compute_completeness_metrics(key_counts_df).select(
            F.lit(self.table).alias("table_name"), "*"
        )
        return self.run.publish(self.output("completeness_counts"), metrics_df)

    def columns(self, expected: DataFrame, actual: DataFrame) -> DataFrame:
        """Write the schema diff: columns that are shared, differ in type or exist on one side."""
        return self.run.save(self.output("columns"), compare_schemas(expected, actual))

    def exceptions(self, comparison: Comparison) -> DataFrame:
        """Write every value mismatch, or a single placeholder row if there are none."""
        string_keys = {name: column(name).cast("string") for name in comparison.key}
        exceptions_df = (
            comparison.exceptions()
            .withColumns(string_keys)
            .withColumnsRenamed(self.headings)
        )
        stored_df = self.run.save(self.output("exceptions"), exceptions_df)
        if stored_df.isEmpty():
            return self.run.save(
                self.output("exceptions"), build_no_exceptions_row(stored_df)
            )
        return stored_df

    def sample(self, exceptions: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
        """Publish up to ``size`` exceptions per column."""
        sample_df = sample_per_column(exceptions, size).withColumnsRenamed(
            self.headings
        )
        return self.run.publish(self.output("sample"), sample_df)

    def grouped(self, exceptions: DataFrame) -> DataFrame:
        """Publish the exception count per column."""
        return self.run.publish(self.output("grouped"), count_per_column(exceptions))

    def keys(self, comparison: Comparison) -> DataFrame:
        """Write each key with its row count on each side and whether all its rows match."""
        return self.run.save(self.output("keys"), comparison.check_keys())

    def full_test(self, comparison: Comparison) -> DataFrame:
        """Write all completeness and value reports, and return the exceptions."""
        spark = comparison.expected.sparkSession
        keys_df = self.keys(comparison)
        key_counts_df = keys_df.drop("alike")

        def write_value_reports() -> DataFrame:
            stored_df = self.exceptions(comparison.narrowed(keys_df))
            run_concurrently(
                spark, lambda: self.sample(stored_df), lambda: self.grouped(stored_df)
            )
            return stored_df

        exceptions_df, *_ = run_concurrently(
            spark,
            write_value_reports,
            lambda: self.migrated(
                comparison.expected, self.not_migrated(key_counts_df)
            ),
            lambda: self.not_in_scope(key_counts_df),
            lambda: self.completeness(key_counts_df),
        )
        return exceptions_df


def reconcile_table(
    spark: SparkSession,
    run: Run,
    table: str,
    key: Names,
    columns: Names | None = None,
    ignore: Names = (),
    tested: str = "TRUE",
) -> DataFrame:
    """Reconcile the run's stored extract of ``table`` against its stored transform output.

    Compares ``columns``, by default all shared ones, except those in ``ignore``, on the extracted
    rows that match the SQL predicate ``tested``. Writes all reports and returns the exceptions.
    """
    expected_df = run.read(spark, f"transform/{table}")
    actual_df = spark.read.parquet(actual_folder(run, table)).filter(tested)
    return ReconciliationReports(run, table).full_test(
        Comparison(expected_df, actual_df, key, columns, ignore)
    )


def reconcile_entity(migration: Migration, run: Run, entity: Entity) -> DataFrame:
    """Write an entity's expected and actual rows, then reconcile the stored outputs."""
    expected_and_actual = run_concurrently(
        migration.spark,
        lambda: transform_entity(migration, run, entity),
        lambda: extract_actual(migration, run, entity),
    )
    return ReconciliationReports(run, entity.name).full_test(
        Comparison(*expected_and_actual, entity.key, entity.compared)
    )


def reconcile_customer(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Extract, transform and reconcile customers; write all reports and return the exceptions."""
    return reconcile_entity(Migration(spark, inputs), run or Run.trial(spark), CUSTOMER)


def reconcile_account(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Extract, transform and reconcile accounts; write all reports and return the exceptions."""
    return reconcile_entity(Migration(spark, inputs), run or Run.trial(spark), ACCOUNT)


def completeness_counts(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Publish counts of expected, migrated, missing and unexpected customers and accounts."""
    migration, run = Migration(spark, inputs), run or Run.trial(spark)

    def publish_metrics(table: str) -> DataFrame:
        return ReconciliationReports(run, table).completeness(
            migration.census(ENTITIES[table])
        )

    return union_by_name(map_concurrently(spark, publish_metrics, ENTITIES).values())


def keys_not_migrated(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Publish the account numbers that were in scope but not migrated."""
    key_counts_df = Migration(spark, inputs).census(ACCOUNT)
    return ReconciliationReports(run or Run.trial(spark), ACCOUNT.name).not_migrated(
        key_counts_df
    )


def keys_not_in_scope(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Publish the customer numbers that were migrated but not in scope."""
    key_counts_df = Migration(spark, inputs).census(CUSTOMER)
    return ReconciliationReports(run or Run.trial(spark), CUSTOMER.name).not_in_scope(
        key_counts_df
    )


def migrated_expected_rows(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Write the expected accounts whose key was migrated; only these have their values compared."""
    migration = Migration(spark, inputs)
    expected_df, missing_df = run_concurrently(
        spark,
        lambda: migration.expected(ACCOUNT),
        lambda: materialize(missing_keys(migration.census(ACCOUNT))),
    )
    return ReconciliationReports(run or Run.trial(spark), ACCOUNT.name).migrated(
        expected_df, missing_df
    )


def exception_sample(
    spark: SparkSession, inputs: Inputs, run: Run | None = None, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Publish a sample of up to ``size`` exceptions per account column."""
    exceptions_df = Migration(spark, inputs).comparison(ACCOUNT).enough_exceptions(size)
    return ReconciliationReports(run or Run.trial(spark), ACCOUNT.name).sample(
        exceptions_df, size
    )


def exception_summary(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Write the customer exceptions and publish per-column counts to show which rules failed."""
    reports = ReconciliationReports(run or Run.trial(spark), CUSTOMER.name)
    return reports.grouped(
        reports.exceptions(Migration(spark, inputs).comparison(CUSTOMER))
    )


def reconcile_mixed_types(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Compare overdraft limits by value: free text in data2, numeric after the migration.

    Also writes a schema diff, which shows every column whose type changed.
    """
    migration = Migration(spark, inputs)
    source_df, combined_df = migration.tables(
        "data2_account", "combined_account"
    ).values()
    migrated_df = migration.moved(ACCOUNT, ACCOUNT.key, "od_limit")
    exceptions_df, _ = run_concurrently(
        spark,
        lambda: compare_amount_text(source_df, migrated_df, ACCOUNT.key, "od_limit"),
        lambda: ReconciliationReports(run or Run.trial(spark), "data2_account").columns(
            source_df, combined_df
        ),
    )
    return exceptions_df
