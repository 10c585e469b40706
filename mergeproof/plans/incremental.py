"""Incremental reconciliation that updates per-key verdicts as new loads arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.errors import MigrationError
from mergeproof.functions.names import Names, quote_identifiers
from mergeproof.operators.compare import Comparison
from mergeproof.operators.joins import join_lookup, keep_matching
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import ACCOUNT
from mergeproof.plans.run import Run
from mergeproof.plans.transform import transform_entity
from mergeproof.sources.sinks import write_folder
from mergeproof.sources.versioned import VersionedTable

# End time of the initial load in the current mock migration.
FIRST_LOAD_END = "2024-03-09 18:00:00"


class VerdictLedger:
    """Stores the applied loads and the per-key verdicts against fixed ``expected`` rows.

    Loads are cumulative and numbered from 0. Applying a load is idempotent and reconciles only
    the keys it affects.
    """

    def __init__(self, folder: str, expected: DataFrame, key: Names, columns: Names):
        self.spark = expected.sparkSession
        self.folder = folder
        self.expected = expected
        self.key = key
        self.columns = columns
        self.verdicts = VersionedTable(self.spark, f"{folder}/verdicts", key)

    def apply(self, load_no: int, df: DataFrame) -> None:
        """Store a load of actual rows and upsert the affected verdicts."""
        if self.verdicts.has(load_no):
            return
        if load_no > 0 and not self.verdicts.has(load_no - 1):
            raise MigrationError(
                f"load {load_no} can't be applied before load {load_no - 1}"
            )
        load_paths = [f"{self.folder}/loads/{number}" for number in range(load_no + 1)]
        expected_df = self.expected
        actual_df = load_df = write_folder(df, load_paths[-1])
        if load_no > 0:
            previous_df = self.spark.read.schema(load_df.schema).parquet(
                *load_paths[:-1]
            )
            expected_df = keep_matching(expected_df, load_df, self.key)
            actual_df = load_df.unionByName(
                keep_matching(previous_df, load_df, self.key)
            )
        comparison = Comparison(expected_df, actual_df, self.key, self.columns)
        self.verdicts.upsert(comparison.verdicts(), load_no)

    def changes(self, load_no: int) -> DataFrame:
        """Return ``verdict_before`` and ``verdict_after`` for keys an incremental load changed."""

        def select_verdicts(df: DataFrame, alias: str) -> DataFrame:
            return df.select(
                *quote_identifiers(self.key), F.col("verdict").alias(alias)
            )

        before_df = select_verdicts(
            self.verdicts.read(before=load_no), "verdict_before"
        )
        after_df = select_verdicts(self.verdicts.written_by(load_no), "verdict_after")
        joined_df = join_lookup(after_df, before_df, self.key)
        changed_df = joined_df.filter("verdict_before IS DISTINCT FROM verdict_after")
        return changed_df.select(
            *quote_identifiers(self.key), "verdict_before", "verdict_after"
        )


def reconcile_incremental(
    spark: SparkSession,
    inputs: Inputs,
    run: Run | None = None,
    cutoff: str = FIRST_LOAD_END,
) -> DataFrame:
    """Reconcile accounts in two loads split at ``cutoff`` and return the changed verdicts."""
    migration = Migration(spark, inputs)
    run = run or Run.trial(spark)
    expected_df = transform_entity(migration, run, ACCOUNT)
    ledger = VerdictLedger(
        run.folder("ledger/account"), expected_df, ACCOUNT.key, ACCOUNT.compared
    )
    actual_df = migration.actual(ACCOUNT)
    before_cutoff = F.coalesce(
        F.col("modified_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False)
    )
    ledger.apply(0, actual_df.filter(before_cutoff))
    ledger.apply(1, actual_df.filter(~before_cutoff))
    return ledger.changes(1)
