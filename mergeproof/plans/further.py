"""Config-driven mock migrations for tables that are not defined in the rulebook."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.errors import RuleError
from mergeproof.functions.names import Names, as_list, column
from mergeproof.operators.exceptions import NO_EXCEPTIONS
from mergeproof.operators.grouping import union_with_labels
from mergeproof.operators.rules import Rule, validate_rules
from mergeproof.plans.extract import extract_by_keys
from mergeproof.plans.migration import InputLayout, Migration
from mergeproof.plans.reconcile import ReconciliationReports, reconcile_table
from mergeproof.plans.rulebook import DATA2
from mergeproof.plans.run import Run
from mergeproof.plans.transform import transform_table
from mergeproof.session import run_concurrently
from mergeproof.sources.sheets import Sheet

_FINDING_REPORTS = ("in_scope_not_migrated", "migrated_not_in_scope", "exceptions")


@dataclass(frozen=True)
class TableJob:
    """Configuration for the mock migration of a single table.

    ``source``, ``combined`` and ``upload`` are the paths to the data2 export, the merged table
    and the uploaded keys. ``lookups`` and ``sheets`` hold the Parquet tables and CSV mapping
    sheets referenced by ``rules``. The SQL predicate ``scope`` selects the source rows to migrate,
    and ``tested`` selects the migrated rows to reconcile. ``columns`` lists the migrated table's
    columns and ``compared`` the columns to compare; both default to all columns.
    """

    run: str
    table: str
    key: Names
    source: str
    combined: str
    upload: str
    rules: Sequence[Rule] = ()
    lookups: Mapping[str, str] = field(default_factory=dict)
    sheets: Mapping[str, Sheet] = field(default_factory=dict)
    scope: str = "TRUE"
    tested: str = "TRUE"
    columns: Names | None = None
    compared: Names | None = None

    @classmethod
    def from_json(cls, text: str) -> "TableJob":
        """Parse a JSON object of job fields. Each sheet has ``path``, ``old`` and ``new``."""
        try:
            config = json.loads(text)
            sheets = {
                name: Sheet(**sheet) for name, sheet in config.pop("sheets", {}).items()
            }
            return cls(**config, sheets=sheets)
        except (TypeError, json.JSONDecodeError) as error:
            raise RuleError(f"the job's description is faulty: {error}") from None

    def inputs(self) -> InputLayout:
        """Return the job's input layout, using the table names that the pipeline stages expect."""
        role_paths = {
            DATA2: self.source,
            "combined": self.combined,
            "upload": self.upload,
        }
        paths = {f"{role}_{self.table}": path for role, path in role_paths.items()}
        return InputLayout(sheets=self.sheets, paths={**self.lookups, **paths})


def rehearse_table(
    spark: SparkSession, job: TableJob, output_dir: str, database: str = Run.database
) -> DataFrame:
    """Extract, transform and reconcile one table, overwriting only its outputs in the run.

    All inputs and rules are validated before anything is written. Returns the missing keys,
    unexpected keys and exceptions, each labeled with its ``area``.
    """
    migration = Migration(spark, job.inputs())
    run = Run(output_dir, job.run, database)
    for role in ("combined", "upload"):
        migration.table(f"{role}_{job.table}", *as_list(job.key))
    source_df = migration.table(f"{DATA2}_{job.table}")
    validate_rules(source_df.columns, job.rules, migration.lookup_tables(job.rules))
    run_concurrently(
        spark,
        lambda: extract_by_keys(migration, run, job.table, job.key),
        lambda: transform_table(
            migration, run, job.table, job.rules, job.scope, job.columns
        ),
    )
    reconcile_table(spark, run, job.table, job.key, job.compared, tested=job.tested)

    reports = ReconciliationReports(run, job.table)
    string_keys = {name: column(name).cast("string") for name in as_list(job.key)}
    findings = {
        name.upper(): run.read(spark, reports.output(name)).withColumns(string_keys)
        for name in _FINDING_REPORTS
    }
    return union_with_labels("area", findings).filter(
        ~F.col("column_name").eqNullSafe(NO_EXCEPTIONS)
    )
