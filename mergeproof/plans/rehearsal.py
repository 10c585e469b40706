"""Resumable end-to-end migration rehearsal: extract, transform, reconcile and sign off."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.errors import RunStopped
from mergeproof.functions.names import require_columns
from mergeproof.operators.exceptions import NO_EXCEPTIONS
from mergeproof.operators.grouping import union_by_name, union_with_labels
from mergeproof.operators.rules import validate_rules
from mergeproof.plans.extract import extract_entity, list_extract_outputs, split_folder
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.reconcile import (
    FOLDER_REPORTS,
    PUBLISHED_REPORTS,
    ReconciliationReports,
    reconcile_table,
)
from mergeproof.plans.rulebook import ACCOUNT, CUSTOMER, DATA1, DATA2, Entity
from mergeproof.plans.run import Run, log
from mergeproof.plans.transform import transform_entity
from mergeproof.session import run_concurrently
from mergeproof.sources.files import read_text_file, fingerprint_path, write_text_file
from mergeproof.sources.literals import create_literal_df


@dataclass(frozen=True)
class Stage:
    """A rehearsal step that can be skipped on resume once it has completed.

    On success, the stage writes a completion marker to ``receipt`` with its ``options`` and the
    fingerprints of all ``paths`` it read or wrote. It is complete only while the marker matches
    the current state, so a partial output, new export, changed rule or upstream rerun
    invalidates it.
    """

    receipt: str
    work: Callable[[], object]
    paths: Sequence[str]
    options: object = None
    tables: Sequence[str] = ()

    def run(self, spark: SparkSession, resume: bool) -> None:
        """Run the stage, unless ``resume`` is set and it is already complete."""
        if resume and self._is_finished(spark):
            log.info("kept the outputs of %s", self.receipt)
            return
        self.work()
        write_text_file(spark, self.receipt, self._state(spark))

    def _state(self, spark: SparkSession) -> str:
        fingerprints = {path: fingerprint_path(spark, path) for path in self.paths}
        return json.dumps(
            {"paths": fingerprints, "options": self.options}, indent=1, default=str
        )

    def _is_finished(self, spark: SparkSession) -> bool:
        tables_exist = all(map(spark.catalog.tableExists, self.tables))
        return tables_exist and read_text_file(spark, self.receipt) == self._state(
            spark
        )


def check_inputs(migration: Migration, entity: Entity) -> None:
    """Raise if any table or column required to rehearse ``entity`` is missing."""
    required_columns = {
        f"{DATA1}_{entity.name}": [entity.key],
        f"{DATA2}_{entity.name}": entity.columns,
        f"combined_{entity.name}": entity.columns,
    }
    for name, export_df in migration.tables(*required_columns).items():
        require_columns(export_df.columns, required_columns[name], name)
    rules = entity.rules
    validate_rules(
        migration.source(entity).columns, rules, migration.lookup_tables(rules)
    )


def _rehearse_entity(
    migration: Migration, entity: Entity, run: Run, resume: bool, files: int | None
) -> None:
    spark = migration.spark
    input_paths = migration.paths_read()
    extract_paths = [run.folder(output) for output in list_extract_outputs(entity)]
    transform_path = run.folder(f"transform/{entity.name}")
    reports = ReconciliationReports(run, entity.name)
    published_outputs = [reports.output(report) for report in PUBLISHED_REPORTS]
    report_outputs = [*published_outputs, *map(reports.output, FOLDER_REPORTS)]
    extract_stage = Stage(
        receipt=run.folder(f"receipts/{entity.name}_extract"),
        work=lambda: extract_entity(migration, run, entity, files),
        paths=[*input_paths, *extract_paths],
        options=[entity.key, entity.columns, entity.other_kinds, files],
    )
    transform_stage = Stage(
        receipt=run.folder(f"receipts/{entity.name}_transform"),
        work=lambda: transform_entity(migration, run, entity, files),
        paths=[*input_paths, transform_path],
        options=[entity.columns, entity.exclusions, entity.rules, files],
    )
    reconcile_stage = Stage(
        receipt=run.folder(f"receipts/{entity.name}_test"),
        work=lambda: reconcile_table(
            spark, run, entity.name, entity.key, entity.compared
        ),
        paths=[*extract_paths, transform_path, *map(run.folder, report_outputs)],
        tables=[run.table(output) for output in published_outputs],
    )
    run_concurrently(
        spark,
        lambda: extract_stage.run(spark, resume),
        lambda: transform_stage.run(spark, resume),
    )
    reconcile_stage.run(spark, resume)


def rehearse(
    spark: SparkSession,
    inputs: Inputs,
    run: Run,
    entities: Sequence[Entity] = (CUSTOMER, ACCOUNT),
    resume: bool = False,
    sheets: Mapping[str, str] | None = None,
    files: int | None = None,
) -> None:
    """Validate all inputs, then extract, transform and reconcile ``entities``.

    With ``resume``, stages that an earlier attempt completed on the same inputs are skipped.
    """
    jobs = [(Migration(spark, inputs, sheets), entity) for entity in entities]
    run_concurrently(spark, *[partial(check_inputs, *job) for job in jobs])
    run_concurrently(
        spark, *[partial(_rehearse_entity, *job, run, resume, files) for job in jobs]
    )


def build_sign_off_sheet(
    spark: SparkSession, run: Run, entities: Sequence[Entity] = (CUSTOMER, ACCOUNT)
) -> DataFrame:
    """Return a run's published completeness metrics and exception counts per compared column."""
    group_columns = ["table_name", "area", "column_name"]
    zero_count_rows = [
        (entity.name, "EXCEPTIONS", name, 0)
        for entity in entities
        for name in entity.compared
    ]
    schema = "table_name string, area string, column_name string, count bigint"
    metric_dfs = [create_literal_df(spark, zero_count_rows, schema)]
    for entity in entities:
        reports = ReconciliationReports(run, entity.name)
        completeness_df = spark.table(run.table(reports.output("completeness_counts")))
        exception_counts_df = spark.table(run.table(reports.output("grouped")))
        labels = {"table_name": F.lit(entity.name), "area": F.lit("EXCEPTIONS")}
        metric_dfs.append(completeness_df.withColumn("column_name", F.lit("*")))
        metric_dfs.append(
            exception_counts_df.filter(
                F.col("column_name") != NO_EXCEPTIONS
            ).withColumns(labels)
        )
    return (
        union_by_name(metric_dfs)
        .groupBy(*group_columns)
        .agg(F.sum("count").alias("count"))
    )


def record_sign_off(run: Run, sheet: DataFrame) -> DataFrame:
    """Append a sign-off sheet to the run's history, which, unlike reports, is kept on rerun."""
    timestamped_df = sheet.withColumn("recorded_at", F.current_timestamp())
    return run.publish("history/sign_offs", timestamped_df, mode="append")


def count_output_rows(spark: SparkSession, run: Run, entity: Entity) -> DataFrame:
    """Return ``output_name`` and ``row_count`` for each rehearsal output of ``entity``."""
    reports = ReconciliationReports(run, entity.name)
    folders = {
        **{
            f"extract_{origin}": split_folder(run, entity.name, origin)
            for origin in (DATA1, DATA2)
        },
        "transform": run.folder(f"transform/{entity.name}"),
        **{report: run.folder(reports.output(report)) for report in FOLDER_REPORTS},
    }
    outputs = {
        **{name: spark.read.parquet(folder) for name, folder in folders.items()},
        **{
            name: spark.table(run.table(reports.output(name)))
            for name in PUBLISHED_REPORTS
        },
    }
    row_counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in outputs.items()
    }
    return union_with_labels("output_name", row_counts)


def migration_run(
    spark: SparkSession,
    inputs: Inputs,
    run: Run | None = None,
    resume: bool = False,
    sheets: Mapping[str, str] | None = None,
    files: int | None = None,
) -> DataFrame:
    """Rehearse the customer and account migration, and return the sign-off sheet."""
    run = run or Run.trial(spark)
    rehearse(spark, inputs, run, resume=resume, sheets=sheets, files=files)
    return build_sign_off_sheet(spark, run)


def restart_drill(
    spark: SparkSession,
    inputs: Inputs,
    run: Run | None = None,
    stop_after: str = "exceptions",
) -> DataFrame:
    """Test recovery: interrupt a customer rehearsal, resume it and return its output row counts.

    The first attempt stops after writing the output whose name ends in ``stop_after``.
    """
    run = run or Run.trial(spark)

    def inject_failure(output: str) -> None:
        run.on_written(output)
        if output.endswith(stop_after):
            raise RunStopped(f"stopped after {output}")

    try:
        rehearse(spark, inputs, replace(run, on_written=inject_failure), [CUSTOMER])
    except RunStopped as exc:
        log.info("%s; resuming", exc)
    rehearse(spark, inputs, run, [CUSTOMER], resume=True)
    return count_output_rows(spark, run, CUSTOMER)
