"""Command-line interface. Run with ``python -m mergeproof COMMAND ...`` or via spark-submit."""

import argparse
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

import mergeproof
from mergeproof.errors import MigrationError, RuleError
from mergeproof.jobs import JOBS, REPORTS
from mergeproof.operators.compare import Comparison
from mergeproof.plans import further
from mergeproof.plans.extract import (
    extract_by_keys,
    extract_by_upload,
    extract_table,
    split_by_kind,
)
from mergeproof.plans.migration import InputLayout, Migration
from mergeproof.plans.previews import preview_step
from mergeproof.plans.reconcile import ReconciliationReports, reconcile_table
from mergeproof.plans.rehearsal import migration_run, record_sign_off
from mergeproof.plans.rulebook import ENTITIES
from mergeproof.plans.run import Run, log
from mergeproof.plans.transform import transform_entity, transform_table
from mergeproof.reports.readiness import mapping_conflicts
from mergeproof.session import build_session
from mergeproof.sources.sheets import Sheet
from mergeproof.sources.views import register_views
from mergeproof.streaming import accounts, uploads
from mergeproof.streaming.arrivals import Pace

# Only limits console output. Results are always written in full.
_MAX_DISPLAY_ROWS = 100


def _named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=PATH")
    return name, path


def _named_headings(text: str) -> tuple[str, list[str]]:
    name, _, headers = text.partition("=")
    if headers.count(",") != 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=OLD,NEW")
    return name, headers.split(",")


_EXTRACT_MODES = {
    "data1": extract_table,
    "upload": extract_by_upload,
    "keys": extract_by_keys,
}
_NAMED_PATH_KWARGS = dict(type=_named_path, action="append", default=[])
_OPTIONS = {
    "input": dict(
        required=True, help="folder with one <table>.parquet per input table"
    ),
    "output": dict(required=True, help="folder below which each run keeps its outputs"),
    "run": dict(required=True, help="name of the run, such as mock_3"),
    "database": dict(
        default=Run.database, help="catalog database for the report tables"
    ),
    "table": dict(
        required=True, help="customer, account or the name of a further table"
    ),
    "key": dict(nargs="+", help="key columns; known already for customer and account"),
    "by": dict(
        choices=_EXTRACT_MODES,
        default="data1",
        help="what tells the origin: data1's export, the upload log or the table upload_<table>",
    ),
    "files": dict(type=int, help="number of files to write; by default Spark chooses"),
    "sheet": dict(
        **_NAMED_PATH_KWARGS, help="NAME=PATH of a mapping sheet that is a CSV file"
    ),
    "headings": dict(
        _NAMED_PATH_KWARGS,
        type=_named_headings,
        help="NAME=OLD,NEW: the code columns of a CSV sheet",
    ),
    "job": dict(
        type=Path, required=True, help="JSON file that describes a further table"
    ),
    "path": dict(
        **_NAMED_PATH_KWARGS, help="NAME=PATH of an input table that lies elsewhere"
    ),
    "expected": dict(
        required=True, help="Parquet file or folder with the expected rows"
    ),
    "actual": dict(required=True, help="Parquet file or folder with the actual rows"),
    "rules": dict(type=Path, help="JSON file with a rule list, for a further table"),
    "scope": dict(
        default="TRUE", help="SQL condition on the rows that --rules applies to"
    ),
    "columns": dict(nargs="+", help="columns to keep or to compare; by default all"),
    "ignore": dict(
        nargs="*", default=["modified_at"], help="columns that are not compared"
    ),
    "resume": dict(action="store_true", help="keep the stages that are finished"),
    "strict": dict(
        action="store_true", help="stop if a mapping table contradicts itself"
    ),
    "step": dict(required=True, help="name of a step in the rulebook"),
    "query": dict(required=True, help="Spark SQL, with each input table as a view"),
    "inbox": dict(required=True, help="folder in which the Parquet files arrive"),
    "account-inbox": dict(
        required=True, help="folder in which the combined accounts arrive"
    ),
    "every": dict(help="keep watching at this interval, such as '1 minute'"),
    "max-files": dict(type=int, help="the most files to take in one batch"),
}
_SOURCE_OPTIONS = ("input", "path", "sheet", "headings")
_RUN_OPTIONS = ("output", "run", "database")
_STREAM_OPTIONS = ("inbox", *_RUN_OPTIONS, "every", "max-files")


def _build_input_layout(args: Namespace) -> InputLayout:
    sheets = dict(args.sheet)
    for name, headers in dict(args.headings).items():
        if name not in sheets:
            raise MigrationError(f"--headings {name} needs --sheet {name}")
        sheets[name] = Sheet(sheets[name], *headers)
    return InputLayout(args.input, sheets, dict(args.path))


def _build_migration(spark: SparkSession, args: Namespace) -> Migration:
    return Migration(spark, _build_input_layout(args))


def _build_run(args: Namespace) -> Run:
    return Run(args.output, args.run, args.database)


def _build_trigger_config(args: Namespace) -> Pace:
    return Pace(args.every, args.max_files)


def _build_account_stream_args(spark: SparkSession, args: Namespace) -> tuple:
    return (
        spark,
        _build_input_layout(args),
        args.inbox,
        _build_run(args),
        _build_trigger_config(args),
    )


def _key(args: Namespace) -> list[str]:
    if not args.key and args.table not in ENTITIES:
        raise MigrationError(f"the table {args.table} needs --key")
    return args.key or [ENTITIES[args.table].key]


def _show_report_summary(spark: SparkSession, run: Run, table: str) -> None:
    for name in ("completeness_counts", "grouped"):
        run.read(spark, ReconciliationReports(run, table).output(name)).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Split a combined table by source system."""
    migration = _build_migration(spark, args)
    run = _build_run(args)
    key_columns = _key(args)
    _EXTRACT_MODES[args.by](migration, run, args.table, key_columns, args.files)
    if args.table in ENTITIES and ENTITIES[args.table].other_kinds:
        split_by_kind(spark, run, ENTITIES[args.table], args.files)


def transform(spark: SparkSession, args: Namespace) -> None:
    """Apply the transformation rules and write a table's expected post-migration rows."""
    migration = _build_migration(spark, args)
    run = _build_run(args)
    if args.rules:
        rules = json.loads(args.rules.read_text(encoding="utf-8"))
        transform_table(
            migration, run, args.table, rules, args.scope, args.columns, args.files
        )
    elif args.table in ENTITIES:
        transform_entity(migration, run, ENTITIES[args.table], args.files)
    else:
        raise RuleError(f"the table {args.table} needs --rules")


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a run's extract and transform outputs for a table and write all reports."""
    run = _build_run(args)
    reconcile_table(spark, run, args.table, _key(args), args.columns, args.ignore)
    _show_report_summary(spark, run, args.table)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Compare any two Parquet tables and write all reports."""
    run = _build_run(args)
    dfs = map(spark.read.parquet, (args.expected, args.actual))
    ReconciliationReports(run, args.table).full_test(
        Comparison(*dfs, _key(args), args.columns, args.ignore)
    )
    _show_report_summary(spark, run, args.table)


def rehearse(spark: SparkSession, args: Namespace) -> None:
    """Extract, transform and reconcile customers and accounts, then print the sign-off report."""
    inputs = _build_input_layout(args)
    run = _build_run(args)
    if args.strict:
        mapping_conflicts(spark, inputs, strict=True)
    sign_off_df = migration_run(spark, inputs, run, args.resume, files=args.files)
    record_sign_off(run, sign_off_df)
    sign_off_df.orderBy("table_name", "column_name", "area").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def rehearse_table(spark: SparkSession, args: Namespace) -> None:
    """Extract, transform and reconcile an additional table configured in a JSON file."""
    table_job = further.TableJob.from_json(args.job.read_text(encoding="utf-8"))
    further.rehearse_table(spark, table_job, args.output, args.database)
    _show_report_summary(
        spark, Run(args.output, table_job.run, args.database), table_job.table
    )


def preview(spark: SparkSession, args: Namespace) -> None:
    """Write the values before and after one step of the rulebook."""
    if args.table not in ENTITIES:
        raise RuleError(f"the rulebook has steps for {' and '.join(ENTITIES)} only")
    migration = _build_migration(spark, args)
    changes_df = preview_step(migration, ENTITIES[args.table], args.step)
    _build_run(args).save(f"preview/{args.table}/{args.step}", changes_df).show(
        _MAX_DISPLAY_ROWS
    )


def job(spark: SparkSession, args: Namespace) -> None:
    """Run a standalone job directly on the source exports."""
    JOBS[args.name](spark, _build_input_layout(args), _build_run(args)).show(
        _MAX_DISPLAY_ROWS
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Publish a report as an output directory and a catalog table."""
    report_df = REPORTS[args.name](spark, _build_input_layout(args))
    _build_run(args).publish(f"report/{args.name}", report_df).show(_MAX_DISPLAY_ROWS)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the input tables."""
    register_views(_build_migration(spark, args).tables())
    spark.sql(args.query).show(_MAX_DISPLAY_ROWS, truncate=False)


def stream_extract(spark: SparkSession, args: Namespace) -> None:
    """Split combined accounts by source system as files arrive."""
    accounts.extract_arriving_accounts(*_build_account_stream_args(spark, args))


def stream_transform(spark: SparkSession, args: Namespace) -> None:
    """Apply the account rules to source files as they arrive."""
    accounts.transform_arriving_accounts(*_build_account_stream_args(spark, args))


def stream_check(spark: SparkSession, args: Namespace) -> None:
    """Validate migrated accounts as they arrive and track failure counts per column."""
    accounts.check_arriving_accounts(*_build_account_stream_args(spark, args))


def stream_progress(spark: SparkSession, args: Namespace) -> None:
    """Track hourly counts of upload attempts, successes and errors."""
    uploads.follow_upload_progress(
        spark, args.inbox, _build_run(args), _build_trigger_config(args)
    )


def stream_state(spark: SparkSession, args: Namespace) -> None:
    """Track the current upload state of each record."""
    uploads.follow_upload_state(
        spark, args.inbox, _build_run(args), _build_trigger_config(args)
    )


def stream_landings(spark: SparkSession, args: Namespace) -> None:
    """Match processed uploads to accounts arriving in the target system."""
    uploads.follow_upload_landings(
        spark,
        args.inbox,
        args.account_inbox,
        _build_run(args),
        _build_trigger_config(args),
    )


_COMMANDS = {
    extract: (*_SOURCE_OPTIONS, *_RUN_OPTIONS, "table", "key", "by", "files"),
    transform: (
        *_SOURCE_OPTIONS,
        *_RUN_OPTIONS,
        "table",
        "rules",
        "scope",
        "columns",
        "files",
    ),
    reconcile: (*_RUN_OPTIONS, "table", "key", "columns", "ignore"),
    compare: ("expected", "actual", *_RUN_OPTIONS, "table", "key", "columns", "ignore"),
    rehearse: (*_SOURCE_OPTIONS, *_RUN_OPTIONS, "files", "resume", "strict"),
    rehearse_table: ("job", "output", "database"),
    preview: (*_SOURCE_OPTIONS, *_RUN_OPTIONS, "table", "step"),
    job: (*_SOURCE_OPTIONS, *_RUN_OPTIONS),
    report: (*_SOURCE_OPTIONS, *_RUN_OPTIONS),
    sql: (*_SOURCE_OPTIONS, "query"),
    stream_extract: (*_SOURCE_OPTIONS, *_STREAM_OPTIONS),
    stream_transform: (*_SOURCE_OPTIONS, *_STREAM_OPTIONS),
    stream_check: (*_SOURCE_OPTIONS, *_STREAM_OPTIONS),
    stream_progress: _STREAM_OPTIONS,
    stream_state: _STREAM_OPTIONS,
    stream_landings: (*_STREAM_OPTIONS, "account-inbox"),
}
_COMMAND_REGISTRIES = {job: JOBS, report: REPORTS}


def _add_registry_choices(
    parser: ArgumentParser, registry: Mapping[str, Callable]
) -> None:
    parser.add_argument(
        "name", choices=registry, metavar="NAME", help="one of the names below"
    )
    entries = [
        f"{name}\n    {func.__doc__.splitlines()[0]}" for name, func in registry.items()
    ]
    parser.epilog = "\n".join(entries)
    parser.formatter_class = argparse.RawDescriptionHelpFormatter


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsing stores the selected subcommand's handler in ``command``."""
    parser = ArgumentParser(prog="mergeproof", description=mergeproof.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        if command in _COMMAND_REGISTRIES:
            _add_registry_choices(subparser, _COMMAND_REGISTRIES[command])
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"mergeproof {args.command.__name__}"
    )
    try:
        args.command(spark, args)
    except (MigrationError, AnalysisException) as error:
        print(f"mergeproof: {error}", file=sys.stderr)
        return 1
    return 0
