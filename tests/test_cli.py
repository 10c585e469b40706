"""Tests for the command-line interface."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mergeproof.cli import main
from mergeproof.jobs import JOBS, REPORTS
from tests.support import make_account, to_multiset, write_exports, write_rows


@pytest.fixture
def command(run):
    """Return a function that executes a CLI command against the test's run and returns its exit code."""
    run_args = [
        "--output",
        run.output_dir,
        "--run",
        run.name,
        "--database",
        run.database,
    ]
    return lambda *args: main([*map(str, args), *run_args])


def test_custom_table_requires_only_key_and_rules(spark, run, command, tmp_path):
    cards = {
        "data1": {"card": ["1"], "state": ["ON"]},
        "data2": {"card": ["2", "3", "4"], "state": [None, None, "GONE"]},
        "combined": {"card": ["1", "2", "3"], "state": ["ON", "OFF", "ON"]},
    }
    for system, columns in cards.items():
        pq.write_table(pa.table(columns), tmp_path / f"{system}_card.parquet")
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps([dict(rule="fill_defaults", defaults={"state": "OFF"})])
    )
    table_args = ["--table", "card", "--input", tmp_path]

    assert command("extract", *table_args) == command("transform", *table_args) == 1
    assert command("extract", *table_args, "--key", "card") == 0
    assert (
        command(
            "transform", *table_args, "--rules", rules_path, "--scope", "state IS NULL"
        )
        == 0
    )
    assert command("reconcile", "--table", "card", "--key", "card") == 0
    assert to_multiset(run.read(spark, "test/card/exceptions")) == to_multiset(
        [("3", "state", "OFF", "ON")]
    )


def test_supports_custom_paths_and_uppercase_names(spark, run, command, tmp_path):
    old_path = tmp_path / "OLD"
    merged_path = tmp_path / "MERGED"
    pq.write_table(pa.table({"CUSTOMER_NO": ["1"], "NAME": ["a"]}), old_path)
    pq.write_table(
        pa.table({"CUSTOMER_NO": ["1", "2"], "NAME": ["b", "c"]}), merged_path
    )
    path_args = [
        "--path",
        f"data1_customer={old_path}",
        "--path",
        f"combined_customer={merged_path}",
    ]
    assert (
        command("extract", "--table", "customer", "--input", tmp_path, *path_args) == 0
    )
    extracted_df = run.read(spark, "extract/customer")
    assert to_multiset(extracted_df) == to_multiset(
        [("1", "b", "data1"), ("2", "c", "data2")]
    )
    assert (
        command(
            "compare",
            "--table",
            "customer",
            "--expected",
            old_path,
            "--actual",
            merged_path,
        )
        == 0
    )
    assert to_multiset(run.read(spark, "test/customer/exceptions")) == to_multiset(
        [("1", "name", "a", "b")]
    )


def test_individual_stages_match_full_rehearsal(spark, run, command, small_exports):
    for stage in ("extract", "transform"):
        assert command(stage, "--table", "account", "--input", small_exports) == 0
    assert command("reconcile", "--table", "account") == 0
    stage_exceptions = to_multiset(run.read(spark, "test/account/exceptions"))

    assert command("rehearse", "--input", small_exports) == 0
    assert to_multiset(run.read(spark, "test/account/exceptions")) == stage_exceptions
    assert command("rehearse", "--input", small_exports, "--resume") == 0
    history_df = spark.table(run.table("history/sign_offs"))
    assert to_multiset(history_df.groupBy("recorded_at").count().select("count")) == {
        (74,): 2
    }


def test_strict_rehearsal_fails_on_mapping_conflicts(command, small_exports, capsys):
    assert command("rehearse", "--input", small_exports, "--strict") == 1
    assert "several new ones" in capsys.readouterr().err


def test_missing_export_error_includes_file_name(command, tmp_path, capsys):
    assert command("transform", "--table", "account", "--input", tmp_path) == 1
    assert "data2_account.parquet" in capsys.readouterr().err


def test_job_report_preview_and_sql_commands(spark, run, command, tmp_path, capsys):
    input_args = [
        "--input",
        write_exports(tmp_path, data2_account=[make_account("4711")]),
    ]
    assert command("job", "keys_not_migrated", *input_args) == 0
    assert spark.table(run.table("test/account/in_scope_not_migrated")).first() == (
        "4711",
    )
    assert command("report", "scope_waterfall", *input_args) == 0
    assert spark.table(run.table("report/scope_waterfall")).first() == (
        "account",
        "in_scope",
        1,
        1,
    )
    assert (
        command("preview", "--table", "account", "--step", "sublimits", *input_args)
        == 0
    )
    assert run.read(spark, "preview/account/sublimits").first() == ("4711", None, "0")
    assert (
        main(
            ["sql", *input_args, "--query", "SELECT cust_ac_no + 1 FROM data2_account"]
        )
        == 0
    )
    assert "4712" in capsys.readouterr().out


def test_stream_processes_available_files_and_exits(spark, run, command, tmp_path):
    row = dict(
        upload_id=1, run_name="mock", entity="account", uploaded_at=datetime(2024, 1, 1)
    )
    write_rows(tmp_path / "0.parquet", "upload_log", [row])
    assert command("stream-progress", "--inbox", tmp_path) == 0
    assert run.read(spark, "stream/upload_progress").first().attempts == 1


@pytest.mark.parametrize(
    "kind, menu", [("job", JOBS), ("report", REPORTS)], ids=["job", "report"]
)
def test_help_lists_available_jobs_and_reports(kind, menu, capsys):
    with pytest.raises(SystemExit):
        main([kind, "--help"])
    assert set(menu) <= set(capsys.readouterr().out.splitlines())


def make_branch_sheet_args(folder, *csv_lines: str) -> list:
    (folder / "branches.csv").write_text("\n".join(["FROM,TO", *csv_lines]))
    return [
        "--sheet",
        f"BRANCH={folder / 'branches.csv'}",
        "--headings",
        "BRANCH=FROM,TO",
    ]


def test_strict_rehearsal_validates_csv_mapping_sheets(command, tmp_path, capsys):
    input_args = [
        "--input",
        write_exports(tmp_path),
        *make_branch_sheet_args(tmp_path, "001,AAA", "001,BBB"),
    ]
    assert command("rehearse", *input_args, "--strict") == 1
    assert "several new ones" in capsys.readouterr().err


def test_commands_accept_table_and_sheet_overrides(spark, run, command, tmp_path):
    inbox = tmp_path / "elsewhere"
    write_rows(
        inbox / "0.parquet",
        "data2_account",
        [make_account("1"), make_account("2", branch_code="9")],
    )
    stale_mapping = [dict(map_name="BRANCH", source_code="9", dest_code="stale")]
    exports = write_exports(tmp_path, code_mapping=stale_mapping)
    input_args = ["--input", exports, "--path", f"data2_account={inbox}"]
    input_args += make_branch_sheet_args(tmp_path, "001,AAA")

    assert command("report", "unmapped_codes", *input_args) == 0
    assert [row.code for row in run.read(spark, "report/unmapped_codes").collect()] == [
        "9"
    ]
    assert command("job", "keys_not_migrated", *input_args) == 0
    assert to_multiset(
        run.read(spark, "test/account/in_scope_not_migrated")
    ) == to_multiset("12")
    assert command("stream-transform", *input_args, "--inbox", inbox) == 0
    assert command("rehearse", *input_args) == 0
    for output in ("stream/transform/account", "transform/account"):
        assert to_multiset(
            run.read(spark, output).select("branch_code")
        ) == to_multiset([("AAA",), ("9",)])


def test_rehearses_custom_table_from_job_config(spark, run, command, tmp_path, capsys):
    cards = {
        "source": {"card": [2, 3, 4], "state": ["0", "0", "0"]},
        "combined": {"card": [1, 2, 3, 5], "state": ["ON", "OFF", "ON", "ON"]},
        "upload": {"card": [2, 2, 3, 5, None]},
    }
    for role, columns in cards.items():
        pq.write_table(pa.table(columns), tmp_path / role)
    job_config = dict(
        {role: str(tmp_path / role) for role in cards},
        run=run.name,
        table="card",
        key="card",
        rules=[dict(rule="map_values", columns="state", table="states")],
        sheets={"states": dict(path=str(tmp_path / "states.csv"), old="was", new="is")},
    )
    (tmp_path / "job.json").write_text(json.dumps(job_config))
    rehearsal_args = ["rehearse-table", "--job", str(tmp_path / "job.json")]
    rehearsal_args += ["--output", run.output_dir, "--database", run.database]
    assert main(rehearsal_args) == 1 and "states.csv" in capsys.readouterr().err

    (tmp_path / "states.csv").write_text("is,was\nOFF,0\n")
    assert main(rehearsal_args) == 0
    assert to_multiset(run.read(spark, "test/card/exceptions")) == to_multiset(
        [("3", "state", "OFF", "ON")]
    )
    assert to_multiset(
        run.read(spark, "test/card/in_scope_not_migrated")
    ) == to_multiset([(4,)])
    assert to_multiset(
        run.read(spark, "test/card/migrated_not_in_scope")
    ) == to_multiset([(5,)])

    path_args = [
        f"--path={role}_chip={tmp_path / role}" for role in ("combined", "upload")
    ]
    chip_args = ["--table", "chip", "--key", "card", "--input", tmp_path, *path_args]
    assert command("extract", *chip_args, "--by", "keys") == 0
    assert to_multiset(run.read(spark, "extract/chip")) == to_multiset(
        run.read(spark, "extract/card")
    )
