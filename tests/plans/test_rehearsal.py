"""Tests for interrupting, resuming and rerunning a migration rehearsal."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mergeproof.errors import RunStopped, SchemaError
from mergeproof.plans.rehearsal import count_output_rows, rehearse
from mergeproof.plans.rulebook import CUSTOMER
from tests.support import make_customer, write_exports, write_rows

EXPECTED_ROW_COUNTS = {
    "extract_data1": 1,
    "extract_data2": 2,
    "transform": 2,
    "in_scope_not_migrated": 1,
    "migrated_not_in_scope": 1,
    "migrated": 1,
    "completeness_counts": 5,
    "exceptions": 1,
    "sample": 1,
    "grouped": 1,
}
# Stage orchestration doesn't depend on the specific rules, so one rule is enough for these tests.
NAMES_ONLY = replace(
    CUSTOMER,
    columns=["customer_no", "full_name"],
    steps={
        "names": [
            dict(rule="fill_nulls_with_value", columns="full_name", value="UNKNOWN")
        ]
    },
)


@pytest.fixture
def bank(tmp_path):
    return write_exports(
        tmp_path,
        data1_customer=[make_customer("1")],
        data2_customer=[make_customer("2"), make_customer("3")],
        combined_customer=[make_customer("1"), make_customer("2"), make_customer("4")],
    )


def resume_and_list_stages(spark, input_dir, run, entity=NAMES_ONLY):
    """Resume the run and return the names of the stages that wrote output."""
    written_outputs = []
    rehearse(
        spark,
        input_dir,
        replace(run, on_written=written_outputs.append),
        [entity],
        resume=True,
    )
    return {output.split("/")[0] for output in written_outputs}


def get_row_counts(spark, run):
    return dict(count_output_rows(spark, run, NAMES_ONLY).collect())


def test_run_resumes_after_repeated_interruptions(spark, bank, run):
    for stop_after in ("transform/customer", "keys", "exceptions", "grouped"):

        def interrupt_run(output, stop_after=stop_after):
            if output.endswith(stop_after):
                raise RunStopped(output)

        with pytest.raises(RunStopped):
            rehearse(
                spark,
                bank,
                replace(run, on_written=interrupt_run),
                [NAMES_ONLY],
                resume=True,
            )
    assert resume_and_list_stages(spark, bank, run) == {"test"}
    assert get_row_counts(spark, run) == EXPECTED_ROW_COUNTS
    assert resume_and_list_stages(spark, bank, run) == set()


def test_stage_reruns_when_outputs_inputs_or_rules_change(spark, bank, run):
    resume_and_list_stages(spark, bank, run)
    next(Path(run.folder("transform/customer")).glob("*.parquet")).write_bytes(b"half")
    assert resume_and_list_stages(spark, bank, run) == {"transform", "test"}
    assert get_row_counts(spark, run) == EXPECTED_ROW_COUNTS

    without_rules = replace(NAMES_ONLY, steps={})
    assert resume_and_list_stages(spark, bank, run, without_rules) == {
        "transform",
        "test",
    }

    write_rows(
        Path(bank, "combined_customer.parquet"),
        "combined_customer",
        [make_customer("2")],
    )
    assert {"extract", "test"} <= resume_and_list_stages(
        spark, bank, run, without_rules
    )
    assert get_row_counts(spark, run)["extract_data2"] == 1


def test_run_does_not_modify_outputs_of_other_runs(spark, bank, run):
    def get_file_mtimes():
        run_dir = Path(run.output_dir, run.name)
        return {path: path.stat().st_mtime_ns for path in run_dir.rglob("*")}

    resume_and_list_stages(spark, bank, run)
    mtimes_before = get_file_mtimes()
    resume_and_list_stages(
        spark, bank, replace(run, name="mock_4"), replace(NAMES_ONLY, steps={})
    )
    assert get_file_mtimes() == mtimes_before
    assert get_row_counts(spark, run) == EXPECTED_ROW_COUNTS


def test_missing_input_column_fails_before_any_write(spark, bank, run):
    path = Path(bank, "status_gl.parquet")
    pq.write_table(pq.read_table(path).drop_columns("cr_gl"), path)
    with pytest.raises(SchemaError, match="status_gl has no column cr_gl"):
        rehearse(spark, bank, run)
    assert not Path(run.output_dir).exists()
