"""Tests for the outputs that the extract jobs write to a run's folders."""

from pathlib import Path

import pytest

from mergeproof.errors import MigrationError, SchemaError
from mergeproof.plans import extract
from mergeproof.plans.migration import Migration
from mergeproof.plans.reconcile import reconcile_account
from mergeproof.plans.run import Run
from tests.support import make_account, to_multiset, write_exports


def read_account_numbers(spark, folder):
    return sorted(str(row.cust_ac_no) for row in spark.read.parquet(folder).collect())


def read_splits(spark, run):
    return [
        read_account_numbers(spark, extract.split_folder(run, "account", origin))
        for origin in ("data1", "data2")
    ]


def test_rerun_overwrites_both_splits(spark, run, tmp_path):
    combined = [
        make_account("1"),
        make_account("2"),
        make_account("2"),
        make_account(None),
    ]
    initial_exports = write_exports(
        tmp_path / "a", combined_account=combined, data1_account=combined[::3]
    )
    extract.extract_account(spark, initial_exports, run)
    assert read_splits(spark, run) == [["1"], ["2", "2", "None"]]
    extract.extract_account(
        spark, write_exports(tmp_path, combined_account=[make_account("3")]), run
    )
    assert read_splits(spark, run) == [[], ["3"]]


def test_split_by_upload_filters_log_by_run_and_entity(spark, run, tmp_path):
    upload_log = [
        dict(run_name="mock_3", entity="account", record_key="1", upload_status="E"),
        dict(run_name="mock", entity="account", record_key="2"),
        dict(run_name="mock_3", entity="customer", record_key="3"),
        dict(run_name="mock_3", entity="account", record_key=None),
    ]
    combined = [make_account(number) for number in ("1", "2", "3", None)]
    exports = write_exports(tmp_path, combined_account=combined, upload_log=upload_log)
    extract.split_by_upload(spark, exports, run)
    assert read_splits(spark, run) == [["2", "3", "None"], ["1"]]


def test_non_casa_accounts_are_written_to_side_outputs(spark, run, tmp_path):
    combined = [
        make_account(str(n), account_type=account_type)
        for n, account_type in enumerate(["S", "y", "Y", None])
    ]
    exports = write_exports(tmp_path, combined_account=combined)
    casa_df = extract.extract_account_casa(spark, exports, run)
    assert to_multiset(casa_df.select("cust_ac_no")) == to_multiset(["0", "1"])
    folder = run.folder("extract/account_by_kind")
    assert read_account_numbers(spark, f"{folder}/kind=term_deposit") == ["2"]
    assert read_account_numbers(spark, f"{folder}/kind=no_type") == ["3"]


def test_missing_key_column_raises_before_writing(spark, small_exports, run):
    with pytest.raises(SchemaError, match="data1_account has no column maker_id"):
        extract.extract_table(
            Migration(spark, small_exports), run, "account", "maker_id"
        )
    assert not Path(run.output_dir).exists()


@pytest.mark.parametrize("name", ["", "..", "a/../..", "a b"])
def test_rejects_invalid_names_and_path_traversal(name):
    with pytest.raises(MigrationError):
        Run("outputs", name)
    with pytest.raises(MigrationError):
        Run("outputs").folder(f"extract/{name}")


def test_downstream_jobs_reuse_splits_without_rewriting(spark, run, tmp_path):
    exports = write_exports(
        tmp_path,
        combined_account=[make_account("1"), make_account("2")],
        upload_log=[dict(run_name="mock_3", entity="account", record_key="1")],
    )
    extract.split_by_upload(spark, exports, run)
    files_before = sorted(Path(run.folder("extract/account")).rglob("*"))
    assert to_multiset(
        extract.extract_account_casa(spark, exports, run).select("cust_ac_no")
    ) == to_multiset("1")
    reconcile_account(spark, exports, run)
    assert read_account_numbers(
        spark, run.folder("test/account/migrated_not_in_scope")
    ) == ["1"]
    assert sorted(Path(run.folder("extract/account")).rglob("*")) == files_before
    assert read_splits(spark, run) == [["2"], ["1"]]


def test_both_splits_are_rewritten_when_export_changes(spark, run, tmp_path):
    extract.extract_account(
        spark, write_exports(tmp_path, combined_account=[make_account("1")]), run
    )
    combined = [make_account("2"), make_account("3")]
    exports = write_exports(
        tmp_path, combined_account=combined, data1_account=combined[:1]
    )
    extract.extract_account_casa(spark, exports, run)
    assert read_splits(spark, run) == [["2"], ["3"]]
