"""Tests for reconciliation reports, incremental verdict updates and account repair."""

import pytest

from mergeproof.errors import MigrationError
from mergeproof.operators.compare import Comparison
from mergeproof.operators.exceptions import NO_EXCEPTIONS
from mergeproof.operators.merge import ACTION_COLUMN
from mergeproof.plans import reconcile, regression
from mergeproof.plans.incremental import VerdictLedger
from mergeproof.plans.reconcile_sql import RECONCILE_ACCOUNT_SQL
from mergeproof.plans.repair import repair_accounts
from tests.support import make_account, to_multiset, run_sql, table, write_exports

SCHEMA = "key int, value string"
EXPECTED = [(1, "a"), (2, "b"), (3, "c"), (None, "d")]


def make_reports(spark, run, *actual_rows):
    reports = reconcile.ReconciliationReports(run, "things")
    reports.full_test(
        Comparison(table(SCHEMA, *EXPECTED), table(SCHEMA, *actual_rows), "key")
    )
    report_names = [*reconcile.PUBLISHED_REPORTS, *reconcile.FOLDER_REPORTS]
    rows_by_report = {
        name: to_multiset(run.read(spark, reports.output(name)))
        for name in report_names
    }
    for name in reconcile.PUBLISHED_REPORTS:
        assert (
            to_multiset(spark.table(run.table(reports.output(name))))
            == rows_by_report[name]
        )
    return rows_by_report


def test_clean_rerun_clears_previous_findings(spark, run):
    failing = make_reports(spark, run, (1, "a"), (2, "x"), (4, "d"))
    assert (
        failing["exceptions"]
        == failing["sample"]
        == to_multiset([("2", "value", "b", "x")])
    )
    assert failing["grouped"] == to_multiset([("value", 1)])
    assert failing["in_scope_not_migrated"] == to_multiset([(3,), (None,)])
    assert failing["migrated_not_in_scope"] == to_multiset([(4,)])
    assert failing["migrated"] == to_multiset(EXPECTED[:2])

    clean = make_reports(spark, run, *reversed(EXPECTED))
    assert clean["exceptions"] == to_multiset([[NO_EXCEPTIONS] * 4])
    assert clean["grouped"] == to_multiset([(NO_EXCEPTIONS, 1)])
    assert (
        not clean["sample"]
        + clean["in_scope_not_migrated"]
        + clean["migrated_not_in_scope"]
    )
    assert clean["completeness_counts"].total() == 5


def test_exception_sample_is_subset_stratified_by_column(spark, exports):
    all_exceptions = to_multiset(run_sql(exports, RECONCILE_ACCOUNT_SQL))
    sample = to_multiset(reconcile.exception_sample(spark, exports))
    assert not sample - all_exceptions
    sampled, totals = (
        to_multiset([row[1]] for row in rows.elements())
        for rows in (sample, all_exceptions)
    )
    assert sampled == {column: min(count, 100) for column, count in totals.items()}


def test_reports_schema_differences_and_missing_keys(spark, run, tmp_path):
    moved_account = make_account("1", branch_code="002")
    exports = write_exports(
        tmp_path, data1_account=[make_account("1")], combined_account=[moved_account]
    )

    def read_schema_diff(name):
        diff_df = run.read(spark, f"test/{name}/columns").filter("presence <> 'common'")
        return dict(diff_df.select("column_name", "presence").collect())

    regression.reconcile_composite_key(spark, exports, run)
    assert to_multiset(
        run.read(spark, "test/data1_account/in_scope_not_migrated")
    ) == to_multiset([("001", "1")])
    regression.reconcile_common_columns(spark, exports, run)
    assert read_schema_diff("data1_customer") == {"maker_id": "only_actual"}
    reconcile.reconcile_mixed_types(spark, exports, run)
    assert read_schema_diff("data2_account")["od_limit"] == "retyped"


def test_incremental_load_upserts_verdicts_idempotently(spark, tmp_path):
    ledger = VerdictLedger(str(tmp_path), table(SCHEMA, *EXPECTED), "key", "value")
    second_load_df = table(SCHEMA, (2, "b"), (3, "x"), (4, "x"), (None, "x"))
    with pytest.raises(MigrationError, match="before load 0"):
        ledger.apply(1, second_load_df)
    ledger.apply(0, table(SCHEMA, (1, "a"), (2, "x")))
    ledger.apply(1, second_load_df)
    expected_changes = [
        (2, "mismatch", "match"),
        (3, "missing", "mismatch"),
        (4, None, "surplus"),
    ]
    assert to_multiset(ledger.changes(1)) == to_multiset(expected_changes)
    assert spark.read.parquet(str(max(tmp_path.glob("verdicts/*")))).count() == 3
    verdicts_before_replay = to_multiset(ledger.verdicts.read())
    ledger.apply(1, second_load_df)
    assert to_multiset(ledger.verdicts.read()) == verdicts_before_replay


def test_repair_accounts_is_idempotent(spark, run, tmp_path):
    source = [
        make_account("1"),
        make_account("2", ac_desc="a"),
        make_account("2", ac_desc="b"),
        make_account(None),
    ]
    exports = write_exports(
        tmp_path, data2_account=source, combined_account=[make_account("2")]
    )
    repaired_df = repair_accounts(spark, exports, run)
    assert dict(repaired_df.select("cust_ac_no", ACTION_COLUMN).collect()) == {
        "1": "inserted",
        "2": "held",
    }
    assert run.read(spark, "repair/account/quarantine").count() == 3
    assert to_multiset(
        repair_accounts(spark, exports, run).drop(ACTION_COLUMN)
    ) == to_multiset(repaired_df.drop(ACTION_COLUMN))
