"""Tests that approximate metrics stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from mergeproof.plans.migration_sql import ACCOUNT_SIDES
from mergeproof.reports import estimates
from mergeproof.reports.findings_sql import ACCOUNT_VERDICTS_SQL
from tests.support import make_account, to_multiset, run_sql, write_exports


def read_non_null_values(input_dir, table, column):
    return (
        pq.read_table(f"{input_dir}/{table}.parquet", columns=[column])[0]
        .drop_null()
        .to_pylist()
    )


def test_approx_completeness(spark, large_exports):
    verdict_counts = Counter(
        run_sql(large_exports, ACCOUNT_VERDICTS_SQL)["verdict"].to_pylist()
    )
    union_count = verdict_counts.total()
    intersection_count = verdict_counts["match"] + verdict_counts["mismatch"]
    assert dict(estimates.approx_completeness(spark, large_exports).collect()) == {
        "expected": pytest.approx(
            intersection_count + verdict_counts["missing"], rel=0.02
        ),
        "actual": pytest.approx(
            intersection_count + verdict_counts["surplus"], rel=0.02
        ),
        "either": pytest.approx(union_count, rel=0.02),
        "both": pytest.approx(intersection_count, abs=0.04 * union_count),
    }


def test_approx_completeness_is_accurate_for_small_load_into_large_target(
    spark, tmp_path
):
    existing = [make_account(f"r{number}") for number in range(50_000)]
    incoming = [make_account(f"m{number}") for number in range(30)]
    exports = write_exports(
        tmp_path,
        data1_account=existing,
        data2_account=incoming,
        combined_account=existing + incoming[:9],
    )
    estimated_counts = dict(estimates.approx_completeness(spark, exports).collect())
    assert estimated_counts == {"expected": 30, "actual": 9, "either": 30, "both": 9}


def test_approx_column_cardinality(spark, exports):
    rows = estimates.approx_column_cardinality(spark, exports).collect()
    assert len(rows) == 42 + 42 + 43 + 27 + 28 + 28
    for table, column, non_null_count, estimate in rows:
        values = read_non_null_values(exports, table, column)
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_approx_frequent_values(spark, large_exports):
    rows = estimates.approx_frequent_values(spark, large_exports).collect()
    for table, columns in estimates.HIGH_CARDINALITY_COLUMNS.items():
        for column in columns:
            counts = Counter(read_non_null_values(large_exports, table, column))
            total = counts.total()
            rows_by_value = {
                row.frequent_value: row for row in rows if row.column_name == column
            }
            assert {
                value for value in counts if counts[value] >= total / 100
            } <= rows_by_value.keys()
            for value, row in rows_by_value.items():
                assert (
                    counts[value]
                    >= total / 200
                    >= abs(row.count_estimate - counts[value])
                )
                assert row.filled_count == total


def test_approx_balance_quantiles(spark, large_exports):
    balances = defaultdict(list)
    for side in ("expected", "actual"):
        sql = f"WITH {ACCOUNT_SIDES} SELECT ccy, balance FROM {side}_accounts WHERE balance NOTNULL"
        for ccy, balance in to_multiset(run_sql(large_exports, sql)).elements():
            balances[side, ccy].append(balance)
    rows = estimates.approx_balance_quantiles(spark, large_exports).collect()
    assert len(rows) == 5 * len(balances)
    for side, ccy, percentile, count, balance in rows:
        sorted_balances = sorted(balances[side, ccy])
        min_rank = bisect_left(sorted_balances, balance) + 1
        max_rank = bisect_right(sorted_balances, balance)
        rank_tolerance = count / 1000 + 1
        assert count == len(sorted_balances) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_approx_mismatch_rates_with_sample_smaller_than_population(
    spark, large_exports
):
    verdicts = run_sql(large_exports, ACCOUNT_VERDICTS_SQL).to_pylist()
    compared = [row for row in verdicts if row["verdict"] in ("match", "mismatch")]
    mismatches = Counter(
        column for row in compared for column in (row["bad_columns"] or "").split(",")
    )
    rows = estimates.approx_mismatch_rates(
        spark, large_exports, sample_keys=8_000
    ).collect()
    assert len(rows) == 24
    for column, rate, sample_size in rows:
        assert 8_000 <= sample_size < len(compared)
        assert rate == pytest.approx(
            mismatches[column] / len(compared), abs=0.02 * bool(mismatches[column])
        )
