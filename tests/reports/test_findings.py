"""Tests for audit sampling and strict-mode mapping validation."""

from collections import Counter

import pytest

from mergeproof.errors import MappingConflictError
from mergeproof.reports.findings import audit_sample
from mergeproof.reports.readiness import mapping_conflicts
from tests.support import make_account, to_multiset, write_exports

ACCOUNTS = [
    *[make_account(str(number)) for number in range(50)],
    *[make_account("0", branch_code=branch) for branch in ["002", None] * 100],
    make_account("a", branch_code=None),
    make_account("b", branch_code="003"),
    make_account("deposit", account_type="Y"),
    make_account(None),
]


def test_audit_sample_covers_every_branch_regardless_of_row_order(spark, tmp_path):
    sample = audit_sample(
        spark, write_exports(tmp_path, combined_account=ACCOUNTS)
    ).collect()
    draws = [(row.branch_code, row.draw_no, row.population) for row in sample]
    assert to_multiset(draws) == to_multiset(
        [(None, 1, 1), ("003", 1, 1), *[("001", n, 50) for n in range(1, 26)]]
    )
    assert len({row.cust_ac_no for row in sample}) == 27
    reordered_exports = write_exports(
        tmp_path / "reordered", combined_account=ACCOUNTS[::-1]
    )
    assert to_multiset(audit_sample(spark, reordered_exports)) == to_multiset(sample)


def test_duplicate_keys_do_not_bias_audit_sample(spark, tmp_path):
    exports = write_exports(tmp_path, combined_account=ACCOUNTS)
    samples = [
        audit_sample(spark, exports, seed).filter("population = 50")
        for seed in range(10)
    ]
    selection_counts = Counter(
        row.cust_ac_no for sample_df in samples for row in sample_df.collect()
    )
    assert len(selection_counts) == 50
    assert selection_counts["0"] < 10


def test_strict_mode_fails_on_conflicts_only(spark, tmp_path):
    entry = dict(source_customer="1", dest_customer="2")
    duplicate_exports = write_exports(
        tmp_path / "repeated", customer_mapping=[entry, entry]
    )
    assert mapping_conflicts(spark, duplicate_exports, strict=True).isEmpty()
    conflicting_exports = write_exports(
        tmp_path, customer_mapping=[entry, dict(source_customer="1")]
    )
    with pytest.raises(MappingConflictError, match="customer_mapping"):
        mapping_conflicts(spark, conflicting_exports, strict=True)
