"""Tests for reports on small synthetic inputs with hand-computed expected results."""

from datetime import datetime
from decimal import Decimal

import pytest

from mergeproof.reports import (
    findings,
    history,
    readiness,
    relations,
    rule_effects,
    totals,
    tracing,
)
from tests.support import make_account, to_multiset, make_customer, write_exports


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda report, **tables: to_multiset(
        report(spark, write_exports(tmp_path, **tables))
    )


def make_customer_mapping(*pairs) -> list[dict]:
    return [dict(source_customer=old, dest_customer=new) for old, new in pairs]


def codes(map_name: str, *pairs) -> list[dict]:
    return [
        dict(map_name=map_name, source_code=old, dest_code=new) for old, new in pairs
    ]


def make_product_mapping(*pairs) -> list[dict]:
    return [
        dict(source_class=old, customer_type="I", dest_class=new) for old, new in pairs
    ]


def source(number: str, **values) -> dict:
    """Build a source account that transforms to ``arrived(number)`` with the ``SAVINGS`` lookups."""
    return make_account(number, cust_no="c", account_class="old", **values)


def arrived(number: str, **values) -> dict:
    transformed_fields = dict(
        account_class="new", clearing_ac_no=number, frozen="N", sublimit="0"
    )
    return make_account(number, cust_no="c", **transformed_fields | values)


SAVINGS = dict(
    data2_customer=[make_customer("c", customer_type="I", record_stat="C")],
    class_mapping=make_product_mapping(("old", "new"), ("odd", "untyped")),
    class_attributes=[dict(account_class="new", ac_class_type="S")],
    status_gl=[
        dict(account_class="new", acc_status="OK", dr_gl="D1", cr_gl="C1"),
        dict(account_class="new", acc_status="HALF", dr_gl="D2"),
    ],
)


def test_unmapped_codes(result_of):
    assert result_of(
        readiness.unmapped_codes,
        data2_customer=[
            make_customer("1", country="NGA", nationality="", exposure_country="CHN")
        ]
        * 2,
        data2_account=[
            make_account("1", ccy="X", limit_ccy="Y"),
            make_account("2", ccy="Z", record_stat="C"),
        ],
        code_mapping=codes("BRANCH", ("001", "9"))
        + codes("COUNTRY", ("CHN", None))
        + codes("CURRENCY", ("X", None), ("Y", None), ("Y", "USD")),
    ) == to_multiset(
        [
            ("customer", "nationality", "", "unlisted", 2),
            ("customer", "exposure_country", "CHN", "dropped", 2),
            ("account", "ccy", "X", "dropped", 1),
        ]
    )


def test_account_lookup_gaps(result_of):
    accounts = [
        *[make_account("1", account_class="old")] * 2,
        make_account("2", cust_no="c"),
        make_account("3", cust_no="c", account_class="odd"),
        source("4", acc_status="HALF"),
        source("5", acc_status="OK"),
    ]
    assert result_of(
        readiness.account_lookup_gaps, data2_account=accounts, **SAVINGS
    ) == to_multiset(
        [
            ("no_customer_type", "old", None, None, 2),
            ("no_class", None, "I", None, 1),
            ("no_account_type", "odd", "I", None, 1),
            ("no_ledger", "old", "I", "HALF", 1),
        ]
    )


def test_customer_number_collisions(result_of):
    assert result_of(
        readiness.customer_number_collisions,
        data2_customer=[
            make_customer(number) for number in ("1", "2", "3", "4", "4", None, None)
        ],
        data1_customer=[make_customer("9"), make_customer("3"), make_customer(None)],
        customer_mapping=make_customer_mapping(("2", "1"), ("3", "9"), ("4", None)),
    ) == to_multiset([("1", 2, "1", False, True), ("9", 1, "3", True, False)])


def test_gl_movements(result_of):
    source_fields = dict(acc_status="OK", dr_gl="d", cr_gl="c", ccy="1")
    accounts = [
        source("1", balance=amount, **source_fields)
        for amount in (Decimal(-5), Decimal(7), None)
    ]
    assert result_of(
        rule_effects.gl_movements,
        data2_account=[*accounts, make_account(None)],
        code_mapping=codes("CURRENCY", ("1", "NGN")),
        **SAVINGS,
    ) == to_multiset(
        [("NGN", "d", "D1", 1, -5), ("NGN", "c", "C1", 2, 7), (None, None, None, 1, 0)]
    )


def test_short_name_changes(result_of):
    same_name_customers = [
        make_customer(number, short_name="ABCDEFGHIJKL")
        for number in ("1", "2", "2", None)
    ]
    assert result_of(
        rule_effects.short_name_changes,
        data2_customer=[
            *same_name_customers,
            make_customer("3"),
            make_customer("4", short_name=""),
            make_customer(None),
        ],
        data1_customer=[make_customer("x", short_name="3")],
        customer_mapping=make_customer_mapping(("1", "7")),
    ) == to_multiset(
        [
            ("1", "ABCDEFGHIJKL", "ABCDEFGHIJ_7", False),
            *[("2", "ABCDEFGHIJKL", "ABCDEFGHIJ_2", True)] * 2,
            (None, "ABCDEFGHIJKL", "ABCDEFGHIJ", False),
            ("3", None, "3", True),
        ]
    )


def test_duplicate_identifiers(result_of):
    def make_customers(*rows) -> list[dict]:
        return [
            make_customer(key, unique_id_name=id_type, unique_id_value=id_value)
            for key, id_type, id_value in rows
        ]

    duplicates = [("1", "AB", "C"), ("3", "X", None)] * 2
    assert result_of(
        rule_effects.duplicate_identifiers,
        data2_customer=make_customers(
            *duplicates, (None, "AB", "C"), ("2", "A", "BC"), ("4", "P", "")
        ),
        data1_customer=make_customers(("8", "P", ""), ("9", "P", ""), ("9", "a", "bc")),
    ) == to_multiset([("AB", "C", 3, 1, 0, True), ("P", "", 1, 1, 2, False)])


def test_address_losses(result_of):
    assert result_of(
        rule_effects.address_losses,
        data2_customer=[
            make_customer("1", address_line2="😀" * 103, address_line3="abc"),
            make_customer("2", address_line3="b" * 105),
            make_customer("3", address_line2="c" * 105),
            make_customer(None, address_line2="d" * 105, address_line3=""),
        ],
    ) == to_multiset(
        [
            ("1", 107, "😀" * 103 + "-a", "bc", "cut"),
            ("2", 106, "-" + "b" * 104, "b", "left_too_long"),
            (None, 106, "d" * 105, "-", "cut"),
        ]
    )


def test_remap_customer_links(result_of):
    assert result_of(
        rule_effects.remap_customer_links,
        data2_customer=[
            *[make_customer("1", liability_no="2", introducer="3")] * 2,
            make_customer("2", liability_no="2"),
            make_customer("3", liability_no="1", record_stat="C"),
            make_customer(None, introducer="1"),
        ],
        customer_mapping=make_customer_mapping(("2", "8"), ("2", "9"), ("8", "7")),
    ) == to_multiset(
        [
            ("1", "liability_no", "2", "1", "8", True),
            ("1", "introducer", "3", "1", "3", False),
        ]
    )


def test_balance_control_totals(result_of):
    assert result_of(
        totals.balance_control_totals,
        data2_account=[make_account(None, ccy="1", balance=Decimal(5))] * 2
        + [make_account("2")],
        combined_account=[
            make_account("3", ccy="NGN", branch_code=None, balance=Decimal(4)),
            make_account("resident", ccy="NGN", balance=Decimal(100)),
        ],
        data1_account=[make_account("resident")],
        code_mapping=codes("CURRENCY", ("1", "NGN")),
    ) == to_multiset(
        [
            ("branch", "NGN", "001", 2, 0, 10, 0, -10),
            ("branch", "NGN", None, 0, 1, 0, 4, 4),
            ("currency", "NGN", None, 2, 1, 10, 4, -6),
            ("branch", None, "001", 1, 0, 0, 0, 0),
            ("currency", None, None, 1, 0, 0, 0, 0),
        ]
    )


def test_missing_key_causes(result_of):
    def make_upload_attempt(
        number: int, key: str, status: str, error=None, run="mock_3"
    ) -> dict:
        common_fields = dict(
            run_name=run, entity="account", uploaded_at=datetime(2024, 3, 9)
        )
        return dict(
            common_fields,
            upload_id=number,
            record_key=key,
            upload_status=status,
            error_code=error,
        )

    assert result_of(
        tracing.missing_key_causes,
        data2_account=[make_account(number) for number in (*"abcdefg", None)],
        data1_account=[make_account("a")],
        combined_account=[
            make_account("a"),
            make_account("b", account_type=None),
            make_account("g"),
        ],
        upload_log=[
            make_upload_attempt(1, "c", "P", run="mock"),
            make_upload_attempt(2, "d", "P"),
            *[make_upload_attempt(3, "d", "E", "E7")] * 2,
            make_upload_attempt(4, "e", "P"),
            make_upload_attempt(5, "f", "U"),
        ],
    ) == to_multiset(
        [
            ("a", "number_taken", 0, None),
            ("b", "retyped", 0, None),
            ("c", "never_uploaded", 0, None),
            ("d", "rejected", 2, "E7"),
            ("e", "lost", 1, None),
            ("f", "unprocessed", 1, None),
        ]
    )


def test_rekeyed_customers(result_of):
    loaded_keys = [
        ("9", "1"),
        ("1", "1"),
        ("1", "1"),
        ("02", "2"),
        (None, "3"),
        ("4", "4"),
    ]
    assert result_of(
        tracing.rekeyed_customers,
        data2_customer=[make_customer(number) for number in "1234"],
        combined_customer=[
            make_customer(new, ext_ref_no=f"{old}_data2") for new, old in loaded_keys
        ],
        customer_mapping=make_customer_mapping(("1", "9")),
    ) == to_multiset([("1", "1", "9", True), ("2", "02", "2", False)])


def test_branch_scorecard(result_of):
    edge_cases = [
        source("3", branch_code="002"),
        source("5", branch_code="gone"),
        source(None),
    ]
    assert result_of(
        findings.branch_scorecard,
        data2_account=[*map(source, "1234"), *edge_cases],
        combined_account=[
            arrived("1"),
            arrived("2", frozen="Y"),
            arrived("4"),
            arrived("6"),
        ],
        code_mapping=codes("BRANCH", ("gone", None)),
        **SAVINGS,
    ) == to_multiset([("001", 4, 1, 1, 0.5), (None, 1, 1, 0, 0.0)])


def test_infer_code_mapping(result_of):
    currency_changes = [
        ("1", "x", "B"),
        ("1", "x", "B"),
        ("2", "x", "A"),
        ("3", "x", None),
        ("4", "y", None),
    ]
    assert result_of(
        findings.infer_code_mapping,
        data2_account=[
            make_account(number, ccy=old) for number, old, _ in currency_changes
        ],
        combined_account=[
            make_account(number, ccy=new) for number, _, new in currency_changes
        ],
        code_mapping=codes("CURRENCY", ("x", "B"), ("y", None)),
    ) == to_multiset(
        [
            ("branch_code", "001", "001", 4, 4, "001", True),
            ("ccy", "x", "A", 1, 3, "B", False),
            ("ccy", "y", None, 1, 1, None, True),
        ]
    )


def test_liability_load_order(result_of):
    parent_links = [
        ("1", "1"),
        ("2", "1"),
        ("3", "2"),
        ("3", "4"),
        ("4", None),
        (None, "1"),
    ]
    parent_links += [("5", "gone"), ("6", "7"), ("7", "6"), ("8", "7")]
    customers = [
        make_customer(number, liability_no=parent) for number, parent in parent_links
    ]
    assert result_of(
        relations.liability_load_order, data2_customer=customers
    ) == to_multiset(
        [
            ("1", "ok", "1", 0, 3),
            ("2", "ok", "1", 1, 3),
            ("3", "ok", "1", 2, 3),
            ("4", "ok", "4", 0, 1),
            ("5", "dangling", None, None, None),
            *[(number, "circular", None, None, None) for number in "678"],
        ]
    )


def test_exception_attribution(result_of):
    assert result_of(
        history.exception_attribution,
        data2_account=[
            source("1", sublimit="5"),
            source("1", sublimit="6"),
            source("2"),
        ],
        combined_account=[
            *[arrived("1", sublimit="5")] * 2,
            arrived("2", ccy="X", frozen=None),
        ],
        **SAVINGS,
    ) == to_multiset(
        [
            ("account", "1", "sublimit", "5", "0", "5", "rule_skipped"),
            ("account", "1", "sublimit", "6", "0", "5", "wrong_result"),
            ("account", "2", "ccy", None, None, "X", "unasked_change"),
            ("account", "2", "frozen", None, "N", None, "rule_skipped"),
        ]
    )


def test_exception_trend(result_of):
    def make_target_accounts(mismatched: str, matched: str) -> list[dict]:
        return [
            *[arrived(number, frozen="Y") for number in mismatched],
            *map(arrived, matched),
        ]

    trends = result_of(
        history.exception_trend,
        data2_account=[source(number) for number in "abcdefghij"],
        pilot_combined_account=make_target_accounts(mismatched="abcgz", matched="dj"),
        combined_account=make_target_accounts(mismatched="bbcdefhz", matched="aij"),
        **SAVINGS,
    )
    assert [row for row in trends if any(row[2:])] == [
        ("account", "frozen", 1, 2, 1, 3, 1)
    ]
    assert len(trends) == 40 + 24
