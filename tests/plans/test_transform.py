"""Tests for the transformation rules, using hand-computed results and physical plan checks."""

from dataclasses import replace

import pytest

from mergeproof.errors import SchemaError
from mergeproof.plans import transform
from mergeproof.plans.migration import Migration
from mergeproof.plans.rulebook import ACCOUNT, CUSTOMER
from mergeproof.plans.validate import validate_account_load
from tests.support import (
    make_account,
    to_multiset,
    make_customer,
    get_physical_plan,
    write_exports,
)


def code(map_name, source_code, dest_code):
    return dict(map_name=map_name, source_code=source_code, dest_code=dest_code)


@pytest.fixture
def bank(tmp_path):
    # All customers, identity documents and addresses here are synthetic.
    shared_fields = dict(
        short_name="A VERY LONG NAME", unique_id_name="PASSPORT", unique_id_value="1"
    )
    profile_fields = dict(
        customer_type="I", country="566", nationality="CHN", introducer="2"
    )
    contact_fields = dict(
        address_line2="Old Town", address_line3="Northport", rm_id="7"
    )
    savings_fields = dict(
        cust_no="1", account_class="SAV", acc_status="01", ccy="001", atm="Y"
    )
    return write_exports(
        tmp_path,
        data2_customer=[
            make_customer("1", **shared_fields, **profile_fields, **contact_fields),
            make_customer("2", **shared_fields),
            make_customer("3", short_name="CLOSED", record_stat="C"),
        ],
        data2_account=[
            make_account(
                "10", **savings_fields, address1="<1> High; St~", dr_gl="old", balance=0
            ),
            make_account("11", branch_code="111"),
            make_account("1x", account_type="Y"),
        ],
        customer_mapping=[dict(source_customer="1", dest_customer="901")],
        code_mapping=[
            code("COUNTRY", "566", "NGA"),
            code("CURRENCY", "001", "NGN"),
            code("STATUS", "01", "NORM"),
            code("BRANCH", "001", "501"),
        ],
        class_mapping=[dict(source_class="SAV", customer_type="I", dest_class="CUR_I")],
        class_attributes=[dict(account_class="CUR_I", ac_class_type="U")],
        status_gl=[dict(account_class="CUR_I", acc_status="NORM", cr_gl="2100")],
    )


def assert_row_contains(row, **expected):
    assert {column: row[column] for column in expected} == expected


def test_transform_customer_applies_all_rules(spark, bank):
    unmapped, mapped = (
        transform.transform_customer(spark, bank).orderBy("customer_no").collect()
    )
    assert list(mapped.asDict()) == CUSTOMER.columns
    assert_row_contains(
        mapped, customer_no="901", ext_ref_no="1_data2", short_name="A VERY LON_901"
    )
    assert_row_contains(
        mapped,
        country="NG",
        nationality="CHS",
        exposure_country="NG",
        local_branch="501",
    )
    assert_row_contains(
        mapped, introducer="901", liability_no=None, unique_id_value=None, frozen="N"
    )
    assert_row_contains(
        mapped, address_line2="Old Town-Northport", address_line3=None, rm_id=None
    )
    assert_row_contains(
        unmapped, customer_no="2", short_name="A VERY LON_2", address_line2=None
    )


def test_transform_account_applies_all_rules(spark, bank):
    [row] = transform.transform_account(spark, bank).collect()
    assert list(row.asDict()) == ACCOUNT.columns
    assert_row_contains(
        row, cust_no="901", account_class="CUR_I", account_type="U", ccy="NGN"
    )
    assert_row_contains(
        row, acc_status="NORM", dr_gl=None, cr_gl="2100", atm=None, frozen="N"
    )
    assert_row_contains(row, address1="1 High St", clearing_ac_no="10", sublimit="0")


def test_csv_mapping_overrides_stored_mapping(spark, bank, tmp_path):
    csv_path = tmp_path / "currencies.csv"
    csv_path.write_text("data2_CODE,data1_CODE\n001,XOF\n")
    result_df = transform.transform_account(
        spark, bank, sheets={"CURRENCY": str(csv_path)}
    )
    assert_row_contains(result_df.first(), ccy="XOF", acc_status="NORM")


def test_output_file_count_is_configurable(spark, small_exports):
    assert (
        len(transform.transform_customer(spark, small_exports, files=4).inputFiles())
        == 4
    )


def test_rule_on_missing_column_raises_schema_error(spark, bank):
    rules = [dict(rule="fill_with_column", columns="ccy", source="currency")]
    with pytest.raises(SchemaError, match="no column currency"):
        transform.apply_rule_list(spark, bank, rules)


def test_misspelled_rulebook_column_raises_schema_error(spark, bank, run):
    steps = {"defaults": [dict(rule="fill_defaults", defaults={"frozzen": "N"})]}
    with pytest.raises(SchemaError, match="no column frozzen"):
        transform.transform_entity(
            Migration(spark, bank), run, replace(CUSTOMER, steps=steps)
        )


def test_every_source_row_is_accepted_or_quarantined(spark, bank, run):
    quarantined_df = validate_account_load(spark, bank, run)
    assert dict(quarantined_df.select("cust_ac_no", "reasons").collect()) == {
        "11": "unknown_owner,missing_field",
        "1x": "bad_key,unknown_owner,missing_field",
    }
    output_df = run.read(spark, "validate/account").drop("reasons", "status")
    assert to_multiset(output_df) == to_multiset(Migration(spark, bank).source(ACCOUNT))


def test_census_reads_only_key_and_scope_columns(spark, small_exports):
    plan = get_physical_plan(Migration(spark, small_exports).census(ACCOUNT))
    assert (
        "EqualNullSafe(record_stat,O)" in plan
        and "Not(In(branch_code, [111,222]))" in plan
    )
    assert "ReadSchema: struct<cust_ac_no:string>" in plan
    assert "address1" not in plan


@pytest.mark.parametrize("entity", [CUSTOMER, ACCOUNT], ids=lambda entity: entity.name)
def test_comparison_plan_is_distributed_and_jvm_only(spark, small_exports, entity):
    plan = get_physical_plan(
        Migration(spark, small_exports).comparison(entity).exceptions()
    )
    for operator in ("Python", "Cartesian", "NestedLoop", "SinglePartition", "Window"):
        assert operator not in plan
