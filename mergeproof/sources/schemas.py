"""Schema definitions for all input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from mergeproof.errors import SchemaError
from mergeproof.functions.names import column_types, require_columns

CUSTOMER_FLAGS = """
    frozen deceased whereabouts_unknown aml_required individual_tax_cert_reqd
    consol_tax_cert_reqd rp_customer cls_participant unadvised auto_create_account
""".split()

CUSTOMER_COLUMNS = f"""
    customer_no customer_type full_name short_name record_stat local_branch liab_br ext_ref_no
    country nationality exposure_country unique_id_name unique_id_value customer_category
    limit_ccy liability_no fx_netting_customer elcm_customer_no introducer
    address_line1 address_line2 address_line3 auto_cust_ac_no rm_id group_code charge_group
    tax_group language_code cls_ccy_allowed {" ".join(CUSTOMER_FLAGS)} phone birth_date modified_at
""".split()

ACCOUNT_COLUMNS = """
    cust_ac_no cust_no branch_code record_stat account_type account_class ac_desc ccy limit_ccy
    location_code country_code acc_status dr_gl cr_gl atm atm_facility
    address1 address2 address3 address4 clearing_ac_no frozen sublimit
    balance ac_open_date modified_at
""".split()

UPLOAD_COLUMNS = (
    "upload_id run_name entity record_key upload_status error_code uploaded_at".split()
)

# All other columns are strings, including numbers and codes, because leading zeros are significant.
_COLUMN_TYPES = {
    "balance": DecimalType(18, 2),
    "od_limit": DecimalType(18, 2),
    "birth_date": DateType(),
    "ac_open_date": DateType(),
    "modified_at": TimestampNTZType(),
    "uploaded_at": TimestampNTZType(),
    "upload_id": LongType(),
}


def _build_schema(*columns: str, **type_overrides: DataType) -> StructType:
    types = {**_COLUMN_TYPES, **type_overrides}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


SCHEMAS = {
    "data1_customer": _build_schema(*CUSTOMER_COLUMNS),
    "data2_customer": _build_schema(*CUSTOMER_COLUMNS),
    "combined_customer": _build_schema(*CUSTOMER_COLUMNS, "maker_id"),
    "data1_account": _build_schema(*ACCOUNT_COLUMNS, "od_limit"),
    "data2_account": _build_schema(
        *ACCOUNT_COLUMNS, "od_limit", "passbook_no", od_limit=StringType()
    ),
    "combined_account": _build_schema(*ACCOUNT_COLUMNS, "od_limit", "maker_id"),
    "upload_log": _build_schema(*UPLOAD_COLUMNS),
    "customer_mapping": _build_schema("source_customer", "dest_customer"),
    "code_mapping": _build_schema("map_name", "source_code", "dest_code", "remark"),
    "class_mapping": _build_schema("source_class", "customer_type", "dest_class"),
    "class_attributes": _build_schema("account_class", "ac_class_type", "class_desc"),
    "status_gl": _build_schema("account_class", "acc_status", "dr_gl", "cr_gl"),
    "pilot_combined_customer": _build_schema(*CUSTOMER_COLUMNS, "maker_id"),
    "pilot_combined_account": _build_schema(*ACCOUNT_COLUMNS, "od_limit", "maker_id"),
}


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise a ``SchemaError`` if an expected column is missing or has the wrong type."""
    expected_schema = SCHEMAS[table]
    require_columns(df.columns, expected_schema.names, table)
    actual_types = column_types(df)
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types[field.name] != field.dataType
    ]
    if mismatches:
        raise SchemaError(f"in {table}, {'; '.join(mismatches)}")
