"""DuckDB reference queries for the jobs in ``previews``."""

from mergeproof.plans.migration_sql import (
    CUSTOMERS_IN_SCOPE,
    EXPECTED_ACCOUNTS,
    EXPECTED_CUSTOMERS,
    map_code_sql,
    map_country_sql,
)
from mergeproof.sources.schemas import CUSTOMER_FLAGS

_COUNTRIES = ("country", "nationality", "exposure_country")


def _before_after_sql(name: str, old: str | None = None, new: str | None = None) -> str:
    """Build a column's before and after expressions, defaulting to its source and final values."""
    return f"{old or f'old.{name}'} AS old_{name}, {new or name} AS new_{name}"


def _customer_preview_sql(*select_exprs: str) -> str:
    select_list = ", ".join(["old.customer_no AS record_key", *select_exprs])
    return f"WITH {EXPECTED_CUSTOMERS} SELECT {select_list} FROM customer_moves"


def _accounts(*select_exprs: str) -> str:
    select_list = ", ".join(["old.cust_ac_no AS record_key", *select_exprs])
    return f"WITH {EXPECTED_ACCOUNTS} SELECT {select_list} FROM account_moves"


CUSTOMERS_IN_SCOPE_SQL = f"WITH {CUSTOMERS_IN_SCOPE} FROM scoped_customers"

SHARED_SHORT_NAMES_SQL = f"""
WITH {CUSTOMERS_IN_SCOPE}
SELECT short_name, count(*) AS row_count FROM scoped_customers
GROUP BY ALL HAVING count(short_name) > 1
"""

EXTERNAL_REFERENCES_SQL = _customer_preview_sql(_before_after_sql("ext_ref_no"))
UNIQUE_DOCUMENTS_SQL = _customer_preview_sql(
    _before_after_sql("unique_id_name"), _before_after_sql("unique_id_value")
)
CUSTOMER_NUMBERS_SQL = _customer_preview_sql(_before_after_sql("customer_no"))
UNIQUE_SHORT_NAMES_SQL = _customer_preview_sql(_before_after_sql("short_name"))
CUSTOMER_COUNTRIES_SQL = _customer_preview_sql(
    *[
        _before_after_sql(name, new=map_country_sql(f"old.{name}"))
        for name in _COUNTRIES
    ]
)
CUSTOMER_BRANCHES_SQL = _customer_preview_sql(
    _before_after_sql("local_branch"), _before_after_sql("liab_br")
)
CUSTOMER_CATEGORIES_SQL = _customer_preview_sql(_before_after_sql("customer_category"))
OWN_NUMBERS_SQL = _customer_preview_sql(
    *map(
        _before_after_sql,
        ["liability_no", "fx_netting_customer", "elcm_customer_no", "introducer"],
    )
)
MERGED_ADDRESSES_SQL = _customer_preview_sql(
    _before_after_sql("address_line2"), _before_after_sql("address_line3")
)
RETIRED_FIELDS_SQL = _customer_preview_sql(
    *map(
        _before_after_sql,
        ["auto_cust_ac_no", "rm_id", "group_code", "charge_group", "tax_group"],
    )
)
CUSTOMER_DEFAULTS_SQL = _customer_preview_sql(
    *[
        _before_after_sql(name, old=map_country_sql(f"old.{name}"))
        for name in _COUNTRIES
    ],
    _before_after_sql("limit_ccy", old=map_code_sql("CURRENCY", "old.limit_ccy")),
    *map(_before_after_sql, ["language_code", "cls_ccy_allowed", *CUSTOMER_FLAGS]),
)

ACCOUNT_PRODUCTS_SQL = _accounts(_before_after_sql("account_class"))
ACCOUNT_TYPES_SQL = _accounts(_before_after_sql("account_type"))
LEDGER_LINES_SQL = _accounts(_before_after_sql("dr_gl"), _before_after_sql("cr_gl"))
CLEANED_ADDRESSES_SQL = _accounts(
    *map(_before_after_sql, ["address1", "address2", "address3", "address4"])
)
CLEARING_NUMBERS_SQL = _accounts(_before_after_sql("clearing_ac_no"))
RESET_SUBLIMITS_SQL = _accounts(_before_after_sql("sublimit"))

COPY_HOME_CODES_SQL = """
SELECT * REPLACE (country AS nationality, country AS exposure_country, local_branch AS liab_br)
FROM data2_customer
"""

DEFAULT_ACCOUNT_FIELDS_SQL = """
SELECT * REPLACE (
    coalesce(atm, 'N') AS atm, coalesce(atm_facility, 'N') AS atm_facility,
    coalesce(frozen, 'N') AS frozen, coalesce(balance, 0) AS balance)
FROM data2_account
"""
