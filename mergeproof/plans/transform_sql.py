"""DuckDB reference queries for the expected results of the ``transform`` jobs."""

from mergeproof.plans.migration_sql import (
    EXPECTED_ACCOUNTS,
    EXPECTED_CUSTOMERS,
    EXPECTED_TERM_DEPOSITS,
    map_code_sql,
)

TRANSFORM_CUSTOMER_SQL = f"WITH {EXPECTED_CUSTOMERS} FROM expected_customers"

TRANSFORM_ACCOUNT_SQL = f"WITH {EXPECTED_ACCOUNTS} FROM expected_accounts"
TRANSFORM_TERM_DEPOSIT_SQL = f"WITH {EXPECTED_TERM_DEPOSITS} FROM expected_accounts"

APPLY_RULE_LIST_SQL = f"""
SELECT cust_ac_no, {map_code_sql("CURRENCY", "a.ccy")} AS ccy,
    coalesce({map_code_sql("CURRENCY", "coalesce(a.limit_ccy, a.ccy)")}, 'NGN') AS limit_ccy,
    country_code, country_code AS location_code,
    IF(passbook_no IS NULL, NULL, cust_ac_no) AS passbook_no,
    'data2' AS source_system, NULL::VARCHAR AS ac_open_date
FROM data2_account a
"""
