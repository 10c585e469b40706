"""DuckDB reference queries for the expected results of the ``regression`` jobs."""

from mergeproof.plans.migration_sql import (
    ACCOUNT_COMPARED_COLUMNS,
    CUSTOMER_COMPARED_COLUMNS,
    differences_cte,
)
from mergeproof.plans.reconcile_sql import exception_report_sql

_VALUES = ["column_name", "expected_value", "actual_value"]
_BESIDE_THE_KEY = [
    name for name in [*ACCOUNT_COMPARED_COLUMNS, "od_limit"] if name != "branch_code"
]

RECONCILE_COMMON_COLUMNS_SQL = exception_report_sql(
    differences_cte(
        "data1_customer", "combined_customer", "customer_no", CUSTOMER_COMPARED_COLUMNS
    ),
    ["customer_no", *_VALUES],
)

RECONCILE_COMPOSITE_KEY_SQL = exception_report_sql(
    differences_cte(
        "data1_account", "combined_account", "branch_code, cust_ac_no", _BESIDE_THE_KEY
    ),
    ["branch_code", "cust_ac_no", *_VALUES],
)

WHOLE_ROW_DIFF_SQL = """
WITH sightings AS (
    SELECT * EXCLUDE (modified_at), 'before' AS side FROM data1_account WHERE cust_ac_no IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (modified_at, maker_id), 'after' AS side FROM combined_account
    WHERE cust_ac_no IN (SELECT cust_ac_no FROM data1_account))
SELECT * EXCLUDE (side), count(*) FILTER (side = 'before') AS before_count,
    count(*) FILTER (side = 'after') AS after_count
FROM sightings GROUP BY ALL HAVING before_count <> after_count
"""
