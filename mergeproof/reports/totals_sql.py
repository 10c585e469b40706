"""DuckDB reference queries defining the expected output of the ``totals`` reports."""

from mergeproof.plans.migration_sql import (
    ACCOUNT_SIDES,
    ACCOUNTS_IN_SCOPE,
    ACTUAL_ACCOUNTS,
    unpivot_sql,
    union_all,
)
from mergeproof.sources.schemas import SCHEMAS

_BOTH_SIDES = f"""{ACCOUNT_SIDES},
accounts AS (
    SELECT *, TRUE AS wanted FROM expected_accounts
    UNION ALL BY NAME SELECT *, FALSE AS wanted FROM actual_accounts)"""
_ROWS = "count(*) FILTER (wanted) AS expected_rows, count(*) FILTER (NOT wanted) AS actual_rows"
_TOTALS = """coalesce(sum(balance) FILTER (wanted), 0) AS expected_total,
    coalesce(sum(balance) FILTER (NOT wanted), 0) AS actual_total"""
_CODES = (
    "account_type account_class acc_status ccy country_code dr_gl cr_gl frozen".split()
)

BALANCE_CONTROL_TOTALS_SQL = f"""
WITH {_BOTH_SIDES}
SELECT IF(grouping(branch_code) = 1, 'currency', 'branch') AS total_level, ccy, branch_code,
    {_ROWS}, {_TOTALS}, actual_total - expected_total AS difference
FROM accounts GROUP BY GROUPING SETS ((ccy, branch_code), (ccy))
"""

CUSTOMER_HOLDINGS_DIFF_SQL = f"""
WITH {_BOTH_SIDES}
SELECT cust_no, {_ROWS}, {_TOTALS} FROM accounts GROUP BY cust_no
HAVING expected_rows <> actual_rows OR expected_total <> actual_total
"""

CODE_DISTRIBUTION_SHIFT_SQL = f"""
WITH {_BOTH_SIDES}
SELECT column_name, cell AS code, {_ROWS}, actual_rows - expected_rows AS difference
FROM ({unpivot_sql("accounts", "wanted", _CODES)}) GROUP BY column_name, cell
"""

_PROFILES = union_all(
    f"""SELECT '{side}' AS side, '{name}' AS column_name, typeof(min({name})) AS kind,
        count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count,
        count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blanks,
        max(length({name}::VARCHAR))::INT AS longest
    FROM {cte_name}"""
    for side, cte_name, table in [
        ("source", "scoped_accounts", "data2_account"),
        ("migrated", "actual_accounts", "combined_account"),
    ]
    for name in SCHEMAS[table].names
)

COLUMN_PROFILE_COMPARE_SQL = f"""
WITH {ACCOUNTS_IN_SCOPE}, {ACTUAL_ACCOUNTS}, profiles AS ({_PROFILES})
SELECT side, column_name,
    CASE WHEN count(*) OVER (PARTITION BY column_name, kind) = 2 THEN 'common'
         WHEN count(*) OVER (PARTITION BY column_name) = 2 THEN 'retyped'
         ELSE 'only_here' END AS presence,
    row_count, null_count, distinct_count,
    IF(kind = 'VARCHAR', blanks, NULL) AS blank_count,
    IF(kind = 'VARCHAR', longest, NULL) AS max_length
FROM profiles
"""
