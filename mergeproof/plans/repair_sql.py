"""DuckDB reference query for the expected result of the ``repair`` job."""

from mergeproof.plans.migration_sql import ACCOUNT_SIDES, exists_in_sql

REPAIR_ACCOUNTS_SQL = f"""
WITH {ACCOUNT_SIDES},
versions AS (SELECT DISTINCT * EXCLUDE (modified_at) FROM expected_accounts),
corrections AS (
    FROM versions WHERE cust_ac_no IS NOT NULL QUALIFY count(*) OVER (PARTITION BY cust_ac_no) = 1),
target AS (SELECT * EXCLUDE (modified_at, od_limit, maker_id) FROM actual_accounts),
right_already AS (
    FROM corrections INTERSECT (FROM target QUALIFY count(*) OVER (PARTITION BY cust_ac_no) = 1))
SELECT *, CASE WHEN NOT {exists_in_sql("c.cust_ac_no", "target", "cust_ac_no")} THEN 'inserted'
               WHEN {exists_in_sql("c.cust_ac_no", "right_already", "cust_ac_no")} THEN 'unchanged'
               ELSE 'updated' END AS merge_action
FROM corrections c
UNION ALL
SELECT *, IF({exists_in_sql("t.cust_ac_no", "versions", "cust_ac_no")}, 'held', 'surplus')
FROM target t WHERE NOT {exists_in_sql("t.cust_ac_no", "corrections", "cust_ac_no")}
"""
