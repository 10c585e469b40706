"""DuckDB reference queries defining the expected output of the ``tracing`` reports."""

from mergeproof.plans.migration_sql import (
    ACCOUNTS_IN_SCOPE,
    ACTUAL_ACCOUNTS,
    CUSTOMERS_IN_SCOPE,
    map_customer_number_sql,
    exists_in_sql,
)

_LAST_ATTEMPTS = """
last_attempts AS (
    SELECT *, count(*) OVER (PARTITION BY run_name, entity, record_key) AS attempts
    FROM (SELECT DISTINCT * FROM upload_log WHERE record_key IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY run_name, entity, record_key ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""

MISSING_KEY_CAUSES_SQL = f"""
WITH {ACCOUNTS_IN_SCOPE}, {ACTUAL_ACCOUNTS}, {_LAST_ATTEMPTS},
missing AS (SELECT cust_ac_no FROM scoped_accounts EXCEPT SELECT cust_ac_no FROM actual_accounts)
SELECT cust_ac_no,
    CASE WHEN {exists_in_sql("m.cust_ac_no", "data1_account", "cust_ac_no")} THEN 'number_taken'
         WHEN {exists_in_sql("m.cust_ac_no", "combined_account", "cust_ac_no")} THEN 'retyped'
         WHEN upload_id IS NULL THEN 'never_uploaded' WHEN upload_status = 'E' THEN 'rejected'
         WHEN upload_status = 'P' THEN 'lost' ELSE 'unprocessed' END AS cause,
    coalesce(attempts, 0) AS attempts, error_code
FROM missing m
LEFT JOIN last_attempts ON record_key = cust_ac_no AND entity = 'account' AND run_name = 'mock_3'
WHERE cust_ac_no IS NOT NULL
"""

REHEARSAL_COMPARISON_SQL = f"""
WITH {_LAST_ATTEMPTS}
SELECT entity, coalesce(earlier.upload_status, 'none') AS earlier_status,
    coalesce(later.upload_status, 'none') AS later_status, count(*) AS record_count
FROM (FROM last_attempts WHERE run_name = 'mock') earlier
FULL JOIN (FROM last_attempts WHERE run_name = 'mock_3') later USING (entity, record_key)
GROUP BY ALL
"""

REKEYED_CUSTOMERS_SQL = f"""
WITH {CUSTOMERS_IN_SCOPE},
moves AS (
    SELECT DISTINCT customer_no AS old_no, {map_customer_number_sql("s.customer_no")} AS new_no
    FROM scoped_customers s)
SELECT DISTINCT old_no AS old_customer_no, c.customer_no AS actual_customer_no,
    new_no AS expected_customer_no,
    {exists_in_sql("new_no", "combined_customer", "customer_no")} AS expected_present
FROM moves JOIN combined_customer c ON ext_ref_no = old_no || '_data2' WHERE c.customer_no <> new_no
"""

ORPHAN_ACCOUNTS_SQL = f"""
WITH open_customers AS (FROM combined_customer WHERE record_stat = 'O')
FROM (
    SELECT cust_ac_no, cust_no, ccy, balance,
        IF({exists_in_sql("a.cust_ac_no", "data1_account", "cust_ac_no")}, 'data1', 'data2') AS origin,
        CASE WHEN cust_no IS NULL THEN 'no_owner'
             WHEN NOT {exists_in_sql("a.cust_no", "combined_customer", "customer_no")} THEN 'unknown_owner'
             WHEN record_stat = 'O' AND NOT {exists_in_sql("a.cust_no", "open_customers", "customer_no")}
             THEN 'owner_not_open' END AS problem
    FROM combined_account a)
WHERE problem IS NOT NULL
"""

SPLIT_METHOD_AGREEMENT_SQL = f"""
WITH sent AS (FROM upload_log WHERE entity = 'customer' AND run_name = 'mock_3'),
flagged AS (
    SELECT customer_no, {exists_in_sql("c.customer_no", "data1_customer", "customer_no")} AS in_data1,
        {exists_in_sql("c.customer_no", "sent", "record_key")} AS in_upload,
        {exists_in_sql("c.customer_no", "customer_mapping", "dest_customer")} AS in_mapping
    FROM combined_customer c)
SELECT in_data1, in_upload, in_mapping, count(*) AS row_count,
    count(DISTINCT customer_no) AS key_count, in_data1 <> in_upload AS splits_agree
FROM flagged GROUP BY ALL
"""
