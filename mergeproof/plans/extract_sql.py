"""DuckDB reference queries for the jobs in ``extract``."""

from mergeproof.plans.migration_sql import ACTUAL_ACCOUNTS, exists_in_sql
from mergeproof.sources.schemas import ACCOUNT_COLUMNS

EXTRACT_CUSTOMER_SQL = """
SELECT *, IF(customer_no IN (SELECT customer_no FROM data1_customer), 'data1', 'data2') AS origin
FROM combined_customer
"""

EXTRACT_ACCOUNT_SQL = """
SELECT *, IF(cust_ac_no IN (SELECT cust_ac_no FROM data1_account), 'data1', 'data2') AS origin
FROM combined_account
"""

EXTRACT_ACCOUNT_CASA_SQL = f"""
WITH {ACTUAL_ACCOUNTS} SELECT {", ".join(ACCOUNT_COLUMNS)} FROM actual_accounts
"""

SPLIT_BY_UPLOAD_SQL = """
WITH sent AS (SELECT record_key FROM upload_log WHERE entity = 'account' AND run_name = 'mock_3')
SELECT *, IF(cust_ac_no IN (FROM sent), 'data2', 'data1') AS origin FROM combined_account
"""

SPLIT_BY_MAPPING_SQL = f"""
SELECT *, 'data1' AS origin FROM combined_customer c
WHERE {exists_in_sql("c.customer_no", "data1_customer", "customer_no")}
UNION ALL
SELECT *, 'data2' FROM combined_customer c
WHERE {exists_in_sql("c.customer_no", "customer_mapping", "dest_customer")}
"""
