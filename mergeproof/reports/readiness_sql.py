"""DuckDB reference queries for the reports in ``readiness``."""

from mergeproof.plans.migration_sql import (
    ACCOUNTS_IN_SCOPE,
    CUSTOMERS_IN_SCOPE,
    EXPECTED_ACCOUNTS,
    map_customer_number_sql,
    exists_in_sql,
    union_all,
)

SCOPE_WATERFALL_SQL = """
WITH records AS (
    SELECT 'account' AS table_name, cust_ac_no AS record_key, account_type, record_stat, branch_code
    FROM data2_account
    UNION ALL
    SELECT 'customer', customer_no, '', record_stat, local_branch FROM data2_customer)
SELECT table_name,
    CASE WHEN account_type IS NULL THEN 'no_type' WHEN account_type = 'Y' THEN 'term_deposit'
         WHEN coalesce(record_stat, '') <> 'O' THEN 'not_open'
         WHEN branch_code IS NULL THEN 'no_branch'
         WHEN branch_code IN ('111', '222') THEN 'excluded_branch' ELSE 'in_scope' END AS outcome,
    count(*) AS row_count, count(DISTINCT record_key) AS key_count
FROM records GROUP BY ALL
"""

DUPLICATE_KEYS_SQL = union_all(
    f"""SELECT '{system}_{entity}' AS table_name, {key} AS record_key, count(*) AS row_count,
        count(DISTINCT export) AS version_count
    FROM {system}_{entity} export GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for entity, key in (("customer", "customer_no"), ("account", "cust_ac_no"))
    for system in ("data1", "data2", "combined")
)

MAPPING_CONFLICTS_SQL = """
WITH entries(mapping_table, qualifier, source_value, destination) AS (
    SELECT 'code_mapping', map_name, source_code, dest_code FROM code_mapping
    UNION ALL SELECT 'class_mapping', customer_type, source_class, dest_class FROM class_mapping
    UNION ALL SELECT 'customer_mapping', '', source_customer, dest_customer FROM customer_mapping)
SELECT mapping_table, qualifier, source_value, count(*) AS row_count,
    count(DISTINCT [destination]) AS dest_count, min(destination) AS chosen
FROM entries WHERE qualifier IS NOT NULL AND source_value IS NOT NULL
GROUP BY ALL HAVING dest_count > 1
"""

_CODES_IN_USE = union_all(
    f"SELECT '{table}', '{name}', '{sheet}', {name} FROM scoped_{table}s"
    for table, sheet, names in [
        ("customer", "COUNTRY", "country nationality exposure_country"),
        ("customer", "BRANCH", "local_branch liab_br"),
        ("customer", "CATEGORY", "customer_category"),
        ("customer", "CURRENCY", "limit_ccy"),
        ("account", "BRANCH", "branch_code"),
        ("account", "COUNTRY", "location_code country_code"),
        ("account", "CURRENCY", "ccy limit_ccy"),
        ("account", "STATUS", "acc_status"),
    ]
    for name in names.split()
)

UNMAPPED_CODES_SQL = f"""
WITH {CUSTOMERS_IN_SCOPE}, {ACCOUNTS_IN_SCOPE},
used(table_name, column_name, map_name, code) AS ({_CODES_IN_USE}),
entries AS (
    SELECT map_name, source_code AS code, count(dest_code) AS targets
    FROM code_mapping GROUP BY ALL)
SELECT table_name, column_name, code, IF(targets = 0, 'dropped', 'unlisted') AS problem,
    count(*) AS row_count
FROM used LEFT JOIN entries USING (map_name, code)
WHERE code IS NOT NULL AND (
    targets = 0 OR targets IS NULL AND NOT (map_name = 'COUNTRY' AND code IN ('NGA', 'CHN')))
GROUP BY ALL
"""

ACCOUNT_LOOKUP_GAPS_SQL = f"""
WITH {EXPECTED_ACCOUNTS}
SELECT CASE WHEN owner_type IS NULL THEN 'no_customer_type'
            WHEN account_class IS NULL THEN 'no_class'
            WHEN account_type IS NULL THEN 'no_account_type'
            WHEN dr_gl IS NULL OR cr_gl IS NULL THEN 'no_ledger' END AS gap,
    old.account_class AS source_class, owner_type AS customer_type, old.acc_status AS source_status,
    count(*) AS row_count
FROM account_moves WHERE gap IS NOT NULL GROUP BY ALL
"""

CUSTOMER_NUMBER_COLLISIONS_SQL = f"""
WITH {CUSTOMERS_IN_SCOPE},
moves AS (
    SELECT DISTINCT customer_no AS old_no, {map_customer_number_sql("s.customer_no")} AS new_customer_no
    FROM scoped_customers s WHERE customer_no IS NOT NULL),
placed AS (
    SELECT *, {exists_in_sql("new_customer_no", "data1_customer", "customer_no")} AS in_data1 FROM moves)
SELECT new_customer_no, count(*) AS old_count, min(old_no) AS first_old_no, in_data1,
    bool_or(old_no = new_customer_no) AS kept_number
FROM placed GROUP BY ALL HAVING old_count > 1 OR in_data1
"""
