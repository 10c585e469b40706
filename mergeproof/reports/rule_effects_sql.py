"""DuckDB reference queries defining the expected output of the ``rule_effects`` reports."""

from mergeproof.plans.migration_sql import (
    CUSTOMERS_IN_SCOPE,
    EXPECTED_ACCOUNTS,
    EXPECTED_CUSTOMERS,
    map_customer_number_sql,
    exists_in_sql,
    union_all,
)
from mergeproof.sources.schemas import ACCOUNT_COLUMNS, CUSTOMER_COLUMNS

RULE_IMPACT_SQL = f"WITH {EXPECTED_CUSTOMERS}, {EXPECTED_ACCOUNTS}\n" + union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
        count(*) FILTER (old.{name} IS NOT DISTINCT FROM {name}) AS kept,
        count(*) FILTER (old.{name} IS NULL AND {name} IS NOT NULL) AS filled,
        count(*) FILTER (old.{name} IS NOT NULL AND {name} IS NULL) AS blanked,
        count(*) FILTER (old.{name} <> {name}) AS replaced
    FROM {table}_moves"""
    for table, columns in (("customer", CUSTOMER_COLUMNS), ("account", ACCOUNT_COLUMNS))
    for name in columns
)

GL_MOVEMENTS_SQL = f"""
WITH {EXPECTED_ACCOUNTS}
SELECT ccy, IF(balance < 0, old.dr_gl, old.cr_gl) AS old_gl,
    IF(balance < 0, dr_gl, cr_gl) AS new_gl,
    count(*) AS row_count, sum(coalesce(balance, 0)) AS balance_total
FROM account_moves GROUP BY ALL
"""

SHORT_NAME_CHANGES_SQL = f"""
WITH {EXPECTED_CUSTOMERS}
SELECT old.customer_no AS customer_no, old.short_name AS old_short_name,
    short_name AS new_short_name,
    count(*) OVER (PARTITION BY short_name) > 1
        OR {exists_in_sql("m.short_name", "data1_customer", "short_name")} AS still_clashes
FROM customer_moves m QUALIFY short_name IS DISTINCT FROM old.short_name
"""

DUPLICATE_IDENTIFIERS_SQL = f"""
WITH {CUSTOMERS_IN_SCOPE},
moving AS (
    SELECT unique_id_name, unique_id_value, count(*) AS row_count,
        count(DISTINCT customer_no) AS customer_count
    FROM scoped_customers WHERE unique_id_name || unique_id_value IS NOT NULL GROUP BY ALL),
resident AS (SELECT unique_id_name, unique_id_value, count(*) AS n FROM data1_customer GROUP BY ALL)
SELECT moving.*, coalesce(n, 0) AS data1_row_count, row_count > 1 AS blanked
FROM moving LEFT JOIN resident USING (unique_id_name, unique_id_value)
WHERE row_count > 1 OR n > 0
"""

ADDRESS_LOSSES_SQL = f"""
WITH {CUSTOMERS_IN_SCOPE},
merged AS (SELECT *, concat(address_line2, '-' || address_line3) AS line FROM scoped_customers)
SELECT customer_no, length(line)::INT AS merged_length, substr(line, 1, 105) AS kept_text,
    substr(line, 106) AS excess_text, IF(address_line2 IS NULL, 'left_too_long', 'cut') AS outcome
FROM merged WHERE length(line) > 105
"""

REMAP_CUSTOMER_LINKS_SQL = f"""
WITH {CUSTOMERS_IN_SCOPE},
links(old_customer_no, link_name, old_target) AS (
    SELECT customer_no, 'liability_no', liability_no FROM scoped_customers
    UNION SELECT customer_no, 'introducer', introducer FROM scoped_customers)
SELECT *, {map_customer_number_sql("old_customer_no")} AS new_customer_no,
    {map_customer_number_sql("old_target")} AS new_target,
    {exists_in_sql("old_target", "scoped_customers", "customer_no")} AS target_in_scope
FROM links WHERE old_customer_no <> old_target
"""
