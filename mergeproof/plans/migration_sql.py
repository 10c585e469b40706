"""DuckDB reference implementation of the migration rules and the expected and actual datasets.

Each ``*_sql`` module defines the reference queries that the corresponding jobs are tested against.
The queries run on views named after the input tables and hard-code their own constants so that
they verify the rulebook independently. This module contains the shared SQL fragments, most of
which are common table expressions (CTEs).
"""

from collections.abc import Sequence

from mergeproof.sources.schemas import ACCOUNT_COLUMNS, CUSTOMER_COLUMNS, CUSTOMER_FLAGS

# All columns except the key (first) and the modification timestamp (last).
CUSTOMER_COMPARED_COLUMNS = CUSTOMER_COLUMNS[1:-1]
ACCOUNT_COMPARED_COLUMNS = ACCOUNT_COLUMNS[1:-1]


def union_all(queries) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(queries)


def exists_in_sql(value: str, table: str, column: str) -> str:
    """Build a predicate testing whether ``value`` is in a column. Null yields false, not null."""
    return f"EXISTS (SELECT 1 FROM {table} listing WHERE listing.{column} = {value})"


def map_customer_number_sql(source_expr: str) -> str:
    """Build an expression that maps a customer number to its post-migration value."""
    lookup_sql = f"SELECT min(dest_customer) FROM customer_mapping WHERE source_customer = {source_expr}"
    return f"coalesce(({lookup_sql}), {source_expr})"


def map_code_sql(sheet: str, source_expr: str) -> str:
    """Build an expression that applies a code mapping sheet once, preserving unmapped codes."""
    from_clause = (
        f"FROM code_mapping WHERE map_name = '{sheet}' AND source_code = {source_expr}"
    )
    return f"IF(EXISTS (SELECT 1 {from_clause}), (SELECT min(dest_code) {from_clause}), {source_expr})"


def map_country_sql(source_expr: str) -> str:
    """Build an expression that applies the country mapping sheet, then the fixed overrides."""
    mapped = map_code_sql("COUNTRY", source_expr)
    return f"CASE {mapped} WHEN 'NGA' THEN 'NG' WHEN 'CHN' THEN 'CHS' ELSE {mapped} END"


def unpivot_sql(table: str, key: str, columns: Sequence[str]) -> str:
    """Build a query that unpivots a table to its key, ``column_name`` and string value ``cell``."""
    return union_all(
        f"SELECT {key}, '{name}' AS column_name, CAST({name} AS VARCHAR) AS cell FROM {table}"
        for name in columns
    )


def differences_cte(
    expected: str, actual: str, key: str, columns: Sequence[str]
) -> str:
    """Build the ``differences`` CTE, which lists column-level mismatches between two tables."""
    return f"""
wanted_cells AS ({unpivot_sql(expected, key, columns)}),
found_cells AS ({unpivot_sql(actual, key, columns)}),
differences AS (
    SELECT {key}, column_name, unmatched.cell AS expected_value, found_cells.cell AS actual_value
    FROM (FROM wanted_cells EXCEPT FROM found_cells) unmatched
    JOIN found_cells USING ({key}, column_name))"""


CUSTOMERS_IN_SCOPE = """
scoped_customers AS (
    SELECT * FROM data2_customer WHERE record_stat = 'O' AND local_branch NOT IN ('111', '222'))"""

ACCOUNTS_IN_SCOPE = """
scoped_accounts AS (
    SELECT * FROM data2_account
    WHERE record_stat = 'O' AND account_type <> 'Y' AND branch_code NOT IN ('111', '222'))"""

ACTUAL_CUSTOMERS = f"""
actual_customers AS (
    SELECT * FROM combined_customer c
    WHERE NOT {exists_in_sql("c.customer_no", "data1_customer", "customer_no")})"""

MOVED_ACCOUNTS = f"""
moved_accounts AS (
    SELECT * FROM combined_account c
    WHERE NOT {exists_in_sql("c.cust_ac_no", "data1_account", "cust_ac_no")})"""

ACTUAL_ACCOUNTS = f"""{MOVED_ACCOUNTS},
actual_accounts AS (SELECT * FROM moved_accounts WHERE account_type <> 'Y')"""

# In customer_moves and account_moves, the struct ``old`` is the source row.
EXPECTED_CUSTOMERS = f"""{CUSTOMERS_IN_SCOPE},
numbered_customers AS (
    SELECT *, s AS old, {map_customer_number_sql("s.customer_no")} AS new_no FROM scoped_customers s),
counted_customers AS (
    SELECT *, coalesce(short_name, new_no) AS name,
        count(coalesce(short_name, new_no))
            OVER (PARTITION BY coalesce(short_name, new_no)) AS namesakes,
        count(unique_id_name || unique_id_value)
            OVER (PARTITION BY unique_id_name, unique_id_value) AS holders
    FROM numbered_customers),
customer_moves AS (
    SELECT * EXCLUDE (new_no, name, namesakes, holders) REPLACE (
        new_no AS customer_no,
        c.customer_no || '_data2' AS ext_ref_no,
        IF(namesakes > 1, substr(name, 1, 10) || coalesce('_' || new_no, ''), name) AS short_name,
        IF(holders > 1, NULL, unique_id_name) AS unique_id_name,
        IF(holders > 1, NULL, unique_id_value) AS unique_id_value,
        coalesce({map_country_sql("c.country")}, 'NG') AS country,
        coalesce({map_country_sql("c.nationality")}, 'NG') AS nationality,
        coalesce({map_country_sql("c.exposure_country")}, 'NG') AS exposure_country,
        {map_code_sql("BRANCH", "c.local_branch")} AS local_branch,
        {map_code_sql("BRANCH", "c.liab_br")} AS liab_br,
        {map_code_sql("CATEGORY", "c.customer_category")} AS customer_category,
        coalesce({map_code_sql("CURRENCY", "c.limit_ccy")}, 'NGN') AS limit_ccy,
        IF(liability_no IS NULL, NULL, new_no) AS liability_no,
        IF(fx_netting_customer IS NULL, NULL, new_no) AS fx_netting_customer,
        IF(elcm_customer_no IS NULL, NULL, new_no) AS elcm_customer_no,
        IF(introducer IS NULL, NULL, new_no) AS introducer,
        IF(address_line2 IS NULL, '-' || c.address_line3,
           substr(address_line2 || coalesce('-' || c.address_line3, ''), 1, 105)) AS address_line2,
        NULL::VARCHAR AS address_line3, NULL::VARCHAR AS auto_cust_ac_no, NULL::VARCHAR AS rm_id,
        NULL::VARCHAR AS group_code, NULL::VARCHAR AS charge_group, NULL::VARCHAR AS tax_group,
        coalesce(language_code, 'ENG') AS language_code,
        coalesce(cls_ccy_allowed, 'D') AS cls_ccy_allowed,
        {", ".join(f"coalesce({flag}, 'N') AS {flag}" for flag in CUSTOMER_FLAGS)})
    FROM counted_customers c),
expected_customers AS (SELECT * EXCLUDE (old) FROM customer_moves)"""

ACCOUNT_RULES = f"""
owned_accounts AS (
    SELECT *, s AS old, {map_code_sql("STATUS", "s.acc_status")} AS new_status,
        (SELECT min(customer_type) FROM data2_customer WHERE customer_no = s.cust_no) AS owner_type
    FROM scoped_accounts s),
classed_accounts AS (
    SELECT *, (SELECT min(dest_class) FROM class_mapping
               WHERE source_class = o.account_class AND customer_type = o.owner_type) AS new_class
    FROM owned_accounts o),
account_moves AS (
    SELECT c.* REPLACE (
        {map_customer_number_sql("c.cust_no")} AS cust_no,
        new_class AS account_class,
        ac_class_type AS account_type,
        {map_code_sql("BRANCH", "c.branch_code")} AS branch_code,
        {map_country_sql("c.location_code")} AS location_code,
        {map_country_sql("c.country_code")} AS country_code,
        {map_code_sql("CURRENCY", "c.ccy")} AS ccy,
        {map_code_sql("CURRENCY", "c.limit_ccy")} AS limit_ccy,
        new_status AS acc_status, g.dr_gl AS dr_gl, g.cr_gl AS cr_gl,
        coalesce(frozen, 'N') AS frozen, NULL::VARCHAR AS atm, NULL::VARCHAR AS atm_facility,
        translate(address1, '<>~;^', '') AS address1, translate(address2, '<>~;^', '') AS address2,
        translate(address3, '<>~;^', '') AS address3, translate(address4, '<>~;^', '') AS address4,
        coalesce(clearing_ac_no, cust_ac_no) AS clearing_ac_no, '0' AS sublimit)
    FROM classed_accounts c
    LEFT JOIN class_attributes a ON a.account_class = new_class
    LEFT JOIN status_gl g ON g.account_class = new_class AND g.acc_status = new_status),
expected_accounts AS (SELECT {", ".join(ACCOUNT_COLUMNS)} FROM account_moves)"""

EXPECTED_ACCOUNTS = f"{ACCOUNTS_IN_SCOPE}, {ACCOUNT_RULES}"

EXPECTED_TERM_DEPOSITS = f"""
scoped_accounts AS (
    SELECT * FROM data2_account
    WHERE record_stat = 'O' AND account_type = 'Y' AND branch_code NOT IN ('111', '222')),
{ACCOUNT_RULES}"""

CUSTOMER_SIDES = f"{EXPECTED_CUSTOMERS}, {ACTUAL_CUSTOMERS}"
ACCOUNT_SIDES = f"{EXPECTED_ACCOUNTS}, {ACTUAL_ACCOUNTS}"

CUSTOMER_DIFFERENCES = f"""{CUSTOMER_SIDES},
{differences_cte("expected_customers", "actual_customers", "customer_no", CUSTOMER_COMPARED_COLUMNS)}"""
ACCOUNT_DIFFERENCES = f"""{ACCOUNT_SIDES},
{differences_cte("expected_accounts", "actual_accounts", "cust_ac_no", ACCOUNT_COMPARED_COLUMNS)}"""


def verdicts(expected: str, actual: str, key: str, columns: Sequence[str]) -> str:
    """Build a query returning the reconciliation verdict for each non-null key in either table."""
    return f"""
WITH {differences_cte(expected, actual, key, columns)},
wanted AS (SELECT {key}, count(*) AS n FROM {expected} GROUP BY ALL),
found AS (SELECT {key}, count(*) AS n FROM {actual} GROUP BY ALL),
faults AS (
    SELECT {key}, string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS bad_columns
    FROM differences GROUP BY ALL)
SELECT {key},
    CASE WHEN found.n IS NULL THEN 'missing' WHEN wanted.n IS NULL THEN 'surplus'
         WHEN bad_columns IS NULL THEN 'match' ELSE 'mismatch' END AS verdict,
    coalesce(wanted.n, 0) AS expected_rows, coalesce(found.n, 0) AS actual_rows, bad_columns
FROM wanted FULL JOIN found USING ({key}) LEFT JOIN faults USING ({key})
WHERE {key} IS NOT NULL"""
