"""DuckDB reference queries for the expected results of the ``reconcile`` jobs."""

from mergeproof.plans.migration_sql import (
    ACCOUNT_DIFFERENCES,
    ACCOUNT_SIDES,
    CUSTOMER_DIFFERENCES,
    CUSTOMER_SIDES,
    MOVED_ACCOUNTS,
    union_all,
)


def exception_report_sql(ctes: str, headings: list[str]) -> str:
    """Build a query that selects ``differences`` from ``ctes``, or a placeholder row if empty.

    ``headings`` are the output column names.
    """
    return f"""
WITH {ctes}
FROM differences AS report({", ".join(headings)})
UNION ALL
SELECT {", ".join("'NO EXCEPTIONS'" for _ in headings)} WHERE NOT EXISTS (FROM differences)
"""


def completeness_row_sets(table: str, key: str) -> dict[str, str]:
    """Map each completeness metric to a query for the rows it counts."""
    expected, actual = (
        f"SELECT {key} FROM {side}_{table}s" for side in ("expected", "actual")
    )
    return {
        "CORRECTLY_MIGRATED": f"{expected} WHERE {key} IN ({actual})",
        "IN_SCOPE_NOT_MIGRATED": f"{expected} EXCEPT {actual}",
        "MIGRATED_NOT_IN_SCOPE": f"{actual} EXCEPT {expected}",
        "MIGRATED (extract)": actual,
        "EXPECTED (transform)": expected,
    }


CUSTOMER_AREAS = completeness_row_sets("customer", "customer_no")
ACCOUNT_AREAS = completeness_row_sets("account", "cust_ac_no")
_VALUES = ["column_name", "data2_value", "data1_value"]

RECONCILE_CUSTOMER_SQL = exception_report_sql(
    CUSTOMER_DIFFERENCES, ["customer_no", *_VALUES]
)

RECONCILE_ACCOUNT_SQL = exception_report_sql(
    ACCOUNT_DIFFERENCES, ["cust_ac_no", *_VALUES]
)

COMPLETENESS_COUNTS_SQL = f"WITH {CUSTOMER_SIDES}, {ACCOUNT_SIDES}\n" + union_all(
    f"SELECT '{table}' AS table_name, '{metric}' AS area, count(*) AS count FROM ({query})"
    for table, metric_queries in (
        ("customer", CUSTOMER_AREAS),
        ("account", ACCOUNT_AREAS),
    )
    for metric, query in metric_queries.items()
)

KEYS_NOT_MIGRATED_SQL = f"WITH {ACCOUNT_SIDES} {ACCOUNT_AREAS['IN_SCOPE_NOT_MIGRATED']}"

KEYS_NOT_IN_SCOPE_SQL = (
    f"WITH {CUSTOMER_SIDES} {CUSTOMER_AREAS['MIGRATED_NOT_IN_SCOPE']}"
)

MIGRATED_EXPECTED_ROWS_SQL = f"""
WITH {ACCOUNT_SIDES}
FROM expected_accounts WHERE cust_ac_no IN (SELECT cust_ac_no FROM actual_accounts)
"""

EXCEPTION_SUMMARY_SQL = f"""
SELECT column_name, count(*) AS count FROM ({RECONCILE_CUSTOMER_SQL}) GROUP BY ALL
"""

RECONCILE_MIXED_TYPES_SQL = f"""
WITH {MOVED_ACCOUNTS},
texts AS (
    SELECT DISTINCT cust_ac_no, od_limit AS expected_text,
        trim(replace(od_limit, ',', ''), ' ') AS bare
    FROM data2_account),
stated AS (
    SELECT *, NOT regexp_full_match(bare, '-?[0-9]{{1,16}}([.][0-9][0-9]?)?') AS unreadable,
        IF(unreadable, NULL, TRY_CAST(bare AS DECIMAL(18, 2))) AS expected_amount
    FROM texts)
SELECT cust_ac_no, expected_text, expected_amount, od_limit AS actual_amount,
    IF(unreadable, 'unreadable', 'differs') AS problem
FROM stated JOIN moved_accounts USING (cust_ac_no)
WHERE unreadable OR NOT EXISTS (
    FROM moved_accounts m
    WHERE m.cust_ac_no = stated.cust_ac_no AND m.od_limit IS NOT DISTINCT FROM expected_amount)
"""
