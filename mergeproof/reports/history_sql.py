"""DuckDB reference queries for the reports in ``history``."""

from collections.abc import Sequence

from mergeproof.plans.migration_sql import (
    ACCOUNT_COMPARED_COLUMNS,
    ACCOUNT_DIFFERENCES,
    CUSTOMER_COMPARED_COLUMNS,
    CUSTOMER_DIFFERENCES,
    union_all,
)

_TESTS = [
    ("customer", "customer_no", CUSTOMER_COMPARED_COLUMNS, CUSTOMER_DIFFERENCES),
    ("account", "cust_ac_no", ACCOUNT_COMPARED_COLUMNS, ACCOUNT_DIFFERENCES),
]


def _attribution_sql(table: str, key: str, columns: Sequence[str], ctes: str) -> str:
    source_values_sql = union_all(
        f"""SELECT {key}, '{name}', CAST(old.{name} AS VARCHAR), CAST({name} AS VARCHAR)
        FROM {table}_moves""" for name in columns
    )
    return f"""(
WITH {ctes}, origins (record_key, name, source_value, result) AS ({source_values_sql})
SELECT DISTINCT '{table}' AS table_name, record_key, column_name,
    source_value, expected_value, actual_value,
    CASE WHEN source_value IS NOT DISTINCT FROM expected_value THEN 'unasked_change'
         WHEN source_value IS NOT DISTINCT FROM actual_value THEN 'rule_skipped'
         ELSE 'wrong_result' END AS attribution
FROM differences JOIN origins
    ON record_key = {key} AND name = column_name AND result IS NOT DISTINCT FROM expected_value)"""


def _trend_sql(table: str, key: str, columns: Sequence[str], ctes: str) -> str:
    column_names_sql = f"(SELECT unnest({list(columns)}) AS column_name)"
    states_sql = f"""
WITH {ctes}
SELECT {key}, column_name, EXISTS (
    FROM differences d WHERE d.{key} = tested.{key} AND d.column_name = names.column_name) AS fails
FROM (SELECT {key} FROM expected_{table}s INTERSECT SELECT {key} FROM actual_{table}s) tested,
    {column_names_sql} names
WHERE {key} IS NOT NULL"""
    pilot_states_sql = (
        f"WITH combined_{table} AS (FROM pilot_combined_{table}) FROM ({states_sql})"
    )
    return f"""(
SELECT '{table}' AS table_name, column_name,
    count(*) FILTER (failed AND NOT fails) AS fixed_keys,
    count(*) FILTER (failed AND fails) AS kept_keys,
    count(*) FILTER (NOT failed AND fails) AS caused_keys,
    count(*) FILTER (failed IS NULL AND fails) AS first_tested_keys,
    count(*) FILTER (failed AND fails IS NULL) AS not_retested_keys
FROM {column_names_sql} LEFT JOIN (
    FROM ({pilot_states_sql}) earlier ({key}, column_name, failed)
    FULL JOIN ({states_sql}) later USING ({key}, column_name)) USING (column_name)
GROUP BY column_name)"""


EXCEPTION_ATTRIBUTION_SQL = union_all(_attribution_sql(*test) for test in _TESTS)
EXCEPTION_TREND_SQL = union_all(_trend_sql(*test) for test in _TESTS)
