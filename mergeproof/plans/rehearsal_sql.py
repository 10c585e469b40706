"""DuckDB reference queries for the expected results of the ``rehearsal`` jobs."""

from mergeproof.plans.extract_sql import EXTRACT_CUSTOMER_SQL
from mergeproof.plans.migration_sql import (
    ACCOUNT_COMPARED_COLUMNS,
    CUSTOMER_COMPARED_COLUMNS,
    CUSTOMER_SIDES,
)
from mergeproof.plans.reconcile_sql import (
    COMPLETENESS_COUNTS_SQL,
    CUSTOMER_AREAS,
    EXCEPTION_SUMMARY_SQL,
    RECONCILE_ACCOUNT_SQL,
    RECONCILE_CUSTOMER_SQL,
)

MIGRATION_RUN_SQL = f"""
SELECT table_name, area, '*' AS column_name, count FROM ({COMPLETENESS_COUNTS_SQL})
UNION ALL
SELECT 'customer', 'EXCEPTIONS', name, count(column_name)
FROM unnest({CUSTOMER_COMPARED_COLUMNS}) AS names(name)
LEFT JOIN ({RECONCILE_CUSTOMER_SQL}) ON column_name = name GROUP BY name
UNION ALL
SELECT 'account', 'EXCEPTIONS', name, count(column_name)
FROM unnest({ACCOUNT_COMPARED_COLUMNS}) AS names(name)
LEFT JOIN ({RECONCILE_ACCOUNT_SQL}) ON column_name = name GROUP BY name
"""

RESTART_DRILL_SQL = f"""
WITH {CUSTOMER_SIDES}, halves AS ({EXTRACT_CUSTOMER_SQL}), grouped AS ({EXCEPTION_SUMMARY_SQL})
SELECT 'transform' AS output_name, count(*) AS row_count FROM expected_customers
UNION ALL SELECT 'extract_data1', count(*) FROM halves WHERE origin = 'data1'
UNION ALL SELECT 'extract_data2', count(*) FROM halves WHERE origin = 'data2'
UNION ALL SELECT 'in_scope_not_migrated', count(*) FROM ({CUSTOMER_AREAS["IN_SCOPE_NOT_MIGRATED"]})
UNION ALL SELECT 'migrated_not_in_scope', count(*) FROM ({CUSTOMER_AREAS["MIGRATED_NOT_IN_SCOPE"]})
UNION ALL SELECT 'migrated', count(*) FROM ({CUSTOMER_AREAS["CORRECTLY_MIGRATED"]})
UNION ALL SELECT 'completeness_counts', 5
UNION ALL SELECT 'exceptions', sum(count)::BIGINT FROM grouped
UNION ALL SELECT 'grouped', count(*) FROM grouped
UNION ALL SELECT 'sample', coalesce(sum(least(count, 100)), 0)::BIGINT FROM grouped
    WHERE column_name <> 'NO EXCEPTIONS'
"""
