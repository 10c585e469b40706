"""DuckDB reference query for the job in ``incremental``."""

from mergeproof.plans.migration_sql import (
    ACCOUNT_COMPARED_COLUMNS,
    ACCOUNT_SIDES,
    verdicts,
)

RECONCILE_INCREMENTAL_SQL = f"""
WITH {ACCOUNT_SIDES},
first_load AS (FROM actual_accounts WHERE modified_at < TIMESTAMP '2024-03-09 18:00:00'),
earlier AS ({verdicts("expected_accounts", "first_load", "cust_ac_no", ACCOUNT_COMPARED_COLUMNS)}),
later AS ({verdicts("expected_accounts", "actual_accounts", "cust_ac_no", ACCOUNT_COMPARED_COLUMNS)})
SELECT cust_ac_no, earlier.verdict AS verdict_before, later.verdict AS verdict_after
FROM later LEFT JOIN earlier USING (cust_ac_no)
WHERE earlier.verdict IS DISTINCT FROM later.verdict
"""
