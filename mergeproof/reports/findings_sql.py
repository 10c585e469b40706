"""DuckDB reference queries for the reports in ``findings``."""

from mergeproof.plans.migration_sql import (
    ACCOUNT_COMPARED_COLUMNS,
    ACCOUNT_DIFFERENCES,
    ACCOUNT_SIDES,
    CUSTOMER_DIFFERENCES,
    MOVED_ACCOUNTS,
    map_code_sql,
    union_all,
    verdicts,
)

_ACCOUNT_VERDICTS = f"""{ACCOUNT_SIDES},
verdicts AS ({verdicts("expected_accounts", "actual_accounts", "cust_ac_no", ACCOUNT_COMPARED_COLUMNS)})"""
_TO_COMPACT_CAPITALS = "'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

ACCOUNT_VERDICTS_SQL = f"WITH {_ACCOUNT_VERDICTS} FROM verdicts"

BRANCH_SCORECARD_SQL = f"""
WITH {_ACCOUNT_VERDICTS},
homes AS (SELECT cust_ac_no, min(branch_code) AS branch_code FROM expected_accounts GROUP BY ALL)
SELECT branch_code, count(*) AS accounts, count(*) FILTER (verdict = 'missing') AS missing,
    count(*) FILTER (verdict = 'mismatch') AS mismatched,
    count(*) FILTER (verdict = 'match') / count(*) AS pass_rate
FROM homes JOIN verdicts USING (cust_ac_no) GROUP BY branch_code
"""

EXCEPTION_KINDS_SQL = f"""
WITH {CUSTOMER_DIFFERENCES}
SELECT column_name,
    CASE WHEN trim(concat(wanted, found), ' ') = '' THEN 'blank'
         WHEN found IS NULL THEN 'lost' WHEN wanted IS NULL THEN 'unexpected'
         WHEN replace(wanted, ' ', '') = replace(found, ' ', '') THEN 'spacing'
         WHEN translate(wanted, {_TO_COMPACT_CAPITALS}) = translate(found, {_TO_COMPACT_CAPITALS})
         THEN 'case'
         WHEN starts_with(wanted, found) THEN 'cut'
         WHEN regexp_replace(wanted, '[^[:ascii:]]', '?', 'g') = found THEN 'encoding'
         ELSE 'value' END AS kind,
    count(*) AS exception_count
FROM differences AS d(customer_no, column_name, wanted, found) GROUP BY ALL
"""

EXCEPTION_PATTERNS_SQL = f"""
WITH {ACCOUNT_DIFFERENCES},
patterns AS (
    SELECT column_name, expected_value AS data2_value, actual_value AS data1_value,
        count(DISTINCT cust_ac_no) AS account_count
    FROM differences GROUP BY ALL)
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY
        account_count DESC, data2_value NULLS FIRST, data1_value NULLS FIRST))::INT AS pattern_rank,
    data2_value, data1_value, account_count
FROM patterns QUALIFY pattern_rank <= 10
"""

INFER_CODE_MAPPING_SQL = f"WITH {MOVED_ACCOUNTS}\n" + union_all(
    f"""SELECT '{name}' AS column_name, *, {map_code_sql(sheet, "old_code")} AS sheet_code,
        applied_code IS NOT DISTINCT FROM {map_code_sql(sheet, "old_code")} AS agrees
    FROM (
        SELECT old_code, applied_code, count(*) AS votes,
            (sum(count(*)) OVER (PARTITION BY old_code))::BIGINT AS total_votes
        FROM (
            SELECT DISTINCT cust_ac_no, s.{name} AS old_code, m.{name} AS applied_code
            FROM data2_account s JOIN moved_accounts m USING (cust_ac_no)
            WHERE s.{name} IS NOT NULL)
        GROUP BY old_code, applied_code
        QUALIFY row_number() OVER (
            PARTITION BY old_code ORDER BY votes DESC, applied_code NULLS LAST) = 1)"""
    for name, sheet in (
        ("branch_code", "BRANCH"),
        ("ccy", "CURRENCY"),
        ("acc_status", "STATUS"),
    )
)
