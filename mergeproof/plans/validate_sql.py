"""DuckDB reference query for the job in ``validate``."""

from mergeproof.plans.migration_sql import exists_in_sql

VALIDATE_ACCOUNT_LOAD_SQL = f"""
FROM (
    SELECT cust_ac_no, cust_no, concat_ws(',',
        IF(coalesce(cust_ac_no, '') = '', 'no_key', NULL),
        IF(regexp_matches(cust_ac_no, '[^0-9]'), 'bad_key', NULL),
        IF(count(cust_ac_no) OVER (PARTITION BY cust_ac_no) > 1, 'repeated_key', NULL),
        IF({exists_in_sql("a.cust_no", "data2_customer", "customer_no")}, NULL, 'unknown_owner'),
        IF(record_stat IN ('O', 'C'), NULL, 'bad_state'),
        IF(branch_code || account_type || account_class || ccy || balance IS NULL,
           'missing_field', NULL)) AS reasons
    FROM data2_account a)
WHERE reasons <> ''
"""
