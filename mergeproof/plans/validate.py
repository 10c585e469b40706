"""Pre-migration validation: quarantine rows the rules or reconciliation would silently mishandle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.conditions import all_matching_labels, all_not_null
from mergeproof.operators.cleanse import flag_duplicates
from mergeproof.operators.completeness import count_rows_by_key, missing_keys
from mergeproof.operators.joins import flag_matching, measured
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import ACCOUNT, CLOSED, OPEN
from mergeproof.plans.run import Run
from mergeproof.sources.layout import repartition_if_needed
from mergeproof.sources.schemas import validate_schema

ACCEPTED, QUARANTINED = "accepted", "quarantined"
MANDATORY_FIELDS = ["branch_code", "account_type", "account_class", "ccy", "balance"]


def validate_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with a comma-separated list of the checks each row fails."""
    owners = customers.select(F.col("customer_no").alias("cust_no"))
    # Unknown owners and duplicate keys are found from the key columns alone. Both sets are
    # usually small, in which case the full rows don't need to be shuffled.
    unknown_owners = measured(
        missing_keys(count_rows_by_key(accounts, owners, "cust_no"))
    )
    flagged = flag_duplicates(accounts, ACCOUNT.key, "_repeated")
    flagged = flag_matching(flagged, unknown_owners, "cust_no", "_stranger")
    checks = {
        "no_key": "cust_ac_no IS NULL OR cust_ac_no = ''",
        "bad_key": "cust_ac_no RLIKE '[^0-9]'",
        "repeated_key": "_repeated",
        "unknown_owner": "cust_no IS NULL OR _stranger",
        "bad_state": f"record_stat IS NULL OR record_stat NOT IN ('{OPEN}', '{CLOSED}')",
        "missing_field": ~all_not_null(MANDATORY_FIELDS),
    }
    return flagged.withColumn("reasons", all_matching_labels(checks)).drop(
        "_repeated", "_stranger"
    )


def validate_account_load(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Validate data2 accounts, write them as accepted or quarantined, and return the latter."""
    migration = Migration(spark, inputs)
    run = run or Run.trial(spark)
    accounts = migration.source(ACCOUNT)
    validate_schema(accounts, "data2_account")
    validated = validate_accounts(
        repartition_if_needed(accounts),
        migration.table("data2_customer", "customer_no"),
    )
    status = F.when(F.col("reasons") == "", ACCEPTED).otherwise(QUARANTINED)
    stored = run.save_parts(
        "validate/account",
        validated.withColumn("status", status),
        "status",
        [ACCEPTED, QUARANTINED],
    )
    return stored.filter(F.col("status") == QUARANTINED).select(
        "cust_ac_no", "cust_no", "reasons"
    )
