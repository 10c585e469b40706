"""Reports that trace missing, rekeyed and orphaned records, and upload history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.conditions import first_matching_label
from mergeproof.functions.uploads import latest_attempt
from mergeproof.operators.grouping import count_by_key
from mergeproof.operators.joins import (
    flag_matching,
    join_lookup,
    keep_matching,
    measured,
)
from mergeproof.operators.mapping import renumber
from mergeproof.operators.split import tag_origin
from mergeproof.plans.migration import Inputs, Migration, none_of_sql
from mergeproof.plans.rulebook import (
    ACCOUNT,
    CURRENT_RUN,
    CUSTOMER,
    DATA1,
    DATA2,
    EXT_REF_SUFFIX,
    OPEN,
    PILOT_RUN,
)


def missing_key_causes(
    spark: SparkSession, inputs: Inputs, run_name: str = CURRENT_RUN
) -> DataFrame:
    """Classify each missing account by cause, using the target tables and the upload log."""
    migration = Migration(spark, inputs)
    combined = migration.table("combined_account")
    key_counts = count_by_key(
        ACCOUNT.key,
        expected=migration.in_scope(ACCOUNT).filter("cust_ac_no IS NOT NULL"),
        in_data1=migration.table("data1_account"),
        in_combined=combined,
        as_tested_kind=combined.filter(none_of_sql(ACCOUNT.other_kinds)),
    )
    missing = measured(
        key_counts.filter("expected > 0 AND (in_data1 > 0 OR as_tested_kind = 0)")
    )
    uploads = migration.uploads(ACCOUNT.name, run_name).withColumnRenamed(
        "record_key", ACCOUNT.key
    )
    upload_summary = (
        keep_matching(uploads, missing, ACCOUNT.key)
        .groupBy(ACCOUNT.key)
        .agg(
            F.count_distinct("upload_id").alias("attempts"),
            latest_attempt().alias("last"),
        )
    )
    cause_conditions = {
        "number_taken": "in_data1 > 0",
        "retyped": "in_combined > 0",
        "never_uploaded": "attempts IS NULL",
        "rejected": "last.upload_status = 'E'",
        "lost": "last.upload_status = 'P'",
    }
    return join_lookup(missing, upload_summary, ACCOUNT.key).select(
        ACCOUNT.key,
        first_matching_label(cause_conditions, otherwise="unprocessed").alias("cause"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "last.error_code",
    )


def rehearsal_comparison(
    spark: SparkSession,
    inputs: Inputs,
    earlier: str = PILOT_RUN,
    later: str = CURRENT_RUN,
) -> DataFrame:
    """Count records by final upload status in two runs, showing fixes, regressions and new ones."""
    uploads = Migration(spark, inputs).table("upload_log")
    attempts = uploads.filter(
        F.col("run_name").isin(earlier, later) & F.col("record_key").isNotNull()
    )
    runs = {"earlier_status": earlier, "later_status": later}
    latest = {
        name: latest_attempt(F.col("run_name") == run) for name, run in runs.items()
    }
    statuses = [
        F.coalesce(latest[name].upload_status, F.lit("none")).alias(name)
        for name in runs
    ]
    record_statuses = attempts.groupBy("entity", "record_key").agg(*statuses)
    return record_statuses.groupBy("entity", *runs).agg(
        F.count("*").alias("record_count")
    )


def rekeyed_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List customers whose migrated customer number differs from the mapped one.

    Migrated rows are identified by ext_ref_no, where the rules preserve the old number.
    """
    migration = Migration(spark, inputs)
    combined = migration.table("combined_customer")
    migrated = combined.filter(F.col("ext_ref_no").endswith(EXT_REF_SUFFIX)).selectExpr(
        f"left(ext_ref_no, length(ext_ref_no) - {len(EXT_REF_SUFFIX)}) AS old_customer_no",
        "customer_no AS actual_customer_no",
        "old_customer_no AS expected_customer_no",
    )
    mapped = renumber(migrated, "expected_customer_no", migration.new_numbers())
    mismatches = measured(
        mapped.filter("actual_customer_no <> expected_customer_no").distinct()
    )
    in_scope = migration.in_scope(CUSTOMER).selectExpr("customer_no AS old_customer_no")
    target_keys = combined.selectExpr("customer_no AS expected_customer_no")
    mismatches = keep_matching(mismatches, in_scope, "old_customer_no")
    return flag_matching(
        mismatches, target_keys, "expected_customer_no", "expected_present"
    )


def orphan_accounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the combined accounts whose owner is missing or no longer open, with their origin."""
    migration = Migration(spark, inputs)
    is_open = F.col("record_stat").eqNullSafe(OPEN)
    customers = migration.table("combined_customer").withColumnRenamed(
        "customer_no", "cust_no"
    )
    owners = customers.groupBy("cust_no").agg(F.bool_or(is_open).alias("owner_open"))
    problem_conditions = {
        "no_owner": "cust_no IS NULL",
        "unknown_owner": "owner_open IS NULL",
        "owner_not_open": is_open & ~F.col("owner_open"),
    }
    output_cols = ["cust_ac_no", "cust_no", "ccy", "balance"]
    accounts = join_lookup(migration.table("combined_account"), owners, "cust_no")
    classified = accounts.select(
        *output_cols, first_matching_label(problem_conditions).alias("problem")
    )
    orphans = measured(classified.filter("problem IS NOT NULL"))
    tagged = tag_origin(
        orphans, migration.table("data1_account"), ACCOUNT.key, DATA1, DATA2
    )
    return tagged.select(*output_cols, "origin", "problem")


def split_method_agreement(
    spark: SparkSession, inputs: Inputs, run_name: str = CURRENT_RUN
) -> DataFrame:
    """Cross-check customer origin against the data1 keys, the upload log and the mapping."""
    migration = Migration(spark, inputs)
    uploads = migration.uploads(CUSTOMER.name, run_name)
    key_sources = {
        "in_data1": migration.table("data1_customer"),
        "in_upload": uploads.selectExpr("record_key AS customer_no"),
        "in_mapping": migration.new_numbers().selectExpr(
            "dest_customer AS customer_no"
        ),
    }
    key_counts = count_by_key(
        "customer_no", combined=migration.table("combined_customer"), **key_sources
    )
    flags = [
        F.expr(f"customer_no IS NOT NULL AND {name} > 0").alias(name)
        for name in key_sources
    ]
    grouped = key_counts.filter("combined > 0").groupBy(*flags)
    counts = grouped.agg(
        F.sum("combined").alias("row_count"), F.count("customer_no").alias("key_count")
    )
    return counts.withColumn("splits_agree", F.col("in_data1") != F.col("in_upload"))
