"""Post-reconciliation reports: remediation lists, sign-off metrics and root cause diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.operators.exceptions import top_mismatch_patterns, count_per_kind
from mergeproof.operators.grouping import top_n_per_group, union_by_name
from mergeproof.operators.joins import join_lookup, join_many
from mergeproof.operators.mapping import deduplicate_lookup
from mergeproof.operators.profile import unpivot_as_strings
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import ACCOUNT, CUSTOMER

# Account columns whose mapping is inferred from the data, with the mapping sheet for each.
INFERRED_SHEETS = {"branch_code": "BRANCH", "ccy": "CURRENCY", "acc_status": "STATUS"}


def _get_account_branches(accounts: DataFrame) -> DataFrame:
    """Return one branch code per account number, taking the minimum if its rows conflict."""
    return deduplicate_lookup(accounts, ACCOUNT.key, "branch_code")


def account_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one verdict per account, with its mismatched columns, for remediation."""
    verdicts = Migration(spark, inputs).comparison(ACCOUNT).verdicts()
    mismatched_columns = F.when(
        F.col("verdict") == "mismatch", F.array_join("bad_columns", ",")
    )
    return verdicts.withColumn("bad_columns", mismatched_columns)


def branch_scorecard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each branch's pass rate: the fraction of expected accounts migrated correctly."""
    verdicts = (
        Migration(spark, inputs).comparison(ACCOUNT).verdicts(carried="branch_code")
    )
    accounts = verdicts.filter("verdict <> 'surplus'")
    counts = accounts.groupBy("branch_code").agg(
        F.expr("count(*) AS accounts"),
        F.expr("count_if(verdict = 'missing') AS missing"),
        F.expr("count_if(verdict = 'mismatch') AS mismatched"),
    )
    return counts.withColumn(
        "pass_rate", F.expr("(accounts - missing - mismatched) / accounts")
    )


def exception_kinds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count customer exceptions by kind to distinguish formatting differences from data loss."""
    return count_per_kind(
        Migration(spark, inputs).comparison(CUSTOMER).weighted_exceptions()
    )


def exception_patterns(
    spark: SparkSession, inputs: Inputs, size: int = 10
) -> DataFrame:
    """Return each account column's most frequent mismatch patterns to reveal systematic errors."""
    exceptions = Migration(spark, inputs).comparison(ACCOUNT).weighted_exceptions()
    return top_mismatch_patterns(exceptions, ACCOUNT.key, size).selectExpr(
        "column_name",
        "pattern_rank",
        "expected_value AS data2_value",
        "actual_value AS data1_value",
        "key_count AS account_count",
    )


def audit_sample(
    spark: SparkSession, inputs: Inputs, seed: int = 0, size: int = 25
) -> DataFrame:
    """Sample migrated accounts per branch for manual review, deterministically for a given seed."""
    actual = Migration(spark, inputs).actual(ACCOUNT, ACCOUNT.key, "branch_code")
    accounts = _get_account_branches(actual)
    hashed = accounts.withColumn("lot", F.xxhash64(F.lit(seed), ACCOUNT.key))
    selected = top_n_per_group(
        hashed, "branch_code", ["lot", ACCOUNT.key], size, "draw_no"
    )
    branches = accounts.groupBy(F.col("branch_code").alias("branch"))
    populations = branches.agg(F.count("*").alias("population"))
    sample = selected.join(populations, F.expr("branch_code <=> branch"))
    return sample.select("branch_code", "draw_no", ACCOUNT.key, "population")


def infer_code_mapping(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Infer the code mapping that was actually applied and compare it with the mapping sheet.

    Takes the most frequent new code for each old code. Each account counts once for every
    distinct (old code, new code) pair in its rows.
    """
    migration = Migration(spark, inputs)
    migrated = migration.moved(ACCOUNT, ACCOUNT.key, *INFERRED_SHEETS)

    def unpivot_codes(accounts: DataFrame, value_column: str) -> DataFrame:
        keyed = accounts.filter("cust_ac_no IS NOT NULL")
        return unpivot_as_strings(
            keyed, INFERRED_SHEETS, value_column, keep=ACCOUNT.key
        ).distinct()

    old_codes = unpivot_codes(migration.source(ACCOUNT), "old_code").filter(
        "old_code IS NOT NULL"
    )
    pairs = join_many(
        old_codes, unpivot_codes(migrated, "new_code"), [ACCOUNT.key, "column_name"]
    )
    pair_counts = pairs.groupBy("column_name", "old_code", "new_code").agg(
        F.count("*").alias("votes")
    )
    inferred = pair_counts.groupBy("column_name", "old_code").agg(
        F.expr(
            "min_by(new_code, (-votes, new_code IS NULL, new_code)) AS applied_code"
        ),
        F.expr("max(votes) AS votes"),
        F.expr("sum(votes) AS total_votes"),
    )
    sheets = union_by_name(
        migration.sheet(sheet)
        .toDF("old_code", "dest_code")
        .withColumn("column_name", F.lit(name))
        for name, sheet in INFERRED_SHEETS.items()
    )
    join_keys = ["column_name", "old_code"]
    lookup = deduplicate_lookup(sheets, join_keys, {"agreed": "dest_code"}).withColumn(
        "listed", F.lit(True)
    )
    return join_lookup(inferred, lookup, join_keys).selectExpr(
        *inferred.columns,
        "IF(listed, agreed, old_code) AS sheet_code",
        "applied_code <=> sheet_code AS agrees",
    )
