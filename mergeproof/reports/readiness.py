"""Pre-migration readiness checks for the exports and mapping tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.errors import MappingConflictError
from mergeproof.functions.conditions import first_matching_label
from mergeproof.operators.grouping import union_by_name, union_with_labels
from mergeproof.operators.joins import join_lookup
from mergeproof.operators.mapping import (
    find_lookup_conflicts,
    renumber,
    deduplicate_lookup,
)
from mergeproof.operators.profile import unpivot_as_strings
from mergeproof.operators.versions import find_null_or_duplicate_keys
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import ACCOUNT, COUNTRY_OVERRIDES, CUSTOMER, ENTITIES
from mergeproof.session import map_concurrently

# SQL expressions for the qualifier, source value and destination of each mapping table.
_MAPPING_ENTRIES = {
    "code_mapping": ("map_name", "source_code", "dest_code"),
    "class_mapping": ("customer_type", "source_class", "dest_class"),
    "customer_mapping": ("''", "source_customer", "dest_customer"),
}


def scope_waterfall(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count source rows and keys by the first matching exclusion rule, or ``in_scope`` if none."""
    migration = Migration(spark, inputs)
    outcomes = {
        name: migration.source(entity).select(
            first_matching_label(entity.exclusions, otherwise="in_scope").alias(
                "outcome"
            ),
            F.col(entity.key).alias("record_key"),
        )
        for name, entity in ENTITIES.items()
    }
    groups = union_with_labels("table_name", outcomes).groupBy("table_name", "outcome")
    return groups.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("record_key").alias("key_count"),
    )


def duplicate_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the duplicate and null keys in each export.

    ``version_count`` is 1 for exact duplicates and higher for conflicting versions of a record.
    """
    exports = Migration(spark, inputs).exports()

    def find_duplicates(table: str) -> DataFrame:
        key = exports[table].columns[0]
        return find_null_or_duplicate_keys(exports[table], key).withColumnRenamed(
            key, "record_key"
        )

    return union_with_labels(
        "table_name", map_concurrently(spark, find_duplicates, exports)
    )


def mapping_conflicts(
    spark: SparkSession, inputs: Inputs, strict: bool = False
) -> DataFrame:
    """List the old values that a mapping gives several new ones, and the one that the rules take.

    With ``strict``, any such conflict raises a ``MappingConflictError`` instead.
    """
    columns = ("qualifier", "source_value", "destination")
    tables = {
        table: df.selectExpr(*_MAPPING_ENTRIES[table]).toDF(*columns)
        for table, df in Migration(spark, inputs).tables(*_MAPPING_ENTRIES).items()
    }
    entries = union_with_labels("mapping_table", tables)
    lookup_keys = ["mapping_table", "qualifier", "source_value"]
    conflicts = find_lookup_conflicts(entries, lookup_keys, "destination")
    if strict and (examples := conflicts.select(*lookup_keys).take(5)):
        examples_text = ", ".join(str(tuple(example)) for example in examples)
        raise MappingConflictError(
            f"old values with several new ones, such as {examples_text}"
        )
    return conflicts


def unmapped_codes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List in-scope codes that have no mapping (``unlisted``) or map to null (``dropped``)."""
    migration = Migration(spark, inputs)

    def count_codes(table: str) -> DataFrame:
        entity = ENTITIES[table]
        columns = [name for names in entity.codes.values() for name in names]
        combinations = migration.in_scope(entity).groupBy(*columns).count()
        codes = unpivot_as_strings(combinations, columns, "code", keep="count").filter(
            "code IS NOT NULL"
        )
        counts = codes.groupBy("column_name", "code").agg(
            F.sum("count").alias("row_count")
        )
        sheet_conditions = {
            sheet: F.col("column_name").isin(names)
            for sheet, names in entity.codes.items()
        }
        return counts.withColumn("map_name", first_matching_label(sheet_conditions))

    used_codes = union_with_labels(
        "table_name", map_concurrently(spark, count_codes, ENTITIES)
    )
    sheets = migration.table("code_mapping").withColumnRenamed("source_code", "code")
    lookup = deduplicate_lookup(sheets, ["map_name", "code"], {"new_code": "dest_code"})
    joined = join_lookup(
        used_codes, lookup.withColumn("listed", F.lit(True)), ["map_name", "code"]
    )
    is_overridden = (F.col("map_name") == "COUNTRY") & F.col("code").isin(
        *COUNTRY_OVERRIDES
    )
    checks = {
        "dropped": "listed AND new_code IS NULL",
        "unlisted": F.col("listed").isNull() & ~is_overridden,
    }
    problem = first_matching_label(checks).alias("problem")
    classified = joined.select(
        "table_name", "column_name", "code", problem, "row_count"
    )
    return classified.filter("problem IS NOT NULL")


def account_lookup_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count accounts by their first failed lookup: customer type, class, account type or ledger."""
    migration = Migration(spark, inputs)
    old_codes = "account_class AS source_class", "acc_status AS source_status"
    accounts = migration.in_scope(ACCOUNT).selectExpr("*", *old_codes)
    accounts = migration.recode(
        accounts, "account_class", "account_type", "dr_gl", "cr_gl"
    )
    checks = {
        "no_customer_type": "customer_type IS NULL",
        "no_class": "account_class IS NULL",
        "no_account_type": "account_type IS NULL",
        "no_ledger": "dr_gl IS NULL OR cr_gl IS NULL",
    }
    classified = accounts.withColumn("gap", first_matching_label(checks))
    group_keys = ["gap", "source_class", "customer_type", "source_status"]
    return (
        classified.filter("gap IS NOT NULL")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("row_count"))
    )


def customer_number_collisions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List new customer numbers that multiple old numbers map to or that already exist in data1."""
    migration = Migration(spark, inputs)
    numbers = migration.in_scope(CUSTOMER).filter("customer_no IS NOT NULL")
    numbers = numbers.selectExpr(
        "customer_no AS old_no", "customer_no AS new_customer_no"
    )
    renumbered = renumber(numbers, "new_customer_no", migration.new_numbers())
    # Existing data1 numbers enter the union with a null old_no.
    existing = migration.table("data1_customer").selectExpr(
        "customer_no AS new_customer_no"
    )
    groups = union_by_name([renumbered, existing]).distinct().groupBy("new_customer_no")
    collisions = groups.agg(
        F.expr("count(old_no) AS old_count"),
        F.expr("min(old_no) AS first_old_no"),
        F.expr("any(old_no IS NULL) AS in_data1"),
        F.expr("any(old_no <=> new_customer_no) AS kept_number"),
    )
    return collisions.filter("old_count > 1 OR (old_count = 1 AND in_data1)")
