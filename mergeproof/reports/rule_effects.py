"""Impact analysis of the migration rules, for business sign-off before the migration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.amounts import sum_amounts
from mergeproof.functions.conditions import all_not_null
from mergeproof.functions.text import concat_lines
from mergeproof.operators.grouping import union_by_name, union_with_labels, count_by_key
from mergeproof.operators.joins import flag_matching, measured
from mergeproof.operators.mapping import renumber
from mergeproof.operators.profile import count_changes, snapshot_columns
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import (
    ACCOUNT,
    ADDRESS_SEPARATOR,
    ADDRESS_WIDTH,
    CUSTOMER,
    ID_DOCUMENT_COLUMNS,
    ENTITIES,
)
from mergeproof.session import map_concurrently
from mergeproof.sources.layout import repartition_if_needed

LINK_COLUMNS = ["liability_no", "introducer"]


def rule_impact(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the values in each column that the rules keep, fill, set to null or replace."""
    migration = Migration(spark, inputs)

    def count_table_changes(table: str) -> DataFrame:
        entity = ENTITIES[table]
        # Snapshot the old values in each row, since null and duplicate keys prevent joining later.
        source = repartition_if_needed(migration.in_scope(entity))
        with_snapshot = source.withColumn(
            "before", snapshot_columns(source, entity.columns)
        )
        return count_changes(
            migration.apply(with_snapshot, entity.rules), entity.columns, "before"
        )

    return union_with_labels(
        "table_name", map_concurrently(spark, count_table_changes, ENTITIES)
    )


def gl_movements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sum the balances that the product mapping moves from each old GL account to each new one."""
    migration = Migration(spark, inputs)
    gl_account = F.expr("IF(balance < 0, dr_gl, cr_gl)")
    accounts = migration.in_scope(ACCOUNT).withColumn("old_gl", gl_account)
    recoded = migration.recode(accounts, "ccy", "dr_gl", "cr_gl").withColumn(
        "new_gl", gl_account
    )
    return recoded.groupBy("ccy", "old_gl", "new_gl").agg(
        F.count("*").alias("row_count"),
        sum_amounts(F.col("balance")).alias("balance_total"),
    )


def short_name_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the short names that the rules change, flagging new names that are still not unique."""
    migration = Migration(spark, inputs)
    customers = migration.in_scope(CUSTOMER).selectExpr(
        "customer_no",
        "short_name",
        "customer_no AS old_no",
        "short_name AS old_short_name",
    )
    transformed = measured(
        migration.apply(customers, CUSTOMER.rules_of("numbers", "short_names"))
    )
    name_counts = count_by_key(
        "short_name", moved=transformed, resident=migration.table("data1_customer")
    )
    collisions = name_counts.filter("moved > 1 OR (moved = 1 AND resident > 0)")
    changed = transformed.filter("short_name IS DISTINCT FROM old_short_name")
    return flag_matching(changed, collisions, "short_name", "still_clashes").selectExpr(
        "old_no AS customer_no",
        "old_short_name",
        "short_name AS new_short_name",
        "still_clashes",
    )


def duplicate_identifiers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List ID documents that will be set to null as duplicates or that also exist in data1."""
    migration = Migration(spark, inputs)
    customers = union_by_name(
        [
            migration.in_scope(CUSTOMER).selectExpr(
                *ID_DOCUMENT_COLUMNS, "customer_no", "TRUE AS moves"
            ),
            migration.table("data1_customer").selectExpr(
                *ID_DOCUMENT_COLUMNS, "FALSE AS moves"
            ),
        ]
    )
    documents = customers.filter(all_not_null(ID_DOCUMENT_COLUMNS)).groupBy(
        *ID_DOCUMENT_COLUMNS
    )
    counts = documents.agg(
        F.expr("count_if(moves) AS row_count"),
        F.expr("count(DISTINCT customer_no) AS customer_count"),
        F.expr("count_if(NOT moves) AS data1_row_count"),
    )
    duplicates = counts.filter(
        "row_count > 1 OR (row_count = 1 AND data1_row_count > 0)"
    )
    return duplicates.withColumn("blanked", F.col("row_count") > 1)


def address_losses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List customers whose merged address line exceeds the maximum width, with the excess text."""
    customers = Migration(spark, inputs).in_scope(CUSTOMER)
    merged_line = concat_lines(
        F.col("address_line2"), F.col("address_line3"), ADDRESS_SEPARATOR
    )
    too_long = customers.withColumn("line", merged_line).filter(
        F.length("line") > ADDRESS_WIDTH
    )
    return too_long.selectExpr(
        "customer_no",
        "length(line) AS merged_length",
        f"substring(line, 1, {ADDRESS_WIDTH}) AS kept_text",
        f"substring(line, {ADDRESS_WIDTH + 1}) AS excess_text",
        "IF(address_line2 IS NULL, 'left_too_long', 'cut') AS outcome",
    )


def remap_customer_links(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List liability and introducer links with their old and new customer numbers.

    The rules overwrite both links, so use this report to restore them after the migration.
    """
    migration = Migration(spark, inputs)
    customers = migration.in_scope(CUSTOMER).withColumnRenamed(
        "customer_no", "old_customer_no"
    )
    links = customers.unpivot(
        "old_customer_no", LINK_COLUMNS, "link_name", "old_target"
    )
    links = measured(links.filter("old_target <> old_customer_no").distinct())
    new_columns = {
        "new_customer_no": F.col("old_customer_no"),
        "new_target": F.col("old_target"),
    }
    renumbered = renumber(
        links.withColumns(new_columns), new_columns, migration.new_numbers()
    )
    in_scope_keys = customers.selectExpr("old_customer_no AS old_target")
    return flag_matching(renumbered, in_scope_keys, "old_target", "target_in_scope")
