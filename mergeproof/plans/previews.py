"""Preview the effect of a single transformation step or rule type on a full export.

A step preview has one row per in-scope source row, containing its data2 key as ``record_key`` and
an ``old_<column>`` and ``new_<column>`` pair for each column the step writes.
"""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from mergeproof.operators import fill
from mergeproof.operators.cleanse import find_duplicate_values
from mergeproof.operators.rules import get_output_columns, prune_rules
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import ACCOUNT, CUSTOMER, Entity


def preview_step(migration: Migration, entity: Entity, step: str) -> DataFrame:
    """Return the values before and after ``step``, applying only the upstream rules it needs."""
    step_rules = entity.rules_of(step)
    upstream_rules = entity.rules_of(
        *takewhile(lambda name: name != step, entity.steps)
    )
    output_columns = {name for rule in step_rules for name in get_output_columns(rule)}
    columns = [name for name in entity.columns if name in output_columns]
    copy_rules = [
        dict(rule="fill_with_column", columns=f"old_{name}", source=name)
        for name in columns
    ]
    preview_columns = [column for name in columns for column in (f"old_{name}", name)]
    source_df = migration.in_scope(entity).selectExpr(
        "*", f"{entity.key} AS record_key"
    )
    transformed_df = migration.apply(
        source_df,
        prune_rules([*upstream_rules, *copy_rules, *step_rules], preview_columns),
    )
    rename_map = {name: f"new_{name}" for name in columns}
    return transformed_df.selectExpr("record_key", *preview_columns).withColumnsRenamed(
        rename_map
    )


def customers_in_scope(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the customers to migrate: open records outside the excluded branches."""
    return Migration(spark, inputs).in_scope(CUSTOMER)


def shared_short_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return duplicate short names among in-scope customers, with their row counts."""
    return find_duplicate_values(customers_in_scope(spark, inputs), "short_name")


def external_references(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview setting the external reference to the source customer number plus a suffix."""
    return preview_step(Migration(spark, inputs), CUSTOMER, "external_reference")


def unique_documents(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview nulling out identity documents that are duplicated across customers."""
    return preview_step(Migration(spark, inputs), CUSTOMER, "documents")


def customer_numbers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the customer number mapping. Unmapped customers keep their source number."""
    return preview_step(Migration(spark, inputs), CUSTOMER, "numbers")


def unique_short_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview making null and duplicate short names unique using the new customer number."""
    return preview_step(Migration(spark, inputs), CUSTOMER, "short_names")


def customer_countries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview customer country codes after applying the mapping sheet, then the overrides."""
    return preview_step(Migration(spark, inputs), CUSTOMER, "countries")


def customer_branches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the home and liability branch codes, which use the same mapping sheet."""
    return preview_step(Migration(spark, inputs), CUSTOMER, "branches")


def customer_categories(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the customer category mapping."""
    return preview_step(Migration(spark, inputs), CUSTOMER, "categories")


def own_numbers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview replacing non-null references and module numbers with the customer's new number."""
    return preview_step(Migration(spark, inputs), CUSTOMER, "own_numbers")


def merged_addresses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview merging each customer's third address line into the second."""
    return preview_step(Migration(spark, inputs), CUSTOMER, "address")


def retired_fields(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview nulling out customer fields whose values do not apply in data1."""
    return preview_step(Migration(spark, inputs), CUSTOMER, "retired_fields")


def customer_defaults(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview filling the remaining null customer codes and flags with defaults."""
    return preview_step(Migration(spark, inputs), CUSTOMER, "defaults")


def account_products(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the account product mapping, keyed by source product and owner's customer type."""
    return preview_step(Migration(spark, inputs), ACCOUNT, "products")


def account_types(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the account type derived from the new product."""
    return preview_step(Migration(spark, inputs), ACCOUNT, "types")


def ledger_lines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview the debit and credit general ledger codes derived from the new product and status."""
    return preview_step(Migration(spark, inputs), ACCOUNT, "ledger_lines")


def cleaned_addresses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview account addresses after removing characters that are invalid in data1."""
    return preview_step(Migration(spark, inputs), ACCOUNT, "address")


def clearing_numbers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview filling null clearing numbers with the account number."""
    return preview_step(Migration(spark, inputs), ACCOUNT, "clearing_numbers")


def reset_sublimits(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Preview resetting all sublimits to zero, their initial value in data1."""
    return preview_step(Migration(spark, inputs), ACCOUNT, "sublimits")


def copy_home_codes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Copy each customer's home country and branch to the other country and branch columns."""
    customers_df = Migration(spark, inputs).source(CUSTOMER)
    customers_df = fill.fill_with_column(
        customers_df, ["nationality", "exposure_country"], "country"
    )
    return fill.fill_with_column(customers_df, "liab_br", "local_branch")


def default_account_fields(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fill null account flags with ``N`` and null balances with zero."""
    accounts_df = Migration(spark, inputs).source(ACCOUNT)
    accounts_df = fill.fill_nulls_with_value(
        accounts_df, ["atm", "atm_facility", "frozen"], "N"
    )
    return fill.fill_nulls_with_value(accounts_df, "balance", 0)
