"""Apply the transformation rules to the data2 export to produce the expected migration output."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from mergeproof.functions.names import Names, quote_identifiers, require_columns
from mergeproof.operators.rules import Rule
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import ACCOUNT, CUSTOMER, DATA2, TERM_DEPOSITS, Entity
from mergeproof.plans.run import Run
from mergeproof.sources.layout import repartition_if_needed

# Limits and passbooks for all accounts: an auxiliary table defined entirely by rules.
FACILITY_RULES = (
    dict(rule="fill_nulls_with_column", columns="limit_ccy", source="ccy"),
    dict(rule="map_values", columns=["ccy", "limit_ccy"], table="CURRENCY"),
    dict(rule="fill_nulls_with_value", columns="limit_ccy", value="NGN"),
    dict(rule="fill_with_column", columns="location_code", source="country_code"),
    dict(rule="fill_not_nulls_with_column", columns="passbook_no", source="cust_ac_no"),
    dict(rule="fill_with_value", columns="source_system", value=DATA2),
    dict(rule="fill_with_nulls", columns="ac_open_date"),
)
FACILITY_COLUMNS = (
    "cust_ac_no",
    "ccy",
    "limit_ccy",
    "country_code",
    "location_code",
    "passbook_no",
    "source_system",
    "ac_open_date",
)


def transform_entity(
    migration: Migration, run: Run, entity: Entity, files: int | None = None
) -> DataFrame:
    """Write the expected rows of ``entity`` to the run's transform folder, and return them."""
    require_columns(
        migration.source(entity).columns, entity.columns, f"{DATA2}_{entity.name}"
    )
    return run.save(f"transform/{entity.name}", migration.expected(entity), files)


def transform_table(
    migration: Migration,
    run: Run,
    table: str,
    rules: Sequence[Rule],
    scope: str = "TRUE",
    columns: Names | None = None,
    files: int | None = None,
) -> DataFrame:
    """Transform a table not defined in the rulebook and write it to the run's transform folder.

    ``rules`` are applied to the rows of ``data2_<table>`` that match the SQL predicate ``scope``.
    """
    df = migration.apply(
        repartition_if_needed(migration.table(f"{DATA2}_{table}").filter(scope)), rules
    )
    if columns is not None:
        df = df.selectExpr(*quote_identifiers(columns))
    return run.save(f"transform/{table}", df, files)


def transform_customer(
    spark: SparkSession,
    inputs: Inputs,
    run: Run | None = None,
    sheets: Mapping[str, str] | None = None,
    files: int | None = None,
) -> DataFrame:
    """Transform data2's open customers to the data1 format and write them.

    Maps customer numbers and codes, makes short names unique, merges address lines and fills
    defaults. Identity documents shared by multiple customers are cleared.
    """
    migration = Migration(spark, inputs, sheets)
    return transform_entity(migration, run or Run.trial(spark), CUSTOMER, files)


def transform_account(
    spark: SparkSession,
    inputs: Inputs,
    run: Run | None = None,
    sheets: Mapping[str, str] | None = None,
    files: int | None = None,
) -> DataFrame:
    """Transform data2's open current and savings accounts to the data1 format and write them.

    Maps the product, type, ledger lines, codes and owner number, and cleans the addresses.
    """
    migration = Migration(spark, inputs, sheets)
    return transform_entity(migration, run or Run.trial(spark), ACCOUNT, files)


def transform_term_deposit(
    spark: SparkSession,
    inputs: Inputs,
    run: Run | None = None,
    sheets: Mapping[str, str] | None = None,
    files: int | None = None,
) -> DataFrame:
    """Transform data2's open term deposits using the account rules and write them."""
    migration = Migration(spark, inputs, sheets)
    run = run or Run.trial(spark)
    require_columns(
        migration.source(ACCOUNT).columns, ACCOUNT.columns, f"{DATA2}_{ACCOUNT.name}"
    )
    return run.save("transform/term_deposit", migration.expected(TERM_DEPOSITS), files)


def apply_rule_list(
    spark: SparkSession,
    inputs: Inputs,
    rules: Sequence[Rule] = FACILITY_RULES,
    table: str = "data2_account",
    columns: Names = FACILITY_COLUMNS,
) -> DataFrame:
    """Apply a list of rules to any input table; by default, derive the accounts' facilities."""
    migration = Migration(spark, inputs)
    return migration.apply(migration.table(table), rules).selectExpr(
        *quote_identifiers(columns)
    )
