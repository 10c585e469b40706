"""Root cause analysis: explain a column's exceptions with short conditions on source attributes."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.names import quote_identifier, string_literal
from mergeproof.learning.covering import select_root_causes
from mergeproof.operators.completeness import ON_BOTH_SIDES
from mergeproof.operators.joins import join_lookup, keep_matching, measured
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import (
    ACCOUNT,
    ACCOUNT_ADDRESS_COLUMNS,
    FORBIDDEN_CHARACTERS,
    OWNER_TYPE_RULE,
)
from mergeproof.session import run_concurrently
from mergeproof.settings import HOT_KEY_ROWS
from mergeproof.sources.scratch import materialize, materialize_steps

# Source account attributes that may explain a failure, as SQL expressions.
ACCOUNT_ATTRIBUTES = {
    "branch_code": "branch_code",
    "account_class": "account_class",
    "account_type": "account_type",
    "ccy": "ccy",
    "acc_status": "acc_status",
    "country_code": "country_code",
    "customer_type": "customer_type",
    "overdrawn": "balance < 0",
    "special_characters": (
        f"concat_ws('', {', '.join(ACCOUNT_ADDRESS_COLUMNS)}) RLIKE '[{FORBIDDEN_CHARACTERS}]'"
    ),
}
_CONDITION_KEY = ["column_name", "first", "second"]


def _term_sql(attribute: str) -> str:
    """Return SQL that formats a row's value of ``attribute`` as a term, such as ``ccy = 'USD'``."""
    comparison_sql = f"coalesce(' = ' || quote(CAST({quote_identifier(attribute)} AS STRING)), ' IS NULL')"
    return f"{string_literal(attribute)} || {comparison_sql}"


def _explode_first_terms(cells: DataFrame) -> DataFrame:
    return cells.selectExpr("*", "posexplode(terms) AS (attribute, first)")


def _explode_second_terms(first_terms: DataFrame) -> DataFrame:
    return first_terms.selectExpr(
        "*", "explode(slice(terms, attribute + 1, size(terms))) AS second"
    )


def _sum_per_condition(
    cells: DataFrame, sum_columns: Sequence[str], *group_columns: str
) -> DataFrame:
    """Sum ``sum_columns`` over the cells that match each pair of ``first`` and ``second`` terms.

    A term paired with itself represents a single-term condition.
    """
    term_pairs = _explode_second_terms(_explode_first_terms(cells))
    sums = [F.sum(name).alias(name) for name in sum_columns]
    return term_pairs.groupBy(*group_columns, "attribute", "first", "second").agg(*sums)


def explain_failures(
    records: DataFrame, attributes: Sequence[str], failures_column: str
) -> DataFrame:
    """Find, per failing column, the conditions under which it fails much more often than elsewhere.

    ``records`` contains the ``attributes`` and ``failures_column``, an array of failed column
    names. The search uses sequential covering: it selects the condition with the highest likelihood
    ratio, along with values of the same attribute that behave similarly, excludes the matching
    records and repeats until no significant condition remains.

    All columns are searched at once, using cells: record counts per combination of attribute
    values. Cells are aggregated per condition once, and newly explained ones are then subtracted
    incrementally. A column's task holds a count for every pair of values under which it fails, so
    attributes should be low-cardinality codes, not keys.
    """
    terms = F.expr(f"array({', '.join(map(_term_sql, attributes))}) AS terms")
    cells = records.groupBy(terms, F.col(failures_column).alias("failed")).agg(
        F.count("*").alias("records")
    )
    cells = materialize(cells.withColumn("cell", F.monotonically_increasing_id()))
    search_step = partial(_find_next_causes, cells=cells, width=len(attributes))
    causes = materialize_steps(
        materialize(_count_conditions(cells)),
        repeat(search_step),
        until=lambda conditions: conditions.filter("pending").isEmpty(),
    )
    return causes.selectExpr(
        "column_name",
        "cause_rank",
        "concat_ws(' AND ', first, nullif(second, first)) AS condition",
        "records",
        "failures",
        "failures / records AS failure_rate",
        "rate_elsewhere",
        "failures / column_failures AS share_explained",
    )


def _count_conditions(cells: DataFrame) -> DataFrame:
    """Count ``records``, ``failures`` and cells (``n``) per column and condition with failures.

    ``population`` and ``remaining`` are the column's unexplained record and failure counts.
    """
    failures = cells.selectExpr(
        "explode(failed) AS column_name", "terms", "records AS failures"
    )
    column_totals = failures.groupBy("column_name").agg(
        F.sum("failures").alias("column_failures")
    )
    condition_sizes = _sum_per_condition(
        cells.withColumn("n", F.lit(1)), ["records", "n"]
    )
    population, condition_sizes, condition_failures, column_totals = run_concurrently(
        cells.sparkSession,
        lambda: cells.agg(F.sum("records")).first()[0] or 0,
        lambda: materialize(condition_sizes.drop("attribute")),
        lambda: materialize(_sum_per_condition(failures, ["failures"], "column_name")),
        lambda: materialize(column_totals),
    )
    condition_counts = join_lookup(
        condition_failures, condition_sizes, ["first", "second"]
    )
    return join_lookup(
        condition_counts, column_totals, "column_name", "inner"
    ).selectExpr(
        "*",
        "column_failures AS remaining",
        f"{population}L AS population",
        "0 AS cause_rank",
        "0D AS rate_elsewhere",
        "FALSE AS pending",
        "FALSE AS wanted",
    )


def _find_next_causes(conditions: DataFrame, cells: DataFrame, width: int) -> DataFrame:
    """Select each column's next cause, plus any later ones its task can find in the same pass."""
    max_cells = HOT_KEY_ROWS.of(cells)

    def select_column_causes(
        column_conditions: pa.Table, column_cells: pa.Table
    ) -> pa.Table:
        return select_root_causes(column_conditions, column_cells, width, max_cells)

    counts = _subtract_pending_causes(conditions, cells)
    requested_cells = _match_cells_to_conditions(
        cells, conditions.filter("wanted")
    ).groupBy("column_name")
    return (
        counts.groupBy("column_name")
        .cogroup(requested_cells)
        .applyInArrow(select_column_causes, counts.schema)
    )


def _match_cells_to_conditions(cells: DataFrame, conditions: DataFrame) -> DataFrame:
    """Return a row per cell and matching condition, with ``failures`` in the condition's column."""
    conditions = measured(conditions.select(*_CONDITION_KEY))
    first_terms = keep_matching(_explode_first_terms(cells), conditions, "first")
    columns_by_condition = conditions.groupBy("first", "second").agg(
        F.collect_list("column_name").alias("names")
    )
    matched = join_lookup(
        _explode_second_terms(first_terms),
        columns_by_condition,
        ["first", "second"],
        "inner",
    )
    return matched.withColumn("column_name", F.explode("names")).selectExpr(
        "column_name",
        "cell",
        "terms",
        "IF(array_contains(failed, column_name), records, 0) AS failures",
        "records",
    )


def _subtract_pending_causes(conditions: DataFrame, cells: DataFrame) -> DataFrame:
    """Subtract from each column's counts the records matching a pending cause and no prior one."""
    prior_causes = conditions.filter("cause_rank > 0 AND NOT pending").groupBy(
        "column_name"
    )
    prior_causes = measured(
        prior_causes.agg(F.collect_list(F.struct("first", "second")).alias("causes"))
    )
    matched = join_lookup(
        _match_cells_to_conditions(cells, conditions.filter("pending")),
        prior_causes,
        "column_name",
    )
    matches_cause_sql = (
        "array_contains(terms, cause.first) AND array_contains(terms, cause.second)"
    )
    newly_explained = matched.filter(
        f"exists(causes, cause -> {matches_cause_sql}) IS NOT TRUE"
    )
    decrements = _sum_per_condition(
        newly_explained, ["failures", "records"], "column_name"
    )
    decrements = decrements.selectExpr(
        *_CONDITION_KEY, "failures AS failures_gone", "records AS records_gone"
    )
    updated_counts = {
        name: F.expr(f"{name} - IF(cause_rank = 0, coalesce({name}_gone, 0), 0)")
        for name in ("failures", "records")
    }
    return (
        conditions.join(decrements, _CONDITION_KEY, "left")
        .withColumns(updated_counts)
        .select(*conditions.columns)
    )


def exception_root_causes(
    spark: SparkSession,
    inputs: Inputs,
    attributes: Mapping[str, str] = ACCOUNT_ATTRIBUTES,
) -> DataFrame:
    """Explain each account column's exceptions by conditions on the source accounts.

    ``records`` counts the migrated accounts that match the ``condition`` and no higher-ranked
    cause, and ``failures`` counts those with a mismatch in the column. An account with several rows
    is counted once per distinct combination of attribute values.
    """
    migration = Migration(spark, inputs)
    source = migration.apply(migration.in_scope(ACCOUNT), [OWNER_TYPE_RULE])
    attribute_columns = [F.expr(sql).alias(name) for name, sql in attributes.items()]
    account_attributes = source.select(ACCOUNT.key, *attribute_columns).distinct()
    migrated = migration.comparison(ACCOUNT).verdicts().filter(ON_BOTH_SIDES)
    comparison_results = materialize(migrated.select(ACCOUNT.key, "bad_columns"))
    accounts = join_lookup(account_attributes, comparison_results, ACCOUNT.key, "inner")
    return explain_failures(accounts, list(attributes), "bad_columns")
