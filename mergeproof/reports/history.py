"""Reports that trace exceptions to their source values and to an earlier migration run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.names import column_types
from mergeproof.functions.types import canonical_string_sql
from mergeproof.operators.compare import Comparison
from mergeproof.operators.completeness import ON_BOTH_SIDES
from mergeproof.operators.grouping import union_by_name, union_with_labels
from mergeproof.operators.joins import join_lookup, join_many
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import ENTITIES, Entity
from mergeproof.session import run_concurrently, map_concurrently
from mergeproof.sources.literals import create_literal_df
from mergeproof.sources.scratch import materialize

# Conditions on whether a key failed a column in the earlier and later runs. Null means untested.
_TRENDS = {
    "fixed_keys": "earlier AND NOT later",
    "kept_keys": "earlier AND later",
    "caused_keys": "NOT earlier AND later",
    "first_tested_keys": "earlier IS NULL AND later",
    "not_retested_keys": "earlier AND later IS NULL",
}


def exception_attribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Trace each distinct exception to the source values its expected value was derived from.

    The attribution is ``unasked_change`` if the rules leave the source value unchanged,
    ``rule_skipped`` if they change it but it was loaded unchanged, and ``wrong_result`` otherwise.
    """
    migration = Migration(spark, inputs)
    traced = map_concurrently(
        spark, lambda table: _trace_exceptions(migration, ENTITIES[table]), ENTITIES
    )
    attribution = """CASE WHEN source_value <=> expected_value THEN 'unasked_change'
        WHEN source_value <=> actual_value THEN 'rule_skipped' ELSE 'wrong_result' END"""
    return union_with_labels("table_name", traced).withColumn(
        "attribution", F.expr(attribution)
    )


def _string_array_sql(df: DataFrame, entity: Entity) -> str:
    """Build SQL for an array of a row's compared values, formatted as they are in exceptions."""
    types = column_types(df)
    return f"array({', '.join(canonical_string_sql(name, types[name]) for name in entity.compared)})"


def _trace_exceptions(migration: Migration, entity: Entity) -> DataFrame:
    source = migration.in_scope(entity)
    key = entity.key
    with_source_values = source.withColumn(
        "source_texts", F.expr(_string_array_sql(source, entity))
    )
    expected = materialize(migration.apply(with_source_values, entity.rules))
    comparison = Comparison(expected, migration.actual(entity), key, entity.compared)
    exceptions = materialize(
        comparison.weighted_exceptions().drop("occurrences").distinct()
    )

    # Extract only the mismatched values from the expected rows.
    failed_columns = exceptions.groupBy(key).agg(
        F.collect_set("column_name").alias("failed")
    )
    failed_rows = join_lookup(expected, failed_columns, key, "inner")
    position = F.array_position(F.lit(entity.compared), F.col("column_name")).cast(
        "int"
    )
    source_values = failed_rows.withColumn("column_name", F.explode("failed")).select(
        key,
        "column_name",
        F.element_at(F.expr(_string_array_sql(expected, entity)), position).alias(
            "expected_value"
        ),
        F.element_at("source_texts", position).alias("source_value"),
    )
    join_key = F.struct(key, "column_name", "expected_value").alias("cell")
    pairs = join_many(
        source_values.select(join_key, "source_value").distinct(),
        exceptions.select(join_key, "actual_value"),
        "cell",
    )
    return pairs.selectExpr(
        f"cell.{key} AS record_key",
        "cell.column_name",
        "source_value",
        "cell.expected_value",
        "actual_value",
    )


def exception_trend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the keys per column that are fixed, still failing or regressed since the pilot run.

    A key counts as fixed or regressed (``caused_keys``) only if both runs tested it. Failures of
    other keys count as ``first_tested_keys`` or ``not_retested_keys``.
    """
    later = Migration(spark, inputs)
    pilot_paths = {
        f"combined_{table}": later.path(f"pilot_combined_{table}") for table in ENTITIES
    }
    earlier = Migration(spark, inputs, paths=pilot_paths)
    trends = map_concurrently(
        spark, lambda table: _compute_trend(earlier, later, ENTITIES[table]), ENTITIES
    )
    return union_with_labels("table_name", trends)


def _compute_trend(earlier: Migration, later: Migration, entity: Entity) -> DataFrame:
    expected = materialize(later.expected(entity))

    def get_failures(migration: Migration, alias: str) -> DataFrame:
        comparison = Comparison(
            expected, migration.actual(entity), entity.key, entity.compared
        )
        tested = comparison.verdicts().filter(ON_BOTH_SIDES)
        return tested.select(entity.key, F.col("bad_columns").alias(alias))

    earlier_df, later_df = run_concurrently(
        later.spark,
        lambda: get_failures(earlier, "bad_then"),
        lambda: get_failures(later, "bad_now"),
    )
    failed_in_either = (
        "array_union(coalesce(bad_then, array()), coalesce(bad_now, array()))"
    )
    # Both sides have one row per key, so the join has no key skew.
    states = earlier_df.join(later_df, entity.key, "full").selectExpr(
        "*", f"explode({failed_in_either}) column_name"
    )
    states = states.selectExpr(
        "column_name",
        "array_contains(bad_then, column_name) AS earlier",
        "array_contains(bad_now, column_name) AS later",
    )
    all_columns = create_literal_df(
        later.spark, zip(entity.compared), "column_name string"
    )
    counts = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in _TRENDS.items()
    ]
    return union_by_name([states, all_columns]).groupBy("column_name").agg(*counts)
