"""Fast approximate checks to run right after a load, before the full reconciliation."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.operators.compare import Comparison, find_skewed_keys
from mergeproof.operators.completeness import ON_BOTH_SIDES, count_rows_by_key
from mergeproof.operators.grouping import union_by_name, union_with_labels
from mergeproof.operators.joins import drop_matching, measured
from mergeproof.operators.sketches import (
    estimate_cardinalities,
    estimate_frequent_values,
    estimate_quantiles,
    estimate_union_cardinalities,
)
from mergeproof.plans.migration import Inputs, Migration, none_of_sql
from mergeproof.plans.rulebook import ACCOUNT
from mergeproof.session import run_concurrently, map_concurrently
from mergeproof.sources.layout import repartition_if_needed
from mergeproof.sources.literals import create_literal_df

PERCENTILES = (1, 25, 50, 75, 99)
HIGH_CARDINALITY_COLUMNS = {
    "data2_customer": ["short_name", "unique_id_value", "phone"],
    "data2_account": ["cust_no"],
}
# With this many keys, the standard error of a rate is at most 0.0036.
SAMPLE_KEYS = 20_000


def approx_completeness(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate distinct account counts for expected, actual, their union and their intersection.

    Reads only the keys, removes data1's with an anti join, and sketches the rest.
    """
    dfs = dict(
        zip(
            ("expected", "actual"), Migration(spark, inputs).sides(ACCOUNT, ACCOUNT.key)
        )
    )
    unions = {"expected": ["expected"], "actual": ["actual"], "either": list(dfs)}
    expected, actual, either = estimate_union_cardinalities(
        dfs, ACCOUNT.key, unions
    ).first()
    either = min(max(either, expected, actual), expected + actual)
    both = expected + actual - either
    estimates = {"expected": expected, "actual": actual, "either": either, "both": both}
    return create_literal_df(
        spark, estimates.items(), "measure string, estimate bigint"
    )


def approx_column_cardinality(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the cardinality of every export column to identify keys, constants and codes."""
    exports = Migration(spark, inputs).exports()
    estimates = map_concurrently(
        spark,
        lambda name: estimate_cardinalities(repartition_if_needed(exports[name])),
        exports,
    )
    return union_with_labels("table_name", estimates)


def approx_balance_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare approximate balance quantiles per currency to catch sign and scale errors."""
    expected, actual = Migration(spark, inputs).sides(ACCOUNT, "ccy", "balance")
    balances = {"expected": expected, "actual": actual}
    group_keys = ["side", "ccy"]
    return estimate_quantiles(
        union_with_labels("side", balances), group_keys, "balance", PERCENTILES
    )


def approx_frequent_values(
    spark: SparkSession, inputs: Inputs, one_in: int = 100
) -> DataFrame:
    """Find frequent values in high-cardinality columns, such as placeholders and dominant owners.

    The frequency threshold is ``1 / one_in``, or 1% by default.
    """
    migration = Migration(spark, inputs)
    return union_by_name(
        estimate_frequent_values(migration.table(table), columns, one_in)
        for table, columns in HIGH_CARDINALITY_COLUMNS.items()
    )


def approx_mismatch_rates(
    spark: SparkSession, inputs: Inputs, sample_keys: int = SAMPLE_KEYS, seed: int = 0
) -> DataFrame:
    """Estimate the mismatch rate of each account column from a sample of keys.

    Sampling is by key hash, so every table selects the same keys at scan time and each sampled
    key is compared on all of its rows. Only the sample is transformed and compared.
    """
    migration = Migration(spark, inputs)
    tables = [
        migration.in_scope(ACCOUNT),
        migration.table("combined_account").filter(none_of_sql(ACCOUNT.other_kinds)),
        migration.table("data1_account", ACCOUNT.key),
    ]
    fraction = 1.25 * sample_keys / max(tables[0].count(), 1)
    while True:
        sample_tasks = [
            partial(measured, df.filter(_is_sampled(fraction, seed))) for df in tables
        ]
        source, combined, data1 = run_concurrently(spark, *sample_tasks)
        actual = drop_matching(combined, data1, ACCOUNT.key)
        key_counts = count_rows_by_key(source, actual, ACCOUNT.key)
        if fraction >= 1:
            break
        shared_key_count = key_counts.filter(ON_BOTH_SIDES).count()
        if shared_key_count >= sample_keys:
            break
        fraction *= 1.25 * sample_keys / max(shared_key_count, 1)

    expected, skewed_keys = run_concurrently(
        spark,
        lambda: migration.apply(source, ACCOUNT.rules),
        lambda: find_skewed_keys(key_counts),
    )
    verdicts = Comparison(
        expected, actual, ACCOUNT.key, ACCOUNT.compared, crowds=skewed_keys
    ).verdicts()
    rate_template = "avg(int(array_contains(bad_columns, '{0}'))) AS {0}"
    rates = verdicts.filter(ON_BOTH_SIDES).selectExpr(
        "count(*) AS sampled_keys", *map(rate_template.format, ACCOUNT.compared)
    )
    rates_by_column = rates.unpivot(
        "sampled_keys", None, "column_name", "mismatch_rate"
    )
    return rates_by_column.select("column_name", "mismatch_rate", "sampled_keys")


def _is_sampled(fraction: float, seed: int) -> Column:
    """Return a predicate that selects the given fraction of account numbers by hash."""
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), ACCOUNT.key), 11) / 2.0**53
    )
    return F.col(ACCOUNT.key).isNotNull() & (normalized_hash < fraction)
