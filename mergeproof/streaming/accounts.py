"""Streaming extraction, transformation and validation of account files.

Each micro-batch uses the same operators as the batch pipeline, so the results are identical. The
static side of a join is computed once per run and filtered to the batch's keys before joining.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mergeproof.operators.compare import Comparison, find_skewed_keys
from mergeproof.operators.completeness import count_rows_by_key
from mergeproof.operators.grouping import union_by_name
from mergeproof.operators.joins import keep_matching
from mergeproof.operators.mapping import deduplicate_lookup
from mergeproof.operators.rules import apply_rules
from mergeproof.operators.split import ORIGIN_COLUMN, tag_origin
from mergeproof.plans.migration import Inputs, Migration, none_of_sql
from mergeproof.plans.rulebook import ACCOUNT, DATA1, DATA2
from mergeproof.plans.run import Run
from mergeproof.sources.literals import create_literal_df
from mergeproof.sources.scratch import materialize
from mergeproof.sources.sinks import append_batch, read_batches
from mergeproof.sources.versioned import VersionedTable
from mergeproof.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    process_batches,
    read_inbox,
)
from mergeproof.streaming.fixed import StaticTable

_COUNTS_SCHEMA = "column_name string, rows_checked bigint, rows_failed bigint"


def extract_arriving_accounts(
    spark: SparkSession,
    inputs: Inputs,
    inbox: str,
    run: Run,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming combined accounts, partitioned by origin, and return all output so far."""
    data1_keys_df = Migration(spark, inputs).table("data1_account", ACCOUNT.key)
    data1_accounts = StaticTable(
        spark, run, "stream/fixed/data1_accounts", ACCOUNT.key, data1_keys_df.distinct
    )
    output_dir = run.folder("stream/extract/account")

    def split_by_origin(batch_df: DataFrame, batch_id: int) -> None:
        matched_keys_df = materialize(data1_accounts.rows_for(batch_df))
        append_batch(
            tag_origin(batch_df, matched_keys_df, ACCOUNT.key, DATA1, DATA2),
            output_dir,
            batch_id,
            ORIGIN_COLUMN,
        )

    stream_df = read_inbox(spark, inbox, "combined_account", pace)
    process_batches(stream_df, split_by_origin, run, "extract_account", pace)
    schema = StructType([*stream_df.schema, StructField(ORIGIN_COLUMN, StringType())])
    return read_batches(spark, output_dir, schema)


def transform_arriving_accounts(
    spark: SparkSession,
    inputs: Inputs,
    inbox: str,
    run: Run,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Transform and append incoming data2 accounts, and return all output so far."""
    lookups = Migration(spark, inputs).lookup_tables(ACCOUNT.rules)
    output_dir = run.folder("stream/transform/account")

    def deduplicate_owners() -> DataFrame:
        return deduplicate_lookup(
            lookups["owners"], "cust_no", ["customer_type", "dest_customer"]
        )

    owners = StaticTable(
        spark, run, "stream/fixed/owners", "cust_no", deduplicate_owners
    )

    def transform_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_lookups = {**lookups, "owners": materialize(owners.rows_for(batch_df))}
        expected_df = apply_rules(batch_df, ACCOUNT.rules, batch_lookups).selectExpr(
            *ACCOUNT.columns
        )
        append_batch(expected_df, output_dir, batch_id)

    stream_df = read_inbox(spark, inbox, "data2_account", pace)
    in_scope_df = stream_df.filter(none_of_sql(ACCOUNT.exclusions)).selectExpr(
        *ACCOUNT.columns
    )
    process_batches(in_scope_df, transform_batch, run, "transform_account", pace)
    return read_batches(spark, output_dir, in_scope_df.schema)


def _load_expected_accounts(migration: Migration, run: Run) -> StaticTable:
    """Load the expected accounts, computing and persisting them when the job first starts."""

    def compute_expected() -> DataFrame:
        # Exclude data1 account numbers once here, so no batch needs its own join against data1.
        return migration.not_from_data1(migration.expected(ACCOUNT), ACCOUNT)

    return StaticTable(
        migration.spark,
        run,
        "stream/fixed/expected_accounts",
        ACCOUNT.key,
        compute_expected,
    )


def _check_batch(
    batch_df: DataFrame, expected: StaticTable, output_dir: str, batch_id: int
) -> DataFrame:
    """Append a batch's mismatched values to ``output_dir`` and return its count increments."""
    expected_df = materialize(expected.rows_for(batch_df))
    # The sides are swapped: the batch is the "expected" side, because its values are looked up.
    key_counts_df = materialize(
        count_rows_by_key(batch_df, expected_df, ACCOUNT.key).filter("actual_rows > 0")
    )
    matched_df = keep_matching(batch_df, key_counts_df, ACCOUNT.key)
    comparison = Comparison(
        matched_df,
        expected_df,
        ACCOUNT.key,
        ACCOUNT.compared,
        crowds=find_skewed_keys(key_counts_df),
    )
    failures_df = comparison.unmatched().withColumnRenamed(
        "expected_value", "actual_value"
    )
    failures_df = append_batch(failures_df, output_dir, batch_id)
    checked_count_df = key_counts_df.selectExpr("sum(expected_rows) AS rows_checked")
    return union_by_name(
        [
            checked_count_df.withColumn(
                "column_name", F.explode(F.lit(ACCOUNT.compared))
            ),
            failures_df.selectExpr("column_name", "occurrences AS rows_failed"),
        ]
    )


def check_arriving_accounts(
    spark: SparkSession,
    inputs: Inputs,
    inbox: str,
    run: Run,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Validate migrated accounts as they arrive, and return the running counts per column.

    A row fails a column if no expected row with the same key has the same value. Failed values are
    appended to ``stream/test/account/exceptions`` with their key, column and row count.
    """
    expected = _load_expected_accounts(Migration(spark, inputs), run)
    exceptions_dir = run.folder("stream/test/account/exceptions")
    counts_dir = run.folder("stream/test/account/counts")
    counts_table = VersionedTable(
        spark, counts_dir, schema=_COUNTS_SCHEMA, keep_history=False
    )
    zero_counts_df = create_literal_df(
        spark, [(name, 0, 0) for name in ACCOUNT.compared], _COUNTS_SCHEMA
    )

    def read_counts() -> DataFrame:
        return counts_table.read() if counts_table.has(0) else zero_counts_df

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not counts_table.has(batch_id):
            counts_df = union_by_name(
                [
                    read_counts(),
                    _check_batch(batch_df, expected, exceptions_dir, batch_id),
                ]
            )
            sum_exprs = [
                F.sum(name).alias(name) for name in ("rows_checked", "rows_failed")
            ]
            counts_table.replace(
                counts_df.groupBy("column_name").agg(*sum_exprs), batch_id
            )

    stream_df = read_inbox(spark, inbox, "combined_account", pace)
    actual_df = stream_df.filter(none_of_sql(ACCOUNT.other_kinds)).selectExpr(
        ACCOUNT.key, *ACCOUNT.compared
    )
    process_batches(actual_df, validate_batch, run, "check_account", pace)
    return read_counts()
