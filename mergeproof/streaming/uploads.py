"""Streaming jobs that monitor an upload in progress.

Log rows can be duplicated, late or out of order, and each must be counted exactly once. These jobs
therefore set no watermark; their state only has to last until the cutover ends.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.uploads import latest_attempt
from mergeproof.operators.asof import join_first_within, time_bucket
from mergeproof.operators.grouping import union_by_name
from mergeproof.operators.joins import keep_matching
from mergeproof.plans.rulebook import ACCOUNT
from mergeproof.plans.run import Run
from mergeproof.sources.scratch import materialize
from mergeproof.sources.sinks import append_batch, read_batches
from mergeproof.sources.versioned import VersionedTable
from mergeproof.streaming.arrivals import (
    AVAILABLE_NOW,
    BatchHandler,
    Pace,
    process_batches,
    read_inbox,
)

LANDING_DEADLINE = timedelta(hours=1)
_LANDINGS_SCHEMA = "upload_id bigint, record_key string, uploaded_at timestamp_ntz, landed_at timestamp_ntz"


def _deduplicate_attempts(log_df: DataFrame) -> DataFrame:
    """Deduplicate the log stream by ``upload_id``. This blocks filter pushdown, so filter first."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["upload_id"]
            yield batch.take(pc.index_in(ids.unique(), ids))

    # Streaming dropDuplicates sends all copies of a row to one task, so drop most locally first.
    return log_df.mapInArrow(deduplicate_batches, log_df.schema).dropDuplicates(
        ["upload_id"]
    )


def _with_forced_evaluation(
    table: VersionedTable, write_batch: BatchHandler
) -> BatchHandler:
    """Wrap ``write_batch`` to evaluate even already committed batches, as stateful streams require."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            write_batch(batch_df, batch_id)

    return handle_batch


def follow_upload_progress(
    spark: SparkSession, inbox: str, run: Run, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return attempt, success and error counts per run, entity and hour."""
    # Build from the timestamp's fields: date_trunc would convert through the session time zone.
    hour_start = F.expr(
        "make_timestamp_ntz(year(uploaded_at), month(uploaded_at), day(uploaded_at),"
        " hour(uploaded_at), 0, 0) AS hour_start"
    )
    log_df = read_inbox(spark, inbox, "upload_log", pace).drop(
        "record_key", "error_code"
    )
    grouped_by_hour = _deduplicate_attempts(log_df).groupBy(
        "run_name", "entity", hour_start
    )
    metrics_df = grouped_by_hour.agg(
        F.expr("count(*) AS attempts"),
        F.expr("count_if(upload_status = 'P') AS processed"),
        F.expr("count_if(upload_status = 'E') AS failed"),
    )
    output_dir = run.folder("stream/upload_progress")
    table = VersionedTable(
        spark, output_dir, schema=metrics_df.schema, keep_history=False
    )
    write_batch = _with_forced_evaluation(table, table.replace)
    process_batches(metrics_df, write_batch, run, "upload_progress", pace, "complete")
    return table.read()


def follow_upload_state(
    spark: SparkSession, inbox: str, run: Run, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return the latest attempt and the attempt count for each record."""
    key_columns = ["run_name", "entity", "record_key"]
    log_df = read_inbox(spark, inbox, "upload_log", pace).filter(
        "record_key IS NOT NULL"
    )
    grouped_by_record = _deduplicate_attempts(log_df).groupBy(*key_columns)
    state_df = grouped_by_record.agg(
        latest_attempt().alias("last"), F.count("*").alias("attempts")
    )
    state_df = state_df.select(
        *key_columns,
        *[
            f"last.{name}"
            for name in ("upload_id", "upload_status", "error_code", "uploaded_at")
        ],
        "attempts",
    )
    output_dir = run.folder("stream/upload_state")
    table = VersionedTable(
        spark, output_dir, key_columns, state_df.schema, keep_history=False
    )
    process_batches(
        state_df,
        _with_forced_evaluation(table, table.upsert),
        run,
        "upload_state",
        pace,
        "update",
    )
    return table.read()


def follow_upload_landings(
    spark: SparkSession,
    log_inbox: str,
    account_inbox: str,
    run: Run,
    pace: Pace = AVAILABLE_NOW,
    deadline: timedelta = LANDING_DEADLINE,
) -> DataFrame:
    """Maintain and return the landing time of each processed account upload in this run.

    ``landed_at`` is null until a row for the account appears within ``deadline`` of the upload.
    Either side may arrive first. A native stream-stream join would need a watermark to emit
    unmatched uploads, and would keep all rows for a key in one task. Instead, both sides are
    appended to an event history, from which each batch reads only its own and adjacent periods.
    """
    log_df = read_inbox(spark, log_inbox, "upload_log", pace)
    is_in_scope = (F.col("entity") == ACCOUNT.name) & (F.col("run_name") == run.name)
    uploads_df = log_df.filter(is_in_scope & (F.col("upload_status") == "P"))
    accounts_df = read_inbox(spark, account_inbox, "combined_account", pace)
    # Landing events are identified by a null upload_id.
    events_df = union_by_name(
        [
            uploads_df.selectExpr("upload_id", "record_key", "uploaded_at AS seen_at"),
            accounts_df.selectExpr(
                "cust_ac_no AS record_key", "modified_at AS seen_at"
            ),
        ]
    ).dropna(subset=["record_key", "seen_at"])
    events_df = events_df.withColumn("period", time_bucket(F.col("seen_at"), deadline))
    history_dir = run.folder("stream/upload_landings/history")
    results_dir = run.folder("stream/upload_landings/results")
    table = VersionedTable(
        spark, results_dir, "upload_id", _LANDINGS_SCHEMA, keep_history=False
    )

    def upsert_landings(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = materialize(record_events(batch_df, history_dir, batch_id))
        uploaded_df = affected_df.filter("upload_id IS NOT NULL").withColumnRenamed(
            "seen_at", "uploaded_at"
        )
        landed_df = affected_df.filter("upload_id IS NULL").withColumnRenamed(
            "seen_at", "landed_at"
        )
        matched_df = join_first_within(
            uploaded_df.distinct(),
            landed_df,
            "record_key",
            "uploaded_at",
            "landed_at",
            deadline,
        )
        table.upsert(matched_df, batch_id)

    process_batches(events_df, upsert_landings, run, "upload_landings", pace)
    return table.read()


def record_events(batch_df: DataFrame, history_dir: str, batch_id: int) -> DataFrame:
    """Persist a batch and return the uploads it may affect, along with their candidate landings.

    Events are written sorted by ``period``, and an index lists the periods in each batch, so
    unrelated batches and row groups are skipped. Only periods with uploads matter, and there are
    few of them: about one per hour of the cutover.
    """
    new_events_df = append_batch(
        batch_df.sortWithinPartitions("period"), f"{history_dir}/events", batch_id
    )
    period_counts_df = new_events_df.groupBy("period").agg(
        F.count("upload_id").alias("uploads")
    )
    batch_index_df = append_batch(
        period_counts_df.withColumn("holder", F.lit(batch_id)),
        f"{history_dir}/index",
        batch_id,
    )
    index_df = read_batches(
        batch_df.sparkSession, f"{history_dir}/index", batch_index_df.schema
    )

    candidate_periods_df = batch_index_df.selectExpr(
        "explode(array(period - 1, period)) AS period"
    )
    affected_periods_df = keep_matching(
        index_df.filter("uploads > 0"), candidate_periods_df, "period"
    )
    [upload_periods] = affected_periods_df.agg(F.collect_set("period")).first()
    is_relevant = F.col("period").isin(
        [*upload_periods, *[period + 1 for period in upload_periods]]
    )
    [batch_ids] = index_df.filter(is_relevant).agg(F.collect_set("holder")).first()
    history_df = read_batches(
        batch_df.sparkSession, f"{history_dir}/events", batch_df.schema, batch_ids
    )
    candidates_df = history_df.filter(
        is_relevant & (F.isnull("upload_id") | F.col("period").isin(upload_periods))
    )
    return keep_matching(candidates_df, new_events_df, "record_key")
