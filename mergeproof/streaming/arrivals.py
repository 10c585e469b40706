"""Helpers for streaming files from an input directory and processing them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mergeproof.plans.run import Run
from mergeproof.sources.schemas import SCHEMAS
from mergeproof.sources.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming job.

    By default, the job processes all available files and returns. If ``every`` is an interval such
    as ``"1 minute"``, it polls until stopped. ``max_files`` limits the files per micro-batch.
    """

    every: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = Pace()


def read_inbox(
    spark: SparkSession, inbox: str, table_name: str, pace: Pace
) -> DataFrame:
    """Stream the Parquet files in ``inbox`` using the declared schema of ``table_name``."""
    # Moved files keep their modification time, and by default Spark skips those over a week old.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if pace.max_files is not None:
        reader = reader.option("maxFilesPerTrigger", pace.max_files)
    return reader.parquet(inbox)


def process_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    run: Run,
    job_name: str,
    pace: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch and its ID. The handler must be idempotent.

    A batch's scratch tables are dropped when it finishes.
    """

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_with_cleanup)
        .trigger(**trigger)
    )
    query = writer.option(
        "checkpointLocation", run.folder(f"checkpoints/{job_name}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
