"""Large lookup tables for stream-static joins, materialized once per run."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.names import column, quote_identifier, string_literal
from mergeproof.operators.joins import can_broadcast
from mergeproof.plans.run import Run
from mergeproof.settings import SHUFFLE_PARTITIONS
from mergeproof.sources.files import qualify_path, read_text_file, write_text_file
from mergeproof.sources.scratch import materialize
from mergeproof.sources.sinks import ensure_database


class StaticTable:
    """A run output that is bucketed and sorted by ``key`` to avoid shuffling it in each batch.

    ``build_df`` is called when the job first starts. Restarts reuse the persisted data.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: Run,
        output: str,
        key: str,
        build_df: Callable[[], DataFrame],
    ):
        self.key = key
        self.table = run.table(output)
        table_dir = qualify_path(spark, run.folder(output))
        # The metadata file is written last, so it also serves as a commit marker.
        metadata_path = f"{table_dir}/_layout.json"
        ensure_database(spark, run.database, f"{run.output_dir}/{run.database}.db")
        if metadata_json := read_text_file(spark, metadata_path):
            self._register(spark, table_dir, **json.loads(metadata_json))
            return
        df = build_df()
        buckets = SHUFFLE_PARTITIONS.of(df)
        # Unlike repartition, rebalance lets Spark write a hot key's bucket with multiple tasks.
        writer = df.hint("rebalance", key).write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(self.table, "parquet", "overwrite", path=table_dir)
        write_text_file(
            spark,
            metadata_path,
            json.dumps({"columns": df.schema.toDDL(), "buckets": buckets}),
        )

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return rows whose key is in ``batch_df``, skipping row groups outside its key range."""
        key_col = column(self.key)
        keys_df = materialize(batch_df.select(key_col).distinct())
        min_key, max_key = keys_df.agg(F.min(key_col), F.max(key_col)).first()
        in_range_df = batch_df.sparkSession.table(self.table).filter(
            key_col.between(min_key, max_key)
        )
        hinted_keys_df = (
            F.broadcast(keys_df) if can_broadcast(keys_df) else keys_df.hint("merge")
        )
        return in_range_df.join(hinted_keys_df, self.key, "semi")

    def _register(
        self, spark: SparkSession, table_dir: str, columns: str, buckets: int
    ) -> None:
        """Re-register the table, since the catalog may not have survived a restart."""
        quoted_key = quote_identifier(self.key)
        spark.sql(f"DROP TABLE IF EXISTS {self.table}")
        spark.sql(
            f"CREATE TABLE {self.table} ({columns}) USING parquet CLUSTERED BY ({quoted_key})"
            f" SORTED BY ({quoted_key}) INTO {buckets} BUCKETS LOCATION {string_literal(table_dir)}"
        )
