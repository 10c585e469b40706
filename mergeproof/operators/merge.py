"""Upsert corrections into a table that may have null or duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.conditions import all_not_null, first_matching_label
from mergeproof.functions.names import Names, quote_identifiers, quote_identifier
from mergeproof.functions.types import checksum_sql
from mergeproof.operators.grouping import align_schemas, union_by_name
from mergeproof.operators.joins import join_lookup, measured
from mergeproof.sources.scratch import materialize

ACTION_COLUMN = "merge_action"

_ACTION_CONDITIONS = {
    "surplus": "_wanted_rows = 0",
    "held": "_conflicting",
    "inserted": "_target_rows = 0",
    "updated": "_target_rows > 1 OR _differing",
}


class Merge:
    """Upsert ``source_df`` into ``target_df``, skipping keys whose source rows conflict.

    A key whose source rows are all identical ends up with exactly that one row. Target rows for
    all other keys are preserved. The merge is idempotent: repeating it changes no data values.

    The action for each key is determined from 64-bit row checksums, so full rows are shuffled
    only if there are too many affected keys to broadcast.
    """

    def __init__(self, target_df: DataFrame, source_df: DataFrame, key: Names):
        self.key = key
        self.wanted, self.target = align_schemas(
            source_df.columns, source_df, target_df
        )
        checksum = checksum_sql(
            {
                quote_identifier(field.name): field.dataType
                for field in self.wanted.schema
            }
        )
        sides = {"_wanted": self.wanted, "_target": self.target}
        checksums_df = union_by_name(
            df.selectExpr(*quote_identifiers(key), f"{checksum} AS {side}")
            for side, df in sides.items()
        )
        grouped = checksums_df.filter(all_not_null(key)).groupBy(
            *quote_identifiers(key)
        )
        key_stats_df = grouped.agg(
            F.expr("count(_wanted) AS _wanted_rows"),
            F.expr("count(_target) AS _target_rows"),
            F.expr("min(_wanted) <> max(_wanted) AS _conflicting"),
            F.expr("min(_wanted) <> min(_target) AS _differing"),
        )
        action = first_matching_label(_ACTION_CONDITIONS).alias(ACTION_COLUMN)
        actions_df = key_stats_df.select(
            *quote_identifiers(key), action, F.expr("_wanted_rows > 1 AS _repeated")
        )
        self._work = materialize(
            actions_df.filter(f"{ACTION_COLUMN} IS NOT NULL OR _repeated")
        )

    def merged(self) -> DataFrame:
        """Return the merged target, with a ``merge_action`` on every row.

        Source rows are ``inserted``, ``updated`` or ``unchanged``. Retained target rows are
        ``held`` if their source rows conflict, or ``surplus`` if no source row matches.
        """
        joined_df = join_lookup(
            self.wanted.filter(all_not_null(self.key)), self._work, self.key
        )
        unique_df = joined_df.filter("_repeated IS NOT TRUE")
        duplicates_df = self._rows_of(
            self.wanted, f"_repeated AND {ACTION_COLUMN} IS DISTINCT FROM 'held'"
        )
        upserted_df = union_by_name([unique_df, duplicates_df.distinct()]).fillna(
            "unchanged", ACTION_COLUMN
        )
        retained_df = self._rows_of(
            self.target, f"{ACTION_COLUMN} IN ('held', 'surplus')"
        )
        null_key_df = self.target.filter(~all_not_null(self.key)).withColumn(
            ACTION_COLUMN, F.lit("surplus")
        )
        return union_by_name([upserted_df, retained_df, null_key_df]).drop("_repeated")

    def rejected(self) -> DataFrame:
        """Return the rejected source rows, with a ``reason`` of ``no_key`` or ``conflict``."""
        null_key_df = self.wanted.filter(~all_not_null(self.key)).withColumn(
            "reason", F.lit("no_key")
        )
        conflicts_df = self._rows_of(self.wanted, f"{ACTION_COLUMN} = 'held'").drop(
            ACTION_COLUMN, "_repeated"
        )
        return union_by_name(
            [null_key_df, conflicts_df.withColumn("reason", F.lit("conflict"))]
        )

    def _rows_of(self, df: DataFrame, action_filter: str) -> DataFrame:
        return join_lookup(
            df, measured(self._work.filter(action_filter)), self.key, "inner"
        )
