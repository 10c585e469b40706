"""Value-level comparison of two tables.

An expected value is *unmatched* if no actual row with the same key has it in that column. Equality
is null-safe. Only non-null keys present in both tables are compared; duplicate keys are allowed.

All columns are compared in one shuffle by collecting each key's rows into arrays. Per-key row
counts are checked first to ensure the groups are small. Rows of *skewed* keys are instead exploded
into individual values, which are counted and partitioned by value.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.conditions import all_not_null, first_matching_label
from mergeproof.functions.names import (
    Names,
    quote_identifiers,
    as_list,
    column_types,
    quote_identifier,
    require_columns,
)
from mergeproof.functions.types import checksum_sql, canonical_string_sql
from mergeproof.operators.completeness import ON_BOTH_SIDES, count_rows_by_key
from mergeproof.operators.grouping import top_n_per_group, align_schemas, union_by_name
from mergeproof.operators.joins import (
    drop_matching,
    join_lookup,
    join_many,
    keep_matching,
    measured,
)
from mergeproof.settings import GROUP_ROWS
from mergeproof.sources.literals import create_literal_df
from mergeproof.sources.scratch import materialize

# For each key, ``_expected`` and ``_actual`` are arrays of rows; each row is an array of strings.
_FAILED_POSITIONS_SQL = """
CASE WHEN size(_expected) = 0 OR size(_actual) = 0 OR _expected = _actual THEN array()
     WHEN size(_expected) = 1 AND size(_actual) = 1
     THEN filter({positions}, p -> NOT _expected[0][p] <=> _actual[0][p])
     ELSE filter({positions}, p -> exists(_expected, e -> forall(_actual, a -> NOT e[p] <=> a[p])))
END
"""
_VERDICT_CONDITIONS = {
    "missing": "actual_rows = 0",
    "surplus": "expected_rows = 0",
    "mismatch": "size(bad_columns) > 0",
}


def common_columns(expected: DataFrame, actual: DataFrame) -> list[str]:
    """Return the column names in both tables (case-insensitive), in the expected table's order."""
    actual_types = column_types(actual)
    return [name for name in expected.columns if name.lower() in actual_types]


def compare_schemas(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each column's type in both tables and whether it is common, retyped or in only one."""
    side_types = [
        {name: data_type.simpleString() for name, data_type in column_types(df).items()}
        for df in (expected, actual)
    ]
    rows = [
        (name, side_types[0].get(name), side_types[1].get(name))
        for name in {**side_types[0], **side_types[1]}
    ]
    schema = "column_name string, expected_type string, actual_type string"
    presence_conditions = {
        "only_expected": "actual_type IS NULL",
        "only_actual": "expected_type IS NULL",
        "retyped": "expected_type <> actual_type",
    }
    columns_df = create_literal_df(expected.sparkSession, rows, schema)
    return columns_df.withColumn(
        "presence", first_matching_label(presence_conditions, otherwise="common")
    )


def _is_skewed_sql(key_counts: DataFrame) -> str:
    return f"expected_rows + actual_rows > {GROUP_ROWS.of(key_counts)}"


def find_skewed_keys(key_counts: DataFrame) -> DataFrame:
    """Materialize the counts of the keys that have too many rows to collect into one group."""
    skewed_keys = measured(key_counts.filter(_is_skewed_sql(key_counts)).dropna())
    return skewed_keys.limit(0) if skewed_keys.isEmpty() else materialize(skewed_keys)


class Comparison:
    """Compare ``columns`` between two tables, defaulting to all common columns.

    Key columns and those in ``ignore`` are excluded. Column names are reported in lowercase and
    values as strings. Pass a precomputed ``find_skewed_keys`` result as ``crowds`` to reuse it.
    """

    def __init__(
        self,
        expected: DataFrame,
        actual: DataFrame,
        key: Names,
        columns: Names | None = None,
        ignore: Names = (),
        crowds: DataFrame | None = None,
    ):
        self.expected = expected
        self.actual = actual
        self.key = as_list(key)
        requested_cols = (
            common_columns(expected, actual) if columns is None else as_list(columns)
        )
        unique_cols = dict.fromkeys(map(str.lower, requested_cols))
        excluded_cols = {name.lower() for name in (*self.key, *as_list(ignore))}
        self.columns = [name for name in unique_cols if name not in excluded_cols]
        require_columns(
            expected.columns, [*self.key, *self.columns], "the expected table"
        )
        require_columns(actual.columns, [*self.key, *self.columns], "the actual table")
        self._crowds = crowds
        self._key = quote_identifiers(self.key)

    def check_keys(self) -> DataFrame:
        """Return per-key row counts and ``alike``, true if all rows on both sides are identical.

        Rows are compared by 64-bit checksum, so only the checksum and the key are shuffled.
        """
        types = column_types(self._sides[0])
        checksum = checksum_sql(
            {quote_identifier(name): types[name] for name in self.columns}
        )
        grouped = self._stacked(f"{checksum} AS _checksum").groupBy(*self._key)
        return grouped.agg(
            F.expr("count_if(_is_expected) AS expected_rows"),
            F.expr("count_if(NOT _is_expected) AS actual_rows"),
            F.expr("min(_checksum) = max(_checksum) AS alike"),
        )

    def narrowed(self, key_stats: DataFrame | None = None) -> "Comparison":
        """Return a comparison with the same exceptions, filtered to keys whose checksums differ.

        Skipped rows are never cast to strings or collected, nor shuffled as long as the remaining
        keys are few enough to broadcast. The tables are read twice, so prefer materialized inputs.
        Pass the result of ``check_keys`` as ``key_stats`` if it is already materialized.
        """
        mismatch_sql = f"{ON_BOTH_SIDES} AND NOT alike"
        if key_stats is None:
            key_stats = self.check_keys()
            key_stats = materialize(
                key_stats.filter(f"({mismatch_sql}) OR {_is_skewed_sql(key_stats)}")
            )
        mismatched_keys = measured(key_stats.filter(mismatch_sql))
        sides = [keep_matching(side, mismatched_keys, self.key) for side in self._sides]
        return Comparison(
            *sides,
            self.key,
            self.columns,
            crowds=find_skewed_keys(key_stats.drop("alike")),
        )

    def unmatched(self) -> DataFrame:
        """Return the key, ``column_name``, unmatched ``expected_value`` and its ``occurrences``."""
        occurrences_sql = (
            "CAST(size(filter(_wanted, v -> v <=> expected_value)) AS BIGINT)"
        )
        parts = [
            self._unmatched_in_groups.withColumn("occurrences", F.expr(occurrences_sql))
        ]
        if self._crowded_keys is not None:
            parts.append(
                self._unmatched_cells.withColumnRenamed("_wanted_rows", "occurrences")
            )
        return self._report(parts, "expected_value", "occurrences")

    def exceptions(self) -> DataFrame:
        """Return mismatches as the key, ``column_name``, ``expected_value`` and ``actual_value``.

        Each distinct unmatched value is paired once with every actual row that has its key.
        """
        parts = [self._exceptions_in_groups]
        if self._crowded_keys is not None:
            actual_values = self._crowded_values.filter("NOT _is_expected").drop(
                "_is_expected"
            )
            parts.append(self._beside_unmatched(actual_values))
        return self._report(parts, "expected_value", "actual_value")

    def enough_exceptions(self, size: int) -> DataFrame:
        """Return at least ``size`` exceptions per column, or all of them if there are fewer.

        Skewed keys are limited to ``size`` unmatched values per column, each joined to at most
        ``size`` actual rows.
        """
        parts = [self._exceptions_in_groups]
        if self._crowded_keys is not None:
            join_keys = [*self.key, "_position"]
            hash_cols = [*self._key, "expected_value"]
            hash_order = [F.xxhash64(*hash_cols), *hash_cols]
            unmatched = top_n_per_group(
                self._unmatched_cells, "_position", hash_order, size, "_turn"
            )
            unmatched = materialize(unmatched.drop("_turn"))
            actual_values = keep_matching(
                self._crowded_values.filter("NOT _is_expected"), unmatched, join_keys
            )
            sampled = top_n_per_group(
                actual_values, join_keys, ["_value"], size, "_turn"
            )
            parts.append(
                unmatched.join(
                    sampled.withColumnRenamed("_value", "actual_value"), join_keys
                )
            )
        return self._report(parts, "expected_value", "actual_value")

    def weighted_exceptions(self) -> DataFrame:
        """Return the exceptions, with each row representing ``occurrences`` identical ones.

        Summaries use this to avoid expanding the duplicate rows of skewed keys.
        """
        parts = [
            self._exceptions_in_groups.withColumn("occurrences", F.lit(1).cast("long"))
        ]
        if self._crowded_keys is not None:
            actual_counts = self._cells.filter("_found_rows > 0").drop("_wanted_rows")
            actual_values = actual_counts.withColumnRenamed(
                "_found_rows", "occurrences"
            )
            parts.append(self._beside_unmatched(actual_values))
        return self._report(parts, "expected_value", "actual_value", "occurrences")

    def verdicts(self, carried: Names = ()) -> DataFrame:
        """Return one comparison result per non-null key in either table.

        ``verdict`` is ``missing``, ``surplus``, ``mismatch`` or ``match``. ``expected_rows`` and
        ``actual_rows`` are row counts, and ``bad_columns`` is a sorted array of the columns with
        an unmatched value. Each compared column listed in ``carried`` is also returned, as its
        minimum string value across the key's expected rows.
        """
        carried_positions = {
            quote_identifier(name): self.columns.index(name.lower())
            for name in as_list(carried)
        }
        key_stats = self._groups.selectExpr(
            *self._key,
            "CAST(size(_expected) AS BIGINT) AS expected_rows",
            "CAST(size(_actual) AS BIGINT) AS actual_rows",
            f"{self._failed_sql} AS _failed",
            *[
                f"array_min(transform(_expected, e -> e[{pos}])) AS {name}"
                for name, pos in carried_positions.items()
            ],
        )
        if self._crowded_keys is not None:
            # The collected set is bounded by the number of columns.
            positions = F.collect_set("_position").alias("_failed")
            failed = self._unmatched_cells.groupBy(*self._key).agg(positions)
            skewed_stats = join_lookup(self._crowded_keys, failed, self.key)
            if carried_positions:
                rows = keep_matching(
                    self._rows.filter("_is_expected"), self._crowded_keys, self.key
                )
                min_exprs = [
                    F.expr(f"min(_row[{pos}]) AS {name}")
                    for name, pos in carried_positions.items()
                ]
                skewed_stats = join_lookup(
                    skewed_stats, rows.groupBy(*self._key).agg(*min_exprs), self.key
                )
            key_stats = key_stats.unionByName(skewed_stats)
        failed_names = F.transform(F.coalesce("_failed", F.array()), self._column_name)
        results = key_stats.withColumn("bad_columns", F.sort_array(failed_names))
        verdict = first_matching_label(_VERDICT_CONDITIONS, otherwise="match").alias(
            "verdict"
        )
        summary_cols = ["expected_rows", "actual_rows", "bad_columns"]
        return results.select(*self._key, verdict, *summary_cols, *carried_positions)

    def _column_name(self, position: Column) -> Column:
        return F.lit(self.columns).cast("array<string>")[position]

    def _report(self, parts: list[DataFrame], *value_cols: str) -> DataFrame:
        name = self._column_name(F.col("_position")).alias("column_name")
        return union_by_name(
            part.select(*self._key, name, *value_cols) for part in parts
        )

    @cached_property
    def _sides(self) -> list[DataFrame]:
        """The key and compared columns of both tables, cast to common types."""
        return align_schemas([*self.key, *self.columns], self.expected, self.actual)

    def _stacked(self, value_sql: str) -> DataFrame:
        """Union both tables, selecting the key, ``_is_expected`` and ``value_sql``."""
        return union_by_name(
            side.selectExpr(*self._key, f"{flag} AS _is_expected", value_sql)
            for side, flag in zip(self._sides, ("TRUE", "FALSE"), strict=True)
        )

    @cached_property
    def _rows(self) -> DataFrame:
        """Rows with a non-null key, with the compared values in the string array ``_row``."""
        types = column_types(self._sides[0])
        values_sql = ", ".join(
            canonical_string_sql(quote_identifier(name), types[name])
            for name in self.columns
        )
        rows = self._stacked(f"CAST(array({values_sql}) AS ARRAY<STRING>) AS _row")
        return rows.filter(all_not_null(self.key))

    @cached_property
    def _crowded_keys(self) -> DataFrame | None:
        """Row counts of the skewed keys, or None if no key is skewed."""
        skewed_keys = self._crowds
        if skewed_keys is None:
            skewed_keys = find_skewed_keys(
                count_rows_by_key(self.expected, self.actual, self.key)
            )
        return None if skewed_keys.isEmpty() else skewed_keys

    @cached_property
    def _groups(self) -> DataFrame:
        """One row per non-skewed key, with its rows collected in ``_expected`` and ``_actual``."""
        rows = self._rows
        if self._crowded_keys is not None:
            rows = drop_matching(rows, self._crowded_keys, self.key)
        # Spark sorts these groups, and sorts faster on a hash than on keys with a common prefix.
        return rows.groupBy(F.xxhash64(*self._key), *self._key).agg(
            F.expr("collect_list(_row) FILTER (WHERE _is_expected) AS _expected"),
            F.expr("collect_list(_row) FILTER (WHERE NOT _is_expected) AS _actual"),
        )

    @property
    def _failed_sql(self) -> str:
        """SQL for the column positions at which a key's group has an unmatched value."""
        positions = ", ".join(map(str, range(len(self.columns))))
        return _FAILED_POSITIONS_SQL.format(
            positions=f"CAST(array({positions}) AS ARRAY<INT>)"
        )

    @cached_property
    def _unmatched_in_groups(self) -> DataFrame:
        failed_positions = self._groups.selectExpr(
            "*", f"explode({self._failed_sql}) AS _position"
        )
        column_values = failed_positions.selectExpr(
            *self._key,
            "_position",
            "transform(_expected, e -> e[_position]) AS _wanted",
            "transform(_actual, a -> a[_position]) AS _found",
        )
        return column_values.withColumn(
            "expected_value", F.explode(F.array_except("_wanted", "_found"))
        )

    @cached_property
    def _exceptions_in_groups(self) -> DataFrame:
        return self._unmatched_in_groups.withColumn("actual_value", F.explode("_found"))

    @cached_property
    def _crowded_values(self) -> DataFrame:
        """One row per value for the skewed keys present in both tables."""
        shared_keys = self._crowded_keys.filter(ON_BOTH_SIDES)
        return keep_matching(self._rows, shared_keys, self.key).selectExpr(
            *self._key, "_is_expected", "posexplode(_row) AS (_position, _value)"
        )

    @cached_property
    def _cells(self) -> DataFrame:
        """Expected and actual row counts per skewed key, column position and value."""
        value_counts = self._crowded_values.groupBy(
            *self._key, "_position", "_value"
        ).agg(
            F.expr("count_if(_is_expected) AS _wanted_rows"),
            F.expr("count_if(NOT _is_expected) AS _found_rows"),
        )
        return materialize(value_counts)

    @cached_property
    def _unmatched_cells(self) -> DataFrame:
        unmatched = self._cells.filter("_found_rows = 0").drop("_found_rows")
        return materialize(unmatched.withColumnRenamed("_value", "expected_value"))

    def _beside_unmatched(self, actual_values: DataFrame) -> DataFrame:
        join_keys = [*self.key, "_position"]
        unmatched = self._unmatched_cells.drop("_wanted_rows")
        filtered_values = keep_matching(
            actual_values, unmatched, join_keys
        ).withColumnRenamed("_value", "actual_value")
        return join_many(unmatched, filtered_values, join_keys)
