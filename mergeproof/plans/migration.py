"""Migration input tables and the expected and actual datasets used for reconciliation."""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.errors import MigrationError
from mergeproof.functions.names import (
    quote_identifiers,
    require_columns,
    string_literal,
)
from mergeproof.operators.compare import Comparison, find_skewed_keys
from mergeproof.operators.grouping import union_by_name, count_by_key
from mergeproof.operators.joins import drop_matching
from mergeproof.operators.rules import (
    Rule,
    apply_rules,
    prune_rules,
    get_lookup_table_names,
)
from mergeproof.plans.rulebook import (
    ACCOUNT,
    DATA1,
    DATA2,
    ENTITIES,
    OWNER_TYPE_RULE,
    Entity,
)
from mergeproof.session import run_concurrently, map_concurrently
from mergeproof.sources.files import list_folder
from mergeproof.sources.layout import repartition_if_needed
from mergeproof.sources.sheets import Sheet, resolve_sheet, read_sheet

_SUFFIX = ".parquet"


def none_of_sql(conditions: Mapping[str, str]) -> str:
    """Build a SQL predicate matching rows that meet none of the named conditions."""
    return (
        " AND ".join(f"NOT ({condition})" for condition in conditions.values())
        or "TRUE"
    )


@dataclass(frozen=True)
class InputLayout:
    """Input locations, defaulting to one ``<table>.parquet`` per table in ``folder``.

    ``sheets`` maps sheet names to CSV files, each overriding that sheet in code_mapping.
    ``paths`` maps table names to paths for tables stored elsewhere.
    """

    folder: str | None = None
    sheets: Mapping[str, str | Sheet] = field(default_factory=dict)
    paths: Mapping[str, str] = field(default_factory=dict)


# Input to every job and report: a directory path or an explicit layout.
Inputs = str | InputLayout


class Migration:
    """Reads the exports and mapping tables in ``inputs``, extended by ``sheets`` and ``paths``."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        sheets: Mapping[str, str | Sheet] | None = None,
        paths: Mapping[str, str] | None = None,
    ):
        layout = inputs if isinstance(inputs, InputLayout) else InputLayout(inputs)
        sheets = {**layout.sheets, **(sheets or {})}
        self.spark = spark
        self.folder = layout.folder
        self.sheets = {
            name: resolve_sheet(name, sheet) for name, sheet in sheets.items()
        }
        self.paths = {**layout.paths, **(paths or {})}
        self._opened: dict[tuple[str, str], DataFrame] = {}
        self._opening: dict[tuple[str, str], threading.Lock] = {}

    def path(self, table: str) -> str:
        """Return the path of the named input table."""
        if table not in self.paths and self.folder is None:
            raise MigrationError(f"no path is given for the table {table}")
        return self.paths.get(table, f"{self.folder}/{table}{_SUFFIX}")

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read an input table, validating and selecting ``columns`` if given."""
        df = self._once(
            name, self.path(name), lambda: self.spark.read.parquet(self.path(name))
        )
        require_columns(df.columns, columns, name)
        if name == "code_mapping" and self.sheets:
            other_sheets_df = df.filter(~F.col("map_name").isin(*self.sheets))
            df = union_by_name([other_sheets_df, *map(self._csv_sheet, self.sheets)])
        return df.selectExpr(*quote_identifiers(columns)) if columns else df

    def _csv_sheet(self, name: str) -> DataFrame:
        sheet = self.sheets[name]
        return self._once(name, sheet.path, lambda: read_sheet(self.spark, name, sheet))

    def _once(self, name: str, path: str, read: Callable[[], DataFrame]) -> DataFrame:
        with self._opening.setdefault((name, path), threading.Lock()):
            if (name, path) not in self._opened:
                self._opened[name, path] = read()
        return self._opened[name, path]

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return input tables keyed by name, defaulting to all available tables.

        Tables are opened concurrently because each requires a file listing and a schema read.
        """
        if not names:
            entries = (
                sorted(list_folder(self.spark, self.folder)) if self.folder else []
            )
            names = [
                entry.removesuffix(_SUFFIX)
                for entry in entries
                if entry.endswith(_SUFFIX)
            ]
            names += self.paths
        return map_concurrently(self.spark, self.table, names)

    def paths_read(self) -> list[str]:
        """Return the paths of all tables and CSV sheets opened so far."""
        return sorted(path for _, path in self._opened)

    def exports(self) -> dict[str, DataFrame]:
        """Return the customer and account tables of the legacy and combined systems, by name."""
        systems = (DATA1, DATA2, "combined")
        return self.tables(
            *[f"{system}_{entity}" for entity in ENTITIES for system in systems]
        )

    def uploads(self, entity: str, run_name: str) -> DataFrame:
        """Return the logged upload attempts for the given entity and run."""
        predicate = f"entity = {string_literal(entity)} AND run_name = {string_literal(run_name)}"
        return self.table("upload_log").filter(predicate)

    def sheet(self, name: str) -> DataFrame:
        """Return ``source_code`` and ``dest_code`` from the named code mapping sheet."""
        if name in self.sheets:
            mapping_df = self._csv_sheet(name)
        else:
            mapping_df = self.table(
                "code_mapping", "map_name", "source_code", "dest_code"
            )
        sheet_df = mapping_df.filter(f"map_name = {string_literal(name)}")
        return sheet_df.selectExpr("source_code", "dest_code")

    def new_numbers(self) -> DataFrame:
        """Return the customer number mapping from ``source_customer`` to ``dest_customer``."""
        return self.table("customer_mapping", "source_customer", "dest_customer")

    def owner_types(self) -> DataFrame:
        """Return each data2 customer's ``customer_type`` with the account join key ``cust_no``."""
        customers_df = self.table("data2_customer", "customer_no", "customer_type")
        return customers_df.withColumnRenamed("customer_no", "cust_no")

    def owners(self) -> DataFrame:
        """Union the ``customer_type`` and ``dest_customer`` lookups, both keyed by ``cust_no``."""
        types_df, mapping_df = run_concurrently(
            self.spark, self.owner_types, self.new_numbers
        )
        return union_by_name(
            [types_df, mapping_df.withColumnRenamed("source_customer", "cust_no")]
        )

    def lookup_table(self, name: str) -> DataFrame:
        """Resolve a lookup name to a derived table, mapping sheet (if uppercase) or input table."""
        derived_tables = {
            "new_numbers": self.new_numbers,
            "owner_types": self.owner_types,
            "owners": self.owners,
        }
        if name in derived_tables:
            return derived_tables[name]()
        return (
            self.sheet(name)
            if name.isupper() or name in self.sheets
            else self.table(name)
        )

    def lookup_tables(self, rules: Sequence[Rule]) -> dict[str, DataFrame]:
        """Return all lookup tables referenced by ``rules``."""
        return map_concurrently(
            self.spark, self.lookup_table, get_lookup_table_names(rules)
        )

    def apply(self, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Apply ``rules`` to ``df`` using this migration's lookup tables."""
        return apply_rules(df, rules, self.lookup_tables(rules))

    def recode(self, accounts_df: DataFrame, *columns: str) -> DataFrame:
        """Add the owner's ``customer_type`` to each account and map the codes in ``columns``."""
        remaining_steps = [step for step in ACCOUNT.steps if step != "owners"]
        rules = prune_rules(ACCOUNT.rules_of(*remaining_steps), columns)
        return self.apply(accounts_df, [OWNER_TYPE_RULE, *rules])

    def source(self, entity: Entity) -> DataFrame:
        """Return the entity's full pre-migration export from data2."""
        return self.table(f"{DATA2}_{entity.name}")

    def in_scope(self, entity: Entity) -> DataFrame:
        """Return the untransformed source rows that are in scope for migration."""
        return self.source(entity).filter(none_of_sql(entity.exclusions))

    def expected(self, entity: Entity, *columns: str) -> DataFrame:
        """Build the expected migrated rows by applying all rules to the in-scope rows.

        If ``columns`` are given, return only those and apply only the rules they depend on.
        """
        source_df = self.in_scope(entity)
        if columns:
            return self.apply(source_df, prune_rules(entity.rules, columns)).selectExpr(
                *columns
            )
        return self.apply(repartition_if_needed(source_df), entity.rules).selectExpr(
            *entity.columns
        )

    def not_from_data1(self, df: DataFrame, entity: Entity) -> DataFrame:
        """Return the rows of ``df`` whose key is null or does not exist in data1."""
        return drop_matching(df, self.table(f"{DATA1}_{entity.name}"), entity.key)

    def moved(self, entity: Entity, *columns: str, where: str = "TRUE") -> DataFrame:
        """Return the combined rows that were not in data1, selecting ``columns`` if given."""
        combined_df, _ = self.tables(
            f"combined_{entity.name}", f"{DATA1}_{entity.name}"
        ).values()
        if columns:
            return self.not_from_data1(combined_df.filter(where), entity).selectExpr(
                *columns
            )
        return self.not_from_data1(
            repartition_if_needed(combined_df.filter(where)), entity
        )

    def actual(self, entity: Entity, *columns: str) -> DataFrame:
        """Return migrated rows of the record type under test, selecting ``columns`` if given."""
        return self.moved(entity, *columns, where=none_of_sql(entity.other_kinds))

    def sides(self, entity: Entity, *columns: str) -> list[DataFrame]:
        """Return the expected and actual DataFrames, selecting ``columns`` if given."""
        loaders = [
            partial(loader, entity, *columns) for loader in (self.expected, self.actual)
        ]
        return run_concurrently(self.spark, *loaders)

    def census(self, entity: Entity) -> DataFrame:
        """Return the expected and actual row counts for every key in either dataset.

        data1's keys are included in the aggregation, not joined, so only one shuffle is needed.
        """
        key = entity.key
        expected_df, combined_df, data1_df = run_concurrently(
            self.spark,
            lambda: self.expected(entity, key),
            lambda: self.table(f"combined_{entity.name}").filter(
                none_of_sql(entity.other_kinds)
            ),
            lambda: self.table(f"{DATA1}_{entity.name}", key),
        )
        counts_df = count_by_key(
            key, expected_rows=expected_df, combined=combined_df, resident=data1_df
        )
        actual_rows_expr = (
            f"IF(resident > 0 AND {key} IS NOT NULL, 0, combined) AS actual_rows"
        )
        key_counts_df = counts_df.selectExpr(key, "expected_rows", actual_rows_expr)
        return key_counts_df.filter("expected_rows > 0 OR actual_rows > 0")

    def comparison(self, entity: Entity) -> Comparison:
        """Build a comparison of expected and actual rows directly from the exports."""
        datasets, skewed_keys = run_concurrently(
            self.spark,
            lambda: self.sides(entity),
            lambda: find_skewed_keys(self.census(entity)),
        )
        return Comparison(*datasets, entity.key, entity.compared, crowds=skewed_keys)
