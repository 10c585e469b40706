"""Shared test helpers."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from mergeproof.settings import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    HOT_KEY_ROWS,
    REPARTITION_BYTES,
    Setting,
)
from mergeproof.sources.literals import create_literal_df
from mergeproof.sources.schemas import SCHEMAS

LARGE_TABLE_SETTINGS = {
    BROADCAST_BYTES: 0,
    REPARTITION_BYTES: 0,
    HOT_KEY_ROWS: 2,
    GROUP_ROWS: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def table(schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame in the active Spark session."""
    return create_literal_df(SparkSession.active(), rows, schema)


def make_account(account_no: str | None, **values) -> dict:
    """Build an account row with in-scope defaults, which ``values`` can override."""
    defaults = {"record_stat": "O", "account_type": "S", "branch_code": "001"}
    return {"cust_ac_no": account_no, **defaults, **values}


def make_customer(customer_no: str | None, **values) -> dict:
    """Build a customer row with in-scope defaults, which ``values`` can override."""
    return {
        "customer_no": customer_no,
        "record_stat": "O",
        "local_branch": "001",
        **values,
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the input table's schema. Missing fields are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_exports(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``input_dir`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        write_rows(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_sql(input_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every table in ``input_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_types(schema: pa.Schema) -> list[str]:
    """Return column types without numeric widths, which differ for DuckDB's sums and counts."""

    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type):
            return f"number with {getattr(data_type, 'scale', 0)} decimals"
        return str(data_type)

    return [normalize_type(field.type) for field in schema]


def assert_matches_sql(df: DataFrame, input_dir: str | Path, sql: str) -> None:
    """Assert that ``df`` matches the result of ``sql`` in columns, types and rows, including duplicates."""
    expected = run_sql(input_dir, sql)
    assert df.columns == expected.column_names
    assert _normalize_types(to_arrow_schema(df.schema)) == _normalize_types(
        expected.schema
    ), expected.schema
    actual_rows = to_multiset(df)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def configured(
    spark: SparkSession, values: dict[Setting | str, object]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    overrides = {
        getattr(setting, "name", setting): value for setting, value in values.items()
    }
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
