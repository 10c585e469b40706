"""Copy the input tables and inject more of the data quality issues found in real exports.

The corruption is synthetic and preserves only the invariants every export guarantees: log rows with
the same upload_id are exact duplicates, and the product and ledger tables have one row per key.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from mergeproof.sources.schemas import SCHEMAS

_EXCLUDED_TABLES = ("class_attributes", "status_gl")
_CORRUPTION_RATE = 0.02


def _sample_rows(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    return table.take(
        rng.integers(len(table), size=int(len(table) * _CORRUPTION_RATE) + 1)
    )


def _with_nulls(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    for index, field in enumerate(table.schema):
        if field.name != "map_name":
            null_mask = rng.random(len(table)) < _CORRUPTION_RATE
            table = table.set_column(
                index, field, pc.if_else(null_mask, None, table[index])
            )
    return table


def _with_conflicting_keys(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    sampled_keys = _sample_rows(table, rng)[0]
    conflicting_rows = _sample_rows(table, rng).set_column(
        0, table.field(0), sampled_keys
    )
    return pa.concat_tables([table, conflicting_rows])


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy all input tables from ``source_dir`` to ``target_dir`` with deterministic corruption."""
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name not in (*_EXCLUDED_TABLES, "upload_log"):
            table = _with_conflicting_keys(_with_nulls(table, rng), rng)
        if name not in _EXCLUDED_TABLES:
            table = pa.concat_tables([table, _sample_rows(table, rng)])
        pq.write_table(table, target_dir / f"{name}.parquet")
