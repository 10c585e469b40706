"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from mergeproof.errors import MigrationError
from mergeproof.sources.files import get_fs_and_path
from mergeproof.sources.sinks import write_folder

# Scratch tables created in the innermost ``scratch_scope``, or None outside a scope.
_scoped_tables: ContextVar[list | None] = ContextVar("scratch_tables", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise MigrationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mergeproof-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table that is dropped when its scope or the application ends.

    This truncates the lineage and gives Spark accurate size statistics for planning the next join.
    """
    table = _ScratchTable(df)
    table.drop_later()
    return table.rows


def materialize_steps(
    df: DataFrame,
    steps: Iterable[Callable[[DataFrame], DataFrame]],
    until: Callable[[DataFrame], bool] | None = None,
) -> DataFrame:
    """Apply ``steps`` to ``df`` in order, stopping early once a result satisfies ``until``.

    Each result is materialized. The previous result and any scratch tables the step created
    are then dropped, so storage usage doesn't grow with the number of steps.
    """
    previous_table = None
    for step in steps:
        with scratch_scope():
            table = _ScratchTable(step(df))
        table.drop_later()
        if previous_table:
            previous_table.drop()
        df, previous_table = table.rows, table
        if until and until(df):
            break
    return df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the tables that ``materialize`` creates in this context and drop them on exit."""
    tables = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.drop()


class _ScratchTable:
    """A DataFrame written to a new directory. Cleanup only ever deletes that directory."""

    def __init__(self, df: DataFrame):
        path = scratch_folder(df.sparkSession, "step")
        self.rows = write_folder(df, path)
        self._system, self._location = get_fs_and_path(df.sparkSession, path)

    def drop(self) -> None:
        self._system.delete(self._location, True)

    def drop_later(self) -> None:
        """Schedule cleanup for the end of the enclosing scope, if any, or for application exit."""
        if (tables := _scoped_tables.get()) is None:
            self._system.deleteOnExit(self._location)
        else:
            tables.append(self)
