"""Output paths, catalog tables and writers for a run."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mergeproof.errors import MigrationError
from mergeproof.plans.rulebook import CURRENT_RUN
from mergeproof.sources.scratch import scratch_folder
from mergeproof.sources.sinks import (
    ensure_database,
    write_folder,
    write_partitions,
    write_table,
)

log = logging.getLogger("mergeproof")

_SAFE_NAME_PATTERN = re.compile(r"\w+", re.ASCII)


def _log_output(output: str) -> None:
    log.info("wrote %s", output)


def _validate_names(*names: str) -> None:
    """Reject empty names and path traversal, since names become paths that get overwritten."""
    for name in names:
        if not _SAFE_NAME_PATTERN.fullmatch(name):
            raise MigrationError(
                f"{name!r} must consist of letters, digits and underscores"
            )


@dataclass(frozen=True)
class Run:
    """A named run that writes only under ``output_dir/name`` and to its own catalog tables.

    An *output* is a relative path such as ``test/account/sample``. The ``on_written`` callback
    is invoked with that path after each write completes.
    """

    output_dir: str
    name: str = CURRENT_RUN
    database: str = "migration_reports"
    on_written: Callable[[str], None] = _log_output

    def __post_init__(self):
        _validate_names(self.name, self.database)

    @classmethod
    def trial(cls, spark: SparkSession) -> "Run":
        """Create a run with a new scratch folder and database, for jobs called without a run."""
        return cls(scratch_folder(spark, "trial"), database=f"trial_{uuid.uuid4().hex}")

    def folder(self, output: str) -> str:
        """Return an output's folder path."""
        _validate_names(*output.split("/"))
        return f"{self.output_dir}/{self.name}/{output}"

    def table(self, output: str) -> str:
        """Return an output's table name: ``test/account/sample`` is ``<run>_account_sample``."""
        return f"{self.database}.{'_'.join([self.name, *output.split('/')[1:]])}"

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read a previously written output."""
        return spark.read.parquet(self.folder(output))

    def save(self, output: str, df: DataFrame, files: int | None = None) -> DataFrame:
        """Overwrite an output's folder and return the stored data."""
        stored_df = write_folder(df, self.folder(output), files)
        self.on_written(output)
        return stored_df

    def save_parts(
        self,
        output: str,
        df: DataFrame,
        partition_column: str,
        partition_values: Sequence[str],
        files: int | None = None,
    ) -> DataFrame:
        """Overwrite an output, partitioned by ``partition_column``."""
        stored_df = write_partitions(
            df, self.folder(output), partition_column, partition_values, files
        )
        self.on_written(output)
        return stored_df

    def publish(self, output: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Overwrite or append to an output's folder and its catalog table."""
        ensure_database(
            df.sparkSession, self.database, f"{self.output_dir}/{self.database}.db"
        )
        stored_df = write_table(df, self.folder(output), self.table(output), mode)
        self.on_written(output)
        return stored_df
