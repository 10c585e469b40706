"""A versioned table that supports overwrites and upserts on top of immutable Parquet files."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mergeproof.errors import MigrationError
from mergeproof.functions.names import Names, quote_identifiers, as_list
from mergeproof.sources.files import (
    SUCCESS_MARKER,
    list_folder,
    exists,
    get_fs_and_path,
)
from mergeproof.sources.literals import create_literal_df
from mergeproof.sources.sinks import write_folder

_WHOLE, _CHANGES = "whole", "changes"
_VERSION_FOLDER = re.compile(rf"version=(\d+)\.({_WHOLE}|{_CHANGES})")

# After this many change sets, the next upsert compacts them into a snapshot to keep reads cheap.
MAX_CHANGE_SETS = 10


class VersionedTable:
    """A table stored as numbered versions, each a full snapshot or an incremental change set.

    A version is visible only once its write has committed, and committed versions are immutable.
    An interrupted write therefore leaves the previous state intact, and writes are idempotent.
    Upserts require ``key``. Providing ``schema`` allows reading the table while it is still empty.

    If ``keep_history`` is False, a version is deleted once two newer snapshots exist, which gives
    readers of the previous state time to finish. An instance deletes only the versions it wrote.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Names = (),
        schema: StructType | str | None = None,
        keep_history: bool = True,
    ):
        self.spark = spark
        self.folder = folder
        self.key = as_list(key)
        self.schema = schema
        self.keep_history = keep_history
        self._written: list[tuple[int, str]] = []

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        versions = self._versions(before)
        return versions[0][0] if versions else None

    def has(self, version: int) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        latest = self.latest_version()
        return latest is not None and latest >= version

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state before the given version."""
        versions = self._versions(before)
        if not versions and self.schema is None:
            raise MigrationError(f"no finished version of a table in {self.folder}")
        if not versions:
            return create_literal_df(self.spark, [], self.schema)
        paths = [self._path(*version) for version in versions]
        df = self.spark.read.load(paths, "parquet", self.schema, basePath=self.folder)
        return df.drop("version") if len(versions) == 1 else self._newest_rows(df)

    def written_by(self, version: int) -> DataFrame:
        """Read the rows written by ``version``, which include every row it changed."""
        versions = self._versions(before=version + 1)
        if not versions or versions[0][0] != version:
            raise MigrationError(
                f"no finished version {version} of a table in {self.folder}"
            )
        return self.spark.read.load(self._path(*versions[0]), "parquet", self.schema)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``."""
        if not self.has(version):
            self._store(df, version, _WHOLE)

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Insert or replace rows by key. ``updates_df`` must have at most one row per key."""
        if self.has(version):
            return
        if len(self._versions()) <= MAX_CHANGE_SETS:
            self._store(updates_df, version, _CHANGES)
            return
        existing_df = self.read().withColumn("version", F.lit(0))
        merged_df = self._newest_rows(
            updates_df.withColumn("version", F.lit(1)).unionByName(existing_df)
        )
        self._store(merged_df, version, _WHOLE)

    def _store(self, df: DataFrame, version: int, kind: str) -> None:
        write_folder(df, self._path(version, kind))
        if not self.keep_history:
            self._written.append((version, kind))
            self._drop_superseded()

    def _drop_superseded(self) -> None:
        snapshot_indices = [
            i for i, (_, kind) in enumerate(self._written) if kind == _WHOLE
        ]
        if len(snapshot_indices) < 2:
            return
        superseded, self._written = (
            self._written[: snapshot_indices[-2]],
            self._written[snapshot_indices[-2] :],
        )
        # Delete newest first, so an interruption never leaves a change set without its snapshot.
        for version in reversed(superseded):
            fs, path = get_fs_and_path(self.spark, self._path(*version))
            fs.delete(path, True)

    def _path(self, version: int, kind: str) -> str:
        return f"{self.folder}/version={version:012d}.{kind}"

    def _versions(self, before: int | None = None) -> list[tuple[int, str]]:
        """List the committed versions needed to reconstruct the table, newest first."""
        matches = map(_VERSION_FOLDER.fullmatch, list_folder(self.spark, self.folder))
        all_versions = [(int(match[1]), match[2]) for match in matches if match]
        active_versions = []
        for version, kind in sorted(all_versions, reverse=True):
            if before is not None and version >= before:
                continue
            if exists(self.spark, f"{self._path(version, kind)}/{SUCCESS_MARKER}"):
                active_versions.append((version, kind))
                if kind == _WHOLE:
                    break
        return active_versions

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        # A key has at most one row per version, so every window partition is small.
        window = Window.partitionBy(*quote_identifiers(self.key)).orderBy(
            F.desc("version")
        )
        ranked_df = df.withColumn("_age", F.row_number().over(window))
        return ranked_df.filter("_age = 1").drop("_age", "version")
