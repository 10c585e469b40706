"""Extract: split the tables of the combined system by source system."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.errors import SchemaError
from mergeproof.functions.conditions import first_matching_label
from mergeproof.functions.names import Names, as_list, require_columns
from mergeproof.operators.split import ORIGIN_COLUMN, explode_origins, tag_origin
from mergeproof.plans.migration import Inputs, Migration, none_of_sql
from mergeproof.plans.rulebook import ACCOUNT, CUSTOMER, DATA1, DATA2, ENTITIES, Entity
from mergeproof.plans.run import Run
from mergeproof.sources.files import read_text_file, fingerprint_path, write_text_file
from mergeproof.sources.layout import repartition_if_needed
from mergeproof.sources.sinks import partition_folder

KIND, TESTED = "kind", "tested"


def extract_table(
    migration: Migration, run: Run, table: str, key: Names, files: int | None = None
) -> DataFrame:
    """Split ``combined_<table>`` by the keys of ``data1_<table>`` and write both splits.

    A row belongs to data1 if its key existed there before the migration. All other rows, including
    those with a null key, belong to data2. Returns the written rows with their ``origin``.
    """
    return _extract_by_key_table(
        migration, run, table, key, f"{DATA1}_{table}", (DATA1, DATA2), files
    )


def extract_by_keys(
    migration: Migration, run: Run, table: str, key: Names, files: int | None = None
) -> DataFrame:
    """Split like ``extract_table``, but assign rows to data2 by the keys of ``upload_<table>``."""
    return _extract_by_key_table(
        migration, run, table, key, f"upload_{table}", (DATA2, DATA1), files
    )


def extract_by_upload(
    migration: Migration, run: Run, table: str, key: Names, files: int | None = None
) -> DataFrame:
    """Split like ``extract_table``, but by the upload log, for when there is no data1 export.

    A row belongs to data2 if this run attempted to upload its key, regardless of the outcome.
    """
    if len(as_list(key)) != 1:
        raise SchemaError("the upload log knows a record by a single key column")
    upload_keys_df = (
        migration.uploads(table, run.name).select("record_key").toDF(*as_list(key))
    )
    combined_df = repartition_if_needed(migration.table(f"combined_{table}"))
    tagged_df = tag_origin(
        combined_df, upload_keys_df, key, listed=DATA2, unlisted=DATA1
    )
    return _write_splits(migration, run, table, tagged_df, "upload_log", files)


def _extract_by_key_table(
    migration: Migration,
    run: Run,
    table: str,
    key: Names,
    key_table: str,
    origins: tuple[str, str],
    files: int | None,
) -> DataFrame:
    inputs = migration.tables(f"combined_{table}", key_table)
    for name, df in inputs.items():
        require_columns(df.columns, key, name)
    combined_df, keys_df = inputs.values()
    tagged_df = tag_origin(repartition_if_needed(combined_df), keys_df, key, *origins)
    return _write_splits(migration, run, table, tagged_df, key_table, files)


def _write_splits(
    migration: Migration,
    run: Run,
    table: str,
    tagged_df: DataFrame,
    key_table: str,
    files: int | None,
) -> DataFrame:
    """Write both splits, followed by a manifest of their input fingerprints."""
    manifest = _fingerprint_inputs(migration, [f"combined_{table}", key_table])
    saved_df = run.save_parts(
        f"extract/{table}", tagged_df, ORIGIN_COLUMN, [DATA1, DATA2], files
    )
    write_text_file(
        migration.spark, _manifest_path(run, table), json.dumps(manifest, indent=1)
    )
    return saved_df


def _manifest_path(run: Run, table: str) -> str:
    # The manifest is stored with the splits, so overwriting them also deletes it.
    return f"{run.folder(f'extract/{table}')}/_sources.json"


def _fingerprint_inputs(
    migration: Migration, tables: Iterable[str]
) -> dict[str, list[str]]:
    paths = {name: migration.path(name) for name in tables}
    return {
        name: [path, fingerprint_path(migration.spark, path)]
        for name, path in paths.items()
    }


def is_extracted(migration: Migration, run: Run, table: str) -> bool:
    """Return whether the run has a complete extract of ``table`` built from the current inputs."""
    try:
        manifest = json.loads(
            read_text_file(migration.spark, _manifest_path(run, table)) or ""
        )
    except json.JSONDecodeError:
        return False
    return manifest == _fingerprint_inputs(migration, manifest)


def split_folder(run: Run, table: str, origin: str) -> str:
    """Return the partition directory for one origin of an extracted table."""
    return partition_folder(run.folder(f"extract/{table}"), ORIGIN_COLUMN, origin)


def split_by_kind(
    spark: SparkSession, run: Run, entity: Entity, files: int | None = None
) -> DataFrame:
    """Partition the saved data2 split into rows to reconcile and a side output per other kind.

    Returns the rows to reconcile, with the columns of the migrated table.
    """
    migrated_df = spark.read.parquet(split_folder(run, entity.name, DATA2)).selectExpr(
        *entity.columns
    )
    labelled_df = migrated_df.withColumn(
        KIND, first_matching_label(entity.other_kinds, otherwise=TESTED)
    )
    kinds = [TESTED, *entity.other_kinds]
    saved_df = run.save_parts(
        f"extract/{entity.name}_by_kind", labelled_df, KIND, kinds, files
    )
    return saved_df.filter(F.col(KIND) == TESTED).drop(KIND)


def list_extract_outputs(entity: Entity) -> list[str]:
    """Return the names of the outputs that ``extract_entity`` writes."""
    output_name = f"extract/{entity.name}"
    return (
        [output_name, f"{output_name}_by_kind"] if entity.other_kinds else [output_name]
    )


def extract_entity(
    migration: Migration, run: Run, entity: Entity, files: int | None = None
) -> None:
    """Write all extracts of the combined system that are needed to reconcile ``entity``."""
    extract_table(migration, run, entity.name, entity.key, files)
    if entity.other_kinds:
        split_by_kind(migration.spark, run, entity, files)


def actual_folder(run: Run, table: str) -> str:
    """Return the directory that holds the actual rows for a table's reconciliation."""
    if table in ENTITIES and ENTITIES[table].other_kinds:
        return partition_folder(run.folder(f"extract/{table}_by_kind"), KIND, TESTED)
    return split_folder(run, table, DATA2)


def extract_actual(migration: Migration, run: Run, entity: Entity) -> DataFrame:
    """Return the actual rows for an entity's reconciliation, reusing the run's splits if current.

    Otherwise only the rows to reconcile are written, to a separate directory.
    """
    if is_extracted(migration, run, entity.name):
        migrated_df = migration.spark.read.parquet(
            split_folder(run, entity.name, DATA2)
        )
        return migrated_df.filter(none_of_sql(entity.other_kinds)).selectExpr(
            *entity.columns
        )
    actual_df = migration.actual(entity).selectExpr(*entity.columns)
    return run.save(f"extract/{entity.name}_{TESTED}", actual_df)


def extract_customer(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Split the combined customers into data1 and data2, and write both splits."""
    migration = Migration(spark, inputs)
    return extract_table(
        migration, run or Run.trial(spark), CUSTOMER.name, CUSTOMER.key
    )


def extract_account(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Split the combined accounts into data1 and data2, and write both splits."""
    migration = Migration(spark, inputs)
    return extract_table(migration, run or Run.trial(spark), ACCOUNT.name, ACCOUNT.key)


def extract_account_casa(
    spark: SparkSession,
    inputs: Inputs,
    run: Run | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write migrated current and savings accounts separately from term deposits and untyped rows.

    Reads the run's data2 split. Both splits are written first if they are missing or stale.
    """
    migration = Migration(spark, inputs)
    run = run or Run.trial(spark)
    if not is_extracted(migration, run, ACCOUNT.name):
        extract_table(migration, run, ACCOUNT.name, ACCOUNT.key)
    return split_by_kind(spark, run, ACCOUNT, files)


def split_by_upload(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Split the combined accounts by the keys in the upload log, and write both splits."""
    migration = Migration(spark, inputs)
    return extract_by_upload(
        migration, run or Run.trial(spark), ACCOUNT.name, ACCOUNT.key
    )


def split_by_mapping(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Tag customers by origin, using data1's customer numbers and data2's remapped numbers.

    A customer of both banks appears under both origins; one in neither key set is dropped.
    """
    migration = Migration(spark, inputs)
    keys_by_origin = {
        DATA1: migration.table("data1_customer"),
        DATA2: migration.new_numbers().select(
            F.col("dest_customer").alias(CUSTOMER.key)
        ),
    }
    return explode_origins(
        migration.table("combined_customer"), keys_by_origin, CUSTOMER.key
    )
