"""Repair a stored copy of the migrated accounts after a faulty migration."""

from pyspark.sql import DataFrame, SparkSession

from mergeproof.operators.merge import Merge
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import ACCOUNT, Entity
from mergeproof.plans.run import Run
from mergeproof.plans.transform import transform_entity
from mergeproof.session import run_concurrently
from mergeproof.sources.versioned import VersionedTable


def get_repair_target(spark: SparkSession, run: Run, entity: Entity) -> VersionedTable:
    """Return the run's versioned copy of the migrated rows. Each repair adds a version."""
    return VersionedTable(spark, run.folder(f"repair/{entity.name}/target"))


def repair_entity(migration: Migration, run: Run, entity: Entity) -> DataFrame:
    """Upsert the expected rows into the run's target, which is initialized from the actual rows.

    Expected rows that conflict or have a null key go to ``repair/<entity>/quarantine``. The exports
    are never modified, and an interruption leaves the previous version intact. Returns the updated
    target.
    """
    spark = migration.spark
    columns = [entity.key, *entity.compared]
    target = get_repair_target(spark, run, entity)
    expected_df, _ = run_concurrently(
        spark,
        lambda: transform_entity(migration, run, entity),
        lambda: target.replace(
            migration.actual(entity).selectExpr(*columns), version=0
        ),
    )
    merge = Merge(target.read(), expected_df.selectExpr(*columns), entity.key)
    run_concurrently(
        spark,
        lambda: run.save(f"repair/{entity.name}/quarantine", merge.rejected()),
        lambda: target.replace(merge.merged(), target.latest_version() + 1),
    )
    return target.read()


def repair_accounts(
    spark: SparkSession, inputs: Inputs, run: Run | None = None
) -> DataFrame:
    """Insert missing accounts, update incorrect ones and quarantine ambiguous ones."""
    return repair_entity(Migration(spark, inputs), run or Run.trial(spark), ACCOUNT)
