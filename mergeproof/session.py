"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows the planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The stages of a run generate much of the same code, so let them reuse the compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that the cluster configuration or spark-submit can override.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The JVM won't JIT-compile methods above this size, which rules on a wide table can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Splits have few output partitions, so a task can keep a writer open for each and skip a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Use a shuffled hash join when all lookup partitions fit, to avoid sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The upload streams keep state for every attempt, which is too much to hold on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, applying package defaults to unset keys."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SESSION_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising. Raises if any action fails.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[str], Any], names: Iterable[str]
) -> dict:
    """Run ``action(name)`` concurrently for all ``names`` and return the results keyed by name."""
    actions = {name: partial(action, name) for name in names}
    return dict(zip(actions, run_concurrently(spark, *actions.values()), strict=True))
