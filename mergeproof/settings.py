"""Thresholds for choosing between physical execution strategies.

Each is an ordinary Spark setting, so it can be passed to ``spark-submit`` or set on a session.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting with a default value."""

    name: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.name, str(self.default)))


# Maximum on-disk size and row count for broadcasting a lookup table.
BROADCAST_BYTES = Setting("spark.mergeproof.broadcastBytes", 4 * 1024 * 1024)
BROADCAST_ROWS = Setting("spark.mergeproof.broadcastRows", 5_000_000)

# Minimum on-disk size for repartitioning an export that has too few row groups.
REPARTITION_BYTES = Setting("spark.mergeproof.spreadBytes", 4 * 1024 * 1024)

# A join key with more rows or row pairs than this is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.mergeproof.hotKeyRows", 100_000)

# Maximum number of rows per key held in memory at once.
GROUP_ROWS = Setting("spark.mergeproof.groupRows", 200)

# In fuzzy matching, a block with more candidate pairs than this is subdivided.
BLOCK_PAIRS = Setting("spark.mergeproof.blockPairs", 2_500)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
