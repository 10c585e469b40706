"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

A key is assigned to the next node clockwise whose shard isn't full. All keys in an arc of the ring
share a probe sequence, so the allocation is computed from per-arc counts. The number of arcs
depends only on the parameters. Rows are then assigned according to the resulting quotas.

See Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018).
"""

import math
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.names import Names, quote_identifiers
from mergeproof.llm.columns import unpack_input_columns, pack_input_columns
from mergeproof.llm.numbering import assign_by_quota, group_sizes, long_array

VIRTUAL_NODES = 128
ROWS_PER_FILE = 250_000


class VirtualNode(NamedTuple):
    """One of a shard's positions on the hash ring."""

    position: int
    replica: int
    shard: int


def build_ring(num_shards: int, virtual_nodes: int) -> list[VirtualNode]:
    """Return the virtual nodes in clockwise order. Adding a shard never moves existing nodes."""

    def hash_node(shard: int, replica: int) -> int:
        digest = blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, signed=True)

    return sorted(
        VirtualNode(hash_node(shard, replica), replica, shard)
        for shard in range(num_shards)
        for replica in range(virtual_nodes)
    )


def assign_shards(
    df: DataFrame,
    shards: int,
    key: Names = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it.

    No shard holds more than ``1 + slack`` times the mean row count, rounded up. With no slack,
    counts differ by at most one; with more, fewer rows move when shards or rows are added. Null is
    treated as a regular key. Rows with duplicate keys each get their own slot, in no particular
    order, and can overflow to other shards like any other row.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = build_ring(shards, virtual_nodes)
    hashed_df = pack_input_columns(df, position=F.xxhash64(*quote_identifiers(key)))
    hashed_df = hashed_df.withColumn(
        "arc", _find_successor_node(ring, F.col("position"))
    )
    arc_counts = group_sizes(hashed_df, "arc")
    base_capacity, remainder = divmod(
        math.ceil(sum(arc_counts.values()) * (1 + slack)), shards
    )
    capacities = [base_capacity + (shard < remainder) for shard in range(shards)]
    quotas = _allocate_shard_slots(ring, arc_counts, capacities)
    assigned_df = assign_by_quota(
        hashed_df, "arc", "position", quotas, "shard int, first_slot bigint"
    )
    return unpack_input_columns(
        assigned_df, "shard", slot=F.col("first_slot") + F.col("place")
    )


def write_shards(
    assigned_df: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned as ``shard=N/part=M``.

    Each part is a single file of consecutive slots, sorted by slot.
    """
    parts_df = assigned_df.withColumn("part", F.expr(f"slot DIV {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)


def _find_successor_node(ring: list[VirtualNode], position: Column) -> Column:
    """Find the index of the first node at or after ``position`` using binary search."""
    positions = long_array([node.position for node in ring])

    def advance(index: Column, step: Column) -> Column:
        is_before = F.get(positions, index + step - 1) < position
        return F.when(is_before, index + step).otherwise(index)

    steps = [1 << power for power in reversed(range(len(ring).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance) % len(ring)


def _allocate_shard_slots(
    ring: list[VirtualNode], arc_counts: Mapping[int, int], capacities: list[int]
) -> Iterator[tuple]:
    """Yield ``(arc, key count, shard, first slot)`` quotas that map each arc's keys to shards.

    Arcs are processed in replica order, which is stable as the ring grows, so mostly the same keys
    overflow.
    """
    loads = [0] * len(capacities)
    for arc in sorted(arc_counts, key=lambda arc: (ring[arc].replica, ring[arc].shard)):
        remaining, node_index = arc_counts[arc], arc
        while remaining:
            shard = ring[node_index].shard
            if allocated := min(remaining, capacities[shard] - loads[shard]):
                yield arc, allocated, shard, loads[shard]
                loads[shard] += allocated
                remaining -= allocated
            node_index = (node_index + 1) % len(ring)
