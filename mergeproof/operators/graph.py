"""Graph algorithms for linked records that scale to long paths and large components.

Both algorithms take a number of iterations logarithmic in the path length. Each iteration is
materialized to shared storage to truncate lineage, so a lost executor costs at most one iteration.
"""

from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.operators.grouping import union_by_name, count_by_key
from mergeproof.operators.joins import join_lookup
from mergeproof.sources.scratch import materialize, materialize_steps


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Find each node's terminal node, given at most one ``node, successor`` edge per node.

    Returns ``node``, ``end`` and ``hops``. ``end`` is the first node without a successor; both it
    and ``hops`` are null if the path enters a cycle. Uses pointer jumping: each iteration advances
    a node to its target's current target, doubling the distance covered.
    """
    pending = materialize(
        edges.selectExpr("node", "successor AS end", "1 AS hops", "FALSE AS done")
    )
    resolved = []
    while True:
        pointers = union_by_name([pending, *resolved]).toDF(
            "end", "next_end", "next_hops", "next_done"
        )
        advanced = join_lookup(pending, pointers, "end").selectExpr(
            "node",
            "coalesce(next_end, end) AS end",
            "CAST(hops AS BIGINT) + coalesce(next_hops, 0) AS hops",
            "coalesce(next_done, TRUE) AS done",
        )
        advanced = materialize(advanced)
        pending = advanced.filter("NOT done")
        newly_resolved = advanced.filter("done")
        # Every unresolved acyclic path resolves at least one node per iteration.
        if newly_resolved.isEmpty():
            break
        resolved.append(newly_resolved)
    return union_by_name([*resolved, pending]).selectExpr(
        "node",
        "IF(done, end, NULL) AS end",
        "CAST(IF(done, hops, NULL) AS INT) AS hops",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns. Roots get no row of their own. Uses the alternating large-star
    and small-star algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014): edges are redirected to smaller nodes until all point to a root. The number of edges
    never grows.
    """
    steps = chain([_canonicalize_edges], repeat(_run_star_iteration))
    return materialize_steps(edges, steps, until=_is_star_forest).toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b").filter("a <> b")
    return endpoints.selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    ).distinct()


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(edges)))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _min_neighbours(edges, "low"), "low")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = {
        name: edges.select(F.col(name).alias("node")) for name in ("high", "low")
    }
    return (
        count_by_key("node", **endpoints)
        .filter("high > 1 OR (high > 0 AND low > 0)")
        .isEmpty()
    )


def with_group_size(df: DataFrame, group_col: str, size_col: str) -> DataFrame:
    """Add ``size_col`` with the row count of each row's group, or null if ``group_col`` is null."""
    sizes = (
        df.filter(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(F.count("*").alias(size_col))
    )
    return join_lookup(df, sizes, group_col)
