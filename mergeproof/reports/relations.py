"""Customer relationships: renumbering chains, liability groups and cross-bank entity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.conditions import first_matching_label
from mergeproof.functions.text import ascii_upper
from mergeproof.operators.blocking import find_similar_texts
from mergeproof.operators.graph import (
    connected_components,
    resolve_terminal_nodes,
    with_group_size,
)
from mergeproof.operators.grouping import union_by_name, union_with_labels
from mergeproof.operators.joins import join_lookup, join_many, keep_matching, measured
from mergeproof.operators.mapping import deduplicate_lookup
from mergeproof.plans.migration import Inputs, Migration
from mergeproof.plans.rulebook import (
    CUSTOMER,
    DATA1,
    DATA2,
    ID_DOCUMENT_COLUMNS,
    UNKNOWN_DATE,
    UNKNOWN_NUMBER,
)
from mergeproof.sources.scratch import materialize


def _find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its terminal node (``end``) and the number of ``hops`` to it.

    A node with a self-loop or no successor is its own terminal node.
    """
    edges = measured(edges)
    has_successor = F.expr("coalesce(successor <> node, FALSE)")
    terminals = edges.filter(~has_successor).selectExpr(
        "node", "node AS end", "0 AS hops"
    )
    return resolve_terminal_nodes(edges.filter(has_successor)).unionByName(terminals)


def resolve_mapping_chains(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve chained customer number mappings to the final number and flag cycles."""
    mapping = Migration(spark, inputs).new_numbers().toDF("node", "successor")
    resolved = _find_terminal_nodes(deduplicate_lookup(mapping, "node", "successor"))
    return resolved.selectExpr(
        "node AS source_customer",
        "end AS final_customer",
        "hops",
        "end IS NULL AS circular",
    )


def liability_load_order(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign load waves so that each customer is loaded after its liability parent.

    Customers whose liability chain is ``dangling`` or ``circular`` can't be assigned a wave.
    """
    customers = Migration(spark, inputs).source(CUSTOMER)
    edges = customers.selectExpr(
        "customer_no AS node", "nullif(liability_no, customer_no) carrier"
    )
    resolved = _find_terminal_nodes(
        deduplicate_lookup(edges, "node", {"successor": "carrier"})
    )
    # A terminal node has its own zero-hop row only if it is an existing customer.
    groups = resolved.groupBy("end").agg(
        F.expr("count(*) group_size"), F.expr("min(hops) nearest")
    )
    joined = join_lookup(resolved, groups.filter("nearest = 0"), "end")
    outcomes = {"circular": "end IS NULL", "dangling": "group_size IS NULL"}
    return joined.withColumn(
        "outcome", first_matching_label(outcomes, otherwise="ok")
    ).selectExpr(
        "node AS customer_no",
        "outcome",
        "IF(outcome = 'ok', end, NULL) AS head_customer_no",
        "IF(outcome = 'ok', hops, NULL) AS load_wave",
        "group_size",
    )


def identity_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster customers of both banks transitively by shared ID document or phone number."""
    migration = Migration(spark, inputs)
    exports = {
        origin: migration.table(f"{origin}_customer") for origin in (DATA1, DATA2)
    }
    customers = union_with_labels("origin", exports).filter("customer_no IS NOT NULL")
    customers = customers.withColumn("node", F.concat_ws(":", "origin", "customer_no"))

    def extract_tokens(columns: list[str]) -> DataFrame:
        is_valid = " AND ".join(
            f"{column} NOT IN ('', '{UNKNOWN_NUMBER}')" for column in columns
        )
        return customers.filter(is_valid).select(
            "node", F.to_json(F.array(*columns)).alias("token")
        )

    # Link all nodes that share a token to one hub, creating one edge per node instead of per pair.
    node_tokens = union_by_name(
        [extract_tokens(["phone"]), extract_tokens(ID_DOCUMENT_COLUMNS)]
    )
    tokens = node_tokens.groupBy("token").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = measured(tokens.filter("hub <> last").drop("last"))
    edges = join_lookup(node_tokens, hubs, "token", "inner")
    roots = connected_components(edges.select("node", "hub"))
    members = roots.unionByName(roots.selectExpr("root AS node", "root").distinct())
    clusters = with_group_size(members, "root", "members")
    nodes = customers.select("origin", "customer_no", "node").distinct()
    return nodes.join(clusters, "node", "left").selectExpr(
        "origin",
        "customer_no",
        "coalesce(root, node) AS cluster_id",
        "coalesce(members, 1) AS cluster_size",
    )


def similar_customers(
    spark: SparkSession, inputs: Inputs, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match customers across the two banks by name, blocking on birth date."""
    migration = Migration(spark, inputs)

    def load_candidates(origin: str) -> DataFrame:
        df = migration.table(f"{origin}_customer").select(
            F.col("customer_no").alias(f"{origin}_customer_no"),
            "birth_date",
            ascii_upper(F.trim("full_name")).alias("name"),
        )
        return df.dropna().filter(f"name <> '' AND birth_date <> DATE '{UNKNOWN_DATE}'")

    source = load_candidates(DATA2)
    existing = load_candidates(DATA1)
    pairs = materialize(
        find_similar_texts(source, existing, "birth_date", "name", max_edits)
    )
    for customers, text_column in ((source, "left_text"), (existing, "right_text")):
        join_keys = ["birth_date", text_column]
        customers = keep_matching(
            customers.withColumnRenamed("name", text_column), pairs, join_keys
        )
        pairs = join_many(pairs, customers.distinct(), join_keys)
    customer_pairs = pairs.groupBy("data2_customer_no", "data1_customer_no")
    return customer_pairs.agg(F.min("distance").alias("distance"))
