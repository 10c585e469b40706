"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits.

Texts are read once and never shuffled. Exact duplicates share a fingerprint, and each distinct
fingerprint is searched only once.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from mergeproof.functions.names import column
from mergeproof.llm.anchors import MAX_BUCKET_ROWS, find_near_duplicate_edges
from mergeproof.llm.columns import unpack_input_columns, pack_input_columns
from mergeproof.llm.text import apply_text_udf
from mergeproof.operators.graph import connected_components
from mergeproof.operators.grouping import top_n_per_group
from mergeproof.operators.joins import join_lookup
from mergeproof.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash from the XXH64 hashes of the text's word shingles.

    A bit is set if it is set in more than half of the hashes. ASCII letters are lowercased, and
    every occurrence of a shingle counts. A text with fewer than ``shingle_words`` words is a
    single shingle. Null and blank texts have fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_simhash, width=shingle_words), text, LongType()
    )


def _compute_simhash(text: bytes, width: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *[islice(words, start, None) for start in range(min(width, len(words)))]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def as_hex(bits: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", bits)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the document's connected component. Null and blank texts
    form a regular group, and duplicate rows are preserved. Rows with a null id are still grouped;
    ``component_id`` is null if every id in the group is null.
    """
    simhash = fingerprint(column(text_column), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(column(id_column).alias("doc_id"), simhash))
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    ``cell_rows`` limits the fingerprints compared in one task and does not affect the result.
    """
    by_fingerprint = fingerprints.groupBy("fingerprint")
    distinct_df = materialize(
        by_fingerprint.agg(F.expr("min(doc_id) AS first_id"), F.expr("count(*) AS n"))
    )
    edges = find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance, cell_rows
    )
    leaves = connected_components(edges).toDF("fingerprint", "root")
    root_lookup = leaves.union(leaves.select("root", "root").distinct())
    # Most documents are singletons, which use their own id and need no lookup entry.
    duplicates_df = join_lookup(distinct_df, root_lookup, "fingerprint").filter(
        "root IS NOT NULL OR n > 1"
    )
    members_df = materialize(
        duplicates_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = members_df.groupBy("root").agg(F.min("first_id").alias("name"))
    component_lookup = materialize(
        join_lookup(members_df, component_ids, "root").select("fingerprint", "name")
    )
    assignments = {"component_id": "coalesce(name, doc_id)"}
    return join_lookup(
        fingerprints, component_lookup, "fingerprint", assign=assignments
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each group from ``simhash_groups``.

    Rows that share an id are treated as one document: if the id is the smallest in any group, the
    row whose text sorts first is kept. Rows with a null id are always kept.
    """
    groups = simhash_groups(docs, shingle_words, max_distance, id_column, text_column)
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    id_stats = (
        groups.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(is_canonical, F.count("*").alias("n"))
    )
    duplicate_ids = materialize(id_stats.filter("NOT leads OR n > 1").drop("n"))
    packed_df = pack_input_columns(
        docs, doc_id=column(id_column), text=column(text_column)
    )
    unique_df = unpack_input_columns(
        join_lookup(packed_df.drop("text"), duplicate_ids, "doc_id", "anti")
    )
    if duplicate_ids.filter("leads").isEmpty():
        return unique_df
    repeated_id_df = join_lookup(
        packed_df, duplicate_ids.filter("leads"), "doc_id", "semi"
    )
    return unique_df.union(
        unpack_input_columns(
            top_n_per_group(repeated_id_df, "doc_id", ["text"], 1, "rank")
        )
    )
