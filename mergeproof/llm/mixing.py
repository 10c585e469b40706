"""Mix sources to target weights using capped water-filling and seeded resampling.

The sampling plan has one row per source, and there may be as many sources as documents. Each
document's copy count is derived from that row and its own hash, so no source is ever sorted or
collected in full.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergeproof.functions.names import column
from mergeproof.llm.columns import (
    null_safe_join_key,
    unpack_input_columns,
    pack_input_columns,
)
from mergeproof.llm.numbering import with_row_index
from mergeproof.operators.joins import join_lookup
from mergeproof.sources.scratch import materialize

MAX_EPOCHS = 3
_SAMPLE_HASH_BITS = 62
# Number of hash bits resolved in each pass of the search for a source's cutoff.
_BITS_PER_PASS = 12
# The search stops once bins average at most this many documents. Also the lookahead size.
_BIN_DOCUMENTS = 64


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = materialize(docs.select(column(source_column).alias("source")).distinct())
    indexed = with_row_index(sources, F.col("source").asc_nulls_last(), "turn")
    weight = F.get(
        F.lit([float(w) for w in weights]), (F.col("turn") % len(weights)).cast("int")
    )
    return indexed.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` size to ``sources``, based on their ``source_size`` and ``weight``.

    The budget is allocated in proportion to weight. Each source is capped at ``max_epochs`` times
    its size, and the excess is redistributed until no source exceeds its cap. Any budget that
    cannot be allocated is left unused.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        n_capped, allocated, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = (budget - (allocated or 0.0)) / uncapped_weight
        prev_n_capped = n_capped


def plan_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and the number of ``copies`` to ``docs``.

    The budget is ``share`` times the total ``size``, allocated by ``water_fill`` according to
    ``weights``. Every document gets one copy per full epoch of its source. The remaining partial
    epoch is sampled in order of a hash of ``seed`` and the id, so results are deterministic. A
    document too large for the remaining budget is skipped in favour of later ones that fit. Each
    source is therefore within half a document of its target, and usually within one short document.

    Null is treated as a regular source. Null or negative sizes and weights count as 0, as do
    missing weights. If a source has several weights, the largest is used. Rows of a source that
    share an id, including null, all count towards its size and are sampled together.
    """
    rows = pack_input_columns(
        docs,
        source=null_safe_join_key(column(source_column)),
        draw=F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), column(id_column)), 64 - _SAMPLE_HASH_BITS
        ),
        size=F.greatest(size.cast("long"), F.lit(0)),
    )
    doc_hashes = materialize(rows.select("source", "draw", "size"))
    sources = materialize(_compute_source_weights(doc_hashes, weights))
    total_size, max_docs = sources.agg(F.sum("source_size"), F.max("documents")).first()
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)))
    plan = water_fill(sources, share * (total_size or 0), max_epochs).withColumn(
        "epochs", epochs
    )
    plan = materialize(
        join_lookup(
            plan, _find_sampling_cutoffs(doc_hashes, plan, max_docs or 1), "source"
        )
    )
    extra_copy = F.expr("IF(draw < cutoff OR array_contains(chosen, draw), 1, 0)")
    planned = join_lookup(rows.drop("size"), plan, "source")
    return unpack_input_columns(
        planned, "source_size", "target", copies=F.col("epochs") + extra_copy
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Repeat each row of ``docs`` unchanged, zero or more times, according to ``plan_copies``."""
    rows = pack_input_columns(
        docs, doc_id=column(id_column), source=column(source_column), size=size
    )
    planned = plan_copies(rows, weights, F.col("size"), share, max_epochs, seed)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unpack_input_columns(planned.withColumn("turn", exploded_copies))


def _compute_source_weights(doc_hashes: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = doc_hashes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source_weights = weights.groupBy(
        null_safe_join_key(F.col("source")).alias("source")
    )
    source_weights = materialize(
        source_weights.agg(F.max(F.col("weight").cast("double")).alias("weight"))
    )
    return join_lookup(
        sizes, source_weights, "source", assign={"weight": "greatest(weight, 0D)"}
    )


def _find_sampling_cutoffs(
    doc_hashes: DataFrame, plan: DataFrame, max_docs: int
) -> DataFrame:
    """Select each source's partial epoch: all hashes below ``cutoff``, plus those in ``chosen``.

    Each pass sums sizes by a longer hash prefix and keeps the bin where the running total reaches
    the target. Only the few hashes in and just after the final bin are evaluated individually.
    """
    docs_per_bin = _BIN_DOCUMENTS
    bins = plan.selectExpr(
        "source",
        "0L AS cutoff",
        "target - epochs * source_size AS wanted",
        f"{1 << _SAMPLE_HASH_BITS} DIV greatest(documents, {docs_per_bin}) * {docs_per_bin} AS lookahead",
    ).filter("wanted > 0")
    bits = _SAMPLE_HASH_BITS
    while max_docs >> (_SAMPLE_HASH_BITS - bits) > docs_per_bin:
        bin_rows = _filter_from_cutoff(doc_hashes, bins).filter(
            f"draw - cutoff < {1 << bits}"
        )
        bits -= _BITS_PER_PASS
        bins = materialize(_narrow_bins(bin_rows, bits))
    near_cutoff = _filter_from_cutoff(doc_hashes, bins).filter(
        f"draw - cutoff - lookahead < {1 << bits}"
    )
    sizes = near_cutoff.groupBy("source", "cutoff", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    sorted_docs = F.sort_array(F.collect_list(F.struct("draw", "size")))
    candidates = sizes.groupBy("source", "cutoff", "wanted").agg(
        sorted_docs.alias("candidates")
    )
    best_fill = F.least(_greedy_fill(reach=1), _greedy_fill(reach=2))
    return candidates.select("source", "cutoff", best_fill["chosen"].alias("chosen"))


def _filter_from_cutoff(doc_hashes: DataFrame, bins: DataFrame) -> DataFrame:
    return join_lookup(doc_hashes, bins, "source", "inner").filter("draw >= cutoff")


def _narrow_bins(bin_rows: DataFrame, bits: int) -> DataFrame:
    """Return the ``bits``-wide sub-bin where ``wanted`` is reached, with the size still needed."""
    bin_start = F.shiftleft(F.shiftright("draw", bits), bits).alias("cutoff")
    sub_bins = bin_rows.groupBy("source", bin_start, "wanted", "lookahead").agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("cutoff")
    ) - F.col("size")
    remaining = sub_bins.withColumn("wanted", F.col("wanted") - preceding_size)
    return remaining.filter("wanted > 0 AND wanted <= size").drop("size")


def _greedy_fill(reach: int) -> Column:
    """Greedily select ``candidates``, in order, to approach the ``wanted`` size.

    Returns a struct of the absolute error (``missed``) and the selected hashes (``chosen``). A
    candidate is selected if its size is at most ``reach`` times the remaining budget, so
    ``reach=1`` never overshoots and ``reach=2`` accepts anything that doesn't increase the error.
    """

    def make_state(remaining: Column, chosen: Column) -> Column:
        return F.struct(remaining.alias("missed"), chosen.alias("chosen"))

    def add_if_fits(acc: Column, doc: Column) -> Column:
        remaining, chosen = acc["missed"], acc["chosen"]
        updated = make_state(
            remaining - doc["size"], F.array_append(chosen, doc["draw"])
        )
        return F.when(doc["size"] <= reach * remaining, updated).otherwise(acc)

    initial = make_state(F.col("wanted"), F.array().cast("array<long>"))
    return F.aggregate(
        "candidates",
        initial,
        add_if_fits,
        lambda acc: make_state(F.abs(acc["missed"]), acc["chosen"]),
    )
