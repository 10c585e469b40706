"""Find 64-bit fingerprints within a small Hamming distance, using anchor points.

The anchors are the 4096 codewords of the binary Golay code, applied to the lowest 23 bits of a
fingerprint. The covering radius is 3, and exactly one anchor, the fingerprint's home anchor, lies
within it. Any neighbour within distance d of the fingerprint is then within 3 + d of that anchor.
Each fingerprint is therefore replicated to the buckets of all anchors within 3 + d, and each bucket
compares its home fingerprints against all of its members. No near-duplicate pair is missed.

See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce" (2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeproof.operators.grouping import union_by_name
from mergeproof.operators.joins import join_lookup
from mergeproof.sources.scratch import materialize

CODE_BITS = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
# The generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101

# Maximum number of fingerprints compared in one bucket.
MAX_BUCKET_ROWS = 1 << 18
# In a dense cluster a home fingerprint needs many comparisons, so it counts as this many rows.
_HOME_WEIGHT = 32
_COMPARISON_BATCH_SIZE = 1 << 18


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges that connect the near-duplicates among the distinct ``fingerprint`` values.

    Two values are in the same connected component if and only if a path joins them in which each
    step changes at most ``max_distance`` bits. A bucket emits fewer edges than it has rows. Each
    anchor starts as one bucket, and buckets are split until none exceeds ``max_bucket_rows``.
    """
    members = assign_anchors(fingerprints, max_distance)
    edges = []
    is_skewed = (F.col("load") > max_bucket_rows) & (
        F.bit_count("varying") > max_distance
    )
    while True:
        bucket_stats = materialize(_compute_bucket_stats(members))
        unskewed_members = join_lookup(
            members, bucket_stats.filter(~is_skewed).select("cell"), "cell", "semi"
        )
        edges.append(_compare_within_buckets(unskewed_members, max_distance))
        skewed_buckets = bucket_stats.filter(is_skewed)
        if skewed_buckets.isEmpty():
            return union_by_name(edges)
        # Anchor buckets grow with the corpus and need only a few sub-buckets each. A bucket that
        # is still skewed after that is a dense cluster, which has to be split by exact value.
        if len(edges) == 1:
            num_sub_buckets = F.ceil(2 * F.col("load") / max_bucket_rows).alias(
                "pieces"
            )
            members = split_skewed_anchors(
                members, skewed_buckets.select("cell", num_sub_buckets), max_distance
            )
        else:
            members = _split_skewed_buckets(members, skewed_buckets, max_distance + 1)


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return a row per ``fingerprint`` and anchor in range (``cell``), with ``home`` and ``slack``.

    A fingerprint r bits beyond the covering radius differs from every home fingerprint in at least
    r covered bits. Its ``slack`` is ``max_distance`` - r, the distance left for the uncovered bits.

    A word XOR an offset is a codeword if both have the same syndrome. The broadcast offset table
    has 145,499 rows for a distance of 3, and never more than 2^23.
    """
    hamming_weight = F.bit_count("offset")
    all_offsets = fingerprints.sparkSession.range(1 << CODE_BITS).toDF("offset")
    offsets = all_offsets.filter(hamming_weight <= COVERING_RADIUS + max_distance)
    offsets = offsets.withColumn("syndrome", _syndrome(F.col("offset")))
    covered_bits = F.col("fingerprint").bitwiseAND((1 << CODE_BITS) - 1)
    replicated = fingerprints.withColumn("syndrome", _syndrome(covered_bits)).join(
        F.broadcast(offsets), "syndrome"
    )
    return replicated.select(
        covered_bits.bitwiseXOR(F.col("offset")).alias("cell"),
        "fingerprint",
        (hamming_weight <= COVERING_RADIUS).alias("home"),
        (max_distance - F.greatest(hamming_weight - COVERING_RADIUS, F.lit(0))).alias(
            "slack"
        ),
    )


def _parity_checks() -> list[int]:
    """Return a parity-check bitmask for each bit of a word's remainder modulo the generator."""
    masks, remainder = [0] * CHECK_BITS, 1
    for position in range(CODE_BITS):
        for bit in range(CHECK_BITS):
            masks[bit] |= (remainder >> bit & 1) << position
        remainder <<= 1
        if remainder >> CHECK_BITS:
            remainder ^= _GENERATOR_POLYNOMIAL
    return masks


def _syndrome(word: Column) -> Column:
    parities = [
        F.bit_count(word.bitwiseAND(mask)).bitwiseAND(1) for mask in _parity_checks()
    ]
    return sum(F.shiftleft(parity, bit) for bit, parity in enumerate(parities))


def _compute_bucket_stats(members: DataFrame) -> DataFrame:
    """Compute the ``load`` and ``varying`` bits of each bucket that has pairs to compare."""
    bucket_stats = members.groupBy("cell").agg(
        F.count("*").alias("size"),
        F.count_if("home").alias("homes"),
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying"),
    )
    load = F.greatest("size", F.col("homes") * _HOME_WEIGHT).alias("load")
    return bucket_stats.filter("homes > 0 AND size > 1").select("cell", load, "varying")


def split_skewed_anchors(
    members: DataFrame, skewed_buckets: DataFrame, max_distance: int
) -> DataFrame:
    """Hash-partition each skewed anchor into ``pieces`` sub-buckets by bands of the uncovered bits.

    With ``slack`` + 1 bands, a fingerprint shares at least one whole band with every home
    fingerprint it matches. Most fingerprints have no slack and aren't replicated. Only home
    fingerprints are replicated to the bands of every slack value.
    """
    bit_masks = [1 << bit for bit in range(64 - CODE_BITS)]
    masks_by_slack = F.lit(
        [
            [sum(bit_masks[band::n]) for band in range(n)]
            for n in range(1, max_distance + 2)
        ]
    )
    masks = F.when(F.col("home"), F.flatten(masks_by_slack)).otherwise(
        F.get(masks_by_slack, "slack")
    )
    replicated = join_lookup(members, skewed_buckets, "cell", "inner").withColumn(
        "mask", F.explode(masks)
    )
    band_value = F.shiftright("fingerprint", CODE_BITS).bitwiseAND(F.col("mask"))
    return _assign_sub_buckets(replicated, F.pmod(F.xxhash64(band_value), "pieces"))


def _split_skewed_buckets(
    members: DataFrame, skewed_buckets: DataFrame, num_bands: int
) -> DataFrame:
    """Split skewed buckets, replicating each member once per band of the varying bits.

    Two fingerprints that differ in fewer than ``num_bands`` bits agree on a whole band, so they
    still share a sub-bucket.
    """
    varying_bits_sql = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    band_bits_sql = (
        f"filter({varying_bits_sql}, (bit, turn) -> turn % {num_bands} = part)"
    )
    mask_sql = (
        f"aggregate({band_bits_sql}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    )
    masks = F.expr(f"transform(sequence(0, {num_bands - 1}), part -> {mask_sql})")
    skewed_members = join_lookup(
        members, skewed_buckets.withColumn("masks", masks), "cell", "inner"
    )
    band_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return _assign_sub_buckets(
        skewed_members.withColumn("mask", F.explode("masks")), band_value
    )


def _assign_sub_buckets(replicated: DataFrame, sub_bucket_key: Column) -> DataFrame:
    return replicated.select(
        F.xxhash64("cell", "mask", sub_bucket_key).alias("cell"), "fingerprint", "home"
    )


def _compare_within_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("fingerprint")
        fingerprints = bucket["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        home_indices = np.flatnonzero(bucket["home"].to_numpy())
        roots = np.arange(len(fingerprints))
        for left, right in candidate_pairs(bits, home_indices, max_distance + 1):
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            _union_components(roots, left[is_match], right[is_match])
        is_non_root = fingerprints != fingerprints[roots]
        return pa.table(
            {
                "fingerprint": fingerprints[is_non_root],
                "partner": fingerprints[roots[is_non_root]],
            }
        )

    buckets = members.select("cell", "fingerprint", "home").groupBy("cell")
    return buckets.applyInArrow(find_bucket_edges, "fingerprint long, partner long")


def candidate_pairs(
    fingerprints: np.ndarray, home_indices: np.ndarray, num_bands: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs: each home fingerprint and those that share a band with it.

    The varying bits are assigned round-robin to ``num_bands`` bands, so every pair that differs in
    fewer bits is included. This takes one sort per band, and unrelated fingerprints rarely collide.
    """
    varying_bits = int(
        np.bitwise_or.reduce(fingerprints) ^ np.bitwise_and.reduce(fingerprints)
    )
    bit_masks = [1 << bit for bit in range(64) if varying_bits >> bit & 1]
    for band in range(num_bands):
        band_values = fingerprints & np.uint64(sum(bit_masks[band::num_bands]))
        order = np.argsort(band_values)
        starts = np.searchsorted(band_values, band_values[home_indices], "left", order)
        sizes = (
            np.searchsorted(band_values, band_values[home_indices], "right", order)
            - starts
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes) // _COMPARISON_BATCH_SIZE)) + 1
        )
        for home_batch, start, size in np.split(
            np.stack([home_indices, starts, sizes]), split_points, axis=1
        ):
            offsets = np.repeat(start - (np.cumsum(size) - size), size)
            yield np.repeat(home_batch, size), order[np.arange(len(offsets)) + offsets]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of the given pairs in place, using the smallest index as the root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
