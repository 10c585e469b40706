"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first level holds the member keys. The second holds the first level's false positives, the
third holds the members that are false positives of the second, and so on until a level has no
false positives. A key is a member if it passes an odd number of levels.

See Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers"
(2017).
"""

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mergeproof.sources.scratch import materialize

# Each probe halves a level's false positive rate and costs 1.44 bits per stored key.
MAX_PROBES = 32
_LATER_LEVEL_PROBES = 8
_SPARK_HASH_SEED = 42
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters, each broadcast as its probe count and bit array."""

    levels: tuple[Broadcast, ...] = ()

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, num_probes: int
    ) -> "BloomCascade":
        """Build a cascade for the distinct strings in ``members.key``, exact over ``universe.key``.

        The universe is scanned once. Only keys that pass the first level, which uses ``num_probes``
        probes, are shuffled, and only each level's bit array is collected to the driver.
        """
        level_keys = materialize(members)
        cascade = cls()._extended(level_keys, num_probes)
        false_positives = materialize(
            cascade._survivors(universe).distinct().subtract(level_keys)
        )
        while not false_positives.isEmpty():
            cascade = cascade._extended(
                false_positives, min(num_probes, _LATER_LEVEL_PROBES)
            )
            level_keys, false_positives = false_positives, materialize(
                cascade._survivors(level_keys)
            )
        return cascade

    def listed_among(self, keys: Column) -> Column:
        """Filter an array of keys to those that are members."""
        members_or_null = F.zip_with(
            keys, self._depths(keys), lambda key, depth: F.when(depth % 2 == 1, key)
        )
        return F.array_compact(members_or_null)

    def _survivors(self, keys: DataFrame) -> DataFrame:
        return keys.filter(self._depths(F.array("key"))[0] == len(self.levels))

    def _extended(self, keys: DataFrame, num_probes: int) -> "BloomCascade":
        """Return a new cascade with an additional level that holds ``keys``."""
        words = np.zeros(
            math.ceil(keys.count() * num_probes / math.log(2) / 64) + 1, np.int64
        )
        digest = F.xxhash64(F.concat(F.lit(_salt(len(self.levels))), "key"))
        start = F.shiftrightunsigned("digest", 32)
        stride = F.col("digest").bitwiseAND(_LOW_32_BITS_MASK)
        bit_positions = keys.select(digest.alias("digest")).select(
            F.explode(
                F.array(*[start + probe * stride for probe in range(num_probes)])
            ).alias("bit")
        )
        bit_positions = bit_positions.select(
            (F.col("bit") % _num_bits(words)).alias("bit")
        )
        word_mask = F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT))) AS ones")
        nonzero_words = (
            bit_positions.groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(word_mask)
            .toArrow()
        )
        words[nonzero_words["word"].to_numpy()] = nonzero_words["ones"].to_numpy()
        level = keys.sparkSession.sparkContext.broadcast(
            (num_probes, words.view(np.uint64))
        )
        return BloomCascade((*self.levels, level))

    def _depths(self, keys: Column) -> Column:
        """Return the number of consecutive levels that each key in an array passes."""
        levels = self.levels

        @F.arrow_udf("array<int>")
        def probe_cascade(key_arrays: pa.Array) -> pa.Array:
            encoded_keys = pc.dictionary_encode(key_arrays.flatten())
            depths = _compute_cascade_depths(
                [level.value for level in levels], encoded_keys.dictionary.to_pylist()
            )
            offsets = pc.subtract(key_arrays.offsets, key_arrays.offsets[0])
            return pa.ListArray.from_arrays(
                offsets, depths[encoded_keys.indices.to_numpy()]
            )

        return probe_cascade.asNondeterministic()(keys.cast("array<binary>"))


def first_level_probe_count(num_members: int, universe_size: int) -> int:
    """Return the probe count that gives the first level about one false positive per member."""
    return min(
        MAX_PROBES,
        max(1, round(math.log2(max(universe_size, 1) / max(num_members, 1)))),
    )


def _salt(level: int) -> str:
    """Return a per-level hash salt, so keys that collide in one level are separated in another."""
    return f"{level}:"


def _num_bits(words: np.ndarray) -> int:
    """Return the number of usable bits, which is odd so that even strides can reach all of them."""
    return 64 * len(words) - 1


def _compute_cascade_depths(
    levels: list[tuple[int, np.ndarray]], keys: list[bytes]
) -> np.ndarray:
    depths, active_indices = np.zeros(len(keys), np.int32), np.arange(len(keys))
    for level, (num_probes, words) in enumerate(levels):
        salt = _salt(level).encode()
        salted_keys = [salt + keys[index] for index in active_indices]
        digests = np.fromiter(
            map(xxh64_intdigest, salted_keys, repeat(_SPARK_HASH_SEED)), np.uint64
        )
        for probe in range(num_probes):
            bit_positions = (
                (digests >> 32) + probe * (digests & _LOW_32_BITS_MASK)
            ) % _num_bits(words)
            is_set = (words[bit_positions >> 6] >> (bit_positions & 63)) & 1 == 1
            active_indices, digests = active_indices[is_set], digests[is_set]
        depths[active_indices] += 1
    return depths
