"""Pack document chunks into training sequences with shortest-pack-first histogram packing.

The plan is computed from the length histogram alone, and gives the number of sequences for each
pattern of lengths. Its size depends on the sequence length, not on the corpus. The n-th chunk of
a given length is then assigned to the n-th slot of that length in the plan.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.llm.columns import unpack_input_columns, pack_input_columns
from mergeproof.llm.numbering import assign_by_quota, group_sizes
from mergeproof.sources.scratch import materialize

SEQUENCE_TOKENS = 2048


class Pattern(NamedTuple):
    """A group of sequences with the same layout, given by (length, count) pairs in ``runs``."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, repeats: int, sequences: int) -> "Pattern":
        """Return a pattern for ``sequences`` sequences with ``repeats`` more chunks of ``length``.

        ``length`` must not exceed the length of the last chunk in this pattern.
        """
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return Pattern(self.tokens + length * repeats, tuple(runs.items()), sequences)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Compute patterns that exactly cover ``histogram``, a mapping of chunk length to count.

    Lengths are processed in descending order, each going into the shortest sequences with enough
    room. Chunks that don't fit start new sequences, with as many chunks per sequence as fit.
    """
    patterns, empty = [], Pattern(0, (), 0)
    for length in sorted(histogram, reverse=True):
        remaining_chunks = histogram[length]
        while remaining_chunks:
            if patterns and patterns[0].tokens + length <= capacity:
                shortest, repeats = heapq.heappop(patterns), 1
                n_sequences = min(remaining_chunks, shortest.sequences)
                if remaining_sequences := shortest.sequences - n_sequences:
                    heapq.heappush(
                        patterns, shortest._replace(sequences=remaining_sequences)
                    )
            else:
                shortest = empty
                repeats = min(remaining_chunks, capacity // length)
                n_sequences = remaining_chunks // repeats
            heapq.heappush(patterns, shortest.extended(length, repeats, n_sequences))
            remaining_chunks -= n_sequences * repeats
    return sorted(patterns, reverse=True)


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` of at most ``capacity``, as produced
    by ``tokenize_and_chunk``; other columns are passed through. Chunks of equal length are ordered
    by a hash of ``doc_id`` and ``start``, so results are deterministic. Duplicate chunks each get
    their own slot. Chunks with a null length or no tokens are dropped.
    """
    sort_hash = F.xxhash64("doc_id", "start")
    rows = materialize(
        pack_input_columns(
            chunks.filter("length > 0"), length=F.col("length"), draw=sort_hash
        )
    )
    rows = rows.withColumn("length", F.least("length", F.lit(capacity + 1)).cast("int"))
    histogram = group_sizes(rows, "length")
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than {capacity} tokens"
        )
    quotas = _iter_pattern_slots(shortest_pack_first(histogram, capacity))
    return unpack_input_columns(
        assign_by_quota(
            rows,
            "length",
            "draw",
            quotas,
            "first_sequence long, first_offset long, repeats int",
        ),
        sequence_id=F.expr("first_sequence + place DIV repeats"),
        offset=F.expr("first_offset + place % repeats * length"),
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build one row per ``sequence_id`` with its padded ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _iter_pattern_slots(patterns: list[Pattern]) -> Iterator[tuple]:
    """Yield (length, slot count, first sequence, first offset, slots per sequence) for each run."""
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            yield length, repeats * pattern.sequences, first_sequence, offset, repeats
            offset += length * repeats
        first_sequence += pattern.sequences
