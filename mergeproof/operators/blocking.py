"""Fuzzy matching between two tables, using blocking to avoid a cross join.

Records are assigned blocking keys so that similar records share a block. Blocks within the pair
limit are joined. Oversized blocks are split repeatedly rather than truncated, so a name or date
shared by a third of all records takes more iterations but loses no matches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.names import Names, quote_identifiers, as_list, column
from mergeproof.operators.grouping import union_by_name, count_by_key
from mergeproof.operators.joins import join_many, keep_matching, measured
from mergeproof.settings import BLOCK_PAIRS
from mergeproof.sources.scratch import materialize

BlockSplitter = Callable[[DataFrame], DataFrame]


def _pair_in_blocks(
    left: DataFrame,
    right: DataFrame,
    split_left: BlockSplitter,
    split_right: BlockSplitter,
) -> DataFrame:
    """Return candidate pairs of ``item`` values that share a final block, as ``left, right``.

    Both inputs have the columns ``item``, ``block`` and ``settled``. Oversized blocks are refined
    by each side's split function, which must eventually stop producing sub-blocks. All pairs in a
    ``settled`` block are known to match, so it is joined regardless of size.
    """
    max_pairs = BLOCK_PAIRS.of(left)
    pairs = []
    while True:
        block_sizes = count_by_key("block", lefts=left, rights=right).filter(
            "lefts > 0 AND rights > 0"
        )
        shared_blocks = materialize(
            block_sizes.selectExpr(
                "block", f"double(lefts) * rights > {max_pairs} crowded"
            )
        )
        small_blocks, oversized_blocks = shared_blocks.filter(
            "NOT crowded"
        ), shared_blocks.filter("crowded")
        pairs.append(
            _join_on_block(
                *[keep_matching(side, small_blocks, "block") for side in (left, right)]
            )
        )
        if oversized_blocks.isEmpty():
            return union_by_name(pairs)
        oversized_blocks = measured(oversized_blocks)
        left = materialize(keep_matching(left, oversized_blocks, "block").distinct())
        right = materialize(keep_matching(right, oversized_blocks, "block").distinct())
        if not left.filter("settled").isEmpty():
            pairs.append(
                _join_on_block(
                    left.filter("settled"), right.filter("settled"), join_many
                )
            )
        left = split_left(left.filter("NOT settled"))
        right = split_right(right.filter("NOT settled"))


def _join_on_block(
    left: DataFrame, right: DataFrame, join_fn: Callable | None = None
) -> DataFrame:
    left_items = left.selectExpr("block", "item AS left")
    right_items = right.selectExpr("block", "item AS right")
    return (
        join_fn(left_items, right_items, "block")
        if join_fn
        else left_items.join(right_items, "block")
    ).drop("block")


def find_similar_texts(
    left: DataFrame, right: DataFrame, on: Names, text_col: str, max_edits: int
) -> DataFrame:
    """Find text pairs with equal, non-null ``on`` values and an edit distance up to ``max_edits``.

    Returns ``on``, ``left_text``, ``right_text`` and ``distance``, one row per pair. The initial
    blocking key is ``on``. If a text is split into ``max_edits + 1`` segments, at least one must
    appear unchanged at nearly the same position in any match (Li et al., "Pass-Join", 2011), so
    segments are used to split oversized blocks. Removing the shared segment preserves the edit
    distance, so the remainders can be split the same way.
    """

    def assign_initial_blocks(df: DataFrame) -> DataFrame:
        texts = df.select(
            *quote_identifiers(on), column(text_col).alias("_text")
        ).dropna()
        block_sql = f"xxhash64({', '.join(quote_identifiers(on))}) AS block"
        return texts.selectExpr(
            "struct(*) AS item", block_sql, "_text AS rest", "FALSE AS settled"
        )

    def split_by_segments(df: DataFrame) -> DataFrame:
        return _refine_blocks(
            df, [(0, segment, 0) for segment in range(max_edits + 1)], max_edits
        )

    def split_by_alignments(df: DataFrame) -> DataFrame:
        return _refine_blocks(df, _segment_alignments(max_edits), max_edits)

    pairs = _pair_in_blocks(
        assign_initial_blocks(left),
        assign_initial_blocks(right),
        split_by_segments,
        split_by_alignments,
    )
    for name in as_list(on):
        pairs = pairs.filter(F.col("left")[name] == F.col("right")[name])
    scored_pairs = pairs.select(
        *[F.col("left")[name].alias(name) for name in as_list(on)],
        F.col("left._text").alias("left_text"),
        F.col("right._text").alias("right_text"),
        F.levenshtein("left._text", "right._text", max_edits).alias("distance"),
    )
    return scored_pairs.filter("distance >= 0").distinct()


def _segment_alignments(max_edits: int) -> list[tuple[int, int, int]]:
    """List each ``(length_diff, segment, shift)`` alignment with a text ``length_diff`` longer.

    It is sufficient to find the segment that is preceded by as many edits as segments.
    """
    offsets = range(-max_edits, max_edits + 1)
    return [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(max_edits + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_edits - segment
    ]


def _refine_blocks(
    df: DataFrame, alignments: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """For each alignment, remove one segment from ``rest`` and hash it into a sub-block key."""
    num_segments = max_edits + 1
    alignments_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    exploded = df.selectExpr(
        "*", f"inline(array({alignments_sql})) AS (growth, piece, shift)"
    )
    with_bounds = exploded.selectExpr(
        "*",
        "length(rest) - growth AS span",
        f"CAST(span * piece DIV {num_segments} AS INT) + shift AS start",
        f"CAST(span * (piece + 1) DIV {num_segments} AS INT) + shift AS stop",
    )
    return with_bounds.filter(
        "span >= 0 AND start >= 0 AND stop <= length(rest)"
    ).selectExpr(
        "item",
        "xxhash64(block, span, piece, substring(rest, start + 1, stop - start)) AS block",
        "concat(left(rest, start), substring(rest, stop + 1)) AS rest",
        f"span <= {max_edits} AS settled",
    )
