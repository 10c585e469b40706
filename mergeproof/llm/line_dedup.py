"""Deduplicate boilerplate lines across documents, such as menus, footers and disclaimers.

Only 128-bit line hashes are counted and shuffled. Texts are joined only to the table of positions
to drop, and aren't shuffled at all as long as that table is small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.names import column
from mergeproof.llm.columns import (
    INPUT_ROW_COLUMN,
    null_safe_join_key,
    unpack_input_columns,
    pack_input_columns,
)
from mergeproof.llm.text import WHITE_SPACE, lower_ascii, null_to_empty
from mergeproof.operators.joins import join_lookup
from mergeproof.sources.scratch import materialize

MIN_LENGTH = 20
MIN_DOCUMENTS = 3


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove shared lines from each text, and add ``n_lines`` and ``n_dropped`` columns.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least
    ``min_length`` characters that appears in ``min_documents`` or more documents is kept only in
    the one with the largest id. All other lines keep their content and order.

    No rows are dropped, even if their text becomes empty. A null or empty text counts as one empty
    line and is returned unchanged. Rows that share an id count as one document, as do all rows
    with a null id, which sorts before any other id.
    """
    text = column(text_column)
    doc_key = null_safe_join_key(column(id_column))
    # The text hash distinguishes different rows with the same id.
    version_key = null_safe_join_key(doc_key, F.xxhash64(text))
    line_hashes = materialize(_hash_lines(docs, text, version_key, min_length))
    drop_positions = materialize(_positions_to_drop(line_hashes, min_documents))
    joined = join_lookup(
        pack_input_columns(docs, version=version_key), drop_positions, "version"
    )

    original_text = F.col(INPUT_ROW_COLUMN)[text_column]
    with_lines = joined.withColumn("lines", F.split(null_to_empty(original_text), "\n"))
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "positions"
    )
    deduped_text = F.array_join(
        F.transform(keep_positions, lambda pos: F.get("lines", pos)), "\n"
    )
    return unpack_input_columns(
        with_lines,
        **{text_column: F.coalesce(deduped_text, original_text)},
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.array_size("positions"), F.lit(0)).cast("long"),
    )


def _hash_lines(
    docs: DataFrame, text: Column, version_key: Column, min_length: int
) -> DataFrame:
    texts = docs.select(version_key.alias("version"), null_to_empty(text).alias("text"))
    lines = texts.select(
        "version", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    candidates = trimmed.filter(F.length("line") >= min_length)
    normalized = candidates.withColumn("line", lower_ascii(F.col("line")))
    hash_columns = [
        F.xxhash64(F.lit(half), "line").alias(half) for half in ("high", "low")
    ]
    return normalized.select("version", "position", *hash_columns)


def _positions_to_drop(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return the line ``positions`` to drop for each affected ``version``.

    The distinct count deduplicates (line, document) pairs and then aggregates partially within
    each task, so even a line that appears in every document does not cause skew.
    """
    occurrences = line_hashes.withColumn("document", F.col("version.part0"))
    doc_counts = occurrences.groupBy("high", "low").agg(
        F.count_distinct("document").alias("holders"),
        F.max("document.part0").alias("keeper"),
    )
    shared_lines = materialize(
        doc_counts.filter(F.col("holders") >= min_documents).drop("holders")
    )
    matched = join_lookup(occurrences, shared_lines, ["high", "low"], "inner")
    duplicates = matched.filter(~F.col("document.part0").eqNullSafe(F.col("keeper")))
    return duplicates.groupBy("version").agg(
        F.collect_set("position").alias("positions")
    )
