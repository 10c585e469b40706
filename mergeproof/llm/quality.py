"""Document quality filtering with two fixed rules and a decision list learned from labels.

Evaluation takes a single pass over the texts and needs no shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from string import ascii_letters, ascii_uppercase, digits, punctuation

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mergeproof.functions.names import column
from mergeproof.llm.columns import (
    INPUT_ROW_COLUMN,
    unpack_input_columns,
    pack_input_columns,
)
from mergeproof.llm.decision_list import Rule, first_match, learn_rules
from mergeproof.llm.text import WHITE_SPACE, apply_text_udf
from mergeproof.operators.joins import join_lookup
from mergeproof.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Maximum number of labelled documents used to learn rules.
MAX_EXAMPLES = 50_000

# Byte values in each character class. Multi-byte characters are counted by their leading byte.
_UTF8_LEADING_BYTES = bytes([*range(0x80), *range(0xC0, 0x100)])
_CHARACTER_CLASSES = {
    "word_chars": _UTF8_LEADING_BYTES.translate(None, WHITE_SPACE.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_letters": ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_marks": punctuation.encode(),
}
_CHARACTER_CLASS_MASKS = np.array(
    [np.isin(range(256), list(chars)) for chars in _CHARACTER_CLASSES.values()]
)
_WORD_COUNT_COLUMNS = [
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
]
_COUNTS_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in [*_WORD_COUNT_COLUMNS, *_CHARACTER_CLASSES]
    ]
)

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
# Ratio features available to rules, as (numerator, denominator) count columns.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> list[Rule]:
    """Learn rules to reject low-quality documents (label 0) that pass the fixed rules.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash. Null labels are
    ignored, and the lowest label is used when an id has several. No rules are returned unless the
    sample contains both good and bad examples.
    """
    raw_labels = labels.select(column(id_column), column(label_column).cast("double"))
    raw_labels = raw_labels.toDF("doc_id", "label").dropna().groupBy("doc_id")
    doc_labels = materialize(raw_labels.agg((F.min("label") == 0).alias("bad")))
    id_hash = F.xxhash64("doc_id")
    # Downsample first so that the sort input scales with the sample size.
    downsampled = doc_labels.filter(
        id_hash % max(1, doc_labels.count() // (2 * max_examples)) == 0
    )
    sampled_labels = materialize(downsampled.orderBy(id_hash).limit(max_examples))
    texts = docs.select(column(id_column), column(text_column)).toDF("doc_id", "text")
    metrics_df = _with_quality_metrics(
        join_lookup(texts, sampled_labels, "doc_id", "inner"), "text"
    )
    eligible_df = metrics_df.filter("NOT base_failed").select(
        f"{INPUT_ROW_COLUMN}.doc_id", f"{INPUT_ROW_COLUMN}.bad", *FEATURES
    )
    sample = (
        eligible_df.distinct().orderBy(id_hash, *FEATURES).limit(max_examples).toArrow()
    )
    examples = {name: sample[name].to_numpy() for name in FEATURES}
    return learn_rules(examples, sample["bad"].to_numpy())


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule], text_column: str = "text"
) -> DataFrame:
    """Add ``STATISTIC_COLUMNS``, ``base_failed``, ``kept`` and the rejecting ``rule`` to ``docs``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated trigram. The fixed rules reject texts with fewer than 50
    words (including null and empty texts) or with more than half of their words repeated. Other
    texts are kept unless one of ``rules`` matches. Rows are evaluated independently, including
    duplicates.
    """
    return unpack_input_columns(
        _apply_quality_rules(docs, rules, text_column),
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "rule",
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule], text_column: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    return unpack_input_columns(
        _apply_quality_rules(docs, rules, text_column).filter("kept")
    )


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], text_column: str
) -> DataFrame:
    base_passed = ~F.col("base_failed")
    evaluated_df = _with_quality_metrics(docs, text_column).withColumn(
        "rule", F.when(base_passed, first_match(rules))
    )
    return evaluated_df.withColumn("kept", base_passed & F.col("rule").isNull())


def _with_quality_metrics(docs: DataFrame, text_column: str) -> DataFrame:
    counts = apply_text_udf(_compute_text_counts, column(text_column), _COUNTS_SCHEMA)
    counts_df = pack_input_columns(docs, counts=counts).select(
        INPUT_ROW_COLUMN, "counts.*"
    )
    ratios = {
        name: F.col(num) / F.greatest(denom, F.lit(1))
        for name, (num, denom) in FEATURES.items()
    }
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts_df.withColumns({**ratios, "base_failed": F.expr(failure_condition)})


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    word_counts = len(words), len(set(words)), _count_repeated_words(words)
    return *word_counts, len(lines), len(lines) - len(set(lines)), *char_counts.tolist()


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(trigram_counts.__getitem__, trigrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
