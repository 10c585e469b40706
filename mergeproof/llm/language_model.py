"""Language identification with a naive Bayes model over hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from mergeproof.functions.names import column
from mergeproof.llm.text import apply_text_udf

# These limits cap the model size at 32 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 15
_BUCKETS = 1 << _BUCKET_BITS
# Interpolation weight of the cross-language mean in each language's distribution.
_SMOOTHING = 0.05
_NGRAM_SIZE = 3
_CHUNK_BYTES = 1 << 15
# Lowercases A-Z and maps non-letter ASCII characters to spaces.
_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and a matrix of log probabilities by trigram bucket and language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return an array of per-language log-likelihoods, all 0 if the text has no letters.

        Each byte appears in three trigrams, so the sums are divided by three.
        """
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_probabilities)

        def score(content: bytes) -> list[float]:
            total = np.zeros(broadcast_log_probs.value.shape[1])
            for buckets in _iter_trigram_buckets(content):
                total += np.ones(
                    len(buckets), np.float32
                ) @ broadcast_log_probs.value.take(buckets, axis=0)
            return (total / _NGRAM_SIZE).tolist()

        return apply_text_udf(score, text, ArrayType(DoubleType()))


def train_language_model(
    docs: DataFrame, text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Train a model on the per-language trigram counts of ``docs``.

    Rows missing a text or a language are ignored. Counts are pre-aggregated within each task, so
    only model-sized tables are shuffled.
    """
    language = F.lower(F.trim(column(language_column))).alias("language")
    labelled = docs.select(language, column(text_column).cast("binary").alias("text"))
    labelled = labelled.filter("language <> ''")
    if labelled.select("language").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{language_column} names more than {MAX_LANGUAGES} languages")
    partial_counts = labelled.dropna().mapInArrow(
        _count_trigrams, "language string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = pc.unique(totals["language"]).sort()
    counts = np.zeros((_BUCKETS, len(languages)))
    language_indices = pc.index_in(totals["language"], languages).to_numpy()
    counts[totals["bucket"].to_numpy(), language_indices] = totals["n"].to_numpy()
    probs = counts / counts.sum(axis=0)
    pooled_probs = (probs.sum(axis=1, keepdims=True) + 1 / _BUCKETS) / (
        len(languages) + 1
    )
    smoothed_probs = (1 - _SMOOTHING) * probs + _SMOOTHING * pooled_probs
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed_probs).astype(np.float32)
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for language, text in zip(
            batch["language"].to_pylist(), batch["text"], strict=True
        ):
            for buckets in _iter_trigram_buckets(text.as_py()):
                np.add.at(counts[language], buckets, 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"language": labels, "bucket": buckets, "n": bucket_counts[buckets]}
        )


def _iter_trigram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all trigrams centred on a letter byte, one chunk at a time."""
    letters = np.frombuffer(
        b" %b " % text.translate(_LETTER_TRANSLATION_TABLE), np.uint8
    )
    for start in range(0, len(text), _CHUNK_BYTES):
        chunk = letters[start : start + _CHUNK_BYTES + _NGRAM_SIZE - 1].astype(
            np.uint32
        )
        trigrams = (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:])[
            chunk[1:-1] != ord(" ")
        ]
        # Multiplicative hashing; the multiplier is about 2^32 divided by the golden ratio.
        yield trigrams * np.uint32(2654435761) >> (32 - _BUCKET_BITS)
