"""Tests for the batch size limits that bound per-task memory use."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mergeproof.llm import tokens
from mergeproof.llm.corpus import TOKENIZER_FILENAME, training_pieces
from mergeproof.llm.quality import evaluate_quality
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, random_text
from tests.support import to_multiset, configured, table

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MB = 1024 * 1024


@pytest.mark.parametrize(
    "operator", [lambda docs: evaluate_quality(docs, []), training_pieces]
)
def test_limits_arrow_batch_size_for_long_texts(spark, operator):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    docs = spark.range(0, 1000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    with configured(spark, {BATCH_SETTING: MB}):
        spark.conf.unset(BATCH_SETTING)
        operator(docs)
        assert (
            docs.mapInArrow(get_batch_sizes, "bytes long")
            .agg(F.max("bytes"))
            .first()[0]
            < 3 * MB
        )


def test_preserves_session_batch_limit(spark):
    with configured(spark, {BATCH_SETTING: 16 * MB}):
        original_limit = spark.conf.get(BATCH_SETTING)
        evaluate_quality(table(DOCS_SCHEMA), [])
        assert spark.conf.get(BATCH_SETTING) == original_limit


def test_token_ids_are_independent_of_batch_and_sub_batch_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(tokens, "_RUN_BYTES", 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(seed, 100) for seed in range(60)],
        None,
        "",
    ]
    path = tokens.resolve_tokenizer_path(TOKENIZER_FILENAME)
    with configured(spark, {BATCH_SETTING: 2000}):
        chunks = tokens.tokenize_and_chunk(
            table(DOCS_SCHEMA, *enumerate(texts)), path, 1, 10**6, by_word=True
        )
        actual = [
            (row.doc_id, memoryview(row.ids).cast("I").tolist())
            for row in chunks.collect()
        ]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert to_multiset(actual) == to_multiset(enumerate(expected))
