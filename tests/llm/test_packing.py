"""Lossless round-trip tests for tokenization and sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mergeproof.llm.corpus import TOKENIZER_FILENAME
from mergeproof.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from mergeproof.llm.queries import packed_pieces
from mergeproof.llm.tokens import TOKEN, tokenize_and_chunk, resolve_tokenizer_path
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    random_text,
    read_rows,
    with_colliding_columns,
)
from tests.support import to_multiset, max_partition_fraction, table

CHUNKS_SCHEMA = "doc_id long, start long, length long"


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = TOKENIZER_FILENAME
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def sequence_lengths(rows, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that its chunks are contiguous and fit within capacity."""
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    return list(token_counts.values())


def test_every_corpus_token_is_in_exactly_one_chunk(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents")
    rows = packed_pieces(spark, corpus_dir).collect()
    chunks_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        chunks_by_doc[row.doc_id].append(row)
    for doc, ids in zip(
        docs, reference_token_ids([doc["text"] for doc in docs]), strict=True
    ):
        offset = 0
        for chunk in chunks_by_doc[doc["doc_id"]]:
            checksum = zlib.crc32(
                np.array(ids[offset : offset + chunk.length], "<u4").tobytes()
            )
            assert (chunk.start, chunk.ids_crc32, chunk.doc_tokens) == (
                offset,
                checksum,
                len(ids),
            )
            offset += chunk.length
        assert offset == len(ids)
    assert np.mean(sequence_lengths(rows, 2048)) > 0.98 * 2048


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_round_trip_through_packed_sequences(name, by_word):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 20_000), "x" * 5000]
    docs = with_colliding_columns(
        table(DOCS_SCHEMA, *enumerate(texts)), "ids", "length"
    )
    chunks = tokenize_and_chunk(docs, resolve_tokenizer_path(name), 1, 64, by_word)
    actual = []
    for sequence in assemble_sequences(pack_pieces(chunks, 64), 7, 64).collect():
        *parts, padding = np.split(
            np.frombuffer(sequence.ids, TOKEN), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == [7] * (64 - sum(sequence.lengths))
        actual += [
            (doc_id, part.tolist())
            for doc_id, part in zip(sequence.doc_ids, parts, strict=True)
        ]
    encoded = enumerate(reference_token_ids(texts, name))
    expected = [
        (doc_id, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        tokenize_and_chunk(
            table(DOCS_SCHEMA),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            1,
            64,
            by_word=True,
        )


def test_packs_chunks_into_shortest_sequences_first():
    patterns = shortest_pack_first({7: 2, 6: 2, 3: 3, 1: 1}, 10)
    assert {pattern.runs: pattern.sequences for pattern in patterns} == {
        ((6, 1), (3, 1)): 2,
        ((7, 1), (3, 1)): 1,
        ((7, 1), (1, 1)): 1,
    }


def test_packing_plan_for_large_corpus_is_compact_and_covers_every_chunk():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**10 // (50 + length)) + 1 for length in range(1, 2049)
    }
    patterns = shortest_pack_first(histogram, 2048)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            sum(length * repeats for length, repeats in pattern.runs)
            == pattern.tokens
            <= 2048
        )
        packed_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * 2048


def test_packs_equal_length_chunks_together_without_partition_skew(spark):
    chunks = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit(0), F.lit(300))
    chunks = chunks.toDF("doc_id", "start", "length")
    packed = pack_pieces(chunks)
    assert sequence_lengths(packed.collect(), 2048) == [1800] * 1000
    assert max_partition_fraction(packed) < 0.3
    assert to_multiset(packed) == to_multiset(pack_pieces(chunks.repartition(3)))


def test_packs_duplicate_chunks_and_chunks_with_null_ids(any_size):
    rows = [(None, 0, 3)] * 7 + [(1, 0, 5)] * 7
    chunks = table(CHUNKS_SCHEMA, *rows, (2, 0, None), (3, 0, 0))
    packed = pack_pieces(with_colliding_columns(chunks, "OFFSET", "repeats"), 8)
    assert to_multiset(packed.select("doc_id", "start", "length")) == to_multiset(rows)
    assert sequence_lengths(packed.collect(), 8) == [8] * 7
    assert_columns_preserved(packed)


def test_rejects_chunk_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="longer than 8"):
        pack_pieces(table(CHUNKS_SCHEMA, (1, 0, 2**40)), 8)
