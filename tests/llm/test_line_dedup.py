"""Tests for cross-document line deduplication. All texts are synthetic."""

from pyspark.sql import functions as F

from mergeproof.llm.line_dedup import drop_shared_lines
from mergeproof.llm.queries import shared_lines
from mergeproof.llm.queries_sql import SHARED_LINES_SQL
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_matches_duckdb,
    assert_columns_preserved,
    with_colliding_columns,
)
from tests.support import to_multiset, get_physical_plan, table

FOOTER = "Twenty characters: é"


def test_corpus_line_dedup_matches_duckdb(spark, corpus_dir, any_size):
    result = shared_lines(spark, corpus_dir)
    assert_matches_duckdb(result, corpus_dir, SHARED_LINES_SQL)
    assert "Python" not in get_physical_plan(result)


def test_keeps_shared_line_only_in_last_document():
    docs = table(
        DOCS_SCHEMA,
        (1, f"first\n \t{FOOTER}\r\n\nlast\n{FOOTER}"),
        (2, "TWENTY CHARACTERS: é"),
        (3, f"{FOOTER}\n{FOOTER}"),
        (4, FOOTER.upper()),
    )
    assert to_multiset(drop_shared_lines(docs)) == to_multiset(
        [
            (1, "first\n\nlast", 5, 2),
            (2, "", 1, 1),
            (3, f"{FOOTER}\n{FOOTER}", 2, 0),
            (4, FOOTER.upper(), 1, 0),
        ]
    )


def test_keeps_short_lines_and_lines_shared_by_only_two_documents():
    repeated = f"{FOOTER}\n{FOOTER}"
    docs = table(
        DOCS_SCHEMA,
        *[(i, "😀" * 19) for i in range(3)],
        (4, repeated),
        (4, repeated),
        (5, repeated),
    )
    assert drop_shared_lines(docs).filter("n_dropped > 0").isEmpty()


def test_handles_null_and_duplicate_ids_and_empty_texts(any_size):
    rows = [
        (None, FOOTER),
        (1, f"a\n{FOOTER}"),
        (1, f"a\n{FOOTER}"),
        (1, "b\nc"),
        (2, FOOTER),
    ]
    docs = with_colliding_columns(
        table(DOCS_SCHEMA, *rows, (3, None), (4, "")), "N_LINES", "version"
    )
    cleaned = drop_shared_lines(docs)
    assert to_multiset(
        cleaned.select("doc_id", "text", "n_lines", "n_dropped")
    ) == to_multiset(
        [
            (None, "", 1, 1),
            (1, "a", 2, 1),
            (1, "a", 2, 1),
            (1, "b\nc", 2, 0),
            (2, FOOTER, 1, 0),
        ]
        + [(3, None, 1, 0), (4, "", 1, 0)]
    )
    assert_columns_preserved(cleaned)


def test_reassembles_text_with_many_lines(spark):
    text = F.repeat(F.concat("id", F.lit(f"\n{FOOTER}\n")), 100_000)
    docs = spark.range(3).select(F.col("id").alias("doc_id"), text.alias("text"))
    cleaned = drop_shared_lines(docs)
    assert tuple(cleaned.filter("doc_id = 1").first()) == (
        1,
        "1\n" * 100_000,
        200_001,
        100_000,
    )
