"""Pipeline tests that run the stages in order and check each output against its input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mergeproof.llm import queries
from mergeproof.llm.__main__ import main
from mergeproof.llm.corpus import Corpus
from mergeproof.sources.scratch import materialize
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    random_text,
    with_colliding_columns,
    split_words,
)
from tests.llm.test_packing import reference_token_ids, sequence_lengths
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.support import to_multiset, table


@pytest.fixture(scope="module")
def results(spark, corpus_dir) -> dict[str, list]:
    docs = Corpus(spark, corpus_dir).table("documents")
    schema, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, corpus_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_quality_stage_drops_rejected_documents(spark, corpus_dir, results):
    accepted_ids = (
        queries.quality_verdicts(spark, corpus_dir).filter("kept").select("doc_id")
    )
    assert to_multiset(row[:1] for row in results["quality_rules"]) == to_multiset(
        accepted_ids
    )


def test_line_dedup_removes_duplicates_without_losing_distinct_lines(results):
    def count_docs_per_line(docs: list) -> Counter:
        keys_by_doc = [
            {lowercase_ascii(line.strip(" \t\r\v\f")) for line in doc.text.split("\n")}
            for doc in docs
        ]
        return Counter(
            key for doc_keys in keys_by_doc for key in doc_keys if len(key) >= 20
        )

    before = count_docs_per_line(results["quality_rules"])
    after = count_docs_per_line(results["line_dedup"])
    assert (
        after
        == {key: count if count < 3 else 1 for key, count in before.items()}
        != before
    )
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])


def test_near_dedup_keeps_one_document_per_group(results):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text) for row in results["line_dedup"]
    }
    canonical_ids = set(reference_components(fingerprints, 3).values())
    expected = [row for row in results["line_dedup"] if row.doc_id in canonical_ids]
    assert to_multiset(results["simhash_near_dedup"]) == to_multiset(expected) and len(
        canonical_ids
    ) < len(fingerprints)


def test_mixing_resamples_documents_and_preserves_total_size(results):
    before = results["simhash_near_dedup"]
    after = results["source_mixing"]
    copies = Counter(after)
    assert {copies[row] for row in before} == {0, 1, 2, 3} and set(after) <= set(before)
    sizes = [
        sum(len(split_words(row.text)) for row in rows) for rows in (before, after)
    ]
    assert sizes[1] == pytest.approx(sizes[0], rel=0.02)


def test_every_copy_is_packed(results):
    mixed = results["source_mixing"]
    packed = results["packing"]
    total_tokens = sum(map(len, reference_token_ids([row.text for row in mixed])))
    assert sum(sequence_lengths(packed, 2048)) == total_tokens


def test_full_run_matches_staged_run_and_cleans_up_intermediates(
    spark, corpus_dir, results, scratch
):
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(
        results["packing"]
    )
    assert len(list(scratch.iterdir())) == 1


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, corpus_dir, name, stage
):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 30_000)]
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)] * 2
    rows += [(None, random_text(2, 80), "en", None, 0), (None,) * 5]
    docs = table(
        "doc_id long, text string, lang string, source string, n_chars long", *rows
    )
    docs = with_colliding_columns(
        docs, "kept", "n_dropped", "component_id", "copies", "length"
    )
    result = stage(spark, docs, corpus_dir)
    if name == "packing":
        assert result.filter("start = 0").count() == len(rows)
        return
    assert result.dtypes == docs.dtypes
    extra_cols = docs.columns[5:]
    assert {row[5:] for row in result.collect()} == {tuple(extra_cols)} and set(
        COLLIDING_COLUMNS
    ) < set(extra_cols)
    actual_ids = result.select(
        F.sort_array(F.collect_list(F.coalesce("doc_id", F.lit(-1))))
    ).first()[0]
    input_ids = sorted(-1 if row[0] is None else row[0] for row in rows)
    expected_ids_by_stage = {
        "quality_rules": [-1, 9, 9],
        "simhash_near_dedup": [-1, -1, 0, *range(3, 10)],
    }
    assert actual_ids == expected_ids_by_stage.get(name, input_ids)


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_cli_writes_query_result(spark, corpus_dir, tmp_path):
    main(["shards", "--input", corpus_dir, "--output", str(tmp_path / "out")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        queries.shards(spark, corpus_dir)
    )
