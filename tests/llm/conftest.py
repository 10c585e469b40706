"""Corpus fixtures for the full-table tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, TABLES

# Synthetic URLs and vectors covering edge cases that are missing from the source tables.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "HTTP://WWW.Example.ORG/en/12?x=/es/",
    "http://example.org",
    "http://notexample.org/es/1",
    "http://org/?a://b.com/de/",
    "http://user@sub.free-bets.example.com:8080/x",
    "ftp://ÉCOLE.com/fr/é#/de/",
]
EDGE_CASE_VECTORS = [
    None,
    [None] * 64,
    [float("nan")] * 64,
    [float("inf")] * 64,
    [0.0] * 64,
    [0.0] * 64,
]


@pytest.fixture(scope="session")
def corpus_dir(data_dir: Path, tmp_path_factory) -> str:
    """Write the medium corpus plus edge-case rows in multiple row groups; return its path."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": 5000 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 3)
        ],
        "pages": [
            {"page_id": 5000 + i, "url": url} for i, url in enumerate(EDGE_CASE_URLS)
        ],
        "embeddings": [
            {"vec_id": -20 * i - 20, "embedding": v}
            for i, v in enumerate(EDGE_CASE_VECTORS)
        ],
    }
    for name in TABLES:
        source = pq.read_table(data_dir / "sf0.01" / f"{name}.parquet")
        combined = pa.concat_tables(
            [source, pa.Table.from_pylist(edge_case_rows.get(name, []), source.schema)]
        )
        pq.write_table(combined, output_dir / f"{name}.parquet", row_group_size=300)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(data_dir: Path, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
