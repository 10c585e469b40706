"""Synthetic texts and shared helpers for the corpus operator tests."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import to_multiset

TABLES = ("documents", "embeddings", "labels", "pages")
DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "\n\nends with a line break, and is long enough\n",
    "no\u00a0break\u2003spaces\x1c\x85 stay inside their words",
    "ÀÉÎ İstanbul ΟΔΟΣ Kelvin\u212a e\u0301 \u0301x 😀😀 漢字 \x00 don't <|endoftext|> 12.5% ~ a~",
    "a b c a b c a b c\r\na b c a b c a b c\r\n#*$%&|<>",
]

# Names that collide with the operators' internal columns, and names that need quoting.
COLLIDING_COLUMNS = [
    "input_row",
    "_key0",
    "_share",
    "_slice",
    "count",
    "counts",
    "draw",
    "hits",
    "lines",
    "place",
    "position",
    "rank",
    "Size",
    "votes",
    "with.dot and `tick",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, twelve per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns`` to ``df``, each with its name as its value."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in [*COLLIDING_COLUMNS, *extra_columns]]
    )


def assert_columns_preserved(result_df: DataFrame) -> None:
    """Assert that ``COLLIDING_COLUMNS`` are unchanged and column names are unique, ignoring case."""
    rows = result_df.collect()
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_duckdb(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the columns, types and rows that DuckDB returns for ``sql``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert to_multiset(actual) == to_multiset(expected)
