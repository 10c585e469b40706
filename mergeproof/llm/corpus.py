"""Corpus input tables and the settings used to prepare them for training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mergeproof.llm.decision_list import Rule
from mergeproof.llm.packing import SEQUENCE_TOKENS
from mergeproof.llm.quality import learn_quality_rules
from mergeproof.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from mergeproof.llm.url_filter import ALLOW, BLOCK

# Weights assigned to the sources in round-robin order.
SOURCE_WEIGHTS = (5, 2, 1)

SHARDS = 24
# Storage overhead per document, in addition to its text.
BYTES_PER_RECORD = 8

TOKENIZER_FILENAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Nearest-neighbour search: one in every QUERY_SAMPLE_INTERVAL vectors is a query for
# NUM_NEIGHBOURS neighbours, with a quantization step of 1 / VECTOR_SCALE.
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
VECTOR_SCALE = 64

# Each rule is (action, host, path prefix).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
# A host is blocklisted if its name contains one of these words.
BLOCKED_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "xxx",
)


@dataclass(frozen=True)
class Corpus:
    """A folder with the tables ``documents``, ``labels``, ``pages`` and ``embeddings``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named table from Parquet."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def quality_rules(self) -> list[Rule]:
        """Learn a decision list of quality rules from the labelled documents."""
        return learn_quality_rules(self.table("documents"), self.table("labels"))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and split the token ids into chunks no longer than one sequence."""
    path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    return tokenize_and_chunk(
        docs, path, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
