"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Nulls, empty text, ties, duplicate rows and empty
tables are handled as documented by each stage's operator. Extra columns are passed through
regardless of their names.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.functions.names import quote_identifiers
from mergeproof.llm.columns import unpack_input_columns, pack_input_columns
from mergeproof.llm.corpus import SOURCE_WEIGHTS, Corpus, training_pieces
from mergeproof.llm.line_dedup import drop_shared_lines
from mergeproof.llm.mixing import assign_cyclic_weights, mix_sources
from mergeproof.llm.packing import pack_pieces
from mergeproof.llm.quality import drop_low_quality
from mergeproof.llm.simhash import drop_near_duplicates
from mergeproof.llm.text import word_count
from mergeproof.session import build_session
from mergeproof.sources.scratch import materialize_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the static quality rules or those learned from the corpus labels.

    Documents with null or empty text are always dropped.
    """
    return drop_low_quality(docs, Corpus(spark, sf_dir).quality_rules())


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove shared lines and update ``n_chars`` for modified documents. No rows are dropped."""
    packed_df = pack_input_columns(
        docs, "text", **{name: F.col(name) for name in ("doc_id", "text", "n_chars")}
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    cleaned_df = unpack_input_columns(
        drop_shared_lines(packed_df), "text", n_chars=n_chars
    )
    return cleaned_df.select(*quote_identifiers(docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group. Blank texts form one group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ID."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count(F.col("text"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token IDs, their checksum and their sequence position.

    Each copy of a document is packed independently. Null text is treated as empty.
    """
    return pack_pieces(training_pieces(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is materialized before the next stage starts and deleted once that stage
    finishes, so scratch storage only holds the current stage's input and output.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(Corpus(spark, sf_dir).table("documents"), steps)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Pack a corpus into training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
