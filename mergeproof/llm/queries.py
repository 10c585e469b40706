"""Queries that run each operator on a full corpus, given a session and an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeproof.llm import corpus
from mergeproof.llm.corpus import Corpus, training_pieces
from mergeproof.llm.language import identify_languages, identify_page_languages
from mergeproof.llm.language_model import train_language_model
from mergeproof.llm.line_dedup import drop_shared_lines
from mergeproof.llm.mixing import assign_cyclic_weights, plan_copies
from mergeproof.llm.packing import pack_pieces
from mergeproof.llm.quality import evaluate_quality
from mergeproof.llm.sharding import assign_shards
from mergeproof.llm.simhash import as_hex, simhash_groups
from mergeproof.llm.text import null_to_empty, word_count
from mergeproof.llm.top_k import quantize, top_k
from mergeproof.llm.url_filter import (
    RULE_SCHEMA,
    find_domains_with_terms,
    evaluate_urls,
)
from mergeproof.operators.grouping import union_by_name
from mergeproof.sources.literals import create_literal_df
from mergeproof.sources.scratch import materialize


def _read_document_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return Corpus(spark, input_dir).table("documents").select("doc_id", "text")


def languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify the language of every page and document. Each row has a page_id or a doc_id.

    The text model is trained on the document labels. Documents have no markup or URL, so they are
    classified by text alone, which exposes incorrect labels.
    """
    tables = Corpus(spark, input_dir)
    model = train_language_model(tables.table("documents"))
    doc_languages = identify_languages(_read_document_texts(spark, input_dir), model)
    page_languages = identify_page_languages(
        tables.table("pages").select("page_id", "url", "html"), model
    )
    combined_df = union_by_name([doc_languages, page_languages])
    return combined_df.select(
        "doc_id", "page_id", "language", "confidence", "text_language"
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash_groups(_read_document_texts(spark, input_dir))
    return groups.withColumn("fingerprint", as_hex(F.col("fingerprint")))


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    quantized = quantize(F.col("embedding"), corpus.VECTOR_SCALE).alias("embedding")
    vectors = Corpus(spark, input_dir).table("embeddings").select("vec_id", quantized)
    query_vectors = vectors.filter(F.col("vec_id") % corpus.QUERY_SAMPLE_INTERVAL == 0)
    return top_k(query_vectors, vectors, corpus.NUM_NEIGHBOURS)


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a term-based host blocklist."""
    pages = Corpus(spark, input_dir).table("pages").select("page_id", "url")
    rules = create_literal_df(spark, corpus.URL_RULES, RULE_SCHEMA)
    return evaluate_urls(
        pages, rules, find_domains_with_terms(pages, corpus.BLOCKED_TERMS)
    ).drop("url")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the size of the corpus."""
    docs = Corpus(spark, input_dir).table("documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    mix_plan = plan_copies(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, corpus.SOURCE_WEIGHTS),
        F.col("size"),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum.

    The balancing policy (``law``) is ``rows``: shard row counts differ by at most one. A document's
    shard therefore depends on the other documents, so ``grown_shard`` cannot be derived from its
    id alone and is null.
    """
    content = null_to_empty(F.col("text")).cast("binary")
    records = _read_document_texts(spark, input_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + corpus.BYTES_PER_RECORD).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(records, corpus.SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics, ``kept`` flag and any learned rule that rejects it."""
    rules = Corpus(spark, input_dir).quality_rules()
    return evaluate_quality(_read_document_texts(spark, input_dir), rules).drop("text")


def shared_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the shared lines dropped from each document and hash the remaining text."""
    cleaned = drop_shared_lines(_read_document_texts(spark, input_dir))
    digest = F.sha2(null_to_empty(F.col("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed sequences and a checksum of its token ids."""
    chunks = training_pieces(_read_document_texts(spark, input_dir), tokenizer_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


QUERIES = (
    languages,
    near_duplicates,
    nearest_vectors,
    url_verdicts,
    source_mix,
    shards,
    quality_verdicts,
    shared_lines,
    packed_pieces,
)
