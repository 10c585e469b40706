"""Detect each file's licence from its own notice, falling back to the nearest licence file.

Passages are matched against templates by the cosine similarity of their sparse TF-IDF vectors.
A passage is pruned only when an upper bound proves it cannot reach the threshold, and files with
identical candidate passages are scored once. Only the templates are broadcast; texts are read
once, and only the candidate passages are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mergeproof.functions.names import column
from mergeproof.llm.columns import unpack_input_columns, pack_input_columns
from mergeproof.llm.license_templates import (
    COMMON_TERMS,
    ALL_RIGHTS_RESERVED,
    standard_templates,
)
from mergeproof.operators.joins import join_lookup
from mergeproof.sources.literals import create_literal_df
from mergeproof.sources.scratch import materialize

MIN_SIMILARITY = 0.75
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(lesser|md|rst|txt))?\z"
)
_SENTENCE_END = r"\n|(?<=[.!?])[ \t]+(?=\p{Lu})"
# A line with no letters or digits ends a paragraph, even inside a comment block.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
# Matches a word, or a version number without its leading "v" and trailing ".0".
_TERM_PATTERN = r"(\p{L}+?(?=v\d)|(?!v\d)\p{L}++|(?<!\d\.)\d++(?:\.[1-9]\d*+)?)"
# A licence's clauses may span up to this many consecutive paragraphs.
_MAX_PASSAGE_PARAGRAPHS = 4
# Some licences contain others, so favour longer templates by this weight times ln(term count).
_LENGTH_BONUS = 0.1


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Add ``license``, ``similarity`` and ``inherited_from`` to ``files``, and drop the text.

    ``templates`` holds (licence, text) pairs. Each file gets the licence of its best match that
    reaches ``min_similarity``. Any licence grant takes precedence over "all rights reserved", near
    ties favour the longer template, and exact ties are broken alphabetically. A file with no match
    inherits from the licence file in the nearest enclosing directory, whose path is recorded in
    ``inherited_from``. If there is none, all three columns are null.

    A passage that shares only ``COMMON_TERMS`` with a template, such as "a = 0" or the German
    "Mit.", does not match unless it is the entire text of a licence file.

    An unmatched licence file yields ``NOASSERTION``, so that a licence from a parent directory is
    not inherited by mistake. If a directory has several licence files, the best match is used. A
    null or empty text has no notice, and a null path has no directory. Each input row produces one
    output row, including duplicates.
    """
    templates = standard_templates() if templates is None else templates
    index, unknown_idf = _build_tfidf_index(files.sparkSession, templates)
    rows = pack_input_columns(
        files, text_column, path=column(path_column), text=column(text_column)
    )
    rows = rows.withColumn("governs", F.col("path").rlike(_LICENSE_FILE_PATTERN))
    rows = _with_passages(rows, _SimilarityBounds(index, min_similarity))
    notice_hash = F.when(F.size("passages") > 0, F.unhex(F.md5(F.to_json("passages"))))
    rows = materialize(
        rows.withColumns(
            {"notice": notice_hash, "directory": _directory(F.col("path"))}
        )
    )

    notices = rows.filter("notice IS NOT NULL").select("notice", "passages")
    distinct_notices = notices.dropDuplicates(["notice"])
    matches = materialize(
        _match_licenses(distinct_notices, index, unknown_idf, min_similarity)
    )
    scanned = join_lookup(rows.drop("passages"), matches, "notice")
    fallback = F.when(F.col("governs"), UNRECOGNIZED)
    scanned = materialize(
        scanned.withColumn("license", F.coalesce("license", fallback)).drop("notice")
    )

    with_nearest = join_lookup(
        scanned, materialize(_nearest_license_files(scanned)), "directory"
    )
    inherited = F.when(F.col("license").isNull(), F.col("nearest"))
    return unpack_input_columns(
        with_nearest,
        license=F.coalesce("license", inherited["license"]),
        similarity=F.coalesce("similarity", inherited["similarity"]),
        inherited_from=inherited["path"],
    )


def _directory(path: Column) -> Column:
    """Return the normalized parent directory with a trailing slash, or "" at the root."""
    normalized = F.regexp_replace(F.regexp_replace(path, "/+", "/"), r"^(\.?/)+", "")
    return F.left(
        normalized,
        F.length(normalized) - F.length(F.substring_index(normalized, "/", -1)),
    )


class _SimilarityBounds:
    """Prefilters that reject a passage only if it cannot reach ``min_similarity``."""

    def __init__(self, index: DataFrame, min_similarity: float):
        # Allow for similarities being rounded to six decimal places before comparison.
        self._share = max(min_similarity - 1e-6, 0) ** 2
        idf_window = Window.partitionBy("template").orderBy("idf", "term")
        cumulative_weights = index.select(
            "term", F.sum(F.col("unit") ** 2).over(idf_window)
        ).collect()
        self._known = sorted({term for term, _ in cumulative_weights})
        self._rare = sorted(
            {term for term, total in cumulative_weights if total >= self._share}
        )

    def has_rare_term(self, terms: Column) -> Column:
        """Check whether the passage contains a rare template term (prefix filtering).

        Cosine similarity is bounded by the fraction of a template's norm covered by the passage's
        terms. The most common terms cannot match on their own while that fraction is too small.
        """
        return F.exists(terms, lambda term: term.isin(self._rare))

    def is_mostly_known(self, terms: Column) -> Column:
        """Check whether enough of the passage's terms are in the template vocabulary.

        Cosine similarity is bounded by the fraction of the passage's norm that comes from known
        terms. The bound assumes the best case: known terms are equally frequent and have the same
        IDF as unknown terms, which occur once each.
        """

        def meets_threshold(known_terms: Column) -> Column:
            n_known = F.size(F.array_distinct(known_terms))
            max_squared_norm = (
                n_known * (1 + F.log(F.try_divide(F.size(known_terms), n_known))) ** 2
            )
            n_unknown = F.size(F.array_distinct(terms)) - n_known
            return max_squared_norm * (1 - self._share) >= n_unknown * self._share

        return F.exists(
            F.array(F.filter(terms, lambda term: term.isin(self._known))),
            meets_threshold,
        )


def _with_passages(rows: DataFrame, bounds: _SimilarityBounds) -> DataFrame:
    """Replace ``text`` with the candidate ``passages`` that pass the ``bounds`` prefilters.

    Candidates are sentences, sliding windows of 1 to ``_MAX_PASSAGE_PARAGRAPHS`` paragraphs, spans
    of any number of paragraphs made up mostly of template terms, and a licence file's full text.
    """

    def can_match(terms: Column) -> Column:
        return bounds.has_rare_term(terms) & bounds.is_mostly_known(terms)

    def candidate_or_null(text: Column, terms: Column) -> Column:
        # Wrap the terms in a one-element array so they are evaluated once despite repeated use.
        return F.when(F.exists(F.array(terms), can_match), text)

    def known_or_blank(paragraph: Column, terms: Column) -> Column:
        return F.when(bounds.is_mostly_known(terms), paragraph).otherwise("")

    def build_window(start: Column, length: int) -> Column:
        # A window that extends past the last paragraph has null terms, so it is dropped.
        indices = [start + offset for offset in range(length)]
        text = F.concat_ws("\n", *[F.get("paragraphs", i) for i in indices])
        return candidate_or_null(text, F.concat(*[F.get("terms", i) for i in indices]))

    def build_windows(length: int) -> Column:
        return F.transform("paragraphs", lambda _, start: build_window(start, length))

    def to_passage_struct(text: Column) -> Column:
        is_license_file = F.col("governs") & (text == F.col("text"))
        return F.struct(text.alias("text"), is_license_file.alias("is_license_file"))

    split_df = rows.withColumn("paragraphs", F.split("text", _PARAGRAPH_END))
    split_df = split_df.withColumn("terms", F.transform("paragraphs", _tokenize))
    known_spans = F.array_join(F.zip_with("paragraphs", "terms", known_or_blank), "\n")
    segments = F.concat(
        F.split("text", _SENTENCE_END), F.split(known_spans, _PARAGRAPH_END)
    )
    segments = F.transform(
        segments, lambda segment: candidate_or_null(segment, _tokenize(segment))
    )
    full_text = F.array(
        F.when(F.col("governs"), candidate_or_null(F.col("text"), F.flatten("terms")))
    )
    candidates = F.concat(
        segments, *map(build_windows, range(1, _MAX_PASSAGE_PARAGRAPHS + 1)), full_text
    )
    passages = F.transform(
        F.array_distinct(F.array_compact(candidates)), to_passage_struct
    )
    return split_df.withColumn("passages", passages).drop("text", "paragraphs", "terms")


def _tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase terms, in order, normalizing "licence" to "license"."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(_TERM_PATTERN))


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` in ``text``, by ``keys``."""
    terms = texts.select(*keys, F.explode(_tokenize(F.col("text"))).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_tfidf_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, Column]:
    """Return the templates' L2-normalized TF-IDF weights by ``term``, and the unknown-term IDF.

    Document frequency counts the licences that use a term, however many templates each one has.
    """
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    texts = create_literal_df(
        spark, template_rows, "template int, license string, text string"
    )
    n_licenses = len({name for name, _ in templates})

    def idf(doc_freq: Column) -> Column:
        return 1 + F.log((1 + n_licenses) / (1 + doc_freq))

    terms = _term_frequencies(texts, "template", "license")
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    template_window = Window.partitionBy("template")
    is_common = F.col("term").isin(*COMMON_TERMS)
    weighted = terms.withColumn("idf", idf(doc_freq)).withColumns(
        {
            "unit": weight / F.sqrt(F.sum(weight * weight).over(template_window)),
            "bonus": _LENGTH_BONUS * F.log(F.count("*").over(template_window)),
            "is_telling": ~is_common | F.bool_and(is_common).over(template_window),
        }
    )
    return materialize(weighted.drop("tf")), idf(F.lit(0))


def _match_licenses(
    notices: DataFrame, index: DataFrame, unknown_idf: Column, min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` for each ``notice`` with a match."""
    exploded = notices.select(
        "notice", F.posexplode("passages").alias("passage", "found")
    )
    passages = exploded.select("notice", "passage", "found.*")
    keys = ("notice", "passage", "is_license_file")
    idf_lookup = F.broadcast(index.select("term", "idf").distinct())
    terms = _term_frequencies(passages, *keys).join(idf_lookup, "term", "left")
    weight = F.col("tf") * F.coalesce("idf", unknown_idf)
    is_known = F.col("idf").isNotNull()
    vectors = terms.groupBy(*keys).agg(
        F.sqrt(F.sum(weight * weight)).alias("norm"),
        F.sqrt(F.sum(F.when(is_known, weight * weight))).alias("known_norm"),
        F.collect_list(
            F.when(is_known, F.struct("term", weight.alias("weight")))
        ).alias("known"),
    )
    # Cosine similarity is bounded by the fraction of the norm that comes from template terms.
    candidates = vectors.filter(
        F.round(F.col("known_norm") / F.col("norm"), 6) >= min_similarity
    )
    shared_terms = candidates.select(*keys, "norm", F.inline("known")).join(
        F.broadcast(index), "term"
    )
    cosine = F.round(F.sum(F.col("weight") * F.col("unit") / F.col("norm")), 6).alias(
        "similarity"
    )
    identifies_license = F.bool_or(
        F.col("is_telling") | F.col("is_license_file")
    ).alias("is_named")
    scores = shared_terms.groupBy(*keys, "template", "license", "bonus").agg(
        cosine, identifies_license
    )
    matches = scores.filter(
        F.col("is_named") & (F.col("similarity") >= min_similarity)
    ).groupBy("notice")
    best = _best_match(F.col("similarity") + F.col("bonus")).alias("best")
    return matches.agg(best).select("notice", "best.license", "best.similarity")


def _best_match(score: Column, *extra_columns: str) -> Column:
    """Return an aggregate expression that selects the top-ranked match as a struct."""
    sort_keys = [
        F.col("similarity").isNull().alias("is_unrecognized"),
        (F.col("license") == ALL_RIGHTS_RESERVED).alias("is_reserved"),
        (-score).alias("weakness"),
    ]
    return F.min(F.struct(*sort_keys, "license", "similarity", *extra_columns))


def _nearest_license_files(files: DataFrame) -> DataFrame:
    """Find the ``nearest`` licence file for each ``directory`` that has one in or above it."""
    license_files = files.filter("governs").groupBy(
        F.col("directory").alias("ancestor")
    )
    license_files = materialize(
        license_files.agg(_best_match(F.col("similarity"), "path").alias("file"))
    )
    path_parts = F.split("directory", "/")
    ancestors = F.transform(
        path_parts,
        lambda _, depth: F.concat_ws("/", F.slice(path_parts, 1, depth), F.lit("")),
    )
    directories = files.select("directory").dropna().distinct()
    with_ancestors = materialize(directories).withColumn(
        "ancestor", F.explode(ancestors)
    )
    candidates = join_lookup(with_ancestors, license_files, "ancestor", "inner")
    return candidates.groupBy("directory").agg(
        F.max_by("file", F.length("ancestor")).alias("nearest")
    )
