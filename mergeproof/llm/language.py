"""Bayesian language identification from a page's text, declared language and URL.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | URL)

Each text first casts a soft vote based only on its likelihood. Votes are aggregated by host,
domain, TLD and declared language to estimate the other two terms. Priors are smoothed
hierarchically: a host towards its domain, a domain towards its TLD, and a TLD towards its country's
language and the corpus distribution. Each level excludes the votes of the level below, so a page
is not used as evidence for itself.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeproof.functions.names import column
from mergeproof.llm.columns import unpack_input_columns, pack_input_columns
from mergeproof.llm.language_model import LanguageModel
from mergeproof.llm.markup import extract_declared_language, extract_visible_text
from mergeproof.llm.urls import normalize_host, extract_host
from mergeproof.operators.joins import join_lookup
from mergeproof.sources.scratch import materialize

UNDETERMINED = "und"
# Smoothing strength: the pseudo-count that a level's prior adds to its observed votes.
PRIOR_VOTES = 5.0
# Assumed accuracy of a declared language or country-code TLD before any votes are observed.
_TRUST = 0.8

# Country-code TLDs, keyed by the language that most of their sites use.
_COUNTRY_TLDS_BY_LANGUAGE = {
    "ar": "ae eg sa",
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
# Two-level public suffixes under which domains are registered, such as co.uk.
_TWO_LEVEL_SUFFIX = r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}\z"


def identify_page_languages(
    pages: DataFrame,
    model: LanguageModel,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Identify the languages of raw pages as in ``identify_languages``, dropping the HTML column."""
    html = column(html_column)
    packed = pack_input_columns(
        pages,
        html_column,
        text=extract_visible_text(html),
        declared=extract_declared_language(html),
        url=column(url_column),
    )
    return _predict_languages(packed, model)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    url_column: str | None = None,
    declared_column: str | None = None,
) -> DataFrame:
    """Add ``language``, ``confidence`` and ``text_language`` to ``docs`` and drop the text column.

    ``confidence`` is the posterior of ``language``, and ``text_language`` is the text-only
    prediction. Missing evidence is ignored: text that is null or has no letters, a URL without a
    host, or a declared language unknown to the model. With no evidence at all, or an empty model,
    the language is ``und`` and the confidence is 0. Ties are broken alphabetically. Each input row,
    including duplicates, produces one output row and one vote.
    """
    url, declared = (
        column(name) if name else F.lit(None).cast("string")
        for name in (url_column, declared_column)
    )
    packed = pack_input_columns(
        docs, text_column, text=column(text_column), declared=declared, url=url
    )
    return _predict_languages(packed, model)


def _predict_languages(df: DataFrame, model: LanguageModel) -> DataFrame:
    languages = list(model.languages)
    undetermined = F.lit(UNDETERMINED)
    if not languages:
        return unpack_input_columns(
            df, language=undetermined, confidence=F.lit(0.0), text_language=undetermined
        )
    declared = F.lower("declared")
    evidence = {
        "likelihood": model.log_likelihoods(df.sparkSession, F.col("text")),
        "declared": F.when(declared.isin(languages), declared),
        "host": normalize_host(extract_host(F.col("url"))),
    }
    scored = materialize(df.withColumns(evidence).drop("text", "url"))
    has_text = F.array_min("likelihood") < 0
    zero_votes = F.array_repeat(F.lit(0.0), len(languages))
    with_votes = _with_softmax(scored, F.col("likelihood"), "votes")
    with_votes = with_votes.withColumn(
        "votes", F.when(has_text, F.col("votes")).otherwise(zero_votes)
    )

    votes_by_declared = dict(
        _sum_votes(with_votes, len(languages), "declared").collect()
    )
    corpus_prior = [
        1 + sum(votes[i] for votes in votes_by_declared.values())
        for i in range(len(languages))
    ]
    corpus_prior = [votes / sum(corpus_prior) for votes in corpus_prior]
    with_priors = join_lookup(
        with_votes, _host_priors(with_votes, languages, corpus_prior), "host"
    )
    prior = F.coalesce(
        _smooth_votes("host_votes", "votes", "domain_prior"), F.lit(corpus_prior)
    )
    context_weights = F.zip_with(
        prior,
        _declaration_likelihoods(votes_by_declared, languages),
        lambda a, b: a * b,
    )
    logits = F.zip_with(
        "likelihood",
        context_weights,
        lambda log_likelihood, weight: log_likelihood + F.log(weight),
    )
    with_posterior = _with_softmax(with_priors, logits, "posterior")

    def most_likely_language(probability_column: str, has_signal: Column) -> Column:
        position = F.array_position(
            probability_column, F.array_max(probability_column)
        ).cast("int")
        return F.when(has_signal, F.element_at(F.lit(languages), position)).otherwise(
            undetermined
        )

    has_evidence = has_text | F.col("declared").isNotNull() | (F.col("host") != "")
    return unpack_input_columns(
        with_posterior,
        language=most_likely_language("posterior", has_evidence),
        confidence=F.when(has_evidence, F.round(F.array_max("posterior"), 6)).otherwise(
            0.0
        ),
        text_language=most_likely_language("votes", has_text),
    )


def _with_softmax(df: DataFrame, logits: Column, name: str) -> DataFrame:
    """Add the array column ``name`` containing the softmax of ``logits``."""

    def repeat_per_element(value: Column) -> Column:
        return F.array_repeat(value, F.size(name))

    weights = F.zip_with(
        name,
        repeat_per_element(F.array_max(name)),
        lambda x, max_logit: F.exp(x - max_logit),
    )
    total = F.aggregate(name, F.lit(0.0), lambda acc, x: acc + x)
    probabilities = F.zip_with(
        name, repeat_per_element(total), lambda x, denominator: x / denominator
    )
    return (
        df.withColumn(name, logits)
        .withColumn(name, weights)
        .withColumn(name, probabilities)
    )


def _sum_votes(df: DataFrame, num_languages: int, *group_columns: str) -> DataFrame:
    sums = [F.sum(F.col("votes")[index]) for index in range(num_languages)]
    return df.groupBy(*group_columns).agg(F.array(*sums).alias("votes"))


def _smooth_votes(
    votes_column: str, child_votes_column: str, prior: Column | str
) -> Column:
    """Subtract the child level's votes from a level's votes and add the prior's pseudo-counts."""
    other_votes = F.zip_with(
        votes_column,
        child_votes_column,
        lambda total, child: F.greatest(total - child, F.lit(0.0)),
    )
    return F.zip_with(
        other_votes, prior, lambda count, probability: count + PRIOR_VOTES * probability
    )


def _host_priors(
    df: DataFrame, languages: list[str], corpus_prior: list[float]
) -> DataFrame:
    """Return ``host_votes`` per ``host``, with a ``domain_prior`` estimated from all other hosts."""
    hosts = _sum_votes(df.filter("host <> ''"), len(languages), "host")
    three_label_domain = F.when(
        F.col("host").rlike(_TWO_LEVEL_SUFFIX), F.substring_index("host", ".", -3)
    )
    hosts = hosts.withColumn(
        "domain", F.coalesce(three_label_domain, F.substring_index("host", ".", -2))
    )
    hosts = materialize(hosts.withColumn("suffix", F.substring_index("host", ".", -1)))
    hierarchy = hosts.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = _sum_votes(hosts, len(languages), level).toDF(
            level, f"{level}_votes"
        )
        hierarchy = join_lookup(hierarchy, materialize(level_votes), level)
    prior = _country_prior(languages, corpus_prior)
    for level, child_level in (("suffix", "domain"), ("domain", "host")):
        weights = _smooth_votes(f"{level}_votes", f"{child_level}_votes", prior)
        prior = f"{level}_prior"
        hierarchy = _with_softmax(
            hierarchy, F.transform(weights, lambda weight: F.log(weight)), prior
        )
    return materialize(hierarchy.select("host", "host_votes", "domain_prior"))


def _country_prior(languages: list[str], corpus_prior: list[float]) -> Column:
    """Return the corpus prior, weighted towards the language of the country TLD in ``suffix``."""
    tld_priors = []
    for tld_language in filter(_COUNTRY_TLDS_BY_LANGUAGE.get, languages):
        prior = [
            (1 - _TRUST) * p + _TRUST * (language == tld_language)
            for language, p in zip(languages, corpus_prior)
        ]
        tld_priors.append(
            F.when(
                F.col("suffix").isin(_COUNTRY_TLDS_BY_LANGUAGE[tld_language].split()),
                F.lit(prior),
            )
        )
    return F.coalesce(*tld_priors, F.lit(corpus_prior))


def _declaration_likelihoods(
    votes_by_declared: dict[str | None, list[float]], languages: list[str]
) -> Column:
    """Return P(declared | language) for each language, given the row's ``declared`` value."""
    num_languages = len(languages)
    confusion_matrix = [
        [
            votes
            + PRIOR_VOTES
            * (_TRUST * (declared == actual) + (1 - _TRUST) / num_languages)
            for actual, votes in zip(
                languages, votes_by_declared.get(declared, [0.0] * num_languages)
            )
        ]
        for declared in languages
    ]
    totals = [sum(language_votes) for language_votes in zip(*confusion_matrix)]
    likelihoods = {
        declared: [votes / total for votes, total in zip(row, totals)]
        for declared, row in zip(languages, confusion_matrix)
    }
    likelihood_map = F.from_json(
        F.lit(json.dumps(likelihoods)), "map<string, array<double>>"
    )
    return F.coalesce(
        likelihood_map[F.col("declared")], F.array_repeat(F.lit(1.0), num_languages)
    )
