"""Tests for held-out language accuracy and the weight of each signal. All pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from mergeproof.llm.corpus import Corpus
from mergeproof.llm.language import identify_languages, identify_page_languages
from mergeproof.llm.language_model import train_language_model
from mergeproof.llm.markup import extract_declared_language, extract_visible_text
from mergeproof.llm.queries import languages
from tests.llm.support import (
    assert_columns_preserved,
    read_rows,
    with_colliding_columns,
)
from tests.support import to_multiset, table

ENGLISH = (
    "the quick brown fox jumps over the lazy dog while the children watch with joy"
)
GERMAN = (
    "der schnelle braune fuchs springt über den faulen hund und die kinder schauen zu"
)
PAGES_SCHEMA = "name string, url string, html string"


@pytest.fixture(scope="module")
def model():
    rows = [
        (ENGLISH, "en"),
        (GERMAN, " DE"),
        (None, "fr"),
        ("text", None),
        ("12", "es"),
    ]
    return train_language_model(table("text string, lang string", *rows))


def make_page(text: str = "", declared: str = "") -> str:
    return f'<html lang="{declared}"><body><p>{text}</p></body></html>'


def identify_by_name(model, *pages: tuple) -> dict:
    return {
        row.name: row
        for row in identify_page_languages(table(PAGES_SCHEMA, *pages), model).collect()
    }


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    docs = Corpus(spark, corpus_dir).table("documents")
    trained_model = train_language_model(docs.filter("doc_id % 2 = 0"))
    predictions = identify_languages(
        docs.filter("doc_id % 2 = 1 AND lang IS NOT NULL"), trained_model
    )
    assert (
        predictions.agg(
            F.avg((F.col("lang") == F.col("language")).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_signal_fusion_outperforms_text_only_on_short_texts(spark, corpus_dir):
    docs = Corpus(spark, corpus_dir).table("documents").filter("lang IS NOT NULL")
    trained_model = train_language_model(docs.filter("doc_id % 2 = 0"))
    short_docs = docs.filter("doc_id % 2 = 1").selectExpr(
        "lang",
        "substring(text, length(text) DIV 2, 4) AS text",
        "concat('http://h', doc_id % 5, '.', md5(lang), '.com/') AS url",
        "CASE doc_id % 3 WHEN 0 THEN lang WHEN 1 THEN 'en' END AS declared",
    )
    predictions = identify_languages(
        short_docs, trained_model, url_column="url", declared_column="declared"
    )
    accuracies = predictions.selectExpr(
        "avg(int(language = lang))", "avg(int(text_language = lang))"
    )
    fused_accuracy, text_accuracy = accuracies.first()
    assert fused_accuracy > 0.95 and fused_accuracy > text_accuracy + 0.05


def test_returns_one_row_per_page_and_document(spark, corpus_dir):
    rows = languages(spark, corpus_dir).collect()
    pages = {page["page_id"]: page for page in read_rows(corpus_dir, "pages")}
    assert len(rows) == len(pages) + len(read_rows(corpus_dir, "documents"))
    html_pairs = [
        (row, pages[row.page_id])
        for row in rows
        if pages.get(row.page_id, {}).get("html")
    ]
    assert sum(
        f"/{row.language}/" in page["url"] for row, page in html_pairs
    ) > 0.97 * len(html_pairs)


def test_page_without_text_falls_back_to_host_domain_suffix_or_markup(model, any_size):
    predictions = identify_by_name(
        model,
        *[("", "http://www.mixed.com/", make_page(ENGLISH))] * 40,
        *[("", "http://de.mixed.com/", make_page(GERMAN))] * 12,
        *[("", "http://www.german.co.uk/", make_page(GERMAN))] * 12,
        ("host", "http://DE.mixed.com:80/x", make_page()),
        ("domain", "http://new.german.co.uk/", make_page()),
        ("other domain", "http://new.mixed.com/", make_page()),
        ("suffix", "http://unseen.at/", make_page()),
        ("markup", None, make_page(declared="de-CH")),
    )
    names = ["host", "domain", "other domain", "suffix", "markup"]
    assert [predictions[name].language for name in names] == [
        "de",
        "de",
        "en",
        "de",
        "de",
    ]
    assert {predictions[name].text_language for name in names} == {"und"}


def test_prior_is_smoothed_hierarchically(model):
    predictions = identify_by_name(
        model,
        *[("", "http://a.site.de/", make_page(GERMAN))] * 3,
        *[("", "http://b.site.de/", make_page(ENGLISH))] * 2,
        ("", "http://other.de/", make_page(ENGLISH)),
        ("blank", "http://a.site.de/", make_page()),
    )
    country_prior = 0.8 + 0.2 * 0.5
    suffix_prior = (0 + 5 * country_prior) / (1 + 5)
    domain_prior = (0 + 5 * suffix_prior) / (2 + 5)
    assert predictions["blank"].confidence == pytest.approx(
        (3 + 5 * domain_prior) / (3 + 5), abs=1e-5
    )


def test_unambiguous_text_outweighs_other_signals(model):
    predictions = identify_by_name(
        model,
        *[("", "http://site.de/", make_page(GERMAN, "de"))] * 30,
        ("english", "http://site.de/", make_page(ENGLISH, "de")),
        (
            "long",
            "http://site.de/",
            make_page(f"{GERMAN} " * 500 + f"{ENGLISH} " * 5000, "de"),
        ),
    )
    assert (predictions["english"].language, predictions["long"].language) == (
        "en",
        "en",
    )


def test_handles_missing_signals_ties_and_duplicate_rows(model):
    rows = [("none", None, None), ("none", "no host", make_page("123", "xx"))]
    pages = table(PAGES_SCHEMA, *[*rows, ("tie", "http://a.com", "")] * 2)
    predictions = identify_page_languages(
        with_colliding_columns(pages, "Language", "host"), model
    )
    assert model.languages == ("de", "en")
    expected = {("none", "und", 0): 4, ("tie", "de", 0.5): 2}
    assert to_multiset(predictions.select("name", "language", "confidence")) == expected
    assert_columns_preserved(predictions)


def test_text_only_input_preserves_text_column(model):
    predictions = identify_languages(table("text string", (GERMAN,)), model)
    assert to_multiset(predictions.select("text", "language")) == to_multiset(
        [(GERMAN, "de")]
    )


def test_extracts_declared_language_and_visible_text():
    cases = {
        "<HTML xml:lang='FR-ca'><script>a='</p>'</script>un<!-- x -->&amp;deux": (
            "fr",
            "un deux",
        ),
        '<meta content="de, en" http-equiv="Content-Language"><nav>top</nav>a < b': (
            "de",
            "a < b",
        ),
        '<html lang="english" data-lang="es"><p>open<style>never closed': (
            None,
            "open",
        ),
    }
    html = F.col("html")
    extracted = table("html string", *zip(cases)).select(
        extract_declared_language(html), extract_visible_text(html)
    )
    normalized = [(code, " ".join(text.split())) for code, text in extracted.collect()]
    assert normalized == list(cases.values())
