"""Tests for the Bloom filter cascade and the URL filter built on it. All URLs are fictitious."""

import pytest
from pyspark.sql import functions as F

from mergeproof.errors import RuleError
from mergeproof.llm.bloom import BloomCascade
from mergeproof.llm.queries import url_verdicts
from mergeproof.llm.queries_sql import URL_VERDICTS_SQL
from mergeproof.llm.url_filter import (
    RULE_SCHEMA,
    find_domains_with_terms,
    evaluate_urls,
)
from tests.llm.support import (
    assert_matches_duckdb,
    assert_columns_preserved,
    with_colliding_columns,
)
from tests.support import to_multiset, get_physical_plan, table

RULES = [
    ("allow", "Good.test", "/"),
    ("block", "good.test", "/private"),
    ("allow", "good.test", "/private/but public"),
    ("allow", "tie.test", "/a"),
    ("block", "tie.test", "/a"),
    ("block", "tie.test", "/a"),
    ("allow", "ok.bad.test", None),
    ("block", None, "/"),
]
VERDICTS = {
    "http://WWW.GOOD.test/x?/private": ("good.test/", "allow", None),
    "http://good.test/private/x": ("good.test/private", "block", None),
    "http://good.test/Private": ("good.test/", "allow", None),
    "http://good.test/private/but public": (
        "good.test/private/but public",
        "allow",
        None,
    ),
    "http://good.test": (None, "allow", None),
    "http://notgood.test/private": (None, "allow", None),
    "http://tie.test/ab": ("tie.test/a", "block", None),
    "http://a.b.bad.test/": (None, "block", "bad.test"),
    "http://me@bad.test.:81/": (None, "block", "bad.test"),
    "http://ok.bad.test": ("ok.bad.test", "allow", "bad.test"),
    "http://bad.test.example/": (None, "allow", None),
    "http://"
    + "a." * 50_000
    + "bad.test/"
    + "b/" * 50_000: (None, "block", "bad.test"),
    "bad.test/": (None, "allow", None),
    "": (None, "allow", None),
    None: (None, "allow", None),
}


def test_url_verdicts_matches_duckdb(spark, corpus_dir):
    assert_matches_duckdb(url_verdicts(spark, corpus_dir), corpus_dir, URL_VERDICTS_SQL)


def test_url_verdicts_plan_has_no_join_or_shuffle(spark, corpus_dir):
    plan = get_physical_plan(url_verdicts(spark, corpus_dir))
    assert "Join" not in plan and "Exchange" not in plan and "html" not in plan


def test_cascade_is_exact_with_undersized_filters(spark):
    universe_df = spark.range(6000).select(
        "id", F.concat(F.lit("kéy"), "id").alias("key")
    )
    members_df = universe_df.filter("id % 10 = 0").select("key")
    cascade = BloomCascade.build(members_df, universe_df.drop("id"), 3)
    matched_df = universe_df.filter(F.size(cascade.listed_among(F.array("key"))) == 1)
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 6000, 10))
    assert len(cascade.levels) >= 4


@pytest.mark.parametrize("cascade_keys", [3, 1000])
def test_applies_longest_matching_rule_with_blocklist_fallback(cascade_keys):
    pages_df = with_colliding_columns(
        table("url string", *[(url,) for url in VERDICTS] * 2), "Verdict"
    )
    blocklist_df = table("domain string", ("BAD.test",), ("bad.test",), (None,), ("",))
    result_df = evaluate_urls(
        pages_df, table(RULE_SCHEMA, *RULES), blocklist_df, cascade_keys=cascade_keys
    )
    expected = [(url, *verdict) for url, verdict in VERDICTS.items()] * 2
    assert to_multiset(
        result_df.select("url", "rule", "verdict", "blocked_domain")
    ) == to_multiset(expected)
    assert_columns_preserved(result_df)


def test_empty_rules_and_blocklist_allow_all_urls():
    pages_df = table("url string", ("http://a.test/b",))
    result_df = evaluate_urls(pages_df, table(RULE_SCHEMA), table("domain string"))
    assert to_multiset(result_df) == to_multiset(
        [("http://a.test/b", "a.test", "/b", None, "allow", None)]
    )


def test_unknown_verdict_raises():
    rules_df = table(RULE_SCHEMA, ("deny", "a.test", "/"))
    with pytest.raises(RuleError, match="deny"):
        evaluate_urls(table("url string"), rules_df, table("domain string"))


def test_terms_match_whole_words_in_hostname():
    urls = [
        "http://top-bets.test/",
        "http://alphabets.test/",
        "http://a.test/bets",
        None,
    ]
    domains_df = find_domains_with_terms(
        table("url string", *[(url,) for url in urls]), ["Bets"]
    )
    assert to_multiset(domains_df) == to_multiset([("top-bets.test",)])
