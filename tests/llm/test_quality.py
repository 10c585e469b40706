"""Tests for text statistics against a brute-force reference and learned rules on held-out examples."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from mergeproof.llm.corpus import Corpus
from mergeproof.llm.decision_list import Condition, Rule, first_match, learn_rules
from mergeproof.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from mergeproof.llm.queries import quality_verdicts
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    random_text,
    read_rows,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset, get_physical_plan, table

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_corpus_statistics_match_brute_force(spark, corpus_dir):
    expected = [
        (d["doc_id"], *reference_statistics(d["text"]))
        for d in read_rows(corpus_dir, "documents")
    ]
    rows = quality_verdicts(spark, corpus_dir).collect()
    assert to_multiset(row[:7] for row in rows) == to_multiset(expected)
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in rows)


def test_learned_rules_generalize_to_held_out_documents(spark, large_exports):
    corpus = Corpus(spark, large_exports)
    docs = corpus.table("documents")
    labels = corpus.table("labels")
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"), max_examples=900)
    evaluated = evaluate_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    base_passed_by_label = evaluated.filter("NOT base_failed").groupBy("quality")
    retention_rates = dict(
        base_passed_by_label.agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_labels_determine_which_documents_are_rejected(any_size):
    texts = [
        (i, random_text(i, 60).upper() if i % 2 else random_text(i, 60))
        for i in range(40)
    ]
    docs = table(DOCS_SCHEMA, *texts, (None, None))
    for positive_parity in (0, 1):
        labels = [(i, int(i % 2 == positive_parity)) for i in range(30)] * 2 + [
            (None, 0),
            (positive_parity, None),
        ]
        filtered = drop_low_quality(
            docs, learn_quality_rules(docs, table(LABELS_SCHEMA, *labels))
        )
        assert sorted(row.doc_id for row in filtered.collect()) == list(
            range(positive_parity, 40, 2)
        )


def test_single_class_labels_produce_no_rules():
    docs = table(DOCS_SCHEMA, *[(i, random_text(i, 60)) for i in range(10)])
    assert (
        learn_quality_rules(docs, table(LABELS_SCHEMA, *[(i, 0) for i in range(10)]))
        == []
    )


def test_learns_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(8000) for name in "abcd"}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.5) | (
        features["c"] > 0.95
    )
    rules = learn_rules(features, true_labels ^ (rng.random(8000) < 0.02))
    actual = [
        {
            (condition.feature, condition.above, round(condition.threshold * 20) / 20)
            for condition in rule.conditions
        }
        for rule in rules
    ]
    assert sorted(actual, key=len) == [
        {("c", True, 0.95)},
        {("a", True, 0.7), ("b", False, 0.5)},
    ]


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(1)
    assert (
        learn_rules({name: rng.random(5000) for name in "abcd"}, rng.random(5000) < 0.1)
        == []
    )


def test_reports_first_matching_rule():
    conjunction = Rule((Condition("a", True, 1), Condition("b", False, 0)))
    df = table("a double, b double", (2.0, 0.0), (2.0, 1.0), (0.0, 0.0), (None, 0.0))
    matches = df.select(first_match([conjunction, Rule((Condition("a", True, 0),))]))
    assert [row[0] for row in matches.collect()] == [
        "a > 1 AND b <= 0",
        "a > 0",
        None,
        None,
    ]


def test_base_rules_handle_boundary_values_and_long_text():
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    texts = [
        random_text(3, 49),
        random_text(3, 50),
        half_repeated,
        f"{half_repeated} {random_text(1, 3)}",
    ]
    texts += [random_text(4, 100_000) + "\n" + random_text(4, 24)] * 2
    evaluated = evaluate_quality(
        with_colliding_columns(table(DOCS_SCHEMA, *enumerate(texts)), "KEPT"), []
    )
    rows = evaluated.collect()
    assert [row.kept for row in rows] == [False, True, True, False, True, True]
    assert (rows[-1].n_words, rows[-1].n_dup_lines, rows[-1].n_repeat_words) == (
        100_024,
        2,
        48,
    )
    assert_columns_preserved(evaluated)


def test_filtering_computes_statistics_once_without_shuffle(spark, corpus_dir):
    corpus = Corpus(spark, corpus_dir)
    plan = get_physical_plan(
        drop_low_quality(corpus.table("documents"), corpus.quality_rules())
    )
    assert plan.count("measure_texts") == 1 and "Exchange" not in plan
