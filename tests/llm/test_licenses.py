"""Tests for license detection and inheritance. All files, notices and copyright holders are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mergeproof.llm.corpus import Corpus
from mergeproof.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from mergeproof.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.support import (
    assert_columns_preserved,
    random_text,
    read_rows,
    with_colliding_columns,
)
from tests.support import to_multiset, get_physical_plan, table

FILES_SCHEMA = "path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."

GNU_HEADER = """/*
 * Copyright (C) 2020 Nobody
 *
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */
int main() { return 0; }"""

BSD_HEADER = """# Copyright 2020 Nobody. All rights reserved.
#
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# * Redistributions of source code must retain the above copyright notice,
#   this list of conditions and the following disclaimer.
#
# * Redistributions in binary form must reproduce the above copyright notice,
#   this list of conditions and the following disclaimer in the documentation
#   and/or other materials provided with the distribution.
#
"""
THIRD_CLAUSE = """# * Neither the name of the copyright holder nor the names of its contributors
#   may be used to endorse or promote products derived from this software
#   without specific prior written permission.
"""


def get_licenses(texts) -> list[str | None]:
    scanned = scan_licenses(
        table(FILES_SCHEMA, *[(f"{i:04}", text) for i, text in enumerate(texts)])
    )
    return [row.license for row in scanned.orderBy("path").collect()]


def test_detects_corpus_notices_without_false_positives(spark, corpus_dir):
    notices = {
        MIT: "MIT",
        APACHE: "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    docs = (
        Corpus(spark, corpus_dir).table("documents").withColumn("path", F.col("source"))
    )
    scanned = scan_licenses(docs)
    actual = dict(scanned.select("doc_id", "license").collect())
    for doc in read_rows(corpus_dir, "documents"):
        text = doc["text"] or ""
        if expected_licenses := [
            name for notice, name in notices.items() if notice in text
        ]:
            assert actual[doc["doc_id"]] in expected_licenses
        elif "icense" not in text and "rights" not in text:
            assert actual[doc["doc_id"]] is None
    assert "Python" not in get_physical_plan(scanned)


def test_every_template_matches_its_own_license():
    names, texts = zip(*standard_templates())
    assert get_licenses(texts) == list(names)


def test_detects_reworded_and_commented_notices():
    cases = {
        GNU_HEADER: "LGPL-2.1",
        BSD_HEADER: "BSD-2-Clause",
        BSD_HEADER + THIRD_CLAUSE: "BSD-3-Clause",
        "// SPDX-License-Identifier: GPL-2.0\nint x;": "GPL-2.0",
        "This software is distributed under the MIT licence": "MIT",
        "Released under the GNU GPLv3": "GPL-3.0",
        f"Some prose. {APACHE} More prose follows here.": "Apache-2.0",
        f"{random_text(1, 30_000)}\n{MIT}\n{random_text(2, 100)}": "MIT",
        "(c) Nobody. All Rights Reserved.": ALL_RIGHTS_RESERVED,
        "She lost her driving license under the bridge.": None,
        "The MIT students were released from class without a license.": None,
    }
    assert get_licenses(cases) == list(cases.values())


def test_notice_without_keyword_overrides_directory_license():
    files = {
        ("app/LICENSE", MIT): "MIT",
        ("app/a.c", "Distributed under the GNU GPL v3"): "GPL-3.0",
        (
            "app/b.md",
            f"{random_text(1, 100)}\nCC BY-NC 4.0\n{random_text(2, 100)}",
        ): "CC-BY-NC-4.0",
        ("app/lib/COPYING", "GNU GPL v2"): "GPL-2.0",
        ("tool/LICENSE", "MIT\n"): "MIT",
    }
    actual = scan_licenses(table(FILES_SCHEMA, *files)).select(
        "path", "license", "inherited_from"
    )
    assert to_multiset(actual) == to_multiset(
        [(path, name, None) for (path, _), name in files.items()]
    )


def test_detects_bsd_third_clause_with_named_copyright_holder():
    clause = THIRD_CLAUSE.replace("copyright holder", "University")
    assert get_licenses([BSD_HEADER + clause]) == ["BSD-3-Clause"]


def test_detects_notice_spanning_many_paragraphs():
    header = BSD_HEADER + THIRD_CLAUSE
    variants = [header.replace("\n", "\n" * n) for n in (2, 5)] + [
        header.replace("*", "1.\n#\n#")
    ]
    actual = scan_licenses(
        table(FILES_SCHEMA, *[("f", f"{text}\nint x;") for text in variants])
    ).collect()
    assert [(row.license, row.similarity > 0.9) for row in actual] == [
        ("BSD-3-Clause", True)
    ] * 3


def test_common_words_alone_do_not_match_a_license():
    cases = {
        "Mit oder ohne? Mit.": None,
        "MIT!!\nAll rights reserved.": ALL_RIGHTS_RESERVED,
        "a = 0\nsizes = [\n    0,\n]": None,
        "servers:\n- apache\n- nginx": None,
        "license: mit": "MIT",
        "Apache 2.0": "Apache-2.0",
        "CC0": "CC0-1.0",
        "GPLv3": "GPL-3.0",
        "ISC": "ISC",
    }
    assert get_licenses(cases) == list(cases.values())
    assert (
        scan_licenses(table(FILES_SCHEMA, ("f", "MIT")), [("A", "MIT")]).first().license
        == "A"
    )


@pytest.mark.parametrize("least", [0.3, 0.75, 0.9, 1.0])
def test_detects_every_passage_meeting_similarity_threshold(least):
    template = "alpha alpha alpha beta beta gamma delta"
    rng = random.Random(1)
    words = [*template.split(), "one", "two", "three", "four"]
    files = [[template], ["alpha beta " * 200 + "one two three four five"]] + [
        [
            " ".join(rng.choices(words, k=rng.randint(1, 6)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(300)
    ]

    def compute_tfidf(text: str) -> dict[str, float]:
        weights = {
            term: (1 + math.log(n))
            * (1 if term in template.split() else 1 + math.log(2))
            for term, n in Counter(text.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def get_max_similarity(paragraphs: list[str], max_window: int) -> float:
        windows = [
            paragraphs[start : start + n + 1]
            for start in range(len(paragraphs))
            for n in range(max_window)
        ]
        template_vector = compute_tfidf(template)
        vectors = [compute_tfidf(" ".join(window)) for window in windows]
        cosine = max(
            sum(template_vector[term] * vector.get(term, 0) for term in template_vector)
            for vector in vectors
        )
        return cosine if round(cosine, 6) >= least else 0

    rows = [(f"{i:04}", "\n\n".join(paragraphs)) for i, paragraphs in enumerate(files)]
    actual = (
        scan_licenses(table(FILES_SCHEMA, *rows), [("A", template)], least)
        .orderBy("path")
        .collect()
    )
    for row, parts in zip(actual, files, strict=True):
        assert (
            get_max_similarity(parts, 4) - 1e-6
            <= (row.similarity or 0)
            <= get_max_similarity(parts, len(parts)) + 1e-6
        )


def test_similarity_is_cosine_of_tfidf_vectors():
    templates = [("A", "license alpha alpha common"), ("B", "license beta common")]
    text = "license license alpha other"

    def compute_tfidf(passage: str) -> dict[str, float]:
        def idf(term: str) -> float:
            return 1 + math.log(
                3 / (1 + sum(term in template.split() for _, template in templates))
            )

        counts = Counter(passage.split())
        weights = {term: (1 + math.log(n)) * idf(term) for term, n in counts.items()}
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vector = compute_tfidf(templates[0][1])
    cosine = sum(
        weight * template_vector.get(term, 0)
        for term, weight in compute_tfidf(text).items()
    )
    actual = scan_licenses(
        table(FILES_SCHEMA, ("f", text)), templates, min_similarity=0.1
    ).first()
    assert (actual.license, actual.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_files_inherit_from_nearest_license_file(any_size):
    files = {
        ("app/LICENSE", MIT): ("MIT", None),
        ("app/COPYING", "Do as you like."): (UNRECOGNIZED, None),
        ("app/main.c", "int x;"): ("MIT", "app/LICENSE"),
        ("/app//deep/er/x.c", None): ("MIT", "app/LICENSE"),
        ("app/own.c", GNU_HEADER): ("LGPL-2.1", None),
        ("app/vendor/licence.txt", APACHE): ("Apache-2.0", None),
        ("app/vendor/LICENSE-MIT", MIT): ("MIT", None),
        ("app/vendor/lib/y.c", ""): ("Apache-2.0", "app/vendor/licence.txt"),
        ("app/vendored/license.py", APACHE): ("Apache-2.0", None),
        ("app/vendored/z.c", ""): ("MIT", "app/LICENSE"),
        ("app/closed/LICENSE", None): (UNRECOGNIZED, None),
        ("app/closed/w.c", ""): (UNRECOGNIZED, "app/closed/LICENSE"),
        ("application/main.c", ""): (None, None),
        (None, MIT): ("MIT", None),
        (None, None): (None, None),
    }
    duplicated_df = table(FILES_SCHEMA, *files, *files)
    actual = scan_licenses(
        with_colliding_columns(duplicated_df, "LICENSE", "directory")
    )
    expected = [(path, *result) for (path, _), result in files.items()] * 2
    assert to_multiset(
        actual.select("path", "license", "inherited_from")
    ) == to_multiset(expected)
    assert_columns_preserved(actual)


def test_root_license_file_applies_to_every_path():
    actual = scan_licenses(
        table(FILES_SCHEMA, ("LICENSE", MIT), ("a", ""), ("./b/c", ""), (None, ""))
    )
    assert to_multiset(actual.select("license")) == {("MIT",): 3, (None,): 1}


def test_empty_input_returns_no_rows():
    assert scan_licenses(table(FILES_SCHEMA)).collect() == []
