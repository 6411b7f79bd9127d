"""License detections against plain searches and an all-pairs containment test."""

from __future__ import annotations

import random
import re

import pytest

from ridgeline.llm.license_scan import Detection, _rules, detections, document_licenses, license_labels, license_places, unsuppressed
from ridgeline.llm.texts import plain_words

PHRASES = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}

# Made-up notices.
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "see https://www.gnu.org/licenses/lgpl-2.1.html": "lgpl-2.1",
    "GPLv3 applies": "gpl-3.0",
    "Distributed under the terms of the Mozilla Public Licence 2.0": "mpl-2.0",
    "(c) 2020 Someone. All rights reserved.": "reserved",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this": "mit",
    "wir gehen mit dem Hund an die Elastic Bar": "",
}


def test_notices_get_their_labels(spark):
    rows = [(i, text) for i, text in enumerate(NOTICES)]
    found = license_labels(license_places(spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    assert {list(NOTICES)[r["doc_id"]]: r["labels"] for r in found} == NOTICES
    assert all((r["score"] > 0) == bool(r["labels"]) and r["score"] <= 1 for r in found)


def test_there_are_hundreds_of_rules_and_each_is_gated_by_a_word_it_needs():
    rules, _ = _rules()
    assert len(rules) > 400
    for rule in rules:
        assert rule.keywords and all(re.fullmatch(rb"[a-z0-9]+", word) for word in rule.keywords)


def test_gated_rules_find_what_all_rules_find():
    rules, _ = _rules()
    draw = random.Random(1)
    parts = [*NOTICES, "gpl v2 or later", "apache2", "MPLv2", "open font license", "EPL2", "new BSD license", "under the LGPLv3", "creative commons attribution sharealike 4.0", "word", "license", "the"]
    for _ in range(60):
        words = plain_words(" ".join(draw.choices(parts, k=12)).encode())
        text = b" ".join(words)
        every = {(text.count(b" ", 0, m.start()), text.count(b" ", 0, m.end()), k) for k, r in enumerate(rules) for m in r.pattern.finditer(text)}
        assert set(map(tuple, detections(words))) == every


def test_suppression_equals_comparing_all_pairs():
    rules, _ = _rules()
    draw = random.Random(3)
    for _ in range(200):
        found = list({Detection(a := draw.randrange(30), a + draw.randrange(8), draw.randrange(len(rules))) for _ in range(draw.randrange(40))})
        order = {d: (-rules[d.rule].rank, d.first - d.last, d.rule, d.first) for d in found}
        expected = [d for d in sorted(found) if not any(e.first <= d.first and d.last <= e.last and order[e] < order[d] for e in found)]
        assert unsuppressed(found) == expected


def test_phrases_equal_a_search_word_by_word(spark, texts, no_docs):
    draw = random.Random(8)
    words = [w for phrase in PHRASES.values() for w in phrase] + ["x", "Gnu", "CC-BY,"]
    made = texts | {2000 + i: " ".join(draw.choices(words, k=200)) for i in range(40)} | {3000: "All Rights reserved " * 20_000}
    frame = spark.createDataFrame([(k, t, 7, "y") for k, t in [*made.items(), (900, None)]], "doc_id long, text string, n_words int, places string")
    found = license_labels(license_places(frame)).collect()
    assert len(found) == len(made) + 1
    for row in found:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), made[row["doc_id"]] or ""))
        places = [(i, label) for label, phrase in PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase)] == phrase]
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(own), len(places), ",".join(sorted({p[1] for p in places})))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert {p[1] for p in places} <= set(row["labels"].split(","))
    assert license_labels(license_places(no_docs)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_all_documents_are_scanned(spark, data_root, scale):
    found = document_licenses(spark, f"{data_root}/{scale}")
    assert found.count() == spark.read.parquet(f"{data_root}/{scale}/documents.parquet").count()
