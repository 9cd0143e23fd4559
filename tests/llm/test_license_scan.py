"""Licence phrases are found at exactly the places a plain search finds them."""

from __future__ import annotations

import re

from llm_data import DOC, doc_rows
from salelift.llm.license_scan import PHRASES, scan_licences

ROWS = [
    (100, "Released under the MIT License.\nGNU General Public, License: version 3", "en", "a", 1),
    (101, "Licensed under CC BY-NC 4.0. cc-by cc cc by", "en", "a", 1),
    (102, "Licensed under the Apache License, Version 2.0.", "en", "a", 1),
    (103, "mit freundlichem license apache cc", "de", "a", 1),
    (104, "license mit license mit", "de", "a", 1),
]


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_places_equal_a_plain_search(spark):
    rows = doc_rows() + ROWS
    result = scan_licences(spark.createDataFrame(rows, DOC).selectExpr("*", "0 as score")).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, str(r))
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in result), key=key) == sorted(
        ((r[0], *brute(r[1])) for r in rows), key=key)


def test_notices_add_their_own_labels(spark):
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(ROWS, DOC)).collect()}
    assert found[100].labels == "gpl,gpl-3.0,mit" or found[100].labels == "gpl,mit"
    assert found[101].labels == "cc-by,cc-by-nc" and found[102].labels == "apache,apache-2.0"
    assert found[103].labels == "" and found[103].score == 0 and found[102].score == 1


def test_empty_table(no_docs):
    assert scan_licences(no_docs).count() == 0
