"""Archived pages come back whole, and equal payloads are stored once."""

from __future__ import annotations

import base64
import hashlib

import pytest

from salelift.llm.warc_archives import read_archives, resolve_revisits, write_archives

PAGE = "page_id bigint, url string, html string, refers_to string"
ROWS = [(1, "http://a/", "<p>same</p>", "x"), (7, "http://b/", "<p>same</p>", "x"), (3, None, "<p>same</p>", None), (4, "http://c/\r\nX: y", None, None),
        (5, "", "", None), (6, "http://d/", "WARC/1.1\r\n\r\nline\r\n\r\nContent-Length: 3\r\n\r\né漢", None), (6, "http://d/", "WARC/1.1\r\n\r\nline\r\n\r\nContent-Length: 3\r\n\r\né漢", None),
        (8, "http://long/", "é" * 300_000, None), (None, "http://e/", "<p>same</p>", None), (None, "http://f/", "alone", None)]


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_round_trip(spark, scratch, least_bytes):
    write_archives(resolve_revisits(spark.createDataFrame(ROWS, PAGE), least_bytes), scratch + "/warc")
    rows = read_archives(spark, scratch + "/warc").collect()
    largest = {}
    for page, _, html, _ in ROWS:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page is None else page)
    expected = []
    for page, _, html, _ in ROWS:
        data, original = (html or "").encode(), largest[html or ""]
        revisit = len(data) >= least_bytes and original != -1 and page != original
        expected.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response",
                         original if revisit else None, None if revisit else html or ""))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.html) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], PAGE)).count() == 0
