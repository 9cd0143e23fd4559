"""Texts are rearranged by their cuts and come back whole from their frames."""

from __future__ import annotations

import hashlib

import pytest

from llm_data import DOC, prose
from salelift.llm.fill_in_middle import fill_in_middle, store_frames, texts


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("frame_chars", [7, 65_536])
def test_equals_rearranging_whole_strings(spark, frame_chars):
    odd = [None, "", "a", "x<M", "12345<P>9", "123456<S>", "1234<M>", "é漢\U0001F600" * 9, "a<P", "\n \n"]
    rows = [(i, odd[i] if i < len(odd) else prose(i, i % 40), "en", None, None) for i in range(150)]
    rows += [rows[20], (20, "another text under the same id", None, None, None), (999, prose(5, 20_000 if frame_chars > 7 else 200), None, None, 1)]
    frame = spark.createDataFrame(rows, DOC).selectExpr("*", "'x' AS form", "array(1) AS frames")
    done = fill_in_middle(store_frames(frame, frame_chars), frame_chars=frame_chars)
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars) for r in done.collect()]
    assert sorted(got, key=str) == sorted(((i, *expected(i, t)[:4]) for i, t, *_ in rows), key=str)
    assert sorted(map(tuple, texts(done).collect())) == sorted((i, expected(i, t)[4]) for i, t, *_ in rows)
    assert sorted(map(tuple, texts(done, restored=True).collect())) == sorted((i, t or "") for i, t, *_ in rows)
    assert {"plain", "psm", "spm"} == {g[2] for g in got}


def test_null_ids_and_an_empty_table(spark, no_docs):
    assert fill_in_middle(store_frames(no_docs)).count() == 0
    nameless = spark.createDataFrame([(None, "some text", None, None, None)], DOC)
    assert texts(fill_in_middle(store_frames(nameless)), restored=True).collect()[0].text == "some text"
