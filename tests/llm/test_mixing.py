"""Expected words reach the target weights, and texts in two domains count in both."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from llm_data import DOC, doc_rows
from salelift.llm.mixing import FEATURES, mix, word_features

WORDS = {"a": "red blue green yellow black".split(), "b": "uno dos tres cuatro cinco".split()}


def text(domain, i, n):
    return " ".join(WORDS[domain][(i * 3 + j * (i % 4 + 1)) % 5] for j in range(n))


def test_targets_are_reached(spark):
    rows = [(i, text("a" if i % 4 else "b", i, 20 + i % 30), None, None, None) for i in range(400)]
    rows += [(1000, text("a", 1, 50) + " " + text("b", 2, 50), None, None, None), *doc_rows()[1:3]]
    docs = spark.createDataFrame(rows, DOC).selectExpr("*", "'x' as rate")
    labelled = spark.createDataFrame([(r[1], "a" if r[0] % 4 else "b") for r in rows[:200]] + [(None, "a"), ("x", None), ("y", "c")], "text string, domain string")
    mixed = mix(docs, labelled, {"a": 0.5, "b": 0.5}, least=0.0)
    words = mixed.select(*(F.sum(F.col("rate") * F.col("member.words") * F.get("member.shares", i)) for i in (0, 1))).first()
    assert words[0] / sum(words) == pytest.approx(0.5, abs=0.005)
    rows = mixed.collect()
    both = next(r for r in rows if r.doc_id == 1000)
    assert 0.2 < both.member.shares[0] < 0.8
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows) and len(rows) == docs.count()


def test_without_labels_or_texts(spark, docs, no_docs):
    none = spark.createDataFrame([], "text string, domain string")
    assert {r.copies for r in mix(docs, none).collect()} == {1}
    assert mix(no_docs, none).count() == 0


def test_features_tell_words_by_all_their_letters():
    words = ["international", "internationales", "internationalisation", "inter", "internat", "internatx", "", "x" * 100_000, "x" * 100_001, "é" * 9]
    alone = [int(word_features(pa.array([w]))[0]) for w in words]
    assert word_features(pa.array(["skipped", *words]).slice(1)).tolist() == alone
    assert alone[6] == -1 and len(set(alone)) == len(words) and max(alone) < FEATURES
