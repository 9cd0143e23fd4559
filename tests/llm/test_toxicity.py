"""Held-out accuracy on made-up texts with disguised insults, and the kernel against its definition."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from llm_data import DOC, doc_rows, prose
from salelift.llm.toxicity import DECAY, ORDER, Landmarks, codes, score_toxicity, subsequence_kernel

LABEL = "doc_id bigint, toxic int, score string"


def brute_kernel(a, b):
    weights = lambda w: [("".join(w[i] for i in at), DECAY ** (at[-1] - at[0] + 1)) for at in combinations(range(len(w)), ORDER)]
    return sum(x * y for s, x in weights(a) for t, y in weights(b) if s == t)


def test_kernel_equals_its_definition():
    pairs = [("idiot", "idiot"), ("i-d-iot", "idiot"), ("banana", "bandana"), ("ab", "abc"), ("xyz", "abc")]
    got = subsequence_kernel(codes([a for a, _ in pairs], 9), codes([b for _, b in pairs], 8))
    assert np.allclose(got, [brute_kernel("^" + a, "^" + b) for a, b in pairs])


def test_long_words_are_compared_to_their_end():
    marks = Landmarks(["grobni", "flurz"])  # invented words stand for insults
    whole = [(brute_kernel("^" + "e" * 15 + "grobnik", "^grobni") / brute_kernel("^grobni", "^grobni")) ** 3, 0]
    texts = ["e" * 15 + "grobnik", "e" * 5_000 + "grobnik" + "e" * 20_000, " ".join("e" * 40 + "grobnik")]
    assert np.allclose(marks.describe(texts), [whole] * 3, atol=0.01) and whole[0] > 0.3
    assert np.allclose(marks.describe(["é" * 50_000, "grobnik"])[:, 0], [0, 1])


def test_disguised_insults_are_found(spark):
    insults = ["grobnik", "flurzel", "snackwit"]  # invented words stand for insults
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        word = insults[i % 3]
        if i >= 300:
            word = [word, "-".join(word), " ".join(word), word[:3] + "x" + word[3:]][i // 4 % 4]
        rows.append((i, prose(i, 40) + (f" {word} " if toxic else " ") + prose(i + 1000, 40), "en", None, None))
        labels.append((i, int(toxic), None))
    docs = spark.createDataFrame(rows + doc_rows()[1:5], DOC)
    scores = score_toxicity(docs, spark.createDataFrame(labels + labels[:3] + [(1, None, None), (None, 1, None)], LABEL), F.col("doc_id") < 300).collect()
    held_out = {r.doc_id: r.score for r in scores if r.doc_id is not None and r.doc_id >= 300}
    assert np.mean([(s >= 0.5) == (i % 4 == 0) for i, s in held_out.items()]) > 0.95
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)


def test_without_labels_or_texts(spark, docs, no_docs):
    none = spark.createDataFrame([], LABEL)
    assert {r.score for r in score_toxicity(docs, none, F.lit(True)).collect()} == {0.0}
    assert score_toxicity(no_docs, none, F.lit(True)).count() == 0
