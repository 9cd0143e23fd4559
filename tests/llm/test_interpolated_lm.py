"""Counts behind the scores equal plain counting, and held-out texts score above single words."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from llm_data import DOC, doc_rows, prose
from salelift.llm.interpolated_lm import COUNT_BYTES, COUNTED, LEFT_OUT, SCORED, answer, from_planes, score_texts, shortened, to_planes


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_single_word_scores_equal_plain_counts(spark):
    rows = doc_rows() + [(100 + i, prose(i % 7, 120), None, None, None) for i in range(40)]
    part = F.when(F.col("doc_id") % 5 == 1, SCORED).when(F.col("doc_id") % 5 == 2, LEFT_OUT).otherwise(COUNTED)
    got = score_texts(spark.createDataFrame(rows, DOC).selectExpr("*", "1 as part"), part).collect()
    counts = Counter(t for r in rows if r[0] is None or r[0] % 5 != 1 for t in tokens(r[1]))
    total, kinds = sum(counts.values()), len(counts)
    expected = [(r[0], len(tokens(r[1])), sum(counts[t] > 0 for t in tokens(r[1])), total,
                 sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens(r[1]))) for r in rows]
    got_rows = sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got), key=lambda r: (str(r[0]), r[1]))
    for a, b in zip(got_rows, sorted(expected, key=lambda r: (str(r[0]), r[1])), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4])
    held_out = [r for r in got if r.doc_id is not None and r.doc_id >= 100 and r.doc_id % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in got)


def test_empty_table(no_docs):
    assert score_texts(no_docs, F.lit(COUNTED)).count() == 0


def test_counts_beyond_four_billion():
    keys = shortened(np.array([5 << 40, 9 << 40], dtype=np.uint64), 8)
    asked = pd.DataFrame([(0, block, COUNTED, keys, to_planes(np.array([3_000_000_000, 1], dtype=np.uint32))) for block in range(3)],
                         columns=["hash_range", "block", "part", "keys", "counts"])
    assert from_planes(answer(asked, 8)["counts"][0], np.uint64, COUNT_BYTES).tolist() == [9_000_000_000, 3]
