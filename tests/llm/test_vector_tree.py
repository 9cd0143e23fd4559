"""Neighbours found through the tree against comparing all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from salelift.llm.vector_tree import nearest_neighbours

VECTOR = "vec_id bigint, embedding array<float>, leaf string"


def brute(rows, k, asked):
    good = {i: np.array(v, dtype=np.float32).astype(float) for i, v, _ in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8}
    out = {}
    for q in (i for i in good if asked(i)):
        cosine = {i: float((good[q] * v).sum() / (np.sqrt((good[q] ** 2).sum()) * np.sqrt((v ** 2).sum()))) for i, v in good.items() if i != q}
        out[q] = sorted(cosine.items(), key=lambda x: (-x[1], x[0]))[:k]
    return out


def test_recall_order_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 8))
    rows = [(i, (centres[i % 20] + 0.4 * rng.normal(size=8)).tolist(), "x") for i in range(3000)]
    rows += [(5000 + i, [1.0] * 8, None) for i in range(60)]  # ties between many copies
    rows += [(9000, None, None), (9001, [0.0] * 8, None), (9002, [float("nan")] + [1.0] * 7, None), (9003, [None] + [1.0] * 7, None),
             (9004, [float("inf")] * 8, None), (None, [1.0] * 8, None), (9005, [1.0, 2.0], None), (9006, [], None), rows[0]]
    got = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    true = brute(rows, 5, lambda i: i % 20 == 0)
    assert got.keys() == true.keys() and all(len(v) == 5 for v in got.values())
    assert sum(len({i for i, _ in got[q]} & {i for i, _ in true[q]}) for q in true) >= 0.9 * 5 * len(true)
    assert [i for i, _ in got[5000]] == [5001, 5002, 5003, 5004, 5005]
    assert all(abs(dict(true[q]).get(i, s) - s) < 1e-12 for q in true for i, s in got[q])


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [0.0, 1.0], "")], VECTOR)
    rows = nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in rows] == [(1, 1), (2, 2)]
    assert nearest_neighbours(spark.createDataFrame([], VECTOR), F.lit(True)).count() == 0
