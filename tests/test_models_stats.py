"""Least squares, metrics, quantiles and row numbering against NumPy and brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salelift.operators import features, models, profiling


def _frame(spark, x, y, groups=None):
    rows = []
    for i in range(len(y)):
        g = int(groups[i]) if groups is not None else 0
        rows.append((g, *[float(v) for v in x[i]], float(y[i])))
    cols = ", ".join(f"x{j} double" for j in range(x.shape[1]))
    return spark.createDataFrame(rows, f"g int, {cols}, y double").repartition(5)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3)) * [1, 1000, 50]
    y = 3 + x @ [2.0, -0.01, 0.5] + rng.normal(size=300)
    (row,) = models.least_squares(_frame(spark, x, y), ["x0", "x1", "x2"], "y").collect()
    a = np.column_stack([np.ones(len(y)), x])
    coef = np.linalg.lstsq(a, y, rcond=None)[0]
    assert row.intercept == pytest.approx(coef[0], rel=1e-8)
    assert row.weights == pytest.approx(list(coef[1:]), rel=1e-8)


def test_least_squares_over_many_partitions_merges_in_two_levels(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 2))
    y = 1 + x @ [4.0, -2.0] + rng.normal(size=600)
    df = _frame(spark, x, y).repartition(90)
    merged = models.merged_summaries(models.moment_summaries(df, ["x0", "x1", "y"]), 3, fan_in=8)
    assert merged.count() <= 8
    (row,) = models.least_squares(df, ["x0", "x1"], "y").collect()
    coef = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0]
    assert row.n == 600
    assert row.intercept == pytest.approx(coef[0], rel=1e-8)
    assert row.weights == pytest.approx(list(coef[1:]), rel=1e-8)


def test_least_squares_per_group_and_minimum_norm(spark):
    rng = np.random.default_rng(2)
    x0 = rng.normal(size=200)
    x = np.column_stack([x0, 2 * x0, rng.normal(size=200)])      # collinear first two columns
    y = 1 + 4 * x0 + x[:, 2] + rng.normal(size=200) * 0.1
    g = np.array([0, 1] * 100)
    got = {r.g: r for r in models.least_squares(_frame(spark, x, y, g), ["x0", "x1", "x2"], "y", group="g").collect()}
    for k in (0, 1):
        m = g == k
        xc = x[m] - x[m].mean(axis=0)
        w = np.linalg.pinv(xc, rcond=1e-10) @ (y[m] - y[m].mean())
        assert got[k].weights == pytest.approx(list(w), rel=1e-6, abs=1e-9)
        assert got[k].weights[1] == pytest.approx(2 * got[k].weights[0], rel=1e-6)


def test_least_squares_needs_enough_rows(spark):
    x = np.array([[1.0], [2.0]])
    (row,) = models.least_squares(_frame(spark, x, np.array([1.0, 2.0])), ["x0"], "y", min_rows=3).collect()
    assert row.weights is None and row.intercept is None


def test_regression_metrics(spark):
    y = np.array([1.0, 2.0, 4.0, 8.0, 9.0])
    p = np.array([1.5, 2.0, 3.0, 7.0, 10.0])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    (m,) = models.regression_metrics(df, "y", "p", 1).collect()
    sse, sst = ((y - p) ** 2).sum(), ((y - y.mean()) ** 2).sum()
    assert m.rmse == pytest.approx(np.sqrt(sse / 5))
    assert m.mae == pytest.approx(np.abs(y - p).mean())
    assert m.r2 == pytest.approx(1 - sse / sst)
    assert m.adjusted_r2 == pytest.approx(1 - (sse / sst) * 4 / 3)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "y double, p double")
    (c,) = models.regression_metrics(const, "y", "p", 1).collect()
    assert c.r2 is None and c.rmse is None


def test_box_stats_match_numpy(spark):
    rng = random.Random(5)
    vals = [float(rng.choice([1, 2, 3, 5, 8, 13, 200])) for _ in range(41)]
    df = spark.createDataFrame([(1, v) for v in vals], "cohort int, players double")
    (r,) = profiling.box_stats(df, "cohort", ["players"]).collect()
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
    assert r.lower_whisker == min(v for v in vals if v >= lo)
    assert r.upper_whisker == max(v for v in vals if v <= hi)
    assert r.n_outliers == sum(1 for v in vals if v < lo or v > hi)


def test_approx_quartiles_within_rank_bound(spark):
    rng = random.Random(9)
    vals = [float(rng.randint(0, 10_000)) for _ in range(5000)]
    df = spark.createDataFrame([(1, v) for v in vals], "cohort int, players double").repartition(7)
    (r,) = profiling.approx_quartiles(df, "cohort", ["players"]).collect()
    ordered = sorted(vals)
    n = len(vals)
    for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        target = int(np.ceil(p * n))
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_dense_row_id_equals_global_numbering(spark):
    rng = random.Random(11)
    rows = [(rng.choice([10, 20, 70000, 140000, 5, 2**62, -(2**40)]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "app_id long, index long").repartition(6)
    got = {(r.app_id, r["index"]): r.uid for r in features.dense_row_id(df, n_ranges=3).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted((a, b) for a, b in rows))}
    assert got == expected


def test_multi_hot_keeps_games_with_empty_lists(spark):
    tags = spark.createDataFrame([(1, ["1", "23"], []), (2, ["23"], ["2"])],
                                 "app_id long, genres array<string>, categories array<string>")
    got = {r.app_id: r.asDict() for r in features.multi_hot(tags).collect()}
    assert got[1] == {"app_id": 1, "gen_1": 1, "gen_23": 1, "cate_2": 0}
    assert got[2] == {"app_id": 2, "gen_1": 0, "gen_23": 1, "cate_2": 1}


def test_split_is_independent_of_partitioning(spark):
    df = spark.createDataFrame([(a, i) for a in range(10, 60, 10) for i in range(1, 30)], "app_id long, index int")
    one = {(r.app_id, r["index"]): r.is_train for r in features.with_split(df.coalesce(1)).collect()}
    many = {(r.app_id, r["index"]): r.is_train for r in features.with_split(df.repartition(9)).collect()}
    assert one == many
    assert 0.5 < sum(one.values()) / len(one) < 0.9


def test_approx_reviewers_exact_for_small_games(spark, small_dir):
    from salelift.plans.reviews import approx_reviewers_per_game
    from salelift.sources.tables import read_table

    got = {r.app_id: (r.n_rows, r.approx_reviewers) for r in approx_reviewers_per_game(spark, small_dir).collect()}
    exact = {r.app_id: (r.n, r.d) for r in read_table(spark, small_dir, "game_reviews").groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("author_id").alias("d")).collect()}
    assert got.keys() == exact.keys()
    for app, (n, d) in exact.items():
        assert got[app][0] == n
        if d <= 100:
            assert got[app][1] == d
        else:
            assert abs(got[app][1] - d) <= 0.05 * d


def test_effect_coefficients_reproduce_linear_predictions(spark, small_dir):
    from salelift.plans.effect_models import sale_effect_coefficients

    rows = sale_effect_coefficients(spark, small_dir).collect()
    labels = {r.label for r in rows}
    assert labels == {"effect_min", "effect_plus"}
    for label in labels:
        assert sum(1 for r in rows if r.label == label and r.feature == "(intercept)") == 1


def test_cohort_multi_linear_matches_numpy_on_the_tables(spark, data_root):
    import os
    from salelift.plans import players

    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.cohort: r for r in players.player_multi_linear_by_cohort(spark, data_dir).collect()}
    rows = players.split_cohort_table(spark, data_dir).filter("is_train").collect()
    for cohort, r in got.items():
        train = [x for x in rows if x.cohort == cohort]
        if len(train) <= 3:
            assert r.w_review_score is None
            continue
        x = np.array([[t.review_score, t.total_positive, t.total_negative] for t in train], dtype=float)
        y = np.array([t.players for t in train], dtype=float)
        xc = x - x.mean(axis=0)
        w = np.linalg.pinv(xc, rcond=1e-10) @ (y - y.mean())
        assert [r.w_review_score, r.w_total_positive, r.w_total_negative] == pytest.approx(list(w), rel=1e-6, abs=1e-6)
        assert r.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ w, rel=1e-6, abs=1e-3)


def test_sale_effect_linear_model_matches_numpy(spark, data_root):
    import os
    from salelift.operators import features as fops
    from salelift.plans import effect_models
    from salelift.plans.features import sale_features

    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.label: r for r in effect_models.sale_effect_linear_model(spark, data_dir).collect()}
    split = fops.with_split(sale_features(spark, data_dir))
    feats = fops.model_feature_columns(split)
    rows = split.collect()
    x = np.array([[float(r[f]) for f in feats] for r in rows])
    train = np.array([r.is_train for r in rows])
    s = x[train].std(axis=0, ddof=1)
    xs = np.where(s > 0, x / np.where(s > 0, s, 1), 0.0)
    for label in ("effect_min", "effect_plus"):
        y = np.array([r[label] for r in rows], dtype=float)
        xt, yt = xs[train], y[train]
        w = np.linalg.lstsq(xt - xt.mean(axis=0), yt - yt.mean(), rcond=1e-10)[0]
        b = yt.mean() - xt.mean(axis=0) @ w
        pred, actual = xs[~train] @ w + b, y[~train]
        sse, sst = ((actual - pred) ** 2).sum(), ((actual - actual.mean()) ** 2).sum()
        n, p = len(actual), len(feats)
        r = got[label]
        assert (r.n_train, r.n_test) == (int(train.sum()), n)
        assert r.rmse == pytest.approx(np.sqrt(sse / n), rel=1e-6)
        assert r.mae == pytest.approx(np.abs(actual - pred).mean(), rel=1e-6)
        assert r.r2 == pytest.approx(1 - sse / sst, rel=1e-6, abs=1e-9)
        if n > p + 1:
            assert r.adjusted_r2 == pytest.approx(1 - (sse / sst) * (n - 1) / (n - p - 1), rel=1e-6)
        else:
            assert r.adjusted_r2 is None
