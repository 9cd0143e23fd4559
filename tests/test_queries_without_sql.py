"""Queries that SQL cannot state, checked against brute force on the tables or held-out accuracy."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salelift.operators import models
from salelift.plans import catalog, effect_models, features, players, tags


def _within_rank(values, got, p, slack=0.01):
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and min(abs(k - math.ceil(p * n)) for k in ranks) <= slack * n


def test_tag_indicators_match_tag_lists(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    tag_rows = {r.app_id: (set(r.genres), set(r.categories)) for r in tags.app_tag_extraction(spark, data_dir).collect()}
    table = tags.tag_indicator_table(spark, data_dir)
    genre_cols = [c for c in table.columns if c.startswith("gen_")]
    cate_cols = [c for c in table.columns if c.startswith("cate_")]
    assert {c[4:] for c in genre_cols} == set().union(*[g for g, _ in tag_rows.values()])
    assert {c[5:] for c in cate_cols} == set().union(*[c for _, c in tag_rows.values()])
    rows = table.collect()
    assert {r.app_id for r in rows} == set(tag_rows)
    for r in rows:
        g, c = tag_rows[r.app_id]
        assert all(r[col] == int(col[4:] in g) for col in genre_cols)
        assert all(r[col] == int(col[5:] in c) for col in cate_cols)


def test_sale_features_number_rows_and_encode_tags(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    feats = features.sale_features(spark, data_dir).collect()
    tag_rows = {r.app_id: (set(r.genres), set(r.categories)) for r in tags.app_tag_extraction(spark, data_dir).collect()}
    keys = sorted((r.app_id, r["index"]) for r in feats)
    uids = [r.uid for r in sorted(feats, key=lambda r: (r.app_id, r["index"]))]
    assert uids == sorted(uids) and len(set(uids)) == len(uids) and min(uids) >= 1
    assert len(keys) == len(set(keys))
    for r in feats:
        g, c = tag_rows[r.app_id]
        assert g and c
        for col, v in r.asDict().items():
            if col.startswith("gen_"):
                assert v == int(col[4:] in g)
            elif col.startswith("cate_"):
                assert v == int(col[5:] in c)
        assert r.effect_min == pytest.approx(r.sale_increase_rate - r.normal_increase_rate)


def test_scaled_features_divide_by_training_deviation(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    split = features.ops.with_split(features.sale_features(spark, data_dir)).collect()
    scaled = {(r.app_id, r["index"]): r for r in features.scaled_sale_features(spark, data_dir).collect()}
    for name in ("popularity", "days", "discount"):
        train = np.array([float(r[name]) for r in split if r.is_train])
        s = train.std(ddof=1)
        for r in split:
            got = scaled[(r.app_id, r["index"])][name]
            assert got == pytest.approx(float(r[name]) / s if s > 0 else 0.0, rel=1e-9, abs=1e-12)


def test_approximate_medians_and_quartiles_keep_their_rank_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    rows = catalog.genre_rows(spark, data_dir).collect()
    by_genre = {}
    for r in rows:
        by_genre.setdefault(r.name, []).append(r.price)
    for r in catalog.approx_genre_median_price(spark, data_dir).collect():
        assert r.n == len(by_genre[r.name])
        assert _within_rank(by_genre[r.name], r.approx_median, 0.5)
    table = players.ops.with_cohorts(players.joined_players(spark, data_dir)).collect()
    for r in players.approx_cohort_quartiles(spark, data_dir).collect():
        values = [float(t[r.column]) for t in table if t.cohort == r.cohort and t[r.column] is not None]
        assert r.n == len(values)
        for p, got in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _within_rank(values, got, p)


def test_forests_and_trees_recover_a_planted_signal(spark):
    rng = random.Random(21)
    rows = []
    for i in range(2000):
        a, b, c = rng.random() * 10, rng.random() * 1000, rng.random() * 100
        rows.append((i, a, b, c, (5000 if a > 5 else 0) + 3 * b + rng.gauss(0, 50), i % 4 != 0))
    df = spark.createDataFrame(rows, "id long, review_score double, total_positive double, total_negative double, "
                                     "players double, is_train boolean")
    feats = ["review_score", "total_positive", "total_negative"]
    for kind in ("tree", "forest"):
        model = models.fit_tree_model(df.filter("is_train"), feats, "players", kind)
        (m,) = models.regression_metrics(model.transform(df.filter(~F.col("is_train"))), "players", "prediction",
                                         3).collect()
        assert m.r2 > 0.9


def test_model_reports_cover_every_cohort(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    report = players.player_model_report(spark, data_dir).collect()
    cohorts = {r.cohort for r in players.player_cohort_table(spark, data_dir).collect()}
    assert {(r.cohort, r.model) for r in report} == {(c, m) for c in cohorts
                                                      for m in ("linear", "multi_linear", "tree", "forest")}
    forest = effect_models.sale_effect_forest_model(spark, data_dir).collect()
    assert {r.label for r in forest} == {"effect_min", "effect_plus"}
    assert all(r.rmse is None or r.rmse >= 0 for r in report + forest)


def test_coefficients_reproduce_the_linear_predictions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    coef = effect_models.sale_effect_coefficients(spark, data_dir).collect()
    split = features.ops.with_split(features.sale_features(spark, data_dir))
    result = effect_models.fit_linear_effects(split)
    scaled = result["scaled"].collect()
    for label in ("effect_min", "effect_plus"):
        w = {r.feature: r.weight for r in coef if r.label == label}
        for r in scaled[:10]:
            pred = w["(intercept)"] + sum(w[f] * r[f] for f in result["fits"][label]["features"])
            fit = result["fits"][label]
            expected = fit["intercept"] + sum(a * r[f] for a, f in zip(fit["weights"], fit["features"]))
            assert pred == pytest.approx(expected, rel=1e-9, abs=1e-9)
