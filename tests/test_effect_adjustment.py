"""Kept models score new rows as the fitted ones do, and a planted effect is recovered. All rows are made up for the tests."""

from __future__ import annotations

import numpy as np

from salelift.operators import features as fops
from salelift.operators.models import adjusted_difference
from salelift.plans.effect_models import fit_linear_effects, keep_effect_models, record_low_adjusted_effect, score_sales
from salelift.plans.features import sale_features


def planted_sales(n: int = 4_000) -> list[tuple]:
    """Popular games reach record lows more often and gain more in any sale; the low itself adds 2."""
    random = np.random.default_rng(7)
    popular, deep = random.normal(size=n), random.integers(0, 2, n)
    low = random.random(n) < 1 / (1 + np.exp(-0.8 * popular - 0.5 * deep))
    effect = 5 * popular + 3 * deep + 2 * low + random.normal(size=n)
    return [(int(low[i]), float(popular[i]) * 100, int(deep[i]), 1, float(effect[i])) for i in range(n)]


def test_weighting_recovers_a_planted_effect(spark):
    rows = planted_sales()
    frame = spark.createDataFrame(rows, "low int, popularity double, deep int, constant int, effect double")
    got = adjusted_difference(frame, "low", ["popularity", "deep", "constant"], ["effect"]).first()
    assert got.n_low + got.n_other == len(rows)
    assert got.plain_difference > 4 and abs(got.adjusted_difference - 2) < 0.7
    # The same chances by Newton steps.
    low, effect = (np.array([r[i] for r in rows], dtype=float) for i in (0, 4))
    x = np.array([[r[1], r[2]] for r in rows], dtype=float)
    x = np.column_stack([x / x.std(axis=0, ddof=1), np.ones(len(x))])
    w, penalty = np.zeros(3), np.diag([0.01, 0.01, 0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(x) + penalty, x.T @ (p - low) / len(x) + penalty @ w)
    p = 1 / (1 + np.exp(-x @ w))
    expected = np.average(effect[low == 1], weights=1 / p[low == 1]) - np.average(effect[low == 0], weights=1 / (1 - p[low == 0]))
    assert abs(got.adjusted_difference - expected) < 1e-6
    assert adjusted_difference(frame.where("low = 1"), "low", ["popularity"], ["effect"]).first()[1:] == (int(low.sum()), 0, None, None)


def test_kept_models_score_like_the_fitted_ones(spark, small_dir, scratch):
    split = fops.with_split(sale_features(spark, small_dir, with_uid=False)).cache()
    keep_effect_models(split, f"{scratch}/models")
    fitted = fit_linear_effects(split)
    fit = fitted["fits"]["effect_min"]
    expected = {(r["app_id"], r["index"]): fit["intercept"] + sum(w * r[f] for w, f in zip(fit["weights"], fit["features"])) for r in fitted["scaled"].collect()}
    got = {(r["app_id"], r["index"]): r["predicted_effect_min"] for r in score_sales(split, f"{scratch}/models").collect()}
    assert got.keys() == expected.keys() and all(np.isclose(got[k], expected[k]) for k in got)
    gone = fops.tag_columns(split)[0]
    fewer = score_sales(split.drop(gone).withColumn("gen_999", split["index"]), f"{scratch}/models")
    zeroed = score_sales(split.withColumn(gone, split["index"] * 0), f"{scratch}/models")
    assert sorted(fewer.collect()) == sorted(zeroed.collect())
    keep_effect_models(split.where("NOT is_train"), f"{scratch}/untrained")
    assert score_sales(split, f"{scratch}/untrained").where("predicted_effect_min IS NOT NULL").count() == 0


def test_record_lows_are_compared_for_both_labels(spark, small_dir):
    assert [r.label for r in record_low_adjusted_effect(spark, small_dir).collect()] == ["effect_min", "effect_plus"]
