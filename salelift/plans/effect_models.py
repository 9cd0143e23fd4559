"""Models of the sale effects: least squares on scaled features and regression forests."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from salelift.operators import features as fops
from salelift.operators import kept_models, models
from salelift.plans.episodes import daily_episode_stages
from salelift.plans.features import game_tags, sale_features
from salelift.session import checkpoint_root, reuse
from salelift.sources.tables import read_table

LABELS = ["effect_min", "effect_plus"]


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return reuse(fops.with_split(sale_features(spark, data_dir, with_uid=False)))


def _counts(split: DataFrame, label: str) -> DataFrame:
    return split.agg(F.count_if("is_train").cast("bigint").alias("n_train"),
                     F.count_if(~F.col("is_train")).cast("bigint").alias("n_test")).withColumn("label", F.lit(label))


def fit_linear_effects(split: DataFrame) -> dict[str, dict]:
    """Least-squares fits of both effects on the training rows' scaled features.

    Returns, per label, the feature names, the training deviations' scaled weights and
    the intercept.  Only these p + 1 numbers per label reach the driver.
    """
    feats = fops.model_feature_columns(split)
    scaled = fops.scaled_features(split, feats, keep=tuple(LABELS))
    names = [f"{f}_scaled" if f in ("app_id", "index", "is_train") else f for f in feats]
    # Minimum-norm least squares is defined for any number of training rows; both labels
    # are fitted from one pass of sufficient statistics.
    rows = {r.label: r for r in models.least_squares(scaled.filter("is_train"), names, LABELS, min_rows=1).collect()}
    fitted = {}
    for label in LABELS:
        row = rows.get(label)
        fitted[label] = {"features": names, "weights": None if row is None else row["weights"],
                         "intercept": None if row is None else row["intercept"]}
    return {"scaled": scaled, "fits": fitted}


def sale_effect_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split error of least-squares models for effect_min and effect_plus."""
    split = _split(spark, data_dir)
    result = fit_linear_effects(split)
    scaled, fits = result["scaled"], result["fits"]
    rows = []
    for label in LABELS:
        fit = fits[label]
        p = len(fit["features"])
        if fit["weights"] is None:
            pred = F.lit(None).cast("double")
        else:
            pred = F.lit(float(fit["intercept"]))
            for w, f in zip(fit["weights"], fit["features"]):
                pred = pred + F.lit(float(w)) * F.col(f)
        scored = scaled.filter(~F.col("is_train")).withColumn("prediction", pred)
        metrics = models.regression_metrics(scored.withColumn("label", F.lit(label)), label, "prediction", p,
                                            "label")
        rows.append(_counts(split, label).join(metrics, "label", "left")
                    .select("label", "n_train", "n_test", "rmse", "mae", "r2", "adjusted_r2"))
    return reduce(DataFrame.unionByName, rows)


def write_sale_effect_linear_models(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Keep the fitted linear models: one row per label with feature names, weights, intercept."""
    fits = fit_linear_effects(_split(spark, data_dir))["fits"]
    rows = [(label, f["features"], f["weights"], f["intercept"]) for label, f in fits.items()]
    (spark.createDataFrame(rows, "label string, features array<string>, weights array<double>, intercept double")
     .coalesce(1).write.mode("overwrite").parquet(out_dir))


def keep_effect_models(split: DataFrame, path: str) -> None:
    """Fit both least-squares models and store them with weights in the features' own units."""
    fits, names = fit_linear_effects(split)["fits"], fops.model_feature_columns(split)
    deviations = fops.training_deviations(split, names)

    def unscaled(weights):
        return weights and [float(w) / deviations[f] if deviations[f] else 0.0 for f, w in zip(names, weights)]

    kept_models.write_models(split.sparkSession, [(label, names, unscaled(fits[label]["weights"]), fits[label]["intercept"]) for label in LABELS], path)


def score_sales(features: DataFrame, path: str) -> DataFrame:
    """The stored models' predictions beside each sale's own effects."""
    kept = kept_models.read_models(features.sparkSession, path)
    return features.select("app_id", "index", *LABELS, *(kept_models.predicted(features, kept[label]).alias(f"predicted_{label}") for label in LABELS))


def predicted_sale_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effects that the kept models predict for the sales of games with daily prices, which the change log lacks."""
    path = f"{checkpoint_root(spark)}/effect-models-{uuid.uuid4().hex}"
    keep_effect_models(_split(spark, data_dir), path)
    _, _, episodes = daily_episode_stages(read_table(spark, data_dir, "price_history"), read_table(spark, data_dir, "game_reviews"))
    return score_sales(fops.sale_features(episodes, game_tags(spark, data_dir), with_uid=False), path)


def record_low_adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a record-low price adds to a sale's effects, plainly and adjusted for the kinds of games and sales that reach one."""
    sales = reuse(sale_features(spark, data_dir, with_uid=False).where("index > 1"))
    traits = [f for f in fops.model_feature_columns(sales) if f not in ("historical_low", "days")]
    return models.adjusted_difference(sales, "historical_low", traits, LABELS)


def fit_forest_effects(split: DataFrame, seed: int = 1339) -> dict:
    """Regression forests (20 trees, depth 5) for both effects on unscaled training features."""
    feats = fops.model_feature_columns(split)
    train = split.filter("is_train")
    fitted = models.run_concurrently(lambda label: models.fit_tree_model(train, feats, label, "forest", seed), LABELS)
    return dict(zip(LABELS, fitted))


def sale_effect_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE, MAE and R2 of regression forests for effect_min and effect_plus."""
    split = _split(spark, data_dir)
    feats = fops.model_feature_columns(split)
    forests = fit_forest_effects(split)
    rows = []
    for label, model in forests.items():
        scored = model.transform(split.filter(~F.col("is_train"))).withColumn("label", F.lit(label))
        metrics = models.regression_metrics(scored, label, "prediction", len(feats), "label")
        rows.append(_counts(split, label).join(metrics, "label", "left")
                    .select("label", "n_train", "n_test", "rmse", "mae", "r2"))
    return reduce(DataFrame.unionByName, rows)


def write_sale_effect_forest_models(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Keep the fitted forests as MLlib pipeline models under ``out_dir/<label>``."""
    for label, model in fit_forest_effects(_split(spark, data_dir)).items():
        model.write().overwrite().save(f"{out_dir}/{label}")


def sale_effect_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the least-squares sale-effect models: one row per label and feature (on the
    scaled features), plus one '(intercept)' row per label."""
    fits = fit_linear_effects(_split(spark, data_dir))["fits"]
    rows = []
    for label, fit in fits.items():
        weights = fit["weights"] or [None] * len(fit["features"])
        rows += [(label, f, None if w is None else float(w)) for f, w in zip(fit["features"], weights)]
        rows.append((label, "(intercept)", fit["intercept"]))
    return spark.createDataFrame(rows, "label string, feature string, weight double")
