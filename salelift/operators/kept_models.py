"""Linear models kept with their feature names, so that they can score rows whose tag columns differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

KEPT = "label string, features array<string>, weights array<double>, intercept double"


def write_models(spark: SparkSession, models: list[tuple], path: str) -> None:
    """Store (label, feature names, weights in the features' own units, intercept) of each model; null weights mark a model without training rows."""
    spark.createDataFrame(models, KEPT).coalesce(1).write.mode("overwrite").parquet(path)


def read_models(spark: SparkSession, path: str) -> dict[str, tuple[dict[str, float] | None, float | None]]:
    """The weights by feature name and the intercept of each label's stored model."""
    rows = spark.read.schema(KEPT).parquet(path).collect()  # a row per label
    return {r["label"]: (None if r["weights"] is None else dict(zip(r["features"], r["weights"])), r["intercept"]) for r in rows}


def predicted(rows: DataFrame, model: tuple[dict[str, float] | None, float | None]) -> Column:
    """A stored model's prediction: features that the rows lack count as 0, columns that the model does not know are ignored."""
    weights, intercept = model
    if weights is None:
        return F.lit(None).cast("double")
    known = [F.lit(weight) * F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(0.0)) for name, weight in weights.items() if weight and name in rows.columns]
    return reduce(Column.__add__, known, F.lit(intercept))
