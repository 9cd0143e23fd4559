"""Regression models over Spark DataFrames: exact least squares from distributed sufficient
statistics, MLlib trees and forests, and test-split metrics.

Least squares never collects rows.  Each partition reduces its rows to (n, mean, centred
cross-product matrix) per group with NumPy; partitions' summaries merge exactly (Chan's
parallel update) in two levels - first within at most ``MERGE_FAN_IN`` buckets of source
partitions, then per group - so the task that solves the normal equations receives at
most ``MERGE_FAN_IN`` summaries however many partitions the input has.  It takes the
minimum-norm solution when features are collinear (rank is judged on the correlation
matrix, so units do not matter).  A summary is (p+1)^2 numbers, independent of the
number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

_GROUP = "_group"
#: Partition summaries merged by one task at either level of the merge.
MERGE_FAN_IN = 64


def _merge(n_a, mean_a, m2_a, n_b, mean_b, m2_b):
    """Chan et al. parallel merge of (count, mean vector, centred cross-product matrix)."""
    if n_a == 0:
        return n_b, mean_b, m2_b
    if n_b == 0:
        return n_a, mean_a, m2_a
    n = n_a + n_b
    delta = mean_b - mean_a
    mean = mean_a + delta * (n_b / n)
    m2 = m2_a + m2_b + np.outer(delta, delta) * (n_a * n_b / n)
    return n, mean, m2


def min_norm_solve(cxx: np.ndarray, cxy: np.ndarray, tol: float = 1e-10) -> np.ndarray:
    """Minimum-norm ``w`` with ``cxx @ w = cxy`` for a centred cross-product matrix.

    Rank is decided on the unit-free correlation matrix (so features measured in very
    different units are not mistaken for collinear ones); the solution is then the
    minimum-norm one in the caller's units.  Constant features get weight 0.
    """
    p = cxx.shape[0]
    d = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
    active = d > 0
    w = np.zeros(p)
    if not active.any():
        return w
    da = d[active]
    corr = cxx[np.ix_(active, active)] / np.outer(da, da)
    vals, vecs = np.linalg.eigh(corr)
    keep = vals > tol * max(vals.max(), 0.0)
    rhs = cxy[active] / da
    scaled = vecs[:, keep] @ ((vecs[:, keep].T @ rhs) / vals[keep])
    particular = scaled / da
    null = vecs[:, ~keep] / da[:, None]
    if null.shape[1]:
        q, _ = np.linalg.qr(null)
        particular = particular - q @ (q.T @ particular)
    w[active] = particular
    return w


def moment_summaries(df: DataFrame, cols: list[str], group: str | None = None) -> DataFrame:
    """Per partition and group: n, the mean of ``cols`` and their centred cross-product matrix.

    Rows with a null in any of ``cols`` are skipped.  Output columns: the group (or a
    constant), ``n``, ``mean`` (array) and ``m2`` (flattened array).
    """
    k = len(cols)
    gcol = F.col(group) if group else F.lit(0)
    src = (df.select(gcol.alias(_GROUP), *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])
           .dropna())
    gtype = src.schema[_GROUP].dataType.simpleString()
    xs = [f"_x{i}" for i in range(k)]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            for g, part in pdf.groupby(_GROUP, sort=False):
                x = part[xs].to_numpy(dtype=float)
                n_b = x.shape[0]
                mean_b = x.mean(axis=0)
                c = x - mean_b
                m2_b = c.T @ c
                prev = acc.get(g, (0, np.zeros(k), np.zeros((k, k))))
                acc[g] = _merge(*prev, n_b, mean_b, m2_b)
        if acc:
            yield pd.DataFrame({
                _GROUP: list(acc.keys()),
                "n": [int(v[0]) for v in acc.values()],
                "mean": [v[1].tolist() for v in acc.values()],
                "m2": [v[2].ravel().tolist() for v in acc.values()],
            })

    schema = f"{_GROUP} {gtype}, n long, mean array<double>, m2 array<double>"
    return src.mapInPandas(summarize, schema)


def _merge_rows(pdf: pd.DataFrame, size: int):
    n, mean, m2 = 0, np.zeros(size), np.zeros((size, size))
    for row in pdf.itertuples(index=False):
        n, mean, m2 = _merge(n, mean, m2, int(row.n), np.asarray(row.mean), np.asarray(row.m2).reshape(size, size))
    return n, mean, m2


def merged_summaries(summaries: DataFrame, size: int, fan_in: int = MERGE_FAN_IN) -> DataFrame:
    """Merge partition summaries per group and bucket of source partitions, leaving at most
    ``fan_in`` summaries per group for the final merge."""
    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        n, mean, m2 = _merge_rows(pdf, size)
        return pd.DataFrame({_GROUP: [pdf[_GROUP].iloc[0]], "n": [int(n)], "mean": [mean.tolist()],
                             "m2": [m2.ravel().tolist()]})

    bucket = F.pmod(F.spark_partition_id(), F.lit(fan_in))
    return (summaries.withColumn("_bucket", bucket)
            .groupBy(_GROUP, "_bucket").applyInPandas(combine, summaries.schema))


def least_squares(df: DataFrame, features: list[str], label: str | list[str], group: str | None = None,
                  min_rows: int | None = None, tol: float = 1e-10) -> DataFrame:
    """Ordinary least squares with an intercept and no penalty, per group.

    Returns one row per group: ``n`` (rows used), ``weights`` (array, feature order) and
    ``intercept``; both null when ``n < min_rows`` (default p + 2).  Collinear features
    get the minimum-norm weights (see :func:`min_norm_solve`).  With a list of labels the
    fits share one pass over the data and the result has a ``label`` column; rows with a
    null in any feature or label are skipped.
    """
    labels = [label] if isinstance(label, str) else list(label)
    p, k = len(features), len(labels)
    need = p + 2 if min_rows is None else min_rows
    summaries = merged_summaries(moment_summaries(df, features + labels, group), p + k)
    gtype = summaries.schema[_GROUP].dataType.simpleString()

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        n, mean, m2 = _merge_rows(pdf, p + k)
        g = pdf[_GROUP].iloc[0]
        out = []
        for j, name in enumerate(labels):
            if n < need:
                out.append((g, name, n, None, None))
                continue
            w = min_norm_solve(m2[:p, :p], m2[:p, p + j], tol)
            out.append((g, name, n, w.tolist(), float(mean[p + j] - mean[:p] @ w)))
        return pd.DataFrame(out, columns=[_GROUP, "label", "n", "weights", "intercept"])

    fitted = summaries.groupBy(_GROUP).applyInPandas(
        solve, f"{_GROUP} {gtype}, label string, n long, weights array<double>, intercept double")
    if isinstance(label, str):
        fitted = fitted.drop("label")
    return fitted.withColumnRenamed(_GROUP, group) if group else fitted.drop(_GROUP)


def linear_prediction(features: list[str], weights="weights", intercept="intercept") -> F.Column:
    """intercept + sum(w_i * x_i) with the weights held in an array column."""
    terms = [F.col(weights)[i] * F.col(f).cast("double") for i, f in enumerate(features)]
    total = F.col(intercept)
    for t in terms:
        total = total + t
    return total


def regression_metrics(pred: DataFrame, label: str, prediction: str, n_features: int,
                       group: str | None = None) -> DataFrame:
    """RMSE, MAE, R2 = 1 - SSE/SST (SST around the test mean) and adjusted R2 per group.

    One aggregate: SST is ``var_pop(label) * n`` (numerically stable).  Metrics are
    null without scored rows or when the test label is constant (SST 0); adjusted R2
    also when n <= p + 1.
    """
    scored = pred.filter(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    err = F.col(label).cast("double") - F.col(prediction)
    keys = [group] if group else []
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(err * err).alias("_sse"), F.avg(F.abs(err)).alias("_mae"),
        (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("_sst"))
    varies = F.col("_sst") > 0
    r2 = F.when(varies, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    adj = F.when(F.col("_n") > n_features + 1,
                 F.lit(1.0) - (F.lit(1.0) - r2) * (F.col("_n") - 1) / (F.col("_n") - n_features - 1))
    return agg.select(*keys, F.col("_n").cast("bigint").alias("n_scored"),
                      F.when(varies, F.sqrt(F.col("_sse") / F.col("_n"))).alias("rmse"),
                      F.when(varies, F.col("_mae")).alias("mae"),
                      r2.alias("r2"), adj.alias("adjusted_r2"))


def run_concurrently(fn, items: list, max_workers: int = 8) -> list:
    """Apply ``fn`` to each item from driver threads, so independent Spark jobs (one model
    fit per group) run side by side; results keep the order of ``items``."""
    from concurrent.futures import ThreadPoolExecutor

    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))


def fit_simple_linear(df: DataFrame, x: str, y: str, group: str | None = None) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` (slope, intercept) per group in one aggregate;
    null when fewer than two rows or ``x`` is constant."""
    keys = [group] if group else []
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                 F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"))


def fit_tree_model(train: DataFrame, features: list[str], label: str, kind: str = "tree", seed: int = 964):
    """Fit an MLlib regression tree (depth 5, 32 bins) or forest (20 trees, depth 5), seeded."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip")
    if kind == "tree":
        est = DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=5, maxBins=32, seed=seed)
    else:
        est = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=20, maxDepth=5,
                                    maxBins=32, seed=seed)
    return Pipeline(stages=[assembler, est]).fit(train.withColumn(label, F.col(label).cast("double")))


def adjusted_difference(rows: DataFrame, treated: str, traits: list[str], labels: list[str], penalty: float = 0.005) -> DataFrame:
    """How much higher each label's mean is where ``treated`` is 1, plainly and weighted by the inverse chance of being treated.

    The chance comes from a logistic regression on the traits, scaled to unit deviation, that
    minimises the mean log loss plus ``penalty`` times the sum of squared weights.  Weighting
    by it makes both groups resemble all rows in these traits, so what they differ in by
    nature no longer counts as an effect; traits that are not listed still can.  The
    differences are null when a group is empty.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    sizes = rows.agg(F.count_if(F.col(treated) == 1).alias("low"), F.count_if(F.col(treated) == 0).alias("other")).first()
    if 0 in sizes:
        empty = [(label, sizes["low"], sizes["other"], None, None) for label in labels]
        return rows.sparkSession.createDataFrame(empty, "label string, n_low bigint, n_other bigint, plain_difference double, adjusted_difference double")
    described = VectorAssembler(inputCols=traits, outputCol="_traits").transform(rows)
    # The library halves its penalty and scales the features itself.
    chance = LogisticRegression(featuresCol="_traits", labelCol=treated, regParam=2 * penalty, tol=1e-12, maxIter=1_000, probabilityCol="_chance",
                                rawPredictionCol="_raw", predictionCol="_guess").fit(described)
    p = vector_to_array("_chance")[1]
    weighted = chance.transform(described).withColumn("_weight", F.when(F.col(treated) == 1, 1 / p).otherwise(1 / (1 - p)))

    def difference(label: str, weight: Column) -> Column:
        means = [F.sum(F.when(F.col(treated) == group, F.col(label) * weight)) / F.sum(F.when(F.col(treated) == group, weight)) for group in (1, 0)]
        return means[0] - means[1]

    each = [F.struct(F.lit(label).alias("label"), F.count_if(F.col(treated) == 1).alias("n_low"), F.count_if(F.col(treated) == 0).alias("n_other"),
                     difference(label, F.lit(1.0)).alias("plain_difference"), difference(label, F.col("_weight")).alias("adjusted_difference"))
            for label in labels]
    return weighted.agg(F.array(*each).alias("r")).select(F.explode("r").alias("r")).select("r.*")


MODEL_METRIC_SCHEMA = T.StructType([
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()), T.StructField("adjusted_r2", T.DoubleType()),
])
