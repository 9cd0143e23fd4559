"""Exact percentiles per group with no group held by one task.

Spark's ``percentile`` keeps every distinct value of a group in one in-memory map on one
task, so a group holding a large share of the rows (one cohort, one genre) becomes a
single, unspillable task.  Here the same numbers come from ordinary shuffles:

1. each group's values are cut into ``n_ranges`` value ranges at approximate quantiles
   (mergeable sketches, so no group is gathered for this either);
2. rows are counted per (group, range, value), combined map-side before the shuffle;
3. the few range totals per group give, by a running sum over ranges, the range that
   holds each wanted rank;
4. only those ranges are ordered by value, and the rows at the wanted ranks are read off.

The ranges only balance the work; the result is exact whatever the sketch returns.
Percentiles interpolate linearly at position p * (n - 1) among the sorted values, as
``percentile`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

_G = "_g"


#: Copies of each group's cut points, one for each share of its rows, so that a hot group
#: meets them in many tasks.
SHARES = 32


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                      n_ranges: int = 64, accuracy: int = 1000) -> DataFrame:
    """One row per group of ``keys`` having a non-null ``value``: a double column per entry
    of ``probs`` (name -> p)."""
    names, ps = list(probs), [float(p) for p in probs.values()]
    v = df.select(F.struct(*keys).alias(_G), F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    out = _ranged_percentiles(v, names, ps, n_ranges, accuracy)
    return out.select(*[F.col(f"{_G}.{k}").alias(k) for k in keys], *names)


def _ranged_percentiles(v: DataFrame, names: list[str], ps: list[float], n_ranges: int, accuracy: int) -> DataFrame:
    cuts = [i / n_ranges for i in range(1, n_ranges)] or [0.5]
    bounds = (v.groupBy(_G).agg(F.percentile_approx("_v", cuts, accuracy).alias("_b"))
              .withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    # Equal values are counted first, so that a value that fills a group is one row per task.
    # A value's range is the number of cut points strictly below it: monotone in the value,
    # so the ranges of a group are ordered like its values.
    ranged = (v.groupBy(_G, "_v").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_share", F.pmod(F.xxhash64("_v"), F.lit(SHARES)).cast("int")).join(bounds, [_G, "_share"])
              .select(_G, F.size(F.filter("_b", lambda b: b < F.col("_v"))).alias("_r"), "_v", "_n"))
    counts = ranged.withColumnRenamed("_n", "_c")

    totals = counts.groupBy(_G, "_r").agg(F.sum("_c").alias("_rc"))
    before = F.coalesce(F.sum("_rc").over(Window.partitionBy(_G).orderBy("_r")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = totals.select(_G, "_r", "_rc", before.alias("_before"),
                           F.sum("_rc").over(Window.partitionBy(_G)).alias("_n"))

    # The ranks each percentile reads: floor and ceiling of p * (n - 1).
    wanted = F.explode(F.array(*[F.struct(F.lit(j).alias("j"), F.lit(p).alias("p")) for j, p in enumerate(ps)]))
    targets = totals.select(_G, "_r", "_rc", "_before", "_n", wanted.alias("_t"))
    pos = (F.col("_n") - 1).cast("double") * F.col("_t.p")
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.floor(pos).cast("long").alias("rank")),
                              F.struct(F.lit(1).alias("side"), F.ceil(pos).cast("long").alias("rank"))))
    targets = (targets.select(_G, "_r", "_before", "_rc", F.col("_t.j").alias("j"), pos.alias("_pos"),
                              sides.alias("_s"))
               .filter((F.col("_s.rank") >= F.col("_before")) & (F.col("_s.rank") < F.col("_before") + F.col("_rc")))
               .select(_G, "_r", "j", "_pos", F.col("_s.side").alias("side"),
                       (F.col("_s.rank") - F.col("_before")).alias("_in")))

    # Running counts inside the target ranges only.
    inside = counts.join(targets.select(_G, "_r").distinct(), [_G, "_r"], "left_semi")
    w = Window.partitionBy(_G, "_r").orderBy("_v")
    upto = F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = inside.select(_G, "_r", "_v", (upto - F.col("_c")).alias("_lo"), upto.alias("_hi"))
    hits = (targets.join(inside, [_G, "_r"])
            .filter((F.col("_in") >= F.col("_lo")) & (F.col("_in") < F.col("_hi"))))

    ends = hits.groupBy(_G, "j").agg(F.first("_pos").alias("_pos"),
                                     F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("_vlo"),
                                     F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_vhi"))
    lo, hi = F.floor("_pos"), F.ceil("_pos")
    interpolated = ((hi - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - lo) * F.col("_vhi"))
    q = F.when((lo == hi) | (F.col("_vlo") == F.col("_vhi")), F.col("_vlo")).otherwise(interpolated)
    return ends.groupBy(_G).agg(*[F.max(F.when(F.col("j") == j, q)).alias(n) for j, n in enumerate(names)])
