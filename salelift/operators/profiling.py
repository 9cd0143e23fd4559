"""Profiling: table shapes, null audits, rule violations and per-group distributions.

Every report is one pass per table: conditional counts (``count_if``) are evaluated in a
single aggregate and unpivoted afterwards, never one job per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from salelift.functions import discount_pct
from salelift.operators.quantiles import exact_percentiles
from salelift.session import reuse


def _unpivot_counts(row_df: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turn a one-row frame of counts into (label, value) rows, in ``names`` order."""
    return row_df.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias(label), F.col(f"`{n}`").cast("bigint").alias(value)) for n in names])))


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: table name, row count (repeats included) and top-level column count."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def null_audit(df: DataFrame, name: str) -> DataFrame:
    """Nulls per top-level column plus a '*' row counting rows with any null; one pass."""
    cols = df.columns
    any_null = reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in cols]) if cols else F.lit(False)
    counts = df.agg(F.count(F.lit(1)).alias("__n"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols],
                    F.count_if(any_null).alias("*"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column"),
                 F.col(f"`{c}`").cast("bigint").alias("n_null"), F.col("__n").cast("bigint").alias("n_rows"))
        for c in cols + ["*"]])))


def change_log_rule_counts(changes: DataFrame) -> DataFrame:
    """How many change-log rows break each data rule (a row may break several).

    Rules: zero_old_price, missing_owners, fractional_owners, no_reviews, totals_mismatch,
    reviews_decrease and chain_break (against the game's previous row by date), and
    tiny_move (prices differ but the whole-percent discount rounds to 0).
    """
    w = Window.partitionBy("app_id").orderBy("date")
    prev_total = F.lag("total_reviews").over(w)
    prev_to = F.lag("price_change_to").over(w)
    rules = {
        "zero_old_price": F.col("price") == 0,
        "missing_owners": F.col("owners").isNull(),
        "fractional_owners": F.col("owners") != F.floor("owners"),
        "no_reviews": F.col("total_reviews") == 0,
        "totals_mismatch": (F.col("total_positive") + F.col("total_negative")) != F.col("total_reviews"),
        "reviews_decrease": F.col("total_reviews") < F.col("_prev_total"),
        "chain_break": F.col("price") != F.col("_prev_to"),
        "tiny_move": (F.col("price") != F.col("price_change_to"))
        & (discount_pct("price", "price_change_to") == 0),
    }
    flagged = changes.select("*", prev_total.alias("_prev_total"), prev_to.alias("_prev_to"))
    return count_violations(flagged, rules)


def long_values(df: DataFrame, group: str, cols: list[str]) -> DataFrame:
    """Unpivot numeric columns to (group, column, value) rows, values as double."""
    return (df.select(group, *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot(group, cols, "column", "value"))


def describe_by(df: DataFrame, group: str, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of each column per group (non-null values)."""
    v = long_values(df, group, cols)
    return (v.groupBy(group, "column")
            .agg(F.count("value").cast("bigint").alias("n"), F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
                 F.max("value").alias("max")))


def box_stats(df: DataFrame, group: str, cols: list[str]) -> DataFrame:
    """Box-plot numbers per (group, column): exact quartiles, 1.5 IQR whiskers, outlier count.

    Quartiles interpolate linearly at p*(n-1) and come from :func:`exact_percentiles`, so
    no (group, column) is gathered into one task.  The per-group limits join the values for
    the whisker pass as AQE finds best: sent whole at their measured size, or by a shuffle
    that splits a skewed group.
    """
    # Read by the quartile passes and again by the whisker pass: materialised once.
    v = reuse(long_values(df, group, cols).filter(F.col("value").isNotNull()))
    q = exact_percentiles(v, [group, "column"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    # One row per (group, column), read by the whisker pass and the result: materialised once.
    q = reuse(q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")))
              .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))))
    limits = q.select(group, "column", "_lo", "_hi")
    whisk = (v.join(limits, [group, "column"])
             .groupBy(group, "column")
             .agg(F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("lower_whisker"),
                  F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("upper_whisker"),
                  F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")))
                  .cast("bigint").alias("n_outliers")))
    return q.join(whisk, [group, "column"]).select(group, "column", "q1", "median", "q3", "lower_whisker",
                                                   "upper_whisker", "n_outliers")


def approx_quartiles(df: DataFrame, group: str, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per (group, column) from mergeable quantile sketches.

    ``percentile_approx`` returns values present in the data with rank error at most
    n/accuracy, and its partial aggregates merge, so a large group never sits in one task.
    """
    v = long_values(df, group, cols).filter(F.col("value").isNotNull())
    agg = (v.groupBy(group, "column")
           .agg(F.count("value").cast("bigint").alias("n"),
                F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q")))
    return agg.select(group, "column", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"))


def count_violations(df: DataFrame, rules: dict) -> DataFrame:
    """Rows breaking each named rule (a boolean Column; null counts as not broken), one
    row per rule in the given order, all rules listed even at 0; one pass."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    return _unpivot_counts(counts, list(rules), "rule", "n")
