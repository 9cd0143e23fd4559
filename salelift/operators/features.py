"""The step-2 analysis table: one row per real sale with start-of-sale features, effects and
0/1 tag columns, plus the grouped effect reports over it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from salelift.functions import hash_bucket_pct, sale_effects, year_of
from salelift.session import reuse

FEATURE_BASE = ["uid", "app_id", "index", "year", "popularity", "review_score", "discount", "historical_low",
                "sale_price_scale", "days", "sale_increase_rate", "normal_increase_rate", "effect_min",
                "effect_plus"]

#: Numeric model inputs besides the tag columns.
MODEL_FEATURES = ["index", "popularity", "review_score", "discount", "historical_low", "sale_price_scale", "days"]

RATE_COLUMNS = ["sale_increase_rate", "normal_increase_rate", "effect_min", "effect_plus"]


def _id_order(v: str):
    return (0, int(v), v) if v.isdigit() else (1, 0, v)


def tag_vocabularies(tags: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Distinct ids of each tag-array column, numeric ids in numeric order, from one pass.

    Only the vocabularies reach the driver (they name the output columns), never rows.
    """
    def labelled(c: str):
        return F.transform(F.coalesce(F.col(c), F.array().cast("array<string>")),
                           lambda t: F.struct(F.lit(c).alias("kind"), t.alias("t")))

    tagged = [labelled(c) for c in cols]
    pairs = (tags.select(F.explode(F.concat(*tagged)).alias("p")).select("p.kind", "p.t")
             .filter(F.col("t").isNotNull()).distinct().collect())
    return {c: sorted((r["t"] for r in pairs if r["kind"] == c), key=_id_order) for c in cols}


def tag_vocabulary(tags: DataFrame, col: str) -> list[str]:
    """Distinct ids of one tag-array column, numeric ids in numeric order."""
    return tag_vocabularies(tags, [col])[col]


def multi_hot(tags: DataFrame, genres: str = "genres", categories: str = "categories",
              genre_prefix: str = "gen_", category_prefix: str = "cate_",
              genre_vocab: list[str] | None = None, category_vocab: list[str] | None = None) -> DataFrame:
    """One row per game with a 0/1 column per genre id and per category id.

    Encoded once per game with ``array_contains`` (no pivot, no per-row join); a game
    with an empty list gets 0 in every column of that kind.  Vocabularies not given are
    read from ``tags`` in one pass.
    """
    missing = [c for c, v in ((genres, genre_vocab), (categories, category_vocab)) if v is None]
    found = tag_vocabularies(tags, missing) if missing else {}
    gv = genre_vocab if genre_vocab is not None else found[genres]
    cv = category_vocab if category_vocab is not None else found[categories]

    def flag(col, v):
        return F.coalesce(F.array_contains(F.col(col), F.lit(v)), F.lit(False)).cast("int")

    return tags.select("app_id",
                       *[flag(genres, v).alias(f"{genre_prefix}{v}") for v in gv],
                       *[flag(categories, v).alias(f"{category_prefix}{v}") for v in cv])


def dense_row_id(df: DataFrame, key: str = "app_id", order: str = "index", name: str = "uid",
                 n_ranges: int = 256) -> DataFrame:
    """Number all rows from 1 in (key, order) order without a single-partition window over rows.

    Row counts per key are turned into offsets by a two-level prefix sum over ``n_ranges``
    key ranges cut at approximate quantiles of the keys: keys are summed within each range
    (a window per range) and the few range totals are summed in order.  Only the range
    boundaries (at most ``n_ranges`` values) reach the driver, and the one ordered window
    over all ranges holds ``n_ranges`` rows whatever the data size.  Each row then adds
    its position within its key.
    """
    from pyspark.ml.feature import Bucketizer

    counts = reuse(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                   .withColumn("_k", F.col(key).cast("double")))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = sorted(set(counts.approxQuantile("_k", probs, 1.0 / (4 * n_ranges)))) if n_ranges > 1 else []
    # Range index by binary search over the ascending boundaries (monotone in the key).
    splits = [float("-inf")] + [b for b in bounds if math.isfinite(b)] + [float("inf")]
    counts = (Bucketizer(splits=splits, inputCol="_k", outputCol="_rd").transform(counts)
              .withColumn("_r", F.col("_rd").cast("int")).drop("_rd", "_k"))
    in_range = F.coalesce(F.sum("_n").over(
        Window.partitionBy("_r").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = counts.groupBy("_r").agg(F.sum("_n").alias("_rn"))
    before_range = F.coalesce(F.sum("_rn").over(
        Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("_r", before_range.alias("_roff"))
    offsets = (counts.select(key, "_r", in_range.alias("_koff"))
               .join(F.broadcast(ranges), "_r").select(key, (F.col("_roff") + F.col("_koff")).alias("_off")))
    pos = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return df.join(offsets, key).withColumn(name, (F.col("_off") + pos).cast("bigint")).drop("_off")


def sales_table(episodes: DataFrame, with_uid: bool = True) -> DataFrame:
    """Real sales (discount > 0) with start-of-sale features and effects, numbered per game
    and (``with_uid``) across the table, before any tag join."""
    sales = episodes.filter(F.col("discount") > 0)
    index = F.row_number().over(Window.partitionBy("app_id").orderBy("date"))
    eff_min, eff_plus = sale_effects("total_increase_rate", "total_normal_rate")
    feats = sales.select(
        "app_id", index.alias("index"),
        year_of("prev_date").alias("year"),
        F.col("prev_total_reviews").alias("popularity"),
        F.col("prev_review_score").alias("review_score"),
        "discount", "historical_low", "sale_price_scale",
        F.col("days_increase").alias("days"),
        F.col("total_increase_rate").alias("sale_increase_rate"),
        F.col("total_normal_rate").alias("normal_increase_rate"),
        eff_min.alias("effect_min"), eff_plus.alias("effect_plus"))
    if not with_uid:
        return feats
    # Numbering reads the sales several times; materialise them once.
    return dense_row_id(reuse(feats)).select(*FEATURE_BASE)


def tagged_games(tags: DataFrame) -> DataFrame:
    """Games having at least one genre and one category (the others drop out of the analysis)."""
    return tags.filter((F.size("genres") > 0) & (F.size("categories") > 0))


def sale_rows(episodes: DataFrame, tags: DataFrame) -> DataFrame:
    """The rows of the analysis table without uid and tag columns: what the grouped effect
    reports need, without the vocabulary pass or the table-wide numbering."""
    return sales_table(episodes, with_uid=False).join(tagged_games(tags).select("app_id"), "app_id", "left_semi")


def sale_features(episodes: DataFrame, tags: DataFrame, with_uid: bool = True) -> DataFrame:
    """The analysis table: sales of games having both genres and categories, with one
    0/1 column per genre and category occurring among those games.  Models do without the
    table-wide number ``uid``, which takes passes of its own."""
    sales = reuse(sales_table(episodes, with_uid))
    tagged = tagged_games(tags)
    present = tagged.join(sales.select("app_id").distinct(), "app_id", "left_semi")
    indicators = multi_hot(present)
    base = FEATURE_BASE if with_uid else FEATURE_BASE[1:]
    return sales.join(indicators, "app_id").select(*base, *[f"`{c}`" for c in indicators.columns if c != "app_id"])


def tag_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c.startswith("gen_") or c.startswith("cate_")]


def effect_means(features: DataFrame, dim: str) -> DataFrame:
    """Row count and plain means of the sale and after-sale rates and both effects per value
    of ``dim``, sorted by it.  Group means with no adjustment, not causal effects."""
    return (features.groupBy(dim)
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 *[F.avg(c).alias(f"avg_{c}") for c in RATE_COLUMNS])
            .orderBy(dim))


def effect_by_genre(features: DataFrame, tags: DataFrame) -> DataFrame:
    """Mean effects per (genre id, record-low flag); a sale counts once in each genre."""
    genres = tags.select("app_id", F.explode(F.array_distinct("genres")).alias("genre_id"))
    return (features.select("app_id", "historical_low", "effect_min", "effect_plus")
            .join(genres, "app_id")
            .groupBy("genre_id", "historical_low")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                 F.avg("effect_min").alias("avg_effect_min"), F.avg("effect_plus").alias("avg_effect_plus")))


def popularity_by_band(features: DataFrame) -> DataFrame:
    """Mean popularity (reviews when the sale began) per ten-dollar sale-price band."""
    return (features.groupBy("sale_price_scale").agg(F.avg("popularity").alias("avg_popularity"))
            .orderBy("sale_price_scale"))


def with_split(features: DataFrame, seed: int = 1339, fraction: float = 0.7,
               keys: tuple[str, ...] = ("app_id", "index")) -> DataFrame:
    """Add ``is_train``: MD5('<seed>:<key1>:<key2>') bucket below ``fraction`` * 100.

    The split depends only on each row's key, so it is the same for any row order,
    partition count or recomputation after a lost executor.
    """
    return features.withColumn("is_train", hash_bucket_pct(seed, *keys) < F.lit(int(round(fraction * 100))))


def model_feature_columns(features: DataFrame) -> list[str]:
    return MODEL_FEATURES + tag_columns(features)


def training_deviations(split: DataFrame, features: list[str]) -> dict[str, float]:
    """Each feature's sample standard deviation over the training rows; 0 where it is undefined."""
    found = split.filter("is_train").agg(*[F.stddev_samp(F.col(f).cast("double")).alias(f) for f in features]).first()
    return {f: float(found[f]) if found[f] is not None and found[f] == found[f] else 0.0 for f in features}


def scaled_features(split: DataFrame, features: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Each feature divided by its sample standard deviation over training rows (no centring);
    0 when that deviation is 0 or undefined.  The key column ``index`` stays the row's
    key; its scaled value as a feature is named ``index_scaled``.

    The deviations come from one aggregate (one value per feature) and are applied as
    literals, the same way a fitted scaler model applies them.
    """
    deviations = training_deviations(split, features)
    cols = []
    for f in features:
        out = f"{f}_scaled" if f in ("app_id", "index", "is_train") else f
        cols.append((F.col(f).cast("double") / F.lit(deviations[f]) if deviations[f] else F.lit(0.0)).alias(out))
    return split.select("app_id", "index", "is_train", *keep, *cols)
