"""Change timeline, sale episodes and record-low flags.

All steps window over one game's price changes (bounded by its number of changes) with
the same ``partitionBy("app_id")`` spec, so the whole chain plans as one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from salelift.functions import daily_rate, discount_pct, price_band

CHANGE_COLUMNS = ["date", "owners", "price", "price_change_to", "discount",
                  "total_reviews", "total_positive", "total_negative", "review_score"]
NEIGHBOUR_COLUMNS = ["date", "total_reviews", "total_positive", "total_negative", "review_score", "discount"]

TIMELINE_COLUMNS = (["app_id", "date", "owners", "price", "price_change_to", "discount",
                     "total_reviews", "total_positive", "total_negative", "review_score", "index"]
                    + [f"prev_{c}" for c in NEIGHBOUR_COLUMNS] + [f"next_{c}" for c in NEIGHBOUR_COLUMNS])

EPISODE_COLUMNS = (["app_id", "date", "owners", "discount", "total_reviews", "total_positive",
                    "total_negative", "review_score", "index"]
                   + [f"prev_{c}" for c in NEIGHBOUR_COLUMNS] + [f"next_{c}" for c in NEIGHBOUR_COLUMNS]
                   + ["total_increase", "positive_increase", "negative_increase", "days_increase",
                      "total_normal", "positive_normal", "negative_normal", "days_normal",
                      "raw_price", "sale_price", "total_increase_rate", "total_normal_rate",
                      "sale_price_scale", "historical_low"])


def sequence_index(df: DataFrame, key: str = "app_id", order: str = "date", name: str = "index") -> DataFrame:
    """Number each game's rows from 1 in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(key).orderBy(order)))


def with_neighbours(df: DataFrame, cols: list[str], key: str = "app_id", order: str = "date") -> DataFrame:
    """Add ``prev_X`` and ``next_X`` for each column: values on the game's adjacent rows."""
    w = Window.partitionBy(key).orderBy(order)
    prev = {f"prev_{c}": F.lag(c).over(w) for c in cols}
    nxt = {f"next_{c}": F.lead(c).over(w) for c in cols}
    return df.withColumns({**prev, **nxt})


def change_timeline(changes: DataFrame) -> DataFrame:
    """The step-0 table: complete change rows with whole-percent discount, index and neighbours.

    Rows with a null in any of the nine change columns go first (so a change from an old
    price of 0 goes with its null discount); the discount is then recomputed in whole
    percent, negative for a rise.
    """
    complete = changes.dropna(subset=CHANGE_COLUMNS)
    recomputed = complete.withColumn("discount", discount_pct("price", "price_change_to"))
    indexed = sequence_index(recomputed)
    return with_neighbours(indexed, NEIGHBOUR_COLUMNS).select(*TIMELINE_COLUMNS)


def historical_low_flag(df: DataFrame, key: str = "app_id", order: str = "index", price: str = "sale_price"):
    """1 when no earlier row of the game exists or ``price`` is strictly below every earlier
    one (a strict running minimum), else 0.  A repeat of the low is not a record."""
    earlier = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_min = F.min(price).over(earlier)
    return F.when(earlier_min.isNull() | (F.col(price) < earlier_min), 1).otherwise(0)


def sale_episodes(timeline: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each price rise with both neighbours becomes a sale episode.

    The sale runs from the previous change to this rise; the "normal" period after it
    runs to the next change.  Gains, day counts and daily rates are computed for both,
    ``discount`` becomes the previous row's (the sale's) discount, and ``historical_low``
    flags strict record-low sale prices among all episodes of the game.  Further columns of
    the rise's row can be kept.
    """
    rises = timeline.filter(F.col("discount") < 0).dropna(subset=TIMELINE_COLUMNS)
    days_inc = F.datediff("date", "prev_date")
    days_norm = F.datediff("next_date", "date")
    ep = rises.select(
        "app_id", "date", "owners", F.col("prev_discount").alias("discount"),
        "total_reviews", "total_positive", "total_negative", "review_score", "index",
        *[f"prev_{c}" for c in NEIGHBOUR_COLUMNS], *[f"next_{c}" for c in NEIGHBOUR_COLUMNS],
        (F.col("total_reviews") - F.col("prev_total_reviews")).alias("total_increase"),
        (F.col("total_positive") - F.col("prev_total_positive")).alias("positive_increase"),
        (F.col("total_negative") - F.col("prev_total_negative")).alias("negative_increase"),
        days_inc.alias("days_increase"),
        (F.col("next_total_reviews") - F.col("total_reviews")).alias("total_normal"),
        (F.col("next_total_positive") - F.col("total_positive")).alias("positive_normal"),
        (F.col("next_total_negative") - F.col("total_negative")).alias("negative_normal"),
        days_norm.alias("days_normal"),
        F.col("price_change_to").alias("raw_price"),
        F.col("price").alias("sale_price"),
        daily_rate(F.col("total_reviews") - F.col("prev_total_reviews"), days_inc).alias("total_increase_rate"),
        daily_rate(F.col("next_total_reviews") - F.col("total_reviews"), days_norm).alias("total_normal_rate"),
        price_band("price").alias("sale_price_scale"), *keep,
    )
    return ep.withColumn("historical_low", historical_low_flag(ep)).select(*EPISODE_COLUMNS, *keep)


def record_lows(episodes: DataFrame) -> DataFrame:
    """Episodes that set a new record-low sale price, ranked per game from 1."""
    lows = episodes.filter(F.col("historical_low") == 1)
    rank = F.row_number().over(Window.partitionBy("app_id").orderBy("index"))
    return lows.select("app_id", "index", "date", "sale_price", rank.alias("rank"))


def first_per_sale_price(episodes: DataFrame) -> DataFrame:
    """The first episode (smallest index) of each distinct sale price per game."""
    first = F.min_by(F.struct("index", "date"), F.col("index")).alias("f")
    return (episodes.groupBy("app_id", "sale_price").agg(first)
            .select("app_id", "sale_price", F.col("f.index").alias("index"), F.col("f.date").alias("date")))


def whole_sales(timeline: DataFrame) -> DataFrame:
    """Stepped cuts and rises merged into whole sales, one row each, with review rates during and after the sale.

    A sale is an unbroken run of cuts and the run of rises right after it; it begins with
    the last cut from a price that is reached again, as earlier cuts were permanent.  All
    windows follow one game's changes, so the changes are shuffled once.
    """
    changes = Window.partitionBy("app_id").orderBy("date")
    sale = Window.partitionBy("app_id", "sale")
    moves = timeline.where("discount != 0").withColumn("cut", F.col("discount") > 0)
    opens = F.col("cut") & ~F.coalesce(F.lag("cut").over(changes), F.lit(False))
    moves = moves.withColumn("opens", opens).withColumn("sale", F.sum(F.col("opens").cast("int")).over(changes))
    moves = moves.withColumns({"end_price": F.max_by("price_change_to", F.when(~F.col("cut"), F.col("date"))).over(sale), "first_date": F.min("date").over(sale)})
    from_regular = F.when(F.col("cut") & (F.col("price") >= F.col("end_price")), F.col("date"))
    moves = moves.withColumn("start_date", F.coalesce(F.max(from_regular).over(sale), "first_date"))
    start, last_rise = F.when(F.col("date") == F.col("start_date"), F.col("date")), F.when(~F.col("cut"), F.col("date"))
    whole = moves.where("sale > 0").groupBy("app_id", "sale").agg(
        F.first("start_date").alias("start_date"), F.max(last_rise).alias("end_date"),
        F.count_if(F.col("cut") & (F.col("date") >= F.col("start_date"))).cast("int").alias("n_cuts"),
        F.max_by("price", start).alias("regular_price"), F.max_by("price_change_to", F.when(F.col("cut"), F.col("date"))).alias("sale_price"),
        F.first("end_price").alias("end_price"), F.max_by("total_reviews", start).alias("start_reviews"),
        F.max_by("total_reviews", last_rise).alias("end_reviews"), F.first("first_date").alias("first_date"),
        F.min_by("total_reviews", "date").alias("first_reviews"))
    order = Window.partitionBy("app_id").orderBy("sale")
    next_date, next_reviews = (F.lead(c).over(order) for c in ("first_date", "first_reviews"))
    rated = whole.withColumns({
        "sale_rate": daily_rate(F.col("end_reviews") - F.col("start_reviews"), F.datediff("end_date", "start_date")),
        "normal_rate": daily_rate(next_reviews - F.col("end_reviews"), F.datediff(next_date, "end_date"))})
    return rated.where("end_date IS NOT NULL").select(
        "app_id", "start_date", "end_date", "n_cuts", "regular_price", "sale_price", "end_price", "sale_rate", "normal_rate",
        (F.col("sale_rate") - F.col("normal_rate")).alias("effect_min"))
