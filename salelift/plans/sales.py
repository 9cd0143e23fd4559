"""Sales compared with their surroundings: the rest of the store, and the weeks before and after."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from salelift.functions import daily_rate, utc_day
from salelift.operators import episodes as ops
from salelift.operators.reviews import counted_reviews, reviews_until
from salelift.plans import sql_fragments as q
from salelift.plans.episodes import DAILY_SALE_EPISODES_SQL, daily_sale_episodes
from salelift.plans.pages import page_app_ids, sale_log_extraction
from salelift.session import reuse
from salelift.sources.tables import read_table


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b)


def sale_lift_vs_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a sale lifts a game's reviews, relative to all other games in the same periods.

    The store's reviews are summed once for each calendar day, so a sale looks up three
    running totals and never meets single reviews.
    """
    reviews = read_table(spark, data_dir, "game_reviews")
    sales = reuse(daily_sale_episodes(spark, data_dir).where("discount > 0").withColumns({
        "start": F.expr("date_sub(date, days_increase)"), "end": F.expr("date_add(date, days_normal)")}))
    days = F.explode(F.array("start", "date", "end")).alias("date")
    store = reviews_until(counted_reviews(reviews).select(F.lit(0).alias("app_id"), "created_at"),
                          sales.select(F.lit(0).alias("app_id"), days).distinct())
    store = F.broadcast(store.select("date", "until"))  # a row for each calendar day at most
    for name in ("start", "date", "end"):
        sales = sales.join(store.select(F.col("date").alias(name), F.col("until").alias(f"until_{name}")), name)
    other = sales.withColumns({
        "other_increase": F.expr("until_date - until_start - total_increase"),
        "other_normal": F.expr("until_end - until_date - total_normal"),
        "own_ratio": _ratio(F.col("total_increase_rate"), F.col("total_normal_rate"))})
    compared = other.withColumn("store_ratio", _ratio(_ratio(F.col("other_increase"), F.col("days_increase")),
                                                      _ratio(F.col("other_normal"), F.col("days_normal"))))
    return compared.select("app_id", "index", "date", "historical_low", "total_increase", "total_normal", "other_increase",
                           "other_normal", "own_ratio", "store_ratio", _ratio(F.col("own_ratio"), F.col("store_ratio")).alias("adjusted_lift"))


def named_sale_report(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Games, mean discount and reviews ``days`` before and after the start of each named store sale."""
    months = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    part = lambda i: F.regexp_extract("date_start", r"^([A-Z][a-z]{2}) (\d{1,2}), (\d{4})$", i)
    month = F.array_position(F.array(*map(F.lit, months)), part(1))
    start = F.try_to_date(F.concat_ws("-", part(3), F.lpad(month.cast("string"), 2, "0"), F.lpad(part(2), 2, "0")), "yyyy-MM-dd")
    discount = F.regexp_extract("discount", r"^-(\d+)%$", 1).try_cast("int")
    entries = reuse(sale_log_extraction(spark, data_dir).join(page_app_ids(spark, data_dir), "page_id")
                    .select("app_id", "sale", start.alias("start"), discount.alias("discount")).where("start IS NOT NULL").distinct())
    days_asked = entries.select("app_id", F.explode(F.array(F.date_sub("start", days), "start", F.date_add("start", days))).alias("date")).distinct()
    until = reuse(reviews_until(counted_reviews(read_table(spark, data_dir, "game_reviews")), days_asked))
    for name, shift in (("before", -days), ("at", 0), ("after", days)):
        entries = entries.withColumn("date", F.date_add("start", shift)).join(
            until.withColumnRenamed("until", name), ["app_id", "date"]).drop("date")
    report = entries.groupBy("sale").agg(
        F.countDistinct("app_id").alias("n_games"), F.count(F.lit(1)).alias("n_entries"), F.avg("discount").alias("avg_discount"),
        F.sum(F.col("at") - F.col("before")).alias("reviews_before"), F.sum(F.col("after") - F.col("at")).alias("reviews_after"))
    return report.withColumn("review_ratio", _ratio(F.col("reviews_after"), F.col("reviews_before")))


def whole_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole sales, stepped cuts and rises merged, with review rates that no other discount disturbs."""
    return ops.whole_sales(ops.change_timeline(read_table(spark, data_dir, "price_changes")))


def sale_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated dollars a day during each sale and after it, from the owner estimates around it."""
    timeline = ops.with_neighbours(ops.change_timeline(read_table(spark, data_dir, "price_changes")), ["owners"])
    sales = ops.sale_episodes(timeline, keep=("prev_owners", "next_owners")).where("discount > 0").withColumns({
        "sale_owners": F.col("owners") - F.col("prev_owners"), "normal_owners": F.col("next_owners") - F.col("owners")})
    rates = sales.withColumns({"sale_revenue_rate": daily_rate(F.col("sale_owners") * F.col("sale_price"), F.col("days_increase")),
                               "normal_revenue_rate": daily_rate(F.col("normal_owners") * F.col("raw_price"), F.col("days_normal"))})
    return rates.select("app_id", "index", "date", "discount", "historical_low", "sale_owners", "normal_owners", "sale_revenue_rate",
                        "normal_revenue_rate", _ratio(F.col("sale_revenue_rate"), F.col("normal_revenue_rate")).alias("revenue_ratio"))


def sale_review_curve(spark: SparkSession, data_dir: str, before: int = 14, after: int = 28) -> DataFrame:
    """Reviews on each day around the start of a sale, summed over record-low and over other sales.

    Sales whose days are not all covered by the review log are left out.  The log is counted
    by game and day before it meets the sales' days.
    """
    reviews = counted_reviews(read_table(spark, data_dir, "game_reviews"))
    daily = reuse(reviews.groupBy("app_id", utc_day("created_at").alias("day")).agg(F.count("*").alias("n")))
    first_day, last_day = daily.select(F.min("day")).scalar(), daily.select(F.max("day")).scalar()
    start = F.expr("date_sub(date, days_increase - 1)")
    sales = (daily_sale_episodes(spark, data_dir).where("discount > 0").select("app_id", "historical_low", start.alias("start"))
             .where((F.date_sub("start", before) >= first_day) & (F.date_add("start", after) <= last_day)))
    offsets = F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("offset")
    days = sales.select("app_id", "historical_low", "start", offsets).withColumn("day", F.expr("date_add(start, offset)"))
    curve = days.join(daily, ["app_id", "day"], "left").groupBy("historical_low", "offset").agg(
        F.count("*").alias("n_sales"), F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"))
    every = spark.range(2).select(F.col("id").cast("int").alias("historical_low"), offsets)
    curve = every.join(curve, ["historical_low", "offset"], "left").fillna(0, ["n_sales", "reviews"])
    usual = F.avg(F.when(F.col("offset") < 0, F.col("reviews"))).over(Window.partitionBy("historical_low"))
    return curve.select("historical_low", "offset", "n_sales", "reviews", _ratio(F.col("reviews"), F.col("n_sales")).alias("mean_reviews"),
                        _ratio(F.col("reviews"), usual).alias("relative_level"))


# Each sale beside all other games' reviews in its two periods, counted review by review.
SALE_LIFT_VS_STORE_SQL = "WITH sales AS (" + DAILY_SALE_EPISODES_SQL + "), " + q.COUNTED_CTE + """,
periods AS (
  SELECT *, CAST(date - CAST(days_increase AS INTEGER) AS TIMESTAMP) AS t0, CAST(date AS TIMESTAMP) AS t1,
         CAST(date + CAST(days_normal AS INTEGER) AS TIMESTAMP) AS t2
  FROM sales WHERE discount > 0),
others AS (
  SELECT p.app_id, p.index, count(*) FILTER (c.created_at > p.t0 AND c.created_at <= p.t1) AS other_increase,
         count(*) FILTER (c.created_at > p.t1 AND c.created_at <= p.t2) AS other_normal
  FROM periods p LEFT JOIN counted c ON c.app_id <> p.app_id AND c.created_at > p.t0 AND c.created_at <= p.t2
  GROUP BY p.app_id, p.index),
ratios AS (
  SELECT p.*, o.other_increase, o.other_normal, total_increase_rate / NULLIF(total_normal_rate, 0) AS own_ratio,
         (other_increase / NULLIF(days_increase, 0)) / NULLIF(other_normal / NULLIF(days_normal, 0), 0) AS store_ratio
  FROM periods p JOIN others o USING (app_id, index))
SELECT app_id, index, date, historical_low, total_increase, total_normal, other_increase, other_normal,
       own_ratio, store_ratio, own_ratio / NULLIF(store_ratio, 0) AS adjusted_lift
FROM ratios
"""

# Runs of cuts and rises numbered by game; each sale begins at its last cut from the price that it returns to.
WHOLE_SALES_SQL = "WITH" + q.TIMELINE_CTES.format(src="price_changes") + """,
moves AS (SELECT *, discount > 0 AS cut, coalesce(lag(discount > 0) OVER w, false) AS after_cut FROM timeline WHERE discount <> 0
          WINDOW w AS (PARTITION BY app_id ORDER BY date)),
runs AS (SELECT *, sum(CAST(cut AND NOT after_cut AS INTEGER)) OVER (PARTITION BY app_id ORDER BY date) AS sale FROM moves),
ends AS (SELECT app_id, sale, max(date) AS end_date, arg_max(price_change_to, date) AS end_price, arg_max(total_reviews, date) AS end_reviews
         FROM runs WHERE NOT cut AND sale > 0 GROUP BY app_id, sale),
cuts AS (SELECT r.*, e.end_date, e.end_price, e.end_reviews,
                coalesce(max(r.date) FILTER (r.price >= e.end_price) OVER s, min(r.date) OVER s) AS start_date
         FROM runs r JOIN ends e USING (app_id, sale) WHERE r.cut WINDOW s AS (PARTITION BY r.app_id, r.sale)),
whole AS (SELECT app_id, start_date, any_value(end_date) AS end_date, CAST(count(*) AS INTEGER) AS n_cuts, arg_min(price, date) AS regular_price,
                 arg_max(price_change_to, date) AS sale_price, any_value(end_price) AS end_price, arg_min(total_reviews, date) AS start_reviews,
                 any_value(end_reviews) AS end_reviews
          FROM cuts WHERE date >= start_date GROUP BY app_id, start_date),
following AS (SELECT w.app_id, w.start_date, min(m.date) AS next_date, arg_min(m.total_reviews, m.date) AS next_reviews
              FROM whole w JOIN moves m ON m.app_id = w.app_id AND m.cut AND m.date > w.end_date GROUP BY w.app_id, w.start_date),
rates AS (SELECT w.*, (end_reviews - start_reviews) / (end_date - start_date) AS sale_rate, (next_reviews - end_reviews) / (next_date - end_date) AS normal_rate
          FROM whole w LEFT JOIN following USING (app_id, start_date))
SELECT app_id, start_date, end_date, n_cuts, regular_price, sale_price, end_price, sale_rate, normal_rate, sale_rate - normal_rate AS effect_min FROM rates
"""

# Owners on the rows before and after each sale's end.
SALE_REVENUE_SQL = "WITH" + q.TIMELINE_CTES.format(src="price_changes") + "," + q.EPISODE_CTES + """,
owned AS (SELECT app_id, index, lag(owners) OVER w AS prev_owners, lead(owners) OVER w AS next_owners FROM timeline
          WINDOW w AS (PARTITION BY app_id ORDER BY index)),
rates AS (SELECT e.*, e.owners - prev_owners AS sale_owners, next_owners - e.owners AS normal_owners,
                 (e.owners - prev_owners) * sale_price / days_increase AS sale_revenue_rate,
                 (next_owners - e.owners) * raw_price / days_normal AS normal_revenue_rate
          FROM episodes e JOIN owned USING (app_id, index) WHERE discount > 0)
SELECT app_id, index, date, discount, historical_low, sale_owners, normal_owners, sale_revenue_rate, normal_revenue_rate,
       sale_revenue_rate / NULLIF(normal_revenue_rate, 0) AS revenue_ratio
FROM rates
"""

# Every day of every sale's window, with the game's reviews of that day.
SALE_REVIEW_CURVE_SQL = "WITH sales AS (" + DAILY_SALE_EPISODES_SQL + "), " + q.COUNTED_CTE + """,
days AS (SELECT app_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM counted),
used AS (SELECT app_id, historical_low, date - CAST(days_increase AS INTEGER) + 1 AS start FROM sales WHERE discount > 0),
covered AS (SELECT * FROM used WHERE start - 14 >= (SELECT min(day) FROM days) AND start + 28 <= (SELECT max(day) FROM days)),
curve AS (
  SELECT CAST(h AS INTEGER) AS historical_low, CAST(o AS INTEGER) AS "offset",
         (SELECT count(*) FROM covered c WHERE c.historical_low = h) AS n_sales,
         (SELECT count(*) FROM covered c JOIN days d ON d.app_id = c.app_id AND d.day = c.start + CAST(o AS INTEGER) WHERE c.historical_low = h) AS reviews
  FROM range(2) r(h), range(-14, 29) s(o))
SELECT *, reviews / NULLIF(n_sales, 0) AS mean_reviews,
       reviews / NULLIF(avg(reviews) FILTER ("offset" < 0) OVER (PARTITION BY historical_low), 0) AS relative_level
FROM curve
"""
