"""The player-count study: release-year cohorts, their profiles and four models per cohort.

Release years are clamped into seven cohorts, so a per-cohort table (fitted lines, weights)
has at most eight rows with the null cohort; such tables are broadcast to the test rows,
which therefore never shuffle by cohort however large one cohort grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from salelift.functions import hash_bucket_pct
from salelift.operators import cohorts as ops
from salelift.operators.frames import top_per_group
from salelift.operators import models
from salelift.operators import payloads
from salelift.operators.players import clean_player_counts, latest_player_counts
from salelift.operators.reviews import snapshot_at
from salelift.operators.profiling import approx_quartiles, box_stats, describe_by
from salelift.plans import sql_fragments as _q
from salelift.session import reuse
from salelift.sources.tables import read_table

SPLIT_SEED = 964
TRAIN_PCT = 75
MULTI_FEATURES = ["review_score", "total_positive", "total_negative"]


def joined_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release years, 2018 service review totals and player counts joined per game."""
    parsed = payloads.parse_app_details(read_table(spark, data_dir, "app_details"))
    snapshot = payloads.review_snapshot(payloads.parse_review_summaries(read_table(spark, data_dir, "review_summaries")))
    counts = clean_player_counts(read_table(spark, data_dir, "player_lines"))
    return ops.joined_players(payloads.release_years(parsed), snapshot, counts)


def player_cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined games with release-year cohorts, outliers above each cohort's cap dropped."""
    return ops.cap_outliers(ops.with_cohorts(joined_players(spark, data_dir)))


def games_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined games per release year, before cohorts and caps, sorted by year."""
    return (joined_players(spark, data_dir).groupBy("year")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")).orderBy("year"))


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max per cohort and column, before caps."""
    return describe_by(ops.with_cohorts(joined_players(spark, data_dir)), "cohort", ops.PROFILE_COLUMNS)


def cohort_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per cohort and column, before caps."""
    return box_stats(ops.with_cohorts(joined_players(spark, data_dir)), "cohort", ops.PROFILE_COLUMNS)


def approx_cohort_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles per cohort and column, for very large inputs."""
    return approx_quartiles(ops.with_cohorts(joined_players(spark, data_dir)), "cohort", ops.PROFILE_COLUMNS)


def split_cohort_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped cohort table with ``is_train`` from a seeded MD5 of the game id (75/25)."""
    table = player_cohort_table(spark, data_dir)
    return table.withColumn("is_train", hash_bucket_pct(SPLIT_SEED, "app_id") < TRAIN_PCT)


def _split_counts(split: DataFrame) -> DataFrame:
    return split.groupBy("cohort").agg(F.count_if("is_train").cast("bigint").alias("n_train"),
                                       F.count_if(~F.col("is_train")).cast("bigint").alias("n_test"))


def _simple_lines(split: DataFrame) -> DataFrame:
    return models.fit_simple_linear(split.filter("is_train"), "total_reviews", "players", "cohort").drop("n")


def _linear_scored(split: DataFrame) -> DataFrame:
    """Test rows with the simple line of their cohort; prediction null when the line is null."""
    lines = _simple_lines(split)
    test = split.filter(~F.col("is_train"))
    pred = F.col("intercept") + F.col("slope") * F.col("total_reviews").cast("double")
    return test.join(F.broadcast(lines), "cohort", "left").withColumn("prediction", pred)


def player_linear_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of players on total reviews per cohort, with test-split error."""
    split = reuse(split_cohort_table(spark, data_dir))
    metrics = models.regression_metrics(_linear_scored(split), "players", "prediction", 1, "cohort")
    return (_split_counts(split).join(_simple_lines(split), "cohort", "left").join(metrics, "cohort", "left")
            .select("cohort", "n_train", "n_test", "slope", "intercept", "rmse", "mae", "r2", "adjusted_r2")
            .orderBy("cohort"))


def top_player_predictions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per cohort, the ``k`` test games with the most players beside the simple linear prediction.

    ``row_number`` with a rank filter plans as a window group limit, so each task keeps
    only its top rows per cohort before the shuffle.
    """
    scored = _linear_scored(split_cohort_table(spark, data_dir))
    ranked = top_per_group(scored, "cohort",
                           [F.col("players").desc(), F.col("app_id").asc(), F.col("total_reviews").asc()], k)
    return ranked.select("cohort", F.col("rank").cast("int").alias("rank"), "app_id", "total_reviews", "players",
                         "prediction")


def _multi_fit(split: DataFrame) -> DataFrame:
    return models.least_squares(split.filter("is_train"), MULTI_FEATURES, "players", group="cohort",
                                min_rows=len(MULTI_FEATURES) + 1)


def _multi_scored(split: DataFrame, fit: DataFrame) -> DataFrame:
    """Test rows with the prediction of their cohort's multiple linear model; null without one."""
    return (split.filter(~F.col("is_train")).join(F.broadcast(fit.drop("n")), "cohort", "left")
            .withColumn("prediction", models.linear_prediction(MULTI_FEATURES)))


def top_player_multi_predictions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per cohort, the ``k`` test games with the most players beside the multiple linear prediction."""
    split = reuse(split_cohort_table(spark, data_dir))
    ranked = top_per_group(_multi_scored(split, _multi_fit(split)), "cohort", [F.col("players").desc(), F.col("app_id").asc()], k)
    return ranked.select("cohort", F.col("rank").cast("int").alias("rank"), "app_id", *MULTI_FEATURES, "players", "prediction")


def estimated_player_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of every released and reviewed game by its cohort's line on total reviews,
    beside the leaked count where there is one."""
    parsed = payloads.parse_app_details(read_table(spark, data_dir, "app_details"))
    snapshot = payloads.review_snapshot(payloads.parse_review_summaries(read_table(spark, data_dir, "review_summaries")))
    games = ops.reviewed_games(payloads.release_years(parsed), snapshot).withColumn("cohort", ops.assign_cohort("year"))
    counted = latest_player_counts(read_table(spark, data_dir, "player_lines")).select("app_id", "players")
    lines = _simple_lines(split_cohort_table(spark, data_dir))
    return (games.join(counted, "app_id", "left").join(F.broadcast(lines), "cohort", "left")
            .select("app_id", "cohort", "total_reviews", "players",
                    (F.col("intercept") + F.col("slope") * F.col("total_reviews").cast("double")).alias("estimated_players")))


def player_multi_linear_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of players on review score and positive and negative totals per cohort."""
    split = reuse(split_cohort_table(spark, data_dir))
    fit = _multi_fit(split)
    scored = _multi_scored(split, fit)
    metrics = models.regression_metrics(scored, "players", "prediction", len(MULTI_FEATURES), "cohort")
    weights = fit.select("cohort", *[F.col("weights")[i].alias(f"w_{f}") for i, f in enumerate(MULTI_FEATURES)],
                         "intercept")
    return (_split_counts(split).join(weights, "cohort", "left").join(metrics, "cohort", "left")
            .select("cohort", "n_train", "n_test", *[f"w_{f}" for f in MULTI_FEATURES], "intercept",
                    "rmse", "mae", "r2", "adjusted_r2")
            .orderBy("cohort"))


def _tree_metrics(split: DataFrame, kind: str) -> DataFrame:
    """Fit one MLlib model per cohort on its training rows and score its test rows.

    The cohorts' fits are independent Spark jobs, submitted concurrently so the cluster
    works on all of them at once instead of one after another.
    """
    spark = split.sparkSession
    counts = _split_counts(split)
    cohorts = [r for r in counts.collect() if r["n_train"] > 0 and r["n_test"] > 0]  # at most seven

    def fit_and_score(row):
        cohort = row["cohort"]
        train = split.filter((F.col("cohort") == cohort) & F.col("is_train"))
        test = split.filter((F.col("cohort") == cohort) & ~F.col("is_train"))
        model = models.fit_tree_model(train, MULTI_FEATURES, "players", kind)
        pred = model.transform(test).withColumn("cohort", F.lit(cohort))
        return models.regression_metrics(pred, "players", "prediction", len(MULTI_FEATURES), "cohort")

    parts = models.run_concurrently(fit_and_score, cohorts)
    if parts:
        metrics = reduce(DataFrame.unionByName, parts)
    else:
        metrics = spark.createDataFrame([], "cohort int, n_scored bigint, rmse double, mae double, r2 double, "
                                            "adjusted_r2 double")
    return (counts.join(metrics, "cohort", "left")
            .select("cohort", F.lit(kind).alias("model"), "n_train", "n_test", "rmse", "mae", "r2", "adjusted_r2"))


def player_tree_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree of players on review score and totals per cohort, with test error."""
    return _tree_metrics(reuse(split_cohort_table(spark, data_dir)), "tree").orderBy("cohort")


def player_forest_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression forest of players on review score and totals per cohort, with test error."""
    return _tree_metrics(reuse(split_cohort_table(spark, data_dir)), "forest").orderBy("cohort")


def player_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of all four models (simple linear, multiple linear, tree, forest) per cohort."""
    split = reuse(split_cohort_table(spark, data_dir))
    counts = _split_counts(split)
    simple = models.regression_metrics(_linear_scored(split), "players", "prediction", 1, "cohort")
    fit = _multi_fit(split)
    multi = models.regression_metrics(_multi_scored(split, fit), "players", "prediction", len(MULTI_FEATURES), "cohort")
    cols = ["cohort", "model", "n_train", "n_test", "rmse", "mae", "r2", "adjusted_r2"]
    linear_rows = [counts.join(m, "cohort", "left").withColumn("model", F.lit(name)).select(*cols)
                   for name, m in (("linear", simple), ("multi_linear", multi))]
    return (reduce(DataFrame.unionByName, linear_rows + [_tree_metrics(split, "tree"), _tree_metrics(split, "forest")])
            .orderBy("cohort", "model"))


def review_totals_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service totals for 2018-07-01 against totals counted from the log at the same cutoff."""
    service = payloads.review_snapshot(payloads.parse_review_summaries(read_table(spark, data_dir, "review_summaries")))
    log = snapshot_at(read_table(spark, data_dir, "game_reviews"), "2018-07-01 00:00:00")
    share = lambda pos, tot: F.when(tot != 0, F.try_divide(pos.cast("double"), tot))
    return (service.select("app_id", F.col("total_reviews").alias("s_t"), F.col("total_positive").alias("s_p"))
            .join(log.select("app_id", F.col("total_reviews").alias("l_t"), F.col("total_positive").alias("l_p")),
                  "app_id")
            .select("app_id", F.col("s_t").alias("service_total"), F.col("l_t").alias("log_total"),
                    (F.col("s_t") - F.col("l_t")).alias("total_gap"),
                    share(F.col("s_p"), F.col("s_t")).alias("service_positive_share"),
                    share(F.col("l_p"), F.col("l_t")).alias("log_positive_share")))


# The capped cohort table.
PLAYER_COHORT_TABLE_SQL = "WITH" + _q.COHORT_CTES + "SELECT * FROM capped"

# Joined games per release year.
GAMES_PER_RELEASE_YEAR_SQL = "WITH" + _q.COHORT_CTES + """
SELECT year, CAST(count(*) AS BIGINT) AS n FROM cohort_joined GROUP BY year
"""

# Count, mean, sample deviation, min and max per cohort and column.
COHORT_PROFILE_SQL = "WITH" + _q.COHORT_CTES + """
SELECT cohort, "column", CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM cohort_values GROUP BY cohort, "column"
"""

# Exact quartiles, whiskers and outlier counts per cohort and column.
COHORT_BOX_STATS_SQL = "WITH" + _q.COHORT_CTES + """,
q AS (
  SELECT cohort, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM cohort_values WHERE value IS NOT NULL GROUP BY cohort, "column"),
lim AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT l.cohort, l."column", l.q1, l.median, l.q3,
       min(v.value) FILTER (WHERE v.value >= l.lo) AS lower_whisker,
       max(v.value) FILTER (WHERE v.value <= l.hi) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v.value < l.lo OR v.value > l.hi) AS BIGINT) AS n_outliers
FROM lim l JOIN cohort_values v ON v.cohort = l.cohort AND v."column" = l."column" AND v.value IS NOT NULL
GROUP BY l.cohort, l."column", l.q1, l.median, l.q3
"""

# Least-squares line per cohort and its test-split error.
PLAYER_LINEAR_BY_COHORT_SQL = "WITH" + _q.COHORT_CTES + """,
counts AS (
  SELECT cohort, CAST(count(*) FILTER (WHERE is_train) AS BIGINT) AS n_train,
         CAST(count(*) FILTER (WHERE NOT is_train) AS BIGINT) AS n_test
  FROM player_split GROUP BY cohort),
m AS (
  SELECT cohort, count(*) AS n, sum((players - prediction) * (players - prediction)) AS sse,
         avg(abs(players - prediction)) AS mae, var_pop(players) * count(*) AS sst
  FROM player_scored WHERE NOT is_train AND prediction IS NOT NULL GROUP BY cohort)
SELECT c.cohort, c.n_train, c.n_test, l.slope, l.intercept,
       CASE WHEN m.sst > 0 THEN sqrt(m.sse / m.n) END AS rmse,
       CASE WHEN m.sst > 0 THEN m.mae END AS mae,
       CASE WHEN m.sst > 0 THEN 1 - m.sse / m.sst END AS r2,
       CASE WHEN m.sst > 0 AND m.n > 2 THEN 1 - (m.sse / m.sst) * (m.n - 1) / (m.n - 2) END AS adjusted_r2
FROM counts c LEFT JOIN player_lines_fit l ON l.cohort = c.cohort LEFT JOIN m ON m.cohort = c.cohort
"""

# Per cohort, the twenty test games with the most players and the line's prediction.
TOP_PLAYER_PREDICTIONS_SQL = "WITH" + _q.COHORT_CTES + """
SELECT cohort, CAST(rank AS INTEGER) AS rank, app_id, total_reviews, players, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY players DESC, app_id, total_reviews) AS rank
  FROM player_scored WHERE NOT is_train)
WHERE rank <= 20
"""

# Service against log totals at the 2018-07-01 cutoff.
REVIEW_TOTALS_CROSS_CHECK_SQL = "WITH" + _q.SUMMARY_CTES + "," + _q.COUNTED_CTE + """,
at_cutoff AS (
  SELECT app_id,
         count(*) FILTER (WHERE created_at <= TIMESTAMPTZ '2018-07-01 00:00:00+00') AS t,
         count(*) FILTER (WHERE created_at <= TIMESTAMPTZ '2018-07-01 00:00:00+00' AND voted_up) AS p
  FROM counted GROUP BY app_id),
log AS (
  SELECT g.app_id, coalesce(a.t, 0) AS t, coalesce(a.p, 0) AS p
  FROM (SELECT DISTINCT app_id FROM game_reviews WHERE app_id IS NOT NULL) g
  LEFT JOIN at_cutoff a ON a.app_id = g.app_id)
SELECT s.app_id, s.total_reviews AS service_total, CAST(l.t AS BIGINT) AS log_total,
       CAST(s.total_reviews - l.t AS BIGINT) AS total_gap,
       CASE WHEN s.total_reviews <> 0 THEN CAST(s.total_positive AS DOUBLE) / s.total_reviews END AS service_positive_share,
       CASE WHEN l.t <> 0 THEN CAST(l.p AS DOUBLE) / l.t END AS log_positive_share
FROM snapshot_2018 s JOIN log l ON l.app_id = s.app_id
"""

# Every released and reviewed game on its cohort's line.
ESTIMATED_PLAYER_COUNTS_SQL = "WITH" + _q.COHORT_CTES + """
SELECT y.app_id, CAST(greatest(2013, least(y.year, 2019)) AS INTEGER) AS cohort, s.total_reviews, p.players,
       l.intercept + l.slope * s.total_reviews AS estimated_players
FROM release_years y JOIN snapshot_2018 s ON s.app_id = y.app_id
LEFT JOIN (SELECT app_id, arg_max(players, line_no) AS players FROM pl_records
           WHERE app_id IS NOT NULL AND players IS NOT NULL GROUP BY app_id) p ON p.app_id = y.app_id
LEFT JOIN player_lines_fit l ON l.cohort = greatest(2013, least(y.year, 2019))
WHERE y.year IS NOT NULL AND s.total_reviews <> 0 AND s.total_positive <> 0 AND s.total_negative <> 0
  AND s.review_score <> 0
"""
