"""SQL building blocks (common table expressions) shared by the SQL statements of the jobs' results."""

# Latest scrape per game and day, then price changes with ratio and whole-percent discount.
PRICE_CHANGE_CTES = """
ph_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY app_id, date
           ORDER BY scraped_at DESC, price DESC NULLS LAST, owners DESC NULLS LAST) AS rn
  FROM price_history),
ph_daily AS (SELECT app_id, date, owners, price FROM ph_ranked WHERE rn = 1),
ph_next AS (SELECT *, lead(price) OVER (PARTITION BY app_id ORDER BY date) AS price_change_to FROM ph_daily),
changes AS (
  SELECT app_id, date, owners, price, price_change_to,
         round(100.0 * price_change_to / NULLIF(price, 0), 2) AS price_ratio_pct,
         CAST(round(100.0 * (price - price_change_to) / NULLIF(price, 0)) AS INTEGER) AS discount
  FROM ph_next
  WHERE price IS NOT NULL AND price_change_to IS NOT NULL AND price <> price_change_to)
"""

# The counted reviews: one version per review_id.
COUNTED_CTE = """
counted AS (
  SELECT app_id, voted_up, created_at FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
             ORDER BY updated_at DESC, ingested_at DESC, voted_up DESC) AS rn
    FROM game_reviews) WHERE rn = 1)
"""

# Price changes with review totals as of 00:00 UTC of each change date.
CHANGES_WITH_REVIEWS_CTES = PRICE_CHANGE_CTES + "," + COUNTED_CTE + """,
changes_with_reviews AS (
  SELECT c.app_id, c.date, TRY_CAST(c.owners AS DOUBLE) AS owners, c.price, c.price_change_to,
         c.price_ratio_pct AS discount,
         CAST(count(r.app_id) AS BIGINT) AS total_reviews,
         CAST(count(r.app_id) FILTER (WHERE r.voted_up) AS BIGINT) AS total_positive,
         CAST(count(r.app_id) FILTER (WHERE NOT r.voted_up) AS BIGINT) AS total_negative,
         CAST(CASE WHEN count(r.app_id) = 0 THEN 0
              ELSE floor(9 * count(r.app_id) FILTER (WHERE r.voted_up) / count(r.app_id)) END AS INTEGER) AS review_score
  FROM changes c LEFT JOIN counted r
    ON r.app_id = c.app_id AND r.created_at <= CAST(c.date AS TIMESTAMP) AT TIME ZONE 'UTC'
  GROUP BY c.app_id, c.date, c.owners, c.price, c.price_change_to, c.price_ratio_pct)
"""

# Step-0 timeline over a change-log relation named {src}.
TIMELINE_CTES = """
tl_src AS (
  SELECT * FROM {src}
  WHERE date IS NOT NULL AND owners IS NOT NULL AND price IS NOT NULL AND price_change_to IS NOT NULL
    AND discount IS NOT NULL AND total_reviews IS NOT NULL AND total_positive IS NOT NULL
    AND total_negative IS NOT NULL AND review_score IS NOT NULL),
tl_complete AS (
  SELECT app_id, date, owners, price, price_change_to,
         CAST(round(100.0 * (price - price_change_to) / NULLIF(price, 0)) AS INTEGER) AS discount,
         total_reviews, total_positive, total_negative, review_score
  FROM tl_src),
tl_indexed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY app_id ORDER BY date) AS INTEGER) AS index FROM tl_complete),
timeline AS (
  SELECT app_id, date, owners, price, price_change_to, discount, total_reviews, total_positive,
         total_negative, review_score, index,
         lag(date) OVER w AS prev_date, lag(total_reviews) OVER w AS prev_total_reviews,
         lag(total_positive) OVER w AS prev_total_positive, lag(total_negative) OVER w AS prev_total_negative,
         lag(review_score) OVER w AS prev_review_score, lag(discount) OVER w AS prev_discount,
         lead(date) OVER w AS next_date, lead(total_reviews) OVER w AS next_total_reviews,
         lead(total_positive) OVER w AS next_total_positive, lead(total_negative) OVER w AS next_total_negative,
         lead(review_score) OVER w AS next_review_score, lead(discount) OVER w AS next_discount
  FROM tl_indexed WINDOW w AS (PARTITION BY app_id ORDER BY date))
"""

# Step-1 episodes over the relation ``timeline``.
EPISODE_CTES = """
ep_rises AS (
  SELECT * FROM timeline
  WHERE discount < 0 AND prev_date IS NOT NULL AND prev_total_reviews IS NOT NULL
    AND prev_total_positive IS NOT NULL AND prev_total_negative IS NOT NULL AND prev_review_score IS NOT NULL
    AND prev_discount IS NOT NULL AND next_date IS NOT NULL AND next_total_reviews IS NOT NULL
    AND next_total_positive IS NOT NULL AND next_total_negative IS NOT NULL AND next_review_score IS NOT NULL
    AND next_discount IS NOT NULL AND owners IS NOT NULL),
ep_base AS (
  SELECT app_id, date, owners, prev_discount AS discount, total_reviews, total_positive, total_negative,
         review_score, index, prev_date, prev_total_reviews, prev_total_positive, prev_total_negative,
         prev_review_score, prev_discount, next_date, next_total_reviews, next_total_positive,
         next_total_negative, next_review_score, next_discount,
         total_reviews - prev_total_reviews AS total_increase,
         total_positive - prev_total_positive AS positive_increase,
         total_negative - prev_total_negative AS negative_increase,
         CAST(datediff('day', prev_date, date) AS INTEGER) AS days_increase,
         next_total_reviews - total_reviews AS total_normal,
         next_total_positive - total_positive AS positive_normal,
         next_total_negative - total_negative AS negative_normal,
         CAST(datediff('day', date, next_date) AS INTEGER) AS days_normal,
         price_change_to AS raw_price, price AS sale_price,
         CAST(total_reviews - prev_total_reviews AS DOUBLE) / NULLIF(datediff('day', prev_date, date), 0) AS total_increase_rate,
         CAST(next_total_reviews - total_reviews AS DOUBLE) / NULLIF(datediff('day', date, next_date), 0) AS total_normal_rate,
         CAST(trunc(price / 10) AS INTEGER) AS sale_price_scale
  FROM ep_rises),
episodes AS (
  SELECT *, CASE WHEN min(sale_price) OVER (PARTITION BY app_id ORDER BY index
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                   OR sale_price < min(sale_price) OVER (PARTITION BY app_id ORDER BY index
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              THEN 1 ELSE 0 END AS historical_low
  FROM ep_base)
"""

# App-detail fetches parsed: validity, key check, the game's entry and the tag-acceptance flag.
APP_DETAIL_CTES = """
ad_fetches AS (SELECT * FROM app_details QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetched_at) = 1),
ad_docs AS (
  SELECT fetch_id, app_id, fetched_at, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
              THEN CAST(body AS JSON) END AS doc
  FROM ad_fetches),
ad_entries AS (
  SELECT *, doc IS NOT NULL AS valid,
         coalesce(json_keys(doc) = [CAST(app_id AS VARCHAR)], false) AS keyed,
         json_extract(doc, '$."' || CAST(app_id AS VARCHAR) || '"') AS entry
  FROM ad_docs),
ad_parsed AS (
  SELECT *,
         coalesce(json_type(entry, '$.success') = 'BOOLEAN' AND json_extract_string(entry, '$.success') = 'true',
                  false) AS success,
         coalesce(json_type(entry, '$.data.genres') = 'ARRAY', false) AS has_genres,
         coalesce(json_type(entry, '$.data.categories') = 'ARRAY', false) AS has_categories
  FROM ad_entries),
ad_status AS (
  SELECT *, CASE WHEN body IS NULL THEN 'retry'
                 WHEN NOT valid OR NOT success THEN 'failed'
                 WHEN NOT has_genres THEN 'incomplete'
                 WHEN coalesce(json_type(entry, '$.data.release_date.coming_soon') = 'BOOLEAN'
                      AND json_extract_string(entry, '$.data.release_date.coming_soon') = 'true', false) THEN 'unreleased'
                 ELSE 'accepted' END AS status,
            valid AND keyed AND success AND has_genres AS tag_ok
  FROM ad_parsed),
game_tags AS (
  SELECT app_id,
         json_extract_string(entry, '$.data.genres[*].id') AS genres,
         CASE WHEN has_categories THEN json_extract_string(entry, '$.data.categories[*].id')
              ELSE CAST([] AS VARCHAR[]) END AS categories
  FROM ad_status WHERE tag_ok
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
genre_entries AS (
  SELECT a.fetched_at, a.fetch_id, r.pos,
         json_extract_string(a.entry, '$.data.genres[' || r.pos || '].id') AS id,
         json_extract_string(a.entry, '$.data.genres[' || r.pos || '].description') AS name
  FROM ad_status a,
       LATERAL (SELECT unnest(range(CAST(json_array_length(json_extract(a.entry, '$.data.genres')) AS BIGINT))) AS pos) r
  WHERE a.tag_ok),
genre_dict AS (
  SELECT id, arg_min(name, (fetched_at, fetch_id, pos)) AS name FROM genre_entries WHERE id IS NOT NULL GROUP BY id)
"""

# Review-summary fetches parsed, with their status.
SUMMARY_CTES = """
rs_fetches AS (SELECT * FROM review_summaries QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetched_at) = 1),
rs_docs AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
                 THEN CAST(body AS JSON) END AS doc
  FROM rs_fetches),
rs_status AS (
  SELECT *, CASE WHEN http_status = 429 OR body IS NULL THEN 'retry'
                 WHEN http_status <> 200 OR doc IS NULL
                   OR NOT coalesce(json_type(doc, '$.success') IN ('UBIGINT', 'BIGINT')
                                   AND CAST(json_extract_string(doc, '$.success') AS BIGINT) = 1, false)
                   OR NOT coalesce(json_type(doc, '$.query_summary') = 'OBJECT', false) THEN 'failed'
                 ELSE 'accepted' END AS status
  FROM rs_docs),
snapshot_2018 AS (
  SELECT app_id,
         TRY_CAST(json_extract_string(doc, '$.query_summary.review_score') AS INTEGER) AS review_score,
         json_extract_string(doc, '$.query_summary.review_score_desc') AS review_score_desc,
         TRY_CAST(json_extract_string(doc, '$.query_summary.total_positive') AS BIGINT) AS total_positive,
         TRY_CAST(json_extract_string(doc, '$.query_summary.total_negative') AS BIGINT) AS total_negative,
         TRY_CAST(json_extract_string(doc, '$.query_summary.total_reviews') AS BIGINT) AS total_reviews
  FROM rs_status WHERE status = 'accepted' AND cutoff_date = DATE '2018-07-01'
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, fetch_id DESC) = 1)
"""

# Release years of released games from their latest payload with a release date.
RELEASE_YEAR_CTES = """
ry_latest AS (
  SELECT app_id, entry FROM ad_status
  WHERE valid AND keyed AND success AND coalesce(json_type(entry, '$.data.release_date') = 'OBJECT', false)
  QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
release_years AS (
  SELECT app_id,
         CASE WHEN regexp_full_match(string_split(coalesce(json_extract_string(entry, '$.data.release_date.date'), ''), ' ')[-1], '[+-]?[0-9]{1,9}')
              THEN CAST(string_split(json_extract_string(entry, '$.data.release_date.date'), ' ')[-1] AS INTEGER) END AS year
  FROM ry_latest
  WHERE NOT coalesce(json_type(entry, '$.data.release_date.coming_soon') = 'BOOLEAN'
                     AND json_extract_string(entry, '$.data.release_date.coming_soon') = 'true', false))
"""

# Player-count lines split into CSV fields, three-field records cleaned.
PLAYER_CTES = """
pl_fields AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(line, '(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?)(?:,(?:"(?:[^"]|"")*"|(?:[^,"][^,]*)?))*')
              THEN list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|(?:[^,"][^,]*)?)', 1),
                                  lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END)
         END AS f
  FROM player_lines),
pl_records AS (
  SELECT line_no, f[1] AS title,
         CASE WHEN regexp_full_match(trim(replace(f[2], ',', '')), '[+-]?[0-9]{1,18}')
              THEN CAST(trim(replace(f[2], ',', '')) AS BIGINT) END AS players,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]{1,18}') THEN CAST(trim(f[3]) AS BIGINT) END AS app_id
  FROM pl_fields
  WHERE len(f) = 3
    AND NOT (lower(trim(f[1])) = 'title' AND lower(trim(f[2])) = 'players estimate' AND lower(trim(f[3])) = 'app id')),
player_counts AS (SELECT DISTINCT title, players, app_id FROM pl_records)
"""

# Paid catalog rows paired with every cleaned player-count record of the game.
PAID_CATALOG_CTES = PLAYER_CTES + """,
paid_catalog AS (
  SELECT c.id, c.title, c.url, c.price, c.discount, c.popularity, p.players
  FROM store_catalog c JOIN player_counts p ON p.app_id = c.id
  WHERE c.price IS NOT NULL AND c.price <> 0)
"""

# (genre name, price) rows of the genre price report.
GENRE_ROW_CTES = PAID_CATALOG_CTES + "," + APP_DETAIL_CTES + """,
genre_rows AS (
  SELECT d.name, g.price
  FROM (SELECT p.price, trim(unnest(t.genres)) AS gid
        FROM paid_catalog p JOIN game_tags t ON t.app_id = p.id) g
  JOIN (SELECT trim(id) AS gid, name FROM genre_dict) d ON d.gid = g.gid
  WHERE g.gid NOT IN ('51', '53', '55', '57'))
"""

# Real sales with start-of-sale features, restricted to games with genres and categories.
FEATURE_CTES = """
sales AS (
  SELECT app_id, CAST(row_number() OVER (PARTITION BY app_id ORDER BY date) AS INTEGER) AS index,
         CAST(year(prev_date) AS INTEGER) AS year, prev_total_reviews AS popularity,
         prev_review_score AS review_score, discount, historical_low, sale_price_scale, days_increase AS days,
         total_increase_rate AS sale_increase_rate, total_normal_rate AS normal_increase_rate,
         total_increase_rate - total_normal_rate AS effect_min, total_increase_rate + total_normal_rate AS effect_plus
  FROM episodes WHERE discount > 0),
features AS (
  SELECT s.* FROM sales s JOIN game_tags t ON t.app_id = s.app_id
  WHERE len(t.genres) > 0 AND len(t.categories) > 0)
"""

# Joined release years, 2018 totals and player counts; cohorts; caps.
COHORT_CTES = PLAYER_CTES + "," + APP_DETAIL_CTES + "," + RELEASE_YEAR_CTES + "," + SUMMARY_CTES + """,
cohort_joined AS (
  SELECT y.app_id, y.year, s.review_score, s.total_positive, s.total_negative, s.total_reviews, p.players
  FROM release_years y JOIN snapshot_2018 s ON s.app_id = y.app_id JOIN player_counts p ON p.app_id = y.app_id
  WHERE y.year IS NOT NULL AND s.total_reviews <> 0 AND s.total_positive <> 0 AND s.total_negative <> 0
    AND s.review_score <> 0),
cohorts AS (
  SELECT app_id, year, CAST(greatest(2013, least(year, 2019)) AS INTEGER) AS cohort, review_score,
         total_positive, total_negative, total_reviews, players
  FROM cohort_joined),
capped AS (
  SELECT * FROM cohorts
  WHERE players IS NOT NULL AND players <= CASE cohort WHEN 2013 THEN 10000000 WHEN 2014 THEN 1000000
        WHEN 2015 THEN 3000000 WHEN 2016 THEN 2000000 WHEN 2017 THEN 5000000 WHEN 2018 THEN 2000000
        WHEN 2019 THEN 1000000 END),
cohort_values AS (
  SELECT cohort, 'players' AS "column", CAST(players AS DOUBLE) AS value FROM cohorts
  UNION ALL SELECT cohort, 'total_reviews', CAST(total_reviews AS DOUBLE) FROM cohorts
  UNION ALL SELECT cohort, 'total_positive', CAST(total_positive AS DOUBLE) FROM cohorts
  UNION ALL SELECT cohort, 'total_negative', CAST(total_negative AS DOUBLE) FROM cohorts
  UNION ALL SELECT cohort, 'review_score', CAST(review_score AS DOUBLE) FROM cohorts),
player_split AS (
  SELECT *, (CAST('0x' || substr(md5('964:' || CAST(app_id AS VARCHAR)), 1, 8) AS BIGINT) % 100) < 75 AS is_train
  FROM capped),
player_lines_fit AS (
  SELECT cohort,
         CASE WHEN var_pop(total_reviews) > 0 THEN regr_slope(players, total_reviews) END AS slope,
         CASE WHEN var_pop(total_reviews) > 0 THEN regr_intercept(players, total_reviews) END AS intercept
  FROM player_split WHERE is_train GROUP BY cohort),
player_scored AS (
  SELECT s.cohort, s.app_id, s.total_reviews, s.players, s.is_train,
         l.intercept + l.slope * s.total_reviews AS prediction
  FROM player_split s LEFT JOIN player_lines_fit l ON l.cohort = s.cohort)
"""
