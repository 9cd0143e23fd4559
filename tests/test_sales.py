"""Reviews counted up to a day, and catalogs compared, on small made-up rows."""

from __future__ import annotations

from salelift.operators.pages import catalog_difference
from salelift.operators.reviews import reviews_until
from tables import rows_of


def test_reviews_at_midnight_count_for_the_day_they_start(spark):
    reviews = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP'2020-01-02 00:00:00'), (1L, TIMESTAMP'2020-01-02 00:00:01'),
                           (2L, TIMESTAMP'2020-01-01 12:00:00') AS t(app_id, created_at)""")
    days = spark.sql("""SELECT * FROM VALUES (1L, DATE'2020-01-01'), (1L, DATE'2020-01-02'), (1L, DATE'2020-01-03'),
                        (3L, DATE'2020-01-03') AS t(app_id, date)""")
    assert [r[2] for r in rows_of(reviews_until(reviews, days))] == [0, 1, 2, 0]


def test_catalogs_compare_lowest_prices(spark):
    old = spark.createDataFrame([(1, 5.0), (1, 4.0), (2, None), (3, 1.0), (4, 2.0), (6, None)], "id bigint, price double")
    new = spark.createDataFrame([(1, 4.0), (2, None), (3, None), (5, 0.0), (6, 1.0), (None, 1.0)], "id bigint, price double")
    assert [r[:2] for r in rows_of(catalog_difference(old, new))] == [
        (1, "unchanged"), (2, "unchanged"), (3, "repriced"), (4, "removed"), (5, "added"), (6, "repriced")]
