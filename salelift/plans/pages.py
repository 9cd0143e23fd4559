"""Jobs over crawled HTML pages: catalog and price/sale logs, page ids, duplicate pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salelift.functions import id_after_app
from salelift.operators import pages as ops
from salelift.sources.tables import read_table
from salelift.sources.writers import write_csv, write_per_entity

PRICE_LOG_COLUMNS = ["date", "price", "gain", "discount"]
SALE_LOG_COLUMNS = ["sale", "date_start", "price", "discount"]


def catalog_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows (title, link, id, price, discount, popularity) from listing pages."""
    return ops.extract_catalog(read_table(spark, data_dir, "store_pages"))


def write_catalog(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the extracted catalog as CSV with a header."""
    write_csv(catalog_extraction(spark, data_dir), out_dir)


def price_log_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price log of detail pages with exactly two breakdown sections."""
    return ops.extract_section_log(read_table(spark, data_dir, "store_pages"), 0, PRICE_LOG_COLUMNS)


def sale_log_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale log of detail pages with exactly two breakdown sections."""
    return ops.extract_section_log(read_table(spark, data_dir, "store_pages"), 1, SALE_LOG_COLUMNS)


def _per_game(spark: SparkSession, data_dir: str, log: DataFrame) -> DataFrame:
    """Attach the game id read from each page's URL, for one output folder per game."""
    pages = read_table(spark, data_dir, "store_pages").select("page_id", id_after_app("url").alias("app_id"))
    return log.join(pages, "page_id")


def write_price_logs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write one price-log CSV per game under ``out_dir/app_id=<id>/``."""
    write_per_entity(_per_game(spark, data_dir, price_log_extraction(spark, data_dir)), out_dir, key="app_id")


def write_sale_logs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write one sale-log CSV per game under ``out_dir/app_id=<id>/``."""
    write_per_entity(_per_game(spark, data_dir, sale_log_extraction(spark, data_dir)), out_dir, key="app_id")


def page_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crawled detail page resolved to the catalog game its URL names."""
    return ops.page_app_ids(read_table(spark, data_dir, "store_pages"), read_table(spark, data_dir, "store_catalog"))


def catalog_recrawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games added, removed, repriced and unchanged between the stored catalog and the later crawl."""
    crawled = ops.extract_catalog(read_table(spark, data_dir, "store_pages"), free_price=0.0)
    return ops.catalog_difference(read_table(spark, data_dir, "store_catalog"), crawled)


def duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of each group of byte-identical pages, with its refetch URL."""
    return ops.duplicate_contents(read_table(spark, data_dir, "store_pages"))


# Members of groups of byte-identical pages.
DUPLICATE_PAGES_SQL = """
WITH h AS (SELECT page_id, url, sha256(html) AS content_hash FROM store_pages),
g AS (SELECT content_hash, CAST(count(*) AS BIGINT) AS group_size FROM h GROUP BY content_hash HAVING count(*) >= 2)
SELECT h.page_id, h.content_hash, g.group_size, h.url AS refetch_url FROM h JOIN g USING (content_hash)
"""

# Detail pages whose URL id is a catalog game.
PAGE_APP_IDS_SQL = """
WITH d AS (
  SELECT page_id,
         CASE WHEN strpos(url, 'app/') > 0
              THEN TRY_CAST(regexp_extract(substr(url, strpos(url, 'app/') + 4), '^([0-9]+)', 1) AS BIGINT) END AS app_id
  FROM store_pages
  WHERE regexp_matches(html, '(?is)<section\\b[^>]*\\bclass\\s*=\\s*["''][^"'']*\\bbreakdown\\b'))
SELECT page_id, app_id FROM d WHERE app_id IN (SELECT id FROM store_catalog)
"""
