"""Crawled HTML pages: listing tables and detail-page breakdown sections.

Pages pass through an HTML parser once, in Arrow batches; pages that do not even mention
the wanted class never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from salelift.functions import id_after_app, parse_price
from salelift.functions.html_tables import LISTING_CLASS, SECTION_CLASS, page_tables


def body_rows(rows: Column, min_cells: int) -> Column:
    """Rows after the header row that have at least ``min_cells`` cells, in page order."""
    return F.filter(F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0))), lambda row: F.size(row["cells"]) >= min_cells)


def extract_catalog(pages: DataFrame, free_price: float | None = None) -> DataFrame:
    """Catalog rows from the first app-table of each listing page.

    A game priced "Free" gets ``free_price``.

    Columns: page_id, position (kept rows from 1), id, title, url, price, discount,
    popularity.  Rows with fewer than five cells are skipped.
    """
    listings = pages.filter(F.contains("html", F.lit(LISTING_CLASS))).select("page_id", page_tables("html")["listing"].alias("rows"))
    rows = listings.select("page_id", F.posexplode(body_rows(F.col("rows"), 5)).alias("pos", "row"))
    text = rows.select("page_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("row.href").alias("url"),
                       *(F.col("row.cells")[i].alias(name) for i, name in enumerate(["title", "price_text", "discount", "popularity"], 1)))
    free = F.when(F.lower("price_text") == "free", F.lit(free_price).cast("double"))
    return text.select("page_id", "position", id_after_app("url").alias("id"), "title", "url",
                       free.otherwise(parse_price("price_text")).alias("price"), "discount", "popularity")


def catalog_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """id, status, old_price and new_price of every game listed in two catalogs of (id, price).

    Several listings of a game count as one at the lowest price.  Only prices per id are
    shuffled, reduced within each task first.
    """
    sides = old.select("id", F.lit(True).alias("old"), "price").unionByName(new.select("id", F.lit(False).alias("old"), "price"))
    games = sides.where("id IS NOT NULL").groupBy("id").agg(
        F.max("old").alias("in_old"), F.min("old").alias("only_old"),
        F.min(F.when(F.col("old"), F.col("price"))).alias("old_price"), F.min(F.when(~F.col("old"), F.col("price"))).alias("new_price"))
    status = (F.when(~F.col("in_old"), "added").when(F.col("only_old"), "removed")
              .when(F.col("old_price").eqNullSafe(F.col("new_price")), "unchanged").otherwise("repriced"))
    return games.select("id", status.alias("status"), "old_price", "new_price")


def breakdown_sections(pages: DataFrame) -> DataFrame:
    """Pages that may hold breakdown sections, each as its rows of cells."""
    return pages.filter(F.contains("html", F.lit(SECTION_CLASS))).select("page_id", "url", page_tables("html")["sections"].alias("sections"))


def extract_section_log(pages: DataFrame, section: int, names: list[str]) -> DataFrame:
    """Rows of the ``section``-th (0-based) breakdown section on pages with exactly two.

    The header row and rows with fewer than four cells are skipped; cells 0..3 become
    ``names`` as text; position numbers kept rows from 1.
    """
    secs = breakdown_sections(pages).filter(F.size("sections") == 2)
    rows = secs.select("page_id", F.posexplode(body_rows(F.col("sections")[section], 4)).alias("pos", "row"))
    return rows.select("page_id", (F.col("pos") + 1).cast("int").alias("position"),
                       *[F.col("row.cells")[i].alias(n) for i, n in enumerate(names)])


def page_app_ids(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Detail pages (at least one breakdown section) resolved to a catalog game by URL id."""
    detail = breakdown_sections(pages).filter(F.size("sections") > 0).select("page_id", id_after_app("url").alias("app_id"))
    ids = catalog.select(F.col("id").alias("app_id"))
    return detail.join(ids, "app_id", "left_semi").select("page_id", "app_id")


def duplicate_contents(pages: DataFrame) -> DataFrame:
    """Every page of each group of byte-identical pages (two or more), none kept as original.

    Pages are grouped by the SHA-256 of their UTF-8 bytes: only digests are shuffled
    and counted (map-side combined), and the counts join back to the pages.
    """
    hashed = pages.select("page_id", "url", F.sha2(F.col("html"), 256).alias("content_hash"))
    groups = (hashed.groupBy("content_hash").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
              .filter(F.col("group_size") >= 2))
    return hashed.join(groups, "content_hash").select("page_id", "content_hash", "group_size",
                                                      F.col("url").alias("refetch_url"))
