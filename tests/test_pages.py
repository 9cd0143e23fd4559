"""Listing tables and breakdown sections of crawled pages (all markup invented for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from salelift.operators import pages
from salelift.sources.schemas import STORE_PAGES
from tables import dataset_dir

LISTING = """<html><body><table class="nav"><tr><td>x</td></tr></table>
<table class="app-table wide"><thead><tr><th>#</th><th>Game</th><th>Price</th><th>Discount</th><th>Popularity</th></tr></thead>
<tbody>
<tr><td>1</td><td><a href="https://store.example.com/app/10/A/"><b>Tom &amp; Jerry&trade;</b></a></td><td>$9.99</td><td>-50%</td><td>1,234</td></tr>
<tr><td>2</td><td><a href='https://store.example.com/sub/77/'> Bundle </a></td><td>Free</td><td></td><td>12</td></tr>
<tr><td>3</td><td>short</td></tr>
<tr><td>4</td><td><a href="https://store.example.com/app/30/C/">&#67;&#x44;</a></td><td>$1,299.00</td><td>&mdash;</td><td>5</td></tr>
</tbody></table>
<table class="app-table"><tr><th>h</th></tr><tr><td>0</td><td>second table</td><td>$1</td><td></td><td>1</td></tr></table>
</body></html>"""

DETAIL = """<section class="breakdown"><table><tr><th>Date</th><th>Price</th><th>Gain</th><th>Discount</th></tr>
<tr><td>Apr 17, 2015</td><td>$14.99</td><td>&mdash;</td><td></td></tr>
<tr><td>only</td><td>three</td><td>cells</td></tr>
<tr><td>Apr 23, 2015</td><td><i>$3.74</i></td><td>-11.25</td><td>-75%</td></tr></table></section>
<section class="breakdown"><table><tr><th>Sale</th><th>Start</th><th>Price</th><th>Discount</th></tr>
<tr><td>Summer &amp; Fun</td><td>Jun 17, 2015</td><td>$2.99</td><td>-80%</td></tr></table></section>"""

ONE_SECTION = """<section class="breakdown"><table><tr><th>Date</th></tr>
<tr><td>a</td><td>b</td><td>c</td><td>d</td></tr></table></section>"""

HEADER_ONLY = DETAIL.split("<section")[0] + "<section" + DETAIL.split("<section")[1] + \
    """<section class="breakdown"><table><tr><th>Sale</th></tr></table></section>"""


NESTED = """<!-- <table class="app-table"><tr><th>old</th></tr><tr><td>0<td>gone<td>$1<td><td>1</tr></table>
<section class="breakdown"></section> --><script>var t = '<table class="app-table">';</script>
<TABLE CLASS='x app-table'><tr><th>#<th>Game<th>Price<th>Discount<th>Popularity
<tr><td>1<td><a name=top></a><table><tr><td>in<td>ner</table> One<td>$1.50<td><td>5
<tr><td>2</td><td><a title="a > b" href="/app/20/">Two</a></td><td>Free</td><td></td></section><td>6</td></tr></TABLE>"""


def test_nested_and_commented_out_tables(spark):
    df = _pages(spark, [(1, "https://tracker.example.net/app/10/", NESTED)])
    got = [tuple(r)[1:] for r in pages.extract_catalog(df).orderBy("position").collect()]
    assert got == [(1, None, "inner One", None, 1.5, "", "5"), (2, 20, "Two", "/app/20/", None, "", "6")]
    assert pages.page_app_ids(df, spark.createDataFrame([(10,)], "id long")).count() == 0
    inner = DETAIL.replace("<i>$3.74</i>", "<table><tr><td>$3<td>.74<tr><td>a<td>b<td>c<td>d</table>").replace("<section", "<!-- <section class='breakdown'> --><section")
    log = pages.extract_section_log(_pages(spark, [(1, "u", inner)]), 0, ["date", "price", "gain", "discount"])
    assert [tuple(r)[1:] for r in log.orderBy("position").collect()] == [
        (1, "Apr 17, 2015", "$14.99", "—", ""), (2, "Apr 23, 2015", "$3.74abcd", "-11.25", "-75%")]


def _pages(spark, items):
    t = dt.datetime(2022, 12, 1)
    return spark.createDataFrame([(pid, url, t, html) for pid, url, html in items], STORE_PAGES)


def test_catalog_rows_from_first_app_table(spark):
    df = _pages(spark, [(1, "https://tracker.example.net/games/?page=1", LISTING)])
    got = [tuple(r) for r in pages.extract_catalog(df).orderBy("position").collect()]
    assert got == [
        (1, 1, 10, "Tom & Jerry™", "https://store.example.com/app/10/A/", 9.99, "-50%", "1,234"),
        (1, 2, None, "Bundle", "https://store.example.com/sub/77/", None, "", "12"),
        (1, 3, 30, "CD", "https://store.example.com/app/30/C/", None, "—", "5"),
    ]


def test_price_and_sale_logs_need_exactly_two_sections(spark):
    df = _pages(spark, [(1, "https://tracker.example.net/app/10/", DETAIL),
                        (2, "https://tracker.example.net/app/20/", ONE_SECTION),
                        (3, "https://tracker.example.net/app/30/", DETAIL + ONE_SECTION)])
    price_log = [tuple(r) for r in pages.extract_section_log(df, 0, ["date", "price", "gain", "discount"])
                 .orderBy("page_id", "position").collect()]
    assert price_log == [(1, 1, "Apr 17, 2015", "$14.99", "—", ""), (1, 2, "Apr 23, 2015", "$3.74", "-11.25", "-75%")]
    sale_log = [tuple(r) for r in pages.extract_section_log(df, 1, ["sale", "date_start", "price", "discount"]).collect()]
    assert sale_log == [(1, 1, "Summer & Fun", "Jun 17, 2015", "$2.99", "-80%")]


def test_header_only_second_section_gives_no_sale_rows(spark):
    df = _pages(spark, [(1, "https://tracker.example.net/app/10/", HEADER_ONLY)])
    assert pages.extract_section_log(df, 1, ["sale", "date_start", "price", "discount"]).count() == 0
    assert pages.extract_section_log(df, 0, ["date", "price", "gain", "discount"]).count() == 2


def test_page_ids_resolve_through_catalog(spark):
    df = _pages(spark, [(1, "https://tracker.example.net/app/10/", DETAIL),
                        (2, "https://tracker.example.net/app/99/", DETAIL),
                        (3, "https://tracker.example.net/games/?page=1", LISTING),
                        (4, "https://tracker.example.net/x/app/abc/app/10/", DETAIL)])
    catalog = spark.createDataFrame([(10,)], "id long")
    assert {tuple(r) for r in pages.page_app_ids(df, catalog).collect()} == {(1, 10)}


def test_every_member_of_identical_pages_is_listed(spark):
    df = _pages(spark, [(1, "u1", DETAIL), (2, "u2", DETAIL), (3, "u3", DETAIL), (4, "u4", LISTING)])
    got = {(r.page_id, r.group_size, r.refetch_url) for r in pages.duplicate_contents(df).collect()}
    assert got == {(1, 3, "u1"), (2, 3, "u2"), (3, 3, "u3")}


class _Tables:
    """An independent parse with Python's HTML parser, collecting tables, rows, cells and links."""

    def __init__(self, html_text: str):
        from html.parser import HTMLParser

        self.tables, self.sections = [], []
        outer = self

        class P(HTMLParser):
            def __init__(self):
                super().__init__(convert_charrefs=True)
                self.table = self.row = self.cell = None
                self.section = None

            def handle_starttag(self, tag, attrs):
                attrs = dict(attrs)
                classes = (attrs.get("class") or "").split()
                if tag == "section" and "breakdown" in classes:
                    self.section = []
                    outer.sections.append(self.section)
                elif tag == "table":
                    self.table = {"app": "app-table" in classes, "rows": []}
                    outer.tables.append(self.table)
                    if self.section is not None:
                        self.section.append(self.table)
                elif tag == "tr" and self.table is not None:
                    self.row = {"cells": [], "href": None}
                    self.table["rows"].append(self.row)
                elif tag in ("td", "th") and self.row is not None:
                    self.cell = []
                elif tag == "a" and self.row is not None and self.row["href"] is None:
                    self.row["href"] = attrs.get("href")

            def handle_endtag(self, tag):
                if tag in ("td", "th") and self.cell is not None:
                    self.row["cells"].append("".join(self.cell).strip())
                    self.cell = None
                elif tag == "table":
                    self.table = None
                elif tag == "section":
                    self.section = None

            def handle_data(self, data):
                if self.cell is not None:
                    self.cell.append(data)

        P().feed(html_text)


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_extraction_agrees_with_an_html_parser_on_crawled_pages(spark, data_root, dataset):
    import os
    import pyarrow.parquet as pq

    data_dir = dataset_dir(data_root, dataset)
    pages_tbl = pq.read_table(f"{data_dir}/store_pages.parquet").to_pylist()
    expected_catalog, expected_prices = [], []
    for page in pages_tbl:
        parsed = _Tables(page["html"])
        app_tables = [t for t in parsed.tables if t["app"]]
        if app_tables:
            kept = [r for r in app_tables[0]["rows"][1:] if len(r["cells"]) >= 5]
            for i, r in enumerate(kept, 1):
                expected_catalog.append((page["page_id"], i, r["cells"][1], r["href"], r["cells"][3], r["cells"][4]))
        if len(parsed.sections) == 2 and parsed.sections[0]:
            kept = [r for r in parsed.sections[0][0]["rows"][1:] if len(r["cells"]) >= 4]
            for i, r in enumerate(kept, 1):
                expected_prices.append((page["page_id"], i, *r["cells"][:4]))
    df = spark.read.parquet(f"{data_dir}/store_pages.parquet")
    got_catalog = sorted((r.page_id, r.position, r.title, r.url, r.discount, r.popularity)
                         for r in pages.extract_catalog(df).collect())
    got_prices = sorted(tuple(r) for r in pages.extract_section_log(df, 0, ["date", "price", "gain", "discount"]).collect())
    assert got_catalog == sorted(expected_catalog)
    assert got_prices == sorted(expected_prices)
