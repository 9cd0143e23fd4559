"""Rows of listing tables and breakdown sections, as a browser would find them in a page."""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

LISTING_CLASS, SECTION_CLASS = "app-table", "breakdown"
ROWS = T.ArrayType(T.StructType([T.StructField("href", T.StringType()), T.StructField("cells", T.ArrayType(T.StringType()))]))
TABLES = T.StructType([T.StructField("listing", ROWS), T.StructField("sections", T.ArrayType(ROWS))])


@dataclass(slots=True)
class Element:
    """An open section, table, row or cell; ``inside`` holds its rows, cells or text."""

    kind: str
    inside: list = field(default_factory=list)
    href: str | None = None


class TableParser(HTMLParser):
    """Collects ``listing`` (rows of the first listing table, None without one) and ``sections`` (rows of each breakdown section).

    The open elements form a stack, so rows of a table inside a cell do not count as rows
    of the outer table, though their text is part of the cell.  A new row or cell closes the
    one before it; comments and end tags without a start are ignored.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.listing: list[Element] | None = None
        self.sections: list[list[Element]] = []

    def close_within(self, kinds: tuple[str, ...], border: tuple[str, ...]) -> None:
        """Close the innermost element of a kind and all inside it, unless a border element lies between."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].kind in kinds:
                del self.open[at:]
                return
            if self.open[at].kind in border:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(reversed(attrs))  # the first of equal names counts
        classes = (attributes.get("class") or "").split()
        if tag in ("section", "table"):
            self.open.append(Element(tag))
            if tag == "table" and LISTING_CLASS in classes and self.listing is None:
                self.listing = self.open[-1].inside
            elif tag == "section" and SECTION_CLASS in classes:
                self.sections.append(self.open[-1].inside)
        elif tag == "tr":
            self.close_within(("row",), ("table", "section"))
            row = Element("row")
            for element in reversed(self.open):  # the row's table, and the sections around it up to an outer row
                if element.kind in ("row", "cell"):
                    break
                element.inside.append(row)
            self.open.append(row)
        elif tag in ("td", "th"):
            self.close_within(("cell",), ("row", "table", "section"))
            if self.open and self.open[-1].kind == "row":
                cell = Element("cell")
                self.open[-1].inside.append(cell)
                self.open.append(cell)
        elif tag == "a" and attributes.get("href") is not None:
            for element in self.open:
                element.href = attributes["href"] if element.href is None else element.href

    def handle_endtag(self, tag: str) -> None:
        if tag == "table":
            self.close_within(("table",), ("section",))
        elif tag == "section":
            self.close_within(("section",), ("table",))
        elif tag == "tr":
            self.close_within(("row",), ("table", "section"))
        elif tag in ("td", "th"):
            self.close_within(("cell",), ("row", "table", "section"))

    def handle_data(self, data: str) -> None:
        for element in self.open:
            if element.kind == "cell":
                element.inside.append(data)


def plain_rows(rows: list[Element] | None) -> list[dict] | None:
    """Each row's first link and the texts of its cells, white space at their ends removed."""
    if rows is None:
        return None
    return [{"href": row.href and row.href.strip(), "cells": ["".join(part for part in cell.inside if isinstance(part, str)).strip() for cell in row.inside]} for row in rows]


def parse(html: str | None) -> dict:
    parser = TableParser()
    parser.feed(html or "")
    parser.close()
    return {"listing": plain_rows(parser.listing), "sections": [plain_rows(rows) for rows in parser.sections]}


@F.arrow_udf(TABLES)
def page_tables(pages: pa.Array) -> pa.Array:
    """``listing`` and ``sections`` of each page, see :class:`TableParser`."""
    return pa.array((parse(page.as_py()) for page in pages), type=to_arrow_type(TABLES))
