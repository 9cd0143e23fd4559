"""Text helpers: ids from URLs and file names, counts with separators, tag lists."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text) -> Column:
    """Text read as a whole number (BIGINT); null when it is not one ('12.0', '', 'n/a')."""
    return _col(text).try_cast("bigint")


def parse_count(text) -> Column:
    """A whole number written with thousands separators, e.g. '"15,400"' field text 15,400 -> 15400."""
    return whole_number(F.regexp_replace(_col(text), ",", ""))


def plain_number(text) -> Column:
    """Text read as a decimal number; null for anything else, also where a cast would take it ('5d', 'nan')."""
    return F.when(_col(text).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"), _col(text).try_cast("double"))


def parse_price(text) -> Column:
    """A price without its leading currency symbol, e.g. '$9.99' -> 9.99; 'Free' -> null."""
    return plain_number(F.regexp_replace(_col(text), r"^\s*\p{Sc}\s*", ""))


def id_after_app(url) -> Column:
    """The digits right after the first 'app/' in a URL; null when there are none."""
    u = _col(url)
    pos = F.instr(u, "app/")
    rest = F.when(pos > 0, u.substr(pos + F.lit(4), F.lit(1 << 30)))
    digits = F.regexp_extract(rest, r"^(\d+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def id_from_url(url, last_segment: bool = False) -> Column:
    """A game id from a URL: the digits after the first 'app/'; with ``last_segment``, URLs
    without 'app/' fall back to their last non-empty path segment (e.g. '.../games/730')."""
    by_app = id_after_app(url)
    if not last_segment:
        return by_app
    tail = F.regexp_extract(_col(url), r"/(\d+)/?$", 1)
    return F.coalesce(by_app, F.when(tail != "", tail.try_cast("bigint")))


def id_from_filename(name) -> Column:
    """The text of a file name up to its first dot, e.g. '107800.csv' -> '107800'."""
    return F.substring_index(_col(name), ".", 1)


def url_for_id(template: str, app_id) -> Column:
    """Fill ``{app_id}`` in a URL template with an id."""
    head, _, tail = template.partition("{app_id}")
    return F.concat(F.lit(head), _col(app_id).cast("string"), F.lit(tail))
