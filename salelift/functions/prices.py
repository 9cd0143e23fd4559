"""Price arithmetic: ratios, whole-percent discounts, bands and daily rates."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round``), e.g. 2.5 -> 3 and -2.5 -> -3."""
    return F.round(_col(x), scale)


def price_ratio_pct(old, new) -> Column:
    """New price as a percentage of the old one, two decimals; null when the old price is 0."""
    return F.round(F.try_divide(F.lit(100.0) * _col(new), _col(old)), 2)


def discount_pct(old, new) -> Column:
    """Whole percent off, ``round(100*(old-new)/old)``; negative for a rise, null when old is 0."""
    return F.round(F.try_divide(F.lit(100.0) * (_col(old) - _col(new)), _col(old)), 0).cast("int")


def price_band(price, width: float = 10.0) -> Column:
    """Truncating price bucket: with width 10, 9.99 is band 0 and 10.00 is band 1."""
    return F.try_divide(_col(price), F.lit(float(width))).cast("int")


def daily_rate(gain, days) -> Column:
    """Counter gain per calendar day; null when the period has no days."""
    return F.try_divide(_col(gain).cast("double"), _col(days))


def sale_effects(sale_rate, normal_rate) -> tuple[Column, Column]:
    """(effect_min, effect_plus): sale-period rate minus, and plus, the after-sale rate."""
    return _col(sale_rate) - _col(normal_rate), _col(sale_rate) + _col(normal_rate)
