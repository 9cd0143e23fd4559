"""Scalar Column functions: built-in Spark expressions only, so they stay in codegen."""

from salelift.functions.prices import daily_rate, discount_pct, price_band, price_ratio_pct, round_half_away, sale_effects
from salelift.functions.dates import date_to_epoch, midnight_utc, utc_day, year_of
from salelift.functions.text import (
    id_after_app, id_from_filename, id_from_url, parse_count, parse_price,
    url_for_id, whole_number,
)
from salelift.functions.hashing import hash_bucket_pct

__all__ = [
    "daily_rate", "discount_pct", "price_band", "price_ratio_pct", "round_half_away", "sale_effects",
    "date_to_epoch", "midnight_utc", "utc_day", "year_of",
    "id_after_app", "id_from_filename", "id_from_url", "parse_count", "parse_price",
    "url_for_id", "whole_number", "hash_bucket_pct",
]
