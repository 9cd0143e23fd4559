"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def midnight_utc(date) -> Column:
    """The instant 00:00:00 UTC that starts ``date``, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("long") * F.lit(86_400))


def date_to_epoch(date) -> Column:
    """Epoch seconds of 00:00:00 UTC of a date (or of a ``yyyy-MM-dd`` text)."""
    return F.unix_date(F.try_to_date(_col(date).cast("string"))).cast("long") * F.lit(86_400)


def year_of(date) -> Column:
    """Calendar year of a date."""
    return F.year(_col(date))
