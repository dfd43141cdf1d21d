"""Date parts of epoch-second timestamps, fixed to UTC.

Year and month come from the UTC calendar date of the epoch seconds, so they
do not depend on the session or machine time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def rated_at(ts: Column) -> Column:
    """Epoch seconds as a timestamp instant."""
    return F.timestamp_seconds(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(ts / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def year_text(ts: Column) -> Column:
    """Four-digit UTC year as text, e.g. '1996'."""
    return F.lpad(utc_year(ts).cast("string"), 4, "0")


def month_text(ts: Column) -> Column:
    """Two-digit, zero-padded UTC month as text, e.g. '08'."""
    return F.lpad(F.month(utc_date(ts)).cast("string"), 2, "0")


def utc_day_start_seconds(day: Column) -> Column:
    """Epoch seconds of 00:00 UTC on ``day``."""
    return F.unix_date(day).cast("long") * F.lit(SECONDS_PER_DAY)
