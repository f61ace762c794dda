"""Calendar fields and lenient date parsing, as JVM-side column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from chorus.functions.text import strip_blank, NUMBER_PATTERN

EPOCH = dt.date(1970, 1, 1)
# Dates outside this window cannot be represented by the loaders' timestamp
# type (nanoseconds since 1970 in 64 bits) and are treated as junk.
EARLIEST_DATE = dt.date(1678, 1, 1)
LATEST_DATE = dt.date(2261, 12, 31)


def week_start(col: Column | str) -> Column:
    """Monday on or before the date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "week")


def month_start(col: Column | str) -> Column:
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def day_of_week(col: Column | str) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(F.col(col) if isinstance(col, str) else col) - 1


def monday_of(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def as_utc(moment: dt.datetime) -> dt.datetime:
    """A time with its zone; one without is UTC. Spark reads a time without a zone
    in the zone of the machine that plans the query."""
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def epoch_seconds_to_date(text: Column) -> Column:
    """Epoch-second text (fractions and exponents allowed) to its UTC date.

    Junk, and instants outside 1678-01-01 .. 2261-12-31, give NULL.
    """
    trimmed = strip_blank(text)
    seconds = F.when(trimmed.rlike(NUMBER_PATTERN),
                     trimmed.try_cast("decimal(38,18)"))
    whole = F.floor(seconds).try_cast("long")
    days = F.call_function("div", whole - F.pmod(whole, F.lit(86400)), F.lit(86400))
    lo = (EARLIEST_DATE - EPOCH).days
    hi = (LATEST_DATE - EPOCH).days
    return F.when(days.between(lo, hi), F.date_add(F.lit(EPOCH), days.cast("int")))


# yyyy-MM-dd or M/d/yyyy, optionally followed by a space or 'T' and a time.
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T]" + _TIME + r")?$"
US_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?:[ T]" + _TIME + r")?$"


def text_to_date(text: Column) -> Column:
    """Date or date-time text to a date, taken as written; junk gives NULL."""
    t = strip_blank(text)
    iso = t.rlike(ISO_DATE_PATTERN)
    us = t.rlike(US_DATE_PATTERN)
    year = F.when(iso, F.regexp_extract(t, ISO_DATE_PATTERN, 1)) \
        .when(us, F.regexp_extract(t, US_DATE_PATTERN, 3))
    month = F.when(iso, F.regexp_extract(t, ISO_DATE_PATTERN, 2)) \
        .when(us, F.regexp_extract(t, US_DATE_PATTERN, 1))
    day = F.when(iso, F.regexp_extract(t, ISO_DATE_PATTERN, 3)) \
        .when(us, F.regexp_extract(t, US_DATE_PATTERN, 2))
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")
