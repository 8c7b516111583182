"""Date parsing and formatting for the export formats.

Parsing is strict: a text must have the expected shape and name a real calendar date,
otherwise the result is null.  The shape is checked with a regular expression and the
calendar with ``try_to_date`` on a canonical ``yyyy-M-d`` string, so February 30 fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday and month names of the long stocking-date form.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
LONG_PATTERN = r"^(" + "|".join(WEEKDAYS) + r"), (" + "|".join(MONTHS) + r") ([0-9]{1,2}), ([0-9]{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ymd(year: Column, month: Column, day: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d")


def month_day_year(text: Column | str) -> Column:
    """``M/d/yyyy`` with one- or two-digit month and day, surrounding spaces ignored."""
    t = F.trim(_col(text))
    return F.when(
        t.rlike(MDY_PATTERN),
        _ymd(F.regexp_extract(t, MDY_PATTERN, 3), F.regexp_extract(t, MDY_PATTERN, 1), F.regexp_extract(t, MDY_PATTERN, 2)),
    )


def long_date(text: Column | str) -> Column:
    """``Weekday, Month d, yyyy`` in English; the weekday is not checked against the date."""
    t = _col(text)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(t, LONG_PATTERN, 2))
    return F.when(
        t.rlike(LONG_PATTERN),
        _ymd(F.regexp_extract(t, LONG_PATTERN, 4), month_no.cast("string"), F.regexp_extract(t, LONG_PATTERN, 3)),
    )


def spelled_date(d: Column | str) -> Column:
    """Month name, unpadded day, comma, four-digit year: ``August 3, 2001``."""
    return F.date_format(_col(d), "MMMM d, yyyy")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
