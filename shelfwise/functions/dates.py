"""Date parsing and the dashboard's period labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_date_text(text: Column) -> Column:
    """``year-month-day hour:minute:second``, else ``year-month-day``, else null.

    Month, day and time fields may have one or two digits; no other layout,
    surrounding space or impossible date (2025-02-30) is accepted.
    """
    parts = F.split(text, "[- :]")
    number = lambda i: F.element_at(parts, i).try_cast("int")
    full = F.when(text.rlike(_DATETIME_TEXT), F.try_make_timestamp_ntz(*[number(i) for i in range(1, 6)], number(6).cast("decimal(8,6)")))
    day = F.when(text.rlike(_DATE_TEXT), F.try_make_timestamp_ntz(*[number(i) for i in range(1, 4)], F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)")))
    return F.coalesce(full, day)


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def ntz_literal(value) -> Column:
    """A naive date-time as a TIMESTAMP_NTZ literal, independent of any time zone setting."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a naive time read as UTC (fractions dropped)."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts.cast("timestamp_ntz"))


def sunday_week(day: Column) -> Column:
    """Sundays from 1 January through ``day``: week 0 until the first Sunday."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def period_label(day: Column, grain: str) -> Column:
    """Label of the day's period: 'yyyy-MM-dd', 'yyyy-Www', 'yyyy-MM' or 'yyyy'."""
    if grain == "day":
        return F.date_format(day, "yyyy-MM-dd")
    if grain == "week":
        return F.concat(F.date_format(day, "yyyy"), F.lit("-W"),
                        F.lpad(sunday_week(day).cast("string"), 2, "0"))
    if grain == "month":
        return F.date_format(day, "yyyy-MM")
    if grain == "year":
        return F.date_format(day, "yyyy")
    raise ValueError(f"unknown grain {grain!r}; use day, week, month or year")


def in_date_range(ts: Column, start=None, end=None) -> Column:
    """Inclusive calendar range on a timestamp, written as a half-open range so it prunes files."""
    cond = F.lit(True)
    start, end = as_date(start), as_date(end)
    if start is not None:
        cond = cond & (ts >= ntz_literal(dt.datetime.combine(start, dt.time())))
    if end is not None:
        cond = cond & (ts < ntz_literal(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
    return cond
