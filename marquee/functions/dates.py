"""Reporting periods and day arithmetic.

All periods are half-open ``[start, end)`` date ranges.  Session timestamps
are instants; their calendar day is always taken in UTC, independent of the
session time zone, by working on epoch microseconds.
"""

from __future__ import annotations

import datetime as dt
import re
import warnings

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
# The same shape as a Spark regular expression; \z anchors at the very end so a
# trailing line break does not pass.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_EPOCH = dt.date(1970, 1, 1)
MICROS_PER_DAY = 86_400_000_000


def parse_run_date(value: str | dt.date | dt.datetime) -> dt.date:
    """A ``YYYY-MM-DD`` date parameter; anything else raises ``ValueError``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _STRICT_DATE.fullmatch(value):
        raise ValueError(f"run date must be YYYY-MM-DD, got {value!r}")
    return dt.datetime.strptime(value, "%Y-%m-%d").date()


def previous_iso_week(any_day: dt.date, warn: bool = True) -> tuple[dt.date, dt.date]:
    """Monday-to-Monday bounds of the ISO week before the one holding ``any_day``."""
    if warn and any_day.weekday() != 0:
        warnings.warn(f"{any_day} is not a Monday; reporting the previous ISO week",
                      stacklevel=2)
    this_monday = any_day - dt.timedelta(days=any_day.weekday())
    start = this_monday - dt.timedelta(days=7)
    return start, this_monday


def previous_month(any_day: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the month before ``any_day`` and the first day of its month."""
    end = any_day.replace(day=1)
    start = (end - dt.timedelta(days=1)).replace(day=1)
    return start, end


def next_month_start(month_start: dt.date) -> dt.date:
    return (month_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def day_range(start: dt.date, end_inclusive: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end_inclusive - start).days + 1)]


def mondays_in(start: dt.date, end_inclusive: dt.date) -> list[dt.date]:
    return [d for d in day_range(start, end_inclusive) if d.weekday() == 0]


def month_starts_in(start: dt.date, end_inclusive: dt.date) -> list[dt.date]:
    return [d for d in day_range(start, end_inclusive) if d.day == 1]


def utc_instant(day: dt.date) -> Column:
    """Midnight UTC of ``day`` as a timestamp literal (folds to a constant)."""
    return F.timestamp_micros(F.lit((day - _EPOCH).days * MICROS_PER_DAY))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def on_utc_day(ts: Column | str, day: dt.date) -> Column:
    """Predicate: the instant falls on ``day`` in UTC.

    Written as a range on the raw column so the scan receives it as pushed
    filters and can skip row groups.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= utc_instant(day)) & (ts < utc_instant(day + dt.timedelta(days=1)))


def in_utc_days(ts: Column | str, start: dt.date, end_exclusive: dt.date) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (ts >= utc_instant(start)) & (ts < utc_instant(end_exclusive))


def in_period(column: Column | str, start: dt.date, end_exclusive: dt.date) -> Column:
    """Half-open date range predicate."""
    column = F.col(column) if isinstance(column, str) else column
    return (column >= F.lit(start)) & (column < F.lit(end_exclusive))


def days_since(as_of: Column | dt.date, date: Column | str) -> Column:
    """Whole calendar days from ``date`` to ``as_of``; NULL in gives NULL out."""
    as_of = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    date = F.col(date) if isinstance(date, str) else date
    return F.datediff(as_of, date)


def week_start(date: Column | str) -> Column:
    """Monday on or before the date."""
    date = F.col(date) if isinstance(date, str) else date
    return F.trunc(date, "week")


def month_start(date: Column | str) -> Column:
    date = F.col(date) if isinstance(date, str) else date
    return F.trunc(date, "month")


def strict_date(text: Column | str) -> Column:
    """Text to DATE when it is exactly ``YYYY-MM-DD`` and a real day, else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(STRICT_DATE_PATTERN),
                  F.try_to_date(text, "yyyy-MM-dd"))


def run_timestamp(value: dt.datetime | None = None) -> Column:
    """One audit instant for every row of a run, fixed when the plan is built."""
    value = value or dt.datetime.now(dt.timezone.utc)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
