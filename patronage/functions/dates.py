"""Date arithmetic in UTC, independent of the session time zone."""

import calendar
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def utc_midnight(day: date | Column, offset_days: int = 0) -> Column:
    """Return the timestamp at 00:00 UTC on a date, optionally offset by whole days."""
    return F.timestamp_seconds(
        (F.unix_date(F.lit(day)).cast("long") + offset_days) * SECONDS_PER_DAY
    )


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, floored, so minus one hour gives -1."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY)


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC timestamp, with second precision."""
    return F.timestamp_seconds(
        (timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("long")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )


def ceil_to_utc_midnight(timestamp: Column | str) -> Column:
    """Return the first UTC midnight at or after a timestamp."""
    return F.timestamp_seconds(
        F.ceil(F.unix_micros(timestamp) / MICROS_PER_DAY) * SECONDS_PER_DAY
    )


def in_window(
    ts_col: str, day: date | Column, start_days: int, end_days: int
) -> Column:
    """Check whether a timestamp is in ``(day + start_days, day + end_days]``, with bounds at UTC midnight."""
    return (F.col(ts_col) > utc_midnight(day, start_days)) & (
        F.col(ts_col) <= utc_midnight(day, end_days)
    )


def date_array(dates: Iterable[date]) -> Column:
    return F.array(*map(F.lit, dates)).cast("array<date>")


def month_end(day: date, months_back: int = 0) -> date:
    """Return the last day of the month ``months_back`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def rolling_cutoffs(end: date, num_splits: int, step_months: int) -> list[date]:
    """Return cutoff dates going back from ``end`` in steps of ``step_months``.

    Each cutoff is derived from the previous one, so a day clamped to a shorter month stays clamped.
    """
    cutoffs = [end]
    while len(cutoffs) < num_splits:
        last_day = month_end(cutoffs[-1], step_months)
        cutoffs.append(last_day.replace(day=min(last_day.day, cutoffs[-1].day)))
    return cutoffs
