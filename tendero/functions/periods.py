"""Calendar periods as half-open instants, and calendar parts of instants.

Time ranges are always ``>= start`` and ``< end``. Bounds are built in the
requested time zone from calendar dates, so a day that is not 24 hours long
still ends at the next local midnight. Calendar parts of a timestamp are
computed from its epoch value, so they do not depend on the session's time
zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _local_midnight(day: dt.date, tz: str) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz))


def parse_day(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def parse_month(month: str) -> dt.date:
    y, m = str(month).split("-")[:2]
    return dt.date(int(y), int(m), 1)


def next_month(first: dt.date) -> dt.date:
    return dt.date(first.year + (first.month == 12), first.month % 12 + 1, 1)


def year_bounds(year: int, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    return _local_midnight(dt.date(year, 1, 1), tz), _local_midnight(dt.date(year + 1, 1, 1), tz)


def month_bounds(month: str, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    first = parse_month(month)
    return _local_midnight(first, tz), _local_midnight(next_month(first), tz)


def day_bounds(day: str | dt.date, tz: str = "UTC") -> tuple[dt.datetime, dt.datetime]:
    d = parse_day(day)
    return _local_midnight(d, tz), _local_midnight(d + dt.timedelta(days=1), tz)


def month_days(month: str) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next, for DATE columns."""
    first = parse_month(month)
    return first, next_month(first)


def in_range(col: Column | str, bounds: tuple) -> Column:
    """Half-open range predicate; pushed to the Parquet scan as two comparisons."""
    c = F.col(col) if isinstance(col, str) else col
    start, end = bounds
    return (c >= F.lit(start)) & (c < F.lit(end))


def local_day(col: Column | str, tz: str = "UTC") -> Column:
    """Calendar day of an instant in ``tz``, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    if tz != "UTC":
        c = F.from_utc_timestamp(c, tz)
    micros = F.unix_micros(c)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day(col: Column | str) -> Column:
    return local_day(col, "UTC")


def month_label(day: Column, separator: str = "-") -> Column:
    """'YYYY-MM' of a DATE column, or the same with another ``separator``."""
    year, month = F.year(day), F.month(day)
    # A format string is slow, so it is left to years that have to be padded.
    plain = F.concat_ws(separator, year.cast("string"), F.lpad(month.cast("string"), 2, "0"))
    return F.when(year >= 1000, plain).otherwise(F.format_string(f"%04d{separator}%02d", year, month))


def utc_month(col: Column | str) -> Column:
    """'YYYY-MM' of the UTC calendar month of a timestamp."""
    return month_label(utc_day(col))


def utc_hour_start(col: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
