"""Time labels that do not depend on the session time zone.

Instants are turned into wall-clock ``timestamp_ntz`` values by arithmetic
from the epoch, then shifted into the requested zone.  Formatting an NTZ
value never consults the session zone, so the same job gives the same
dates on any cluster.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


# Epoch milliseconds that map to years 0001 through 9999: the range in which
# a launch time can be turned into a yyyy-MM-dd label.
MIN_LABEL_MILLIS = -62135596800000
MAX_LABEL_MILLIS = 253402300799999


def millis_in_label_range(millis: Column) -> Column:
    return millis.between(MIN_LABEL_MILLIS, MAX_LABEL_MILLIS)


def utc_wall_clock_from_millis(millis: Column) -> Column:
    """UTC wall-clock time of an epoch-millisecond instant, as timestamp_ntz."""
    return F.timestamp_add("MILLISECOND", millis, _epoch_ntz())


def utc_wall_clock(ts: Column) -> Column:
    """UTC wall-clock time of a timestamp (instant), as timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def in_zone(utc_ntz: Column, tz: str) -> Column:
    """Shift a UTC wall-clock value to the wall clock of zone ``tz``."""
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def day_label(wall: Column) -> Column:
    return F.date_format(wall, "yyyy-MM-dd")


def hour_label(wall: Column) -> Column:
    return F.date_format(wall, "HH")


def hour_minute_label(wall: Column) -> Column:
    return F.date_format(wall, "HH:mm")


def utc_day_of(ts: Column) -> Column:
    """yyyy-MM-dd of a timestamp in UTC."""
    return day_label(utc_wall_clock(ts))


_DAY_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def check_day(day: str) -> str:
    """``day`` when it is a calendar day written yyyy-MM-dd, else ValueError.

    Report days are parameters from callers; a malformed one would otherwise
    match no rows and look like a day without data.
    """
    if not isinstance(day, str) or not _DAY_TEXT.fullmatch(day):
        raise ValueError(f"day must be written yyyy-MM-dd, got {day!r}")
    try:
        date.fromisoformat(day)
    except ValueError:
        raise ValueError(f"no such calendar day: {day!r}") from None
    return day


def check_day_range(first_day: str, last_day: str) -> tuple[str, str]:
    """Both days checked, and ``first_day`` not after ``last_day``."""
    check_day(first_day)
    check_day(last_day)
    if first_day > last_day:
        raise ValueError(f"first day {first_day} is after last day {last_day}")
    return first_day, last_day


def day_before(day: str) -> Column:
    """The calendar day before ``day`` (yyyy-MM-dd) as a label."""
    return F.date_format(F.date_sub(F.to_date(F.lit(check_day(day))), 1), "yyyy-MM-dd")
