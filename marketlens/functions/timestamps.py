"""Timestamp expressions that do not depend on the session time zone.

Raw exports carry timestamps as text. Only two layouts are accepted:
``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-dd`` (read as midnight). Everything
else -- empty cells, ``NaT``, ``unknown``, ``0000-00-00 00:00:00``,
impossible dates such as ``2019-02-30`` or other layouts such as
``31/12/2019 10:00`` -- becomes NULL instead of failing the job.

All parsed values are ``timestamp_ntz`` (wall-clock, no zone), so
differences are plain elapsed seconds and never shift across a
daylight-saving change of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted text layouts: a date, optionally followed by a time.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

SECONDS_PER_DAY = 86400.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Text -> ``timestamp_ntz``; anything but the two accepted layouts is NULL.

    The layout is checked with a regular expression first, so the cast never
    guesses at other formats; ``try_cast`` then rejects impossible calendar
    values (month 00, February 30, hour 24) with NULL instead of an error.
    """
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def elapsed_seconds(end: Column | str, start: Column | str) -> Column:
    """Exact elapsed seconds between two ``timestamp_ntz`` values, as double."""
    interval = _col(end) - _col(start)
    return interval.cast("interval second").cast("decimal(24,6)").cast("double")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` (negative when end is earlier)."""
    return elapsed_seconds(end, start) / F.lit(SECONDS_PER_DAY)


def whole_days_between(end: Column | str, start: Column | str) -> Column:
    """Fractional days rounded down to a whole number (bigint)."""
    return F.floor(days_between(end, start)).cast("bigint")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")
