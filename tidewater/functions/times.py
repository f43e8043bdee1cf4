"""Time formats of the three record kinds, and epoch-aligned period starts."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Click times on the wire: day-month-year, 24-hour clock, milliseconds after a colon.
CLICK_TIME_PATTERN = "dd-MM-yyyy HH:mm:ss:SSS"
# The same layout with a 12-hour hour field and no AM/PM marker, as written by
# click producers that format with a 12-hour field.  Hours 13-23 and 00 cannot be read back, and 12
# reads as midnight.
CLICK_TIME_PATTERN_12H = "dd-MM-yyyy hh:mm:ss:SSS"
# Transaction and payment times, 24-hour clock, whole seconds.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# The same, accepting an optional fraction of 1 to 3 digits (".77" is 770 ms).
EVENT_TIME_PATTERN_FRACTION = "yyyy-MM-dd HH:mm:ss[.SSS]"

_UNITS = {"second", "minute", "hour", "day", "week", "month", "quarter", "year"}
_DURATION = re.compile(r"^\s*(\d+)\s*(millisecond|second|minute|hour|day)s?\s*$")
_MICROS = {"millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
           "hour": 3_600_000_000, "day": 86_400_000_000}


def parse_time(text: Column, pattern: str) -> Column:
    """Text to timestamp in the session zone; null when it does not match."""
    return F.try_to_timestamp(text, F.lit(pattern))


def parse_click_time(text: Column, twelve_hour: bool = False) -> Column:
    return parse_time(text, CLICK_TIME_PATTERN_12H if twelve_hour else CLICK_TIME_PATTERN)


def format_click_time(ts: Column) -> Column:
    return F.date_format(ts, CLICK_TIME_PATTERN)


def parse_event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional 1-3 digit fraction."""
    return parse_time(text, EVENT_TIME_PATTERN_FRACTION)


def format_event_time(ts: Column) -> Column:
    """To the second; any fraction is dropped."""
    return F.date_format(ts, EVENT_TIME_PATTERN)


def duration_micros(period: str) -> int:
    m = _DURATION.match(period)
    if not m:
        raise ValueError(f"not a fixed duration: {period!r}")
    return int(m.group(1)) * _MICROS[m.group(2)]


def period_start(ts: Column, period: str) -> Column:
    """Start of the epoch-aligned period that holds ``ts``.

    ``period`` is a calendar unit (``hour``, ``day``, ...) truncated in the
    session zone, or a fixed duration such as ``15 seconds`` counted from the
    epoch.  Both are half-open: the last millisecond of an hour belongs to it,
    the next hour's first instant does not.
    """
    unit = period.strip().lower()
    if unit in _UNITS:
        return F.date_trunc(unit, ts)
    step = duration_micros(period)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
