"""Window and calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four event types the dashboard counts, in its display order.
KNOWN_TYPES = ("user_join", "like", "comment", "send_gift")


def tumbling(ts: Column, size: str) -> Column:
    """Tumbling window struct(start, end) aligned to 1970-01-01 00:00 UTC."""
    return F.window(ts, size)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_text(ts: Column, fmt: str) -> Column:
    """A timestamp formatted as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def duration_seconds(text: str) -> int:
    """Seconds in a window length such as ``"2 seconds"`` or ``"1 hour"``."""
    number, unit = text.split()
    return int(number) * _UNIT_SECONDS[unit.lower().rstrip("s")]
