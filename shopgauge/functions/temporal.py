"""Timestamp parsing and arithmetic without any time-zone dependence.

All stored times are ``timestamp_ntz`` (wall-clock times with no zone), so no
result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms the exports use for a timestamp: date and time, or a bare date (midnight).
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def parse_timestamp(col: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD' text to timestamp_ntz.

    Blank, white space, impossible calendar dates and any other text give null.
    """
    text = col.cast("string")
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz")).cast("timestamp_ntz")


def epoch_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")
