"""Observation times: zone-less wall-clock timestamps.

A time is trimmed ``YYYY-MM-DD``, then ``T`` or a space, then ``HH:MM`` or
``HH:MM:SS``, naming a real calendar instant; no zone or offset is applied, so
the session time zone never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?$"
_TIME_EXTRACT = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)\s*$"


def parse_time(c) -> Column:
    """Text to ``timestamp_ntz``; malformed text or impossible dates (Feb 30,
    month 13, hour 24) give NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col, _TIME_EXTRACT, 1).try_cast("timestamp_ntz")


def floor_to_day(c) -> Column:
    """Midnight of the written date, as ``timestamp_ntz`` (no zone shift)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("date").cast("timestamp_ntz")
