"""The global station key.

A station is identified across files by the lower-case hex SHA-1 of
``lat:lon``, each coordinate written with six decimals.  Coordinates that
differ only after the sixth decimal therefore usually share a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.text import format_fixed


def coordinate_key(lat, lon) -> Column:
    """``f(lat):f(lon)`` with six decimals; NULL when either is NULL."""
    return F.concat(format_fixed(lat, 6), F.lit(":"), format_fixed(lon, 6))


def location_hash(lat, lon) -> Column:
    return F.sha1(coordinate_key(lat, lon).cast("binary"))
