"""Reading measure and id text as numbers.

A number is trimmed text of the form ``[+-]digits[.digits][e[+-]digits]`` or
``[+-].digits[e[+-]digits]``.  Anything else -- junk words, ``NaN``, ``1d``,
``0x10``, blanks -- reads as NULL, and so does a value that overflows to
infinity.  The pattern guard matters: a plain cast would accept ``NaN``,
``Infinity`` and Java suffixes such as ``1d``.

Each reader is one regular-expression extraction and one cast, so it stays
cheap when a column is read in a hot projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same pattern with optional surrounding whitespace and one capture group.
_NUMBER_EXTRACT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_EDGE_SPACE = r"^\s+|\s+$"
_LONG_LIMIT = float(1 << 63)
_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with leading and trailing whitespace removed."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_number(c) -> Column:
    """Text to double; anything that is not a plain decimal number is NULL."""
    v = F.regexp_extract(_col(c), _NUMBER_EXTRACT, 1).try_cast("double")
    # The pattern excludes NaN; only an overflowing exponent is left to drop.
    # Unlike a comparison followed by the value, this reads the text once.
    return F.nullif(F.nullif(v, F.lit(_INF)), F.lit(-_INF))


def id_from_number(v) -> Column:
    """A parsed number to a long id when it has no fraction, else NULL."""
    v = _col(v)
    fits = (v >= F.lit(-_LONG_LIMIT)) & (v < F.lit(_LONG_LIMIT))
    return F.when(fits & (v == F.floor(v)), v.cast("long"))


def parse_id(c) -> Column:
    """Text to a long id: a number with no fraction, else NULL."""
    return id_from_number(parse_number(c))
