"""Text forms: normalised header names, fixed-decimal numbers and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

# Veltkamp split factor 2**27 + 1: splits a double into two halves whose
# products are exact, so a product's rounding error can be recovered exactly.
_SPLIT = 134217729.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c) -> Column:
    """Header name to column name: lower-case, trim, then space to ``_``,
    drop ``(`` and ``)``, ``°`` to ``deg``, ``%`` to ``pct``, ``/`` to ``_``."""
    s = F.lower(_col(c))
    s = F.regexp_replace(s, _EDGE_SPACE, "")
    s = F.replace(s, F.lit(" "), F.lit("_"))
    s = F.replace(s, F.lit("("), F.lit(""))
    s = F.replace(s, F.lit(")"), F.lit(""))
    s = F.replace(s, F.lit("°"), F.lit("deg"))
    s = F.replace(s, F.lit("%"), F.lit("pct"))
    s = F.replace(s, F.lit("/"), F.lit("_"))
    return s


def _split_parts(value: float) -> tuple[float, float]:
    c = _SPLIT * value
    hi = c - (c - value)
    return hi, value - hi


def format_fixed(c, decimals: int) -> Column:
    """A double written with exactly ``decimals`` decimals, correctly rounded
    from its binary value (exact ties to even), minus sign kept (so ``-0.04``
    at one decimal is ``-0.0``).  NULL, NaN and infinities give NULL.

    ``|x| * 10**decimals`` is computed together with its exact rounding error
    (Dekker's product), so the rounding decision is made on the true binary
    value, not on a shortest-decimal rendering of it.  Values too large for
    that (beyond 2**52 after scaling) fall back to ``format_number``.
    """
    x = _col(c)
    scale = float(10 ** decimals)
    s_hi, s_lo = _split_parts(scale)
    a = F.abs(x)
    p = a * F.lit(scale)
    c1 = a * F.lit(_SPLIT)
    a_hi = c1 - (c1 - a)
    a_lo = a - a_hi
    err = ((a_hi * F.lit(s_hi) - p) + a_hi * F.lit(s_lo) + a_lo * F.lit(s_hi)) + a_lo * F.lit(s_lo)
    n = F.floor(p)
    frac = p - n
    up = (
        F.when(frac > 0.5, F.lit(1))
        .when(frac < 0.5, F.lit(0))
        .when(err > 0, F.lit(1))
        .when(err < 0, F.lit(0))
        .when(F.pmod(n, F.lit(2)) == 1, F.lit(1))
        .otherwise(F.lit(0))
    )
    q = (n + up).cast("long")
    unit = 10 ** decimals
    int_part = F.floor(q / F.lit(unit)).cast("long").cast("string")
    frac_part = F.lpad(F.pmod(q, F.lit(unit)).cast("string"), decimals, "0")
    negative = (x < 0) | ((x == 0) & (x.cast("string") == "-0.0"))
    body = F.concat(int_part, F.lit("."), frac_part) if decimals > 0 else int_part
    exact = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    fallback = F.call_function("format_number", x, F.lit(pattern))
    finite = ~F.isnan(x) & (a < F.lit(float("inf")))
    return F.when(finite & (p < F.lit(4.0e15)), exact).when(finite, fallback)


def location_label(lat, lon) -> Column:
    """Report label: latitude and longitude at three decimals, joined by ', '."""
    return F.concat(format_fixed(lat, 3), F.lit(", "), format_fixed(lon, 3))


def kpi_text(c, unit: str) -> Column:
    """A figure with one decimal and its unit, e.g. ``-3.0 °C``; NULL stays NULL."""
    return F.concat(format_fixed(c, 1), F.lit(" " + unit))


def shortest_text(c) -> Column:
    """A double in shortest round-trip form (``435.9``, ``1123.0``)."""
    return _col(c).cast("string")
