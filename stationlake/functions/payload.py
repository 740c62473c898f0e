"""Pieces of the raw-observation JSON payload.

Payload keys vary with each file's header, so the object is assembled from
per-file key lists, one member per header position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.numbers import parse_number

# Characters that JSON strings must escape.
_NEEDS_ESCAPE = r'[\x00-\x1f"\\]'


def json_string(c: Column) -> Column:
    """A JSON string literal for text ``c``.  Plain text is quoted directly;
    text with quotes, backslashes or control characters goes through Spark's
    JSON writer."""
    arr = F.to_json(F.array(c))
    escaped = F.substring(arr, F.lit(2), F.length(arr) - 2)
    return F.when(c.rlike(_NEEDS_ESCAPE), escaped).otherwise(F.concat(F.lit('"'), c, F.lit('"')))


def json_number(c: Column) -> Column:
    """A JSON number for text ``c`` read as a number, NULL when it is none."""
    return parse_number(c).cast("string")


def json_value(text: Column, numeric: Column) -> Column:
    """The JSON value of a field: a number or a string; NULL leaves the key out."""
    return F.when(numeric, json_number(text)).otherwise(
        F.when(text.isNotNull() & (text != ""), json_string(text))
    )


def json_object(members: list[Column]) -> Column:
    """Join members (NULLs skipped) into a JSON object."""
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def json_key(name: Column) -> Column:
    """``"name":`` -- a member prefix, NULL when the name is NULL."""
    return F.when(name.isNotNull(), F.concat(json_string(name), F.lit(":")))


def payload_members(prefixes: Column, fields: Column, numeric: Column) -> Column:
    """Members for every header position of one row, whatever its texts hold
    (slow: it uses a lambda per element)."""
    members = F.zip_with(
        prefixes,
        F.zip_with(fields, numeric, lambda f, n: F.struct(f.alias("f"), n.alias("n"))),
        lambda k, v: F.when(k.isNotNull(), F.concat(k, json_value(v["f"], F.coalesce(v["n"], F.lit(False))))),
    )
    return F.array_join(members, ",")


def line_members(prefixes: Column, line: Column, fields: Column, numeric: Column, numbers: list[tuple[Column, Column]], widest: int) -> Column:
    """As :func:`payload_members`, for the ``fields`` of a whole ``line``.  ``numbers``
    has the position, from 1, and the value of each numeric field, so none is read again.

    Up to ``widest`` members are written out one by one.  Lines with more, and the few
    with text to escape, which is tested once for the line, take the slow way.  That way
    also keeps Spark from putting all members into one method, which Java would run
    without compiling it once it has over 8,000 bytes."""

    def member(place: int) -> Column:
        text = F.nullif(F.get(fields, F.lit(place)), F.lit(""))
        value = F.concat(F.lit('"'), text, F.lit('"'))
        for position, number in numbers:
            value = F.when(position == place + 1, number.cast("string")).otherwise(value)
        return F.concat(F.get(prefixes, F.lit(place)), value)

    slow = line.rlike(_NEEDS_ESCAPE) | (F.size(prefixes) > widest)
    return F.when(slow, payload_members(prefixes, fields, numeric)).otherwise(F.concat_ws(",", *map(member, range(widest))))
