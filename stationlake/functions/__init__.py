"""Column expressions shared by the operators.  All of them are built from
``pyspark.sql.functions`` so they run inside whole-stage code generation."""

from stationlake.functions.numbers import id_from_number, parse_id, parse_number, trimmed
from stationlake.functions.times import floor_to_day, parse_time
from stationlake.functions.text import (
    format_fixed,
    kpi_text,
    location_label,
    normalize_name,
    shortest_text,
)
from stationlake.functions.hashing import coordinate_key, location_hash
from stationlake.functions.payload import json_number, json_string

__all__ = [
    "id_from_number",
    "parse_id",
    "parse_number",
    "trimmed",
    "floor_to_day",
    "parse_time",
    "format_fixed",
    "kpi_text",
    "location_label",
    "normalize_name",
    "shortest_text",
    "coordinate_key",
    "location_hash",
    "json_number",
    "json_string",
]
