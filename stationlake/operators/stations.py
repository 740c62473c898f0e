"""The station dimension built from the exports' station sections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions import location_hash, parse_number

STATION_COLUMNS = [
    "source_file",
    "line_no",
    "location_id",
    "latitude",
    "longitude",
    "elevation",
    "utc_offset_seconds",
    "timezone",
    "timezone_abbreviation",
    "raw_location_hash",
]
LOCATION_COLUMNS = [
    "raw_location_hash",
    "location_id",
    "latitude",
    "longitude",
    "elevation",
    "utc_offset_seconds",
    "timezone",
    "timezone_abbreviation",
    "source_file",
]
DIMENSION_COLUMNS = [
    "raw_location_hash",
    "latitude",
    "longitude",
    "elevation",
    "timezone",
    "timezone_abbreviation",
]


def station_metadata(station_rows: DataFrame) -> DataFrame:
    """Typed station rows with file name and coordinate hash."""
    return station_rows.select(*STATION_COLUMNS)


def dedupe_locations(station_rows: DataFrame) -> DataFrame:
    """One row per coordinate hash: the first station row in file-name order,
    then line order, with its values as written there.

    A ``min`` over a struct led by ``(source_file, line_no)`` picks that row in
    a partially aggregated group-by, so no station's rows meet in one task.
    """
    rows = station_rows.where(F.col("raw_location_hash").isNotNull())
    first = rows.groupBy("raw_location_hash").agg(
        F.min(
            F.struct(
                "source_file",
                "line_no",
                "location_id",
                "latitude",
                "longitude",
                "elevation",
                "utc_offset_seconds",
                "timezone",
                "timezone_abbreviation",
            )
        ).alias("r")
    )
    return first.select("raw_location_hash", *[F.col(f"r.{c}").alias(c) for c in LOCATION_COLUMNS[1:]])


def conform_locations(locations: DataFrame) -> DataFrame:
    """The stored dimension's columns, ready for the upsert."""
    cols = []
    for c, t in [
        ("raw_location_hash", "string"),
        ("latitude", "double"),
        ("longitude", "double"),
        ("elevation", "double"),
        ("timezone", "string"),
        ("timezone_abbreviation", "string"),
    ]:
        cols.append(F.col(c).cast(t) if c in locations.columns else F.lit(None).cast(t).alias(c))
    return locations.select(*cols)


def coordinate_hashes(station_rows: DataFrame) -> DataFrame:
    """Each distinct pair of coordinate texts with its numbers and hash."""
    pairs = station_rows.select(
        F.col("lat_text").alias("latitude_text"), F.col("lon_text").alias("longitude_text")
    ).distinct()
    nums = pairs.select(
        "latitude_text",
        "longitude_text",
        parse_number(F.col("latitude_text")).alias("latitude"),
        parse_number(F.col("longitude_text")).alias("longitude"),
    )
    return nums.withColumn("raw_location_hash", location_hash(F.col("latitude"), F.col("longitude")))
