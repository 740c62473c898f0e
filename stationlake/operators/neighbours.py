"""Weather or faulty sensor: unusual station-days beside the nearest stations.

A cold wave shows at the neighbouring stations too; a broken sensor does not.
Stations are points on the unit sphere, and space is cut into cubes at several
levels, each half as wide as the one before.  A cube that holds enough stations
of the day bounds how far the nearest ones can be, so only the cubes around the
station at the next wider level are searched.  No day is compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 5
EARTH_KM = 6371.0
LEVELS = 12  # cubes of level 0 are as wide as the sphere, those of the last about 6 km
CUBE = ["level", "x", "y", "z"]


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance on a sphere between points given in degrees (haversine)."""
    across = F.pow(F.sin(F.radians(other_lon - lon) / 2), 2) * (F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)))
    return F.asin(F.least(F.lit(1.0), F.sqrt(F.pow(F.sin(F.radians(other_lat - lat) / 2), 2) + across))) * (2 * EARTH_KM)


def _in_cubes(days: DataFrame) -> DataFrame:
    """Each row once a level, with the cube that its station is in."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    levels = days.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    return levels.withColumns({axis: F.floor(at * F.pow(F.lit(2.0), F.col("level") - 1)).cast("int") for axis, at in point.items()})


def neighbour_check(scored: DataFrame, stations: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """One row per flagged station-day: its z-score, how many neighbours it has,
    their mean z-score that day and the distance of the farthest.

    ``scored`` holds scored station-days, ``stations`` the coordinates of each
    hash.  Neighbours are the ``neighbours`` nearest other stations whose own
    score of that day is defined; equal distances go to the smaller hash.
    Stations without coordinates on the globe have no neighbours and are none.
    """
    day = ["raw_location_hash", "period_start"]
    flagged = scored.where("is_temperature_anomaly").select(*day, "temperature_zscore")
    placed = stations.where("abs(latitude) <= 90 AND abs(longitude) <= 180").select("raw_location_hash", "latitude", "longitude")
    known = scored.where("avg_temperature IS NOT NULL AND location_temp_std IS NOT NULL").join(placed, "raw_location_hash")
    cubes = _in_cubes(known.select(*day, "latitude", "longitude", "temperature_zscore"))
    asking = _in_cubes(flagged.join(placed, "raw_location_hash").drop("temperature_zscore"))

    full = cubes.groupBy("period_start", *CUBE).count().where(F.col("count") > neighbours)
    narrowest = asking.join(full, ["period_start", *CUBE]).groupBy(*day).agg(F.max("level").alias("narrowest"))
    searched = asking.join(narrowest, day, "left").where("level = greatest(coalesce(narrowest, 0) - 1, 0)")
    for axis in CUBE[1:]:
        searched = searched.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    searched = searched.select(F.col("raw_location_hash").alias("station"), "period_start", *CUBE, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))

    near = searched.join(cubes, ["period_start", *CUBE]).where("station != raw_location_hash")
    near = near.withColumn("km", great_circle_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")))
    order = Window.partitionBy("station", "period_start").orderBy("km", "raw_location_hash")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours)
    found = near.groupBy(F.col("station").alias("raw_location_hash"), "period_start").agg(
        F.count(F.lit(1)).alias("neighbour_count"), F.avg("temperature_zscore").alias("neighbour_zscore"), F.max("km").alias("farthest_km")
    )
    return flagged.join(found, day, "left").select(
        *day, "temperature_zscore", F.coalesce("neighbour_count", F.lit(0).cast("long")).alias("neighbour_count"), "neighbour_zscore", "farthest_km"
    )
