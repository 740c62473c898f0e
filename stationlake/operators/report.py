"""Per-station report queries over the stored daily metrics.

Stations are shown by a label -- latitude and longitude at three decimals --
so stations within a few metres share a label and their rows interleave.
Every query answers for all labels at once; picking one label is a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions import kpi_text, location_label
from stationlake.operators.ranking import global_rank

REPORT_COLUMNS = [
    "period_start",
    "period_level",
    "latitude",
    "longitude",
    "avg_temperature",
    "total_precipitation",
]
# Tie order inside a label and day, NULL first.
TIE_ORDER = ["latitude", "longitude", "location_id", "elevation", "timezone", "timezone_abbreviation"]
STORED_COLUMNS = [
    "period_start",
    "location_id",
    "latitude",
    "longitude",
    "elevation",
    "timezone",
    "timezone_abbreviation",
    "avg_temperature",
    "total_precipitation",
    "period_level",
]
TEMPERATURE_UNIT = "°C"
# The precipitation unit as the report prints it (Cyrillic "mm").
PRECIPITATION_UNIT = "мм"


def labelled(metrics: DataFrame) -> DataFrame:
    """Rows with both coordinates, each with its ``location_label``."""
    rows = metrics.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.withColumn("location_label", location_label(F.col("latitude"), F.col("longitude")))


def label_pairs(metrics: DataFrame) -> DataFrame:
    """One row per distinct coordinate pair with its label."""
    pairs = metrics.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude"
    ).distinct()
    return pairs.withColumn("location_label", location_label(F.col("latitude"), F.col("longitude")))


def report_summary(metrics: DataFrame) -> DataFrame:
    """Per label: latest day, that day's temperature and precipitation (NULL
    kept, never an earlier day's) and the number of stored rows."""
    rows = labelled(metrics)
    last = F.max(
        F.struct("period_start", *TIE_ORDER, "avg_temperature", "total_precipitation")
    ).alias("last")
    agg = rows.groupBy("location_label").agg(last, F.count(F.lit(1)).alias("row_count"))
    return agg.select(
        "location_label",
        F.col("last.period_start").alias("latest_day"),
        F.col("last.avg_temperature").alias("latest_avg_temperature"),
        F.col("last.total_precipitation").alias("latest_total_precipitation"),
        "row_count",
    )


def latest_day_kpis(metrics: DataFrame) -> DataFrame:
    return report_summary(metrics).drop("row_count")


def format_kpis(summary: DataFrame) -> DataFrame:
    """The report's figure texts: one decimal and a unit, and the row count."""
    return summary.select(
        "location_label",
        kpi_text(F.col("latest_avg_temperature"), TEMPERATURE_UNIT).alias("temperature_text"),
        kpi_text(F.col("latest_total_precipitation"), PRECIPITATION_UNIT).alias("precipitation_text"),
        F.col("row_count").cast("string").alias("count_text"),
    )


def list_locations(metrics: DataFrame) -> DataFrame:
    """Distinct labels, ranked in byte order of the text."""
    labels = label_pairs(metrics).select("location_label").distinct()
    return global_rank(labels, [F.col("location_label")]).select("location_label", "position")


def _tie_order():
    return [F.col(c).asc_nulls_first() for c in TIE_ORDER]


def metric_series(metrics: DataFrame) -> DataFrame:
    """Each label's daily series, oldest first (the data behind the charts)."""
    w = Window.partitionBy("location_label").orderBy(F.col("period_start").asc(), *_tie_order())
    rows = labelled(metrics).withColumn("position", F.row_number().over(w).cast("long"))
    return rows.select("location_label", "position", "period_start", "avg_temperature", "total_precipitation")


def location_detail(metrics: DataFrame) -> DataFrame:
    """Each label's stored rows in full, newest first."""
    w = Window.partitionBy("location_label").orderBy(F.col("period_start").desc(), *_tie_order())
    rows = labelled(metrics).withColumn("position", F.row_number().over(w).cast("long"))
    return rows.select("location_label", "position", *STORED_COLUMNS)


def filter_location(metrics: DataFrame, label: str) -> DataFrame:
    """The stored rows of one label.  The label is a computed column, so a
    coordinate window around it (one unit of the third decimal) is added as
    a plain predicate the scan can push down."""
    rows = metrics
    try:
        lat_text, lon_text = [p.strip() for p in label.split(",")]
        lat, lon = float(lat_text), float(lon_text)
        rows = rows.where(
            F.col("latitude").between(lat - 0.001, lat + 0.001)
            & F.col("longitude").between(lon - 0.001, lon + 0.001)
        )
    except ValueError:
        pass
    return labelled(rows).where(F.col("location_label") == F.lit(label)).select("location_label", *STORED_COLUMNS)


def busiest_label(metrics: DataFrame) -> DataFrame:
    """The label with the most rows, ties to the smallest label (one row)."""
    counts = labelled(metrics).groupBy("location_label").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min(F.struct((-F.col("n")).alias("k"), "location_label")).alias("b")).select(
        F.col("b.location_label").alias("location_label")
    )


def shared_labels(metrics: DataFrame) -> DataFrame:
    """Labels carried by two or more distinct coordinate pairs."""
    rows = labelled(metrics)
    agg = rows.groupBy("location_label").agg(
        F.count_distinct("latitude", "longitude").alias("station_count"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return agg.where(F.col("station_count") >= 2)


# Reference SQL (DuckDB dialect) stating what the report queries return over
# the stored ``climate_metrics_staging`` table; the tests compare with it.
_LABELLED_SQL = """
    SELECT *, printf('%.3f', latitude) || ', ' || printf('%.3f', longitude) AS location_label
    FROM climate_metrics_staging
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""
_TIES_ASC = (
    "latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, location_id ASC NULLS FIRST, "
    "elevation ASC NULLS FIRST, timezone ASC NULLS FIRST, timezone_abbreviation ASC NULLS FIRST"
)
_TIES_DESC = (
    "latitude DESC NULLS LAST, longitude DESC NULLS LAST, location_id DESC NULLS LAST, "
    "elevation DESC NULLS LAST, timezone DESC NULLS LAST, timezone_abbreviation DESC NULLS LAST"
)
LOCATION_LABEL_SQL = f"""
SELECT DISTINCT latitude, longitude, location_label FROM ({_LABELLED_SQL})
"""
LIST_LOCATIONS_SQL = f"""
SELECT location_label, row_number() OVER (ORDER BY location_label) AS position
FROM (SELECT DISTINCT location_label FROM ({_LABELLED_SQL}))
"""
LOCATION_REPORT_SUMMARY_SQL = f"""
SELECT location_label, period_start AS latest_day, avg_temperature AS latest_avg_temperature,
       total_precipitation AS latest_total_precipitation, row_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY location_label ORDER BY period_start DESC, {_TIES_DESC}) AS rn,
           count(*) OVER (PARTITION BY location_label) AS row_count
    FROM ({_LABELLED_SQL})
) WHERE rn = 1
"""
LATEST_DAY_KPIS_SQL = f"""
SELECT location_label, latest_day, latest_avg_temperature, latest_total_precipitation
FROM ({LOCATION_REPORT_SUMMARY_SQL})
"""
FORMAT_KPIS_SQL = f"""
SELECT location_label,
       printf('%.1f', latest_avg_temperature) || ' °C' AS temperature_text,
       printf('%.1f', latest_total_precipitation) || ' мм' AS precipitation_text,
       CAST(row_count AS VARCHAR) AS count_text
FROM ({LOCATION_REPORT_SUMMARY_SQL})
"""
METRIC_SERIES_SQL = f"""
SELECT location_label,
       row_number() OVER (PARTITION BY location_label ORDER BY period_start ASC, {_TIES_ASC}) AS position,
       period_start, avg_temperature, total_precipitation
FROM ({_LABELLED_SQL})
"""
LOCATION_DETAIL_SQL = f"""
SELECT location_label,
       row_number() OVER (PARTITION BY location_label ORDER BY period_start DESC, {_TIES_ASC}) AS position,
       period_start, location_id, latitude, longitude, elevation, timezone, timezone_abbreviation,
       avg_temperature, total_precipitation, period_level
FROM ({_LABELLED_SQL})
"""
FILTER_LOCATION_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
pick AS (SELECT location_label FROM l GROUP BY 1 ORDER BY count(*) DESC, location_label LIMIT 1)
SELECT location_label, period_start, location_id, latitude, longitude, elevation, timezone,
       timezone_abbreviation, avg_temperature, total_precipitation, period_level
FROM l WHERE location_label = (SELECT location_label FROM pick)
"""
SHARED_LABELS_SQL = f"""
SELECT location_label, count(DISTINCT (latitude, longitude)) AS station_count, count(*) AS row_count
FROM ({_LABELLED_SQL}) GROUP BY 1 HAVING count(DISTINCT (latitude, longitude)) >= 2
"""
SCAN_METRICS_TABLE_SQL = """
SELECT period_start, period_level, latitude, longitude, avg_temperature, total_precipitation
FROM climate_metrics_staging
"""
