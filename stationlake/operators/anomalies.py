"""Daily temperature anomalies: each station-day's mean temperature scored
against the station's own history of daily means.

A station's baseline is the mean and sample standard deviation of its daily
means over all its days, the scored day included; every day weighs the same
whatever its number of readings.  ``z = (day mean - mean) / std`` is 0 where
any part is missing or the deviation is 0, and a day is flagged when
``|z| >= threshold`` (inclusive).  Consequence: with fewer than nine days a
station can never reach ``|z| >= 2.5``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationlake.functions import floor_to_day

DEFAULT_THRESHOLD = 2.5
DAILY_MEASURES = ["avg_temperature", "max_temperature", "min_temperature", "total_precipitation"]


def exact_mean(mean: Column, low: Column, high: Column) -> Column:
    """The mean of readings, which is the reading itself where all are equal; a
    sum of equal numbers divided by their count can differ in the last bit."""
    return F.when(low == high, low).otherwise(mean)


def daily_temperature_stats(observations: DataFrame, key: str = "raw_location_hash") -> DataFrame:
    """Mean, max and min temperature and total precipitation per station and
    day.  Rows with no time or no station key are dropped; duplicates count.

    ``observations`` needs ``key, observed_at, temperature, precipitation``.
    Partial aggregation runs before the shuffle, so a station with a large
    share of all readings does not load one task.
    """
    rows = observations.where(F.col("observed_at").isNotNull() & F.col(key).isNotNull())
    return rows.groupBy(key, floor_to_day("observed_at").alias("period_start")).agg(
        exact_mean(F.avg("temperature"), F.min("temperature"), F.max("temperature")).alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.coalesce(F.sum("precipitation"), F.lit(0.0)).alias("total_precipitation"),
    )


def _std(c: str, over: WindowSpec | None = None) -> Column:
    """Sample standard deviation, NULL where all values are equal."""
    parts = [F.stddev_samp(c), F.min(c), F.max(c)]
    s, low, high = [p.over(over) if over is not None else p for p in parts]
    return F.when((low != high) & (s != 0), s)


def location_baseline(daily: DataFrame, key: str = "raw_location_hash") -> DataFrame:
    """Per station: days with a mean, the mean of daily means and their sample
    standard deviation (NULL with fewer than two days or when it is 0)."""
    return daily.groupBy(key).agg(
        F.count("avg_temperature").alias("day_count"),
        F.avg("avg_temperature").alias("location_temp_mean"),
        _std("avg_temperature").alias("location_temp_std"),
    )


def attach_location_baseline(daily: DataFrame, key: str = "raw_location_hash") -> DataFrame:
    """Each daily row with its station's baseline, computed as a window over
    the station's days: one shuffle of the (small) daily table, and a group
    is one station's calendar, however many readings it had."""
    w = Window.partitionBy(key)
    return daily.withColumns(
        {
            "location_temp_mean": F.avg("avg_temperature").over(w),
            "location_temp_std": _std("avg_temperature", w),
        }
    )


def temperature_zscore(enriched: DataFrame) -> DataFrame:
    """Add ``temperature_zscore``; 0.0 where undefined.  Never NaN or infinite."""
    z = (F.col("avg_temperature") - F.col("location_temp_mean")) / F.col("location_temp_std")
    return enriched.withColumn("temperature_zscore", F.coalesce(z, F.lit(0.0)))


def flag_anomalies(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``is_temperature_anomaly = |z| >= threshold``; nothing is filtered."""
    return scored.withColumn(
        "is_temperature_anomaly", F.abs(F.col("temperature_zscore")) >= F.lit(float(threshold))
    )


def score_daily(daily: DataFrame, key: str = "raw_location_hash", threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Daily stats to the full anomaly table."""
    scored = flag_anomalies(temperature_zscore(attach_location_baseline(daily, key)), threshold)
    return scored.select(
        key,
        "period_start",
        *DAILY_MEASURES,
        "location_temp_mean",
        "location_temp_std",
        "temperature_zscore",
        "is_temperature_anomaly",
    )


def daily_anomalies(observations: DataFrame, key: str = "raw_location_hash", threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Observation rows (with a station key) to scored station-days."""
    return score_daily(daily_temperature_stats(observations, key), key, threshold)
