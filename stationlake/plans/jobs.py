"""Jobs over a data folder: scans, transforms, anomalies, profiles, reports
and audits.  Each takes ``(spark, data_dir)``.  The anomaly, profile and
quarantine jobs also write their output (by default into a new folder under
the session's checkpoint root)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import floor_to_day, parse_number, parse_time
from stationlake.operators import anomalies, constraints, facts, metrics, neighbours, profile, quality, report, stations, upsert
from stationlake.plans.tables import LOCATION_LOADS, LOCATIONS, METRICS, RAW_CLIMATE, exports, read_table, table_path
from stationlake.session import join_small, work_folder
from stationlake.sources.exports import ExportCatalog, clean_lines, csv_fields, field, with_fields
from stationlake.sources.warehouse import scan_metrics_table as _scan_metrics_table

log = logging.getLogger(__name__)

ANOMALIES_OUTPUT = "daily_temperature_anomalies.parquet"
PROFILE_OUTPUT = "profile_describe.csv"
QUARANTINE_OUTPUT = "skipped_files.parquet"


def require_measures(catalog: ExportCatalog) -> None:
    """The anomaly job needs a usable file with both measure columns."""
    ok = catalog.usable_files().where(
        F.col("ob_temperature").isNotNull() & F.col("ob_precipitation").isNotNull()
    ).limit(1).count()
    if not ok:
        raise ValueError("no usable export file has both temperature and precipitation columns")


# --------------------------------------------------------------- scans


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.discover_files(exports(spark, data_dir))


def scan_station_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.station_metadata(exports(spark, data_dir).station_rows())


def scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports(spark, data_dir).observation_texts(only_usable=False)


def scan_flat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files read as plain one-header CSV, as (row, column, value)."""
    cat = exports(spark, data_dir)
    files = cat.export_files().where(F.col("first_line").isNotNull()).select(
        "file_name", csv_fields(F.col("first_line")).alias("header_fields")
    )
    lines = clean_lines(cat.lines).where((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = with_fields(join_small(spark, lines, files, "file_name", "inner", cat.layout_bytes))
    cells = parsed.select(
        F.col("file_name").alias("source_file"),
        "line_no",
        "fields",
        F.posexplode("header_fields").alias("pos", "column_name"),
    )
    return cells.select(
        "source_file",
        "line_no",
        (F.col("pos") + 1).cast("long").alias("column_position"),
        "column_name",
        field(F.col("fields"), (F.col("pos") + 1).cast("int")).alias("value"),
    )


def scan_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_metrics_table(spark, table_path(data_dir, METRICS))


# ------------------------------------------------------- per-row functions


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalize_columns(exports(spark, data_dir))


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resolve_columns(exports(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct measure text with the number it reads as."""
    obs = exports(spark, data_dir).observation_texts(only_usable=False)
    texts = obs.select(F.explode(F.array("temperature", "precipitation")).alias("text")).where(
        F.col("text").isNotNull()
    ).distinct()
    return texts.select("text", parse_number(F.col("text")).alias("value"))


def parse_observed_at(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = exports(spark, data_dir).observation_texts(only_usable=False)
    texts = obs.select(F.col("time").alias("text")).where(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_time(F.col("text")).alias("observed_at"))


def observation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    times = parse_observed_at(spark, data_dir).where(F.col("observed_at").isNotNull())
    return times.select("observed_at").distinct().select(
        "observed_at", floor_to_day("observed_at").alias("period_start")
    )


def coordinate_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.coordinate_hashes(exports(spark, data_dir).station_rows())


def coordinate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, METRICS)
    return report.label_pairs(m).select("latitude", "longitude", "location_label")


# -------------------------------------------------------------- transform


def transform_daily_metrics(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Daily metrics of every usable export file.  ``compat`` gives the
    original ETL's answer: stations matched only in the first file holding
    them, and rows with any NULL key column dropped."""
    cat = exports(spark, data_dir)
    return metrics.daily_metrics(cat.attached(first_file_only=compat), every_key_required=compat)


def transform_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = exports(spark, data_dir).station_rows(only_usable=True)
    return stations.dedupe_locations(rows)


def transform_raw_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports(spark, data_dir).raw_series()


def conform_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.conform_locations(transform_locations(spark, data_dir))


def attach_station_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports(spark, data_dir).attached().select(
        "source_file",
        "line_no",
        "location_id",
        "raw_location_hash",
        "latitude",
        "longitude",
        "elevation",
        "timezone",
        "timezone_abbreviation",
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = exports(spark, data_dir).observations(only_usable=False)
    return obs.where(F.col("location_id").isNotNull() & F.col("observed_at").isNotNull()).select(
        "source_file", "line_no", "location_id", "observed_at"
    )


# -------------------------------------------------------------- anomalies


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = exports(spark, data_dir)
    return anomalies.daily_temperature_stats(cat.attached())


def daily_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir)


def location_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.location_baseline(_daily(spark, data_dir))


def attach_location_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.attach_location_baseline(_daily(spark, data_dir)).select(
        "raw_location_hash", "period_start", "avg_temperature", "location_temp_mean", "location_temp_std"
    )


def temperature_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = anomalies.attach_location_baseline(_daily(spark, data_dir))
    return anomalies.temperature_zscore(enriched).select("raw_location_hash", "period_start", "temperature_zscore")


def flag_anomalies(spark: SparkSession, data_dir: str, threshold: float = anomalies.DEFAULT_THRESHOLD) -> DataFrame:
    scored = anomalies.score_daily(_daily(spark, data_dir), threshold=threshold)
    return scored.select("raw_location_hash", "period_start", "is_temperature_anomaly")


def scored_days(spark: SparkSession, data_dir: str, threshold: float = anomalies.DEFAULT_THRESHOLD) -> DataFrame:
    """All scored station-days (lazy; nothing is written)."""
    cat = exports(spark, data_dir)
    require_measures(cat)
    return anomalies.daily_anomalies(cat.attached(), threshold=threshold)


def daily_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = anomalies.DEFAULT_THRESHOLD, output: str | None = None
) -> DataFrame:
    """The anomaly job: score every station-day and overwrite the anomalies
    output (Parquet) with all of them, flagged or not; returns the output."""
    path = output or f"{work_folder(spark, 'anomalies')}/{ANOMALIES_OUTPUT}"
    scored_days(spark, data_dir, threshold).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def daily_anomalies_by_local_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations keyed by the id written in each observation row, pooling
    every file's station with the same id -- the grouping of the original
    anomaly job.  Rows with no written id (files without an id column) do
    not count."""
    cat = exports(spark, data_dir)
    require_measures(cat)
    rows = cat.observations().drop("location_id").withColumnRenamed("written_id", "location_id")
    return anomalies.daily_anomalies(rows, key="location_id")


def unusual_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the flagged station-days, with station coordinates."""
    flagged = scored_days(spark, data_dir).where("is_temperature_anomaly")
    locs = transform_locations(spark, data_dir).select("raw_location_hash", "latitude", "longitude")
    return flagged.join(locs, "raw_location_hash", "left").select(
        "raw_location_hash",
        "period_start",
        "latitude",
        "longitude",
        "avg_temperature",
        "location_temp_mean",
        "location_temp_std",
        "temperature_zscore",
    )


def anomaly_neighbour_check(spark: SparkSession, data_dir: str, nearest: int = neighbours.NEIGHBOURS) -> DataFrame:
    """Flagged station-days beside the scores of the nearest other stations."""
    return neighbours.neighbour_check(daily_anomalies(spark, data_dir), transform_locations(spark, data_dir), nearest)


# ---------------------------------------------------------------- profile


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_columns(exports(spark, data_dir))


def approx_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_profile_columns(exports(spark, data_dir))


def sample_profile(
    spark: SparkSession,
    data_dir: str,
    fraction: float = profile.DEFAULT_FRACTION,
    seed: int = profile.DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """The profile job: profile a keyed sample of observation rows, replace
    the profile CSV (one file with a header, a ``stat`` column then one
    column per profiled column) and return the profile, one row per column."""
    cat = exports(spark, data_dir)
    prof = profile.sample_profile(cat, fraction, seed).persist()
    columns = sorted(r["column_name"] for r in profile.profiled_columns(cat).collect())
    path = output or f"{work_folder(spark, 'profile')}/{PROFILE_OUTPUT}"
    profile.wide_profile(prof, columns).coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return prof


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sampled_rows(exports(spark, data_dir))


# ----------------------------------------------------------------- report


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, METRICS)


def location_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.report_summary(_metrics(spark, data_dir))


def latest_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.latest_day_kpis(_metrics(spark, data_dir))


def format_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.format_kpis(report.report_summary(_metrics(spark, data_dir)))


def list_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.list_locations(_metrics(spark, data_dir))


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.metric_series(_metrics(spark, data_dir))


def location_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.location_detail(_metrics(spark, data_dir))


def filter_location(spark: SparkSession, data_dir: str, label: str | None = None) -> DataFrame:
    """One label's rows; without a label, the label with the most rows."""
    m = _metrics(spark, data_dir)
    if label is None:
        row = report.busiest_label(m).first()
        label = row["location_label"] if row else ""
    return report.filter_location(m, label)


def shared_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.shared_labels(_metrics(spark, data_dir))


# ----------------------------------------------------------------- audits


def skipped_file_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the unusable delivered files, with reasons, as a quarantine
    table, log each one, and return the table."""
    skipped = quality.skipped_files(exports(spark, data_dir))
    path = output or f"{work_folder(spark, 'quarantine')}/{QUARANTINE_OUTPUT}"
    skipped.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    for row in out.toLocalIterator():
        log.warning("skipped %s (%s, %d lines)", row["file_name"], row["reason"], row["line_count"])
    return out


def header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.header_catalog(exports(spark, data_dir))


def file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_quality_summary(exports(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_coverage(exports(spark, data_dir))


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_observations(exports(spark, data_dir))


def location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = read_table(spark, data_dir, LOCATIONS)
    return upsert.location_changes(stored, conform_locations(spark, data_dir))


def dedupe_raw_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.dedupe_facts(read_table(spark, data_dir, RAW_CLIMATE))


def daily_metrics_from_raw_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.daily_metrics_from_facts(read_table(spark, data_dir, RAW_CLIMATE))


def metrics_vs_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.reconcile_metrics(
        read_table(spark, data_dir, METRICS),
        read_table(spark, data_dir, RAW_CLIMATE),
        read_table(spark, data_dir, LOCATIONS),
    )


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return upsert.location_history(read_table(spark, data_dir, LOCATION_LOADS), read_table(spark, data_dir, LOCATIONS))


def raw_series_by_station_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.series_by_station_day(read_table(spark, data_dir, RAW_CLIMATE), read_table(spark, data_dir, LOCATIONS))


def warehouse_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.broken_constraints(read_table(spark, data_dir, LOCATIONS), read_table(spark, data_dir, RAW_CLIMATE))


def upserted_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The locations table as the next load leaves it (no write)."""
    return upsert.upsert_locations(read_table(spark, data_dir, LOCATIONS), conform_locations(spark, data_dir))


def resolve_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    locs = upserted_locations(spark, data_dir).select("raw_location_hash", F.col("location_id").alias("warehouse_id"))
    raw = exports(spark, data_dir).raw_series(ids=locs)
    return raw.select("source_file", "line_no", F.col("warehouse_id").alias("location_id"))


def anomalies_with_warehouse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_days(spark, data_dir)
    locs = upserted_locations(spark, data_dir).select("raw_location_hash", "location_id", "latitude", "longitude")
    out = scored.join(locs, "raw_location_hash", "left")
    return out.select(
        "location_id",
        "latitude",
        "longitude",
        "period_start",
        *anomalies.DAILY_MEASURES,
        "location_temp_mean",
        "location_temp_std",
        "temperature_zscore",
        "is_temperature_anomaly",
    )
