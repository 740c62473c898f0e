"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.exports import ExportCatalog
from stationlake.sources.warehouse import folder_state

EXPORT_LINES = "export_lines"
LOCATIONS = "locations"
RAW_CLIMATE = "raw_climate"
METRICS = "climate_metrics_staging"
LOCATION_LOADS = "location_loads"
CLIMATE_METRICS = "climate_metrics"
RUNS = "etl_runs"

_catalogs: dict[tuple[str, str], tuple[str, ExportCatalog]] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_LINES)


def exports(spark: SparkSession, data_dir: str) -> ExportCatalog:
    """The export catalog of a data folder as it is now.

    Building it runs the small layout passes.  Later jobs in the same
    application reuse the checkpointed layout as long as the table's files, by
    name, size and time, are the same; a new delivery is seen by the next job."""
    version = folder_state(spark, table_path(data_dir, EXPORT_LINES))
    key = (spark.sparkContext.applicationId, data_dir)
    seen, cat = _catalogs.get(key, (None, None))
    if cat is None or seen != version:
        cat = ExportCatalog.from_lines(export_lines(spark, data_dir))
        _catalogs[key] = (version, cat)
    return cat


def forget_exports() -> None:
    """Drop remembered catalogs (after the export table changed)."""
    _catalogs.clear()
