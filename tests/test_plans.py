"""Physical plans: broadcasts where sizes are measured, no Python in the
row path, pruned scans and map-side aggregation."""

import contextlib
import io
import os
import re

import pytest

from conftest import data_root
from stationlake.plans import jobs
from stationlake.sources.exports import ExportCatalog


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.001")


def test_station_join_is_broadcast(spark, d):
    plan = plan_of(jobs.attach_station_metadata(spark, d))
    assert plan.count("BroadcastHashJoin") >= 2


@pytest.mark.parametrize(
    "query",
    ["scored_days", "transform_daily_metrics", "transform_raw_series", "profile_columns", "location_report_summary"],
)
def test_no_python_in_row_path(spark, d, query):
    plan = plan_of(getattr(jobs, query)(spark, d))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_report_scan_is_pruned(spark, d):
    plan = plan_of(jobs.scan_metrics_table(spark, d))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert schema.startswith("struct<period_start:timestamp_ntz,latitude:double,longitude:double,avg_temperature")
    for unused in ("location_id", "elevation", "timezone"):
        assert unused not in schema


def test_label_filter_reaches_the_scan(spark, d):
    plan = plan_of(jobs.filter_location(spark, d))
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude" in plan


def test_daily_aggregation_is_partial_before_shuffle(spark, d):
    plan = plan_of(jobs.daily_temperature_stats(spark, d))
    assert "partial_avg" in plan or "partial_sum" in plan


def test_payloads_run_as_compiled_code(spark):
    """Java runs methods over 8,000 bytes without compiling them, many times slower."""
    names = [f"extra_{k}" for k in range(20)]
    text = ["location_id,latitude,longitude", "0,1.5,2.5", "", ",".join(["location_id", "time", "temperature", *names]), "0,2024-01-01T00:00,1.50" + ",a" * 20]
    lines = spark.createDataFrame([("wide.csv", k, t) for k, t in enumerate(text, 1)], "file_name string, line_no long, text string")
    series = ExportCatalog.from_lines(lines).raw_series()
    assert series.first().payload == '{"time":"2024-01-01T00:00","temperature":1.5,' + ",".join(f'"{n}":"a"' for n in names) + "}"
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shown = io.StringIO()
        with contextlib.redirect_stdout(shown):
            series.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue())]
    assert sizes and max(sizes) < 8000


@pytest.fixture(scope="module")
def repeating(spark):
    texts = ["latitude,longitude", "10.0,20.0", "", "time,temperature_2m", "2024-01-01T00:00,1.0", "2024-01-01T00:00,1.0", "2024-01-01T01:00,x"]
    return ExportCatalog.from_lines(spark.createDataFrame([("a.csv", k, t) for k, t in enumerate(texts, 1)], "file_name string, line_no long, text string"))
