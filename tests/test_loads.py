"""Loads of tables that grow by file, and what is made of the stored facts."""

import collections
import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_root
from stationlake.plans import jobs
from stationlake.plans.tables import LOCATION_LOADS, LOCATIONS, RAW_CLIMATE
from stationlake.sources import warehouse
from stationlake.sources.exports import ExportCatalog
from stationlake.sources.warehouse import Warehouse

STATION = "location_id,latitude,longitude,elevation,timezone\n0,{lat},8.5,400,Europe/Zurich\n\nlocation_id,time,temperature_2m,precipitation\n"


def lines(spark, files: dict[str, str]):
    """Export lines of files made up for the test."""
    rows = [(name, k, line) for name, text in files.items() for k, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, text string")


def contents(table) -> list[tuple]:
    return sorted((r.source_file, str(r.observed_at), r.payload) for r in table.collect())


def written(root: str) -> dict[str, float]:
    """Every Parquet file below a folder with its time of change."""
    return {p: os.stat(p).st_mtime for d, _, names in os.walk(root) for n in names if n.endswith(".parquet") for p in [os.path.join(d, n)]}


def test_many_loads_become_one_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_LOADS", 3)
    wh = Warehouse(spark, str(tmp_path))
    for k in range(8):
        rows = spark.createDataFrame([(f"f{k % 2}", k)], "source_file string, value int")
        wh.write_load("t", rows, rows.select("source_file"), tag=k)
        assert wh.last_tag("t") == k
    assert wh.versions("t") and sorted(tuple(r) for r in wh.read("t").collect()) == [("f0", 6), ("f1", 7)]
    wh.write_load("t", spark.createDataFrame([("f1", 9)], "source_file string, value int"))
    wh.write_load("t", spark.createDataFrame([("f0", 0)], "source_file string, value int"), commit=False)
    assert sorted(r.value for r in wh.read("t").collect()) == [6, 7, 9]


def test_readings_behind_each_day(spark, odd_dir):
    raw, stations = jobs.read_table(spark, odd_dir, RAW_CLIMATE), jobs.read_table(spark, odd_dir, LOCATIONS)
    got = jobs.raw_series_by_station_day(spark, odd_dir)
    earliest = {}
    for r in sorted(raw.collect(), key=lambda r: (r.created_at, r.id)):
        earliest.setdefault((r.location_id, r.observed_at, r.source_file, r.payload), r.id)
    hashes = {r.location_id: r.raw_location_hash or brute.coord_hash(r.latitude, r.longitude) for r in stations.collect()}
    rows = got.collect()
    assert {((r.location_id, r.observed_at, r.source_file, r.payload), r.id) for r in rows} == set(earliest.items())
    assert len(rows) == len(earliest)
    assert all(r.raw_location_hash == hashes.get(r.location_id) and r.period_start.date() == r.observed_at.date() for r in rows)
    days = got.groupBy("location_id", "period_start").agg(F.avg("temperature"), F.coalesce(F.sum("precipitation"), F.lit(0.0)), F.count("*"))
    rounded = lambda table: sorted((r[0], r[1], r[2] is not None and round(r[2], 6), round(r[3], 6), r[4]) for r in table.collect())
    assert rounded(days) == rounded(jobs.daily_metrics_from_raw_climate(spark, odd_dir))


def test_station_history_equals_a_walk_through_the_log(spark, odd_dir):
    states = collections.defaultdict(list)
    for r in sorted(jobs.read_table(spark, odd_dir, LOCATION_LOADS).collect(), key=lambda r: (r.loaded_at, r.load_id)):
        states[r.location_id].append((r.load_id, r.loaded_at, (r.elevation, r.timezone, r.timezone_abbreviation)))
    want = set()
    for r in jobs.read_table(spark, odd_dir, LOCATIONS).collect():
        versions = []
        for state in [*states[r.location_id], (None, None, (r.elevation, r.timezone, r.timezone_abbreviation))]:
            if not versions or versions[-1][2] != state[2]:
                versions.append(state)
        ends = [v[1] for v in versions[1:]] + [None]
        want |= {(r.location_id, k, v[0], v[1], end, *v[2]) for k, (v, end) in enumerate(zip(versions, ends, strict=True), 1)}
    got = [tuple(r) for r in jobs.location_history(spark, odd_dir).collect()]
    assert set(got) == want and len(got) == len(want)


def test_wide_files_and_long_notes(spark):
    names = ",".join(f"extra_{k}" for k in range(1500))
    wide = STATION.format(lat=47).rstrip("\n") + f",{names}\n" + "0,2024-01-01T00:00,1.5,0," + ",".join(map(str, range(1500)))
    notes = ",".join(["note"] * 1500) + "\n\n" + ",".join(["note"] * 1500)
    quoted = STATION.format(lat=46).rstrip("\n") + ',station_name,remark\n0,2024-01-01T00:00,2.5,0,"Alp, ""upper""",plain "word"\n0,2024-01-01T01:00,3.5,0,"cut, off'
    catalog = ExportCatalog.from_lines(lines(spark, {"wide.csv": wide, "notes.txt": notes, "quoted.csv": quoted}))
    payloads = {(r.source_file, r.line_no): json.loads(r.payload) for r in catalog.raw_series().collect()}
    assert len(payloads["wide.csv", 5]) == 1503 and payloads["wide.csv", 5]["extra_1499"] == "1499"
    assert payloads["quoted.csv", 5]["station_name"] == 'Alp, "upper"' and payloads["quoted.csv", 5]["remark"] == 'plain "word"'
    assert payloads["quoted.csv", 6]["station_name"] == "cut, off"


def test_no_text_is_sorted_and_lines_are_shuffled_once(spark, odd_dir):
    catalog = jobs.exports(spark, odd_dir)
    ids = catalog.station_rows().select("raw_location_hash", F.lit(1).alias("warehouse_id")).distinct()
    want = catalog.raw_series(ids=ids).count()
    keep = {k: spark.conf.get(k, None) for k in ("spark.sql.autoBroadcastJoinThreshold", "stationlake.broadcast.maxBytes")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("stationlake.broadcast.maxBytes", "0")
        rows = ExportCatalog(**{**catalog.__dict__, "lines": catalog.lines.repartition(8)}).raw_series(ids=ids)
        assert rows.count() == want
        plan = rows._jdf.queryExecution().executedPlan().toString()
        side = plan[: plan.index("Scan parquet") if "Scan parquet" in plan else plan.index("FileScan parquet")]
        assert side.count("ENSURE_REQUIREMENTS") == 1, plan
    finally:
        for k, v in keep.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_large_ids_are_kept(spark):
    rows = spark.createDataFrame([("9.2233720368547748e18",), ("-9223372036854775808",), ("9223372036854775808",), ("1.5",)], "t string")
    from stationlake.functions import parse_id

    assert [r[0] for r in rows.select(parse_id(F.col("t"))).collect()] == [9223372036854774784, -(2**63), None, None]
