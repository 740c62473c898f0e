"""Small hand-made exports with their expected results worked out by hand.
All station data below is made up for the tests."""

import hashlib
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stationlake.operators import anomalies, profile, stations
from stationlake.sources.exports import ExportCatalog

SAMPLE = (
    "station_id,lat,lng,elev_m,tz,tz_abbrev,operator\n"
    "4,-33.25,151.5,12.5,Australia/Sydney,AEDT,harbour\n"
    "9,64.125,-21.75,,Atlantic/Reykjavik,GMT,airfield\n"
    "\n"
    "station_id,timestamp,temperature,precipitation_mm,gusts\n"
    "4,2024-02-11 06:30,21.5,0.2,17\n"
    "9,2024-02-11 06:30,-3.25,1.5,44\n"
    "4,2024-02-11 18:30,26.0,0.4,9\n"
    "9,2024-02-12 06:30,-4.75,,31"
)


def catalog(spark, files: dict) -> ExportCatalog:
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.split("\n"))]
    return ExportCatalog.from_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, text string"))


def _station_file(days: list[float], lat=1.0, lon=2.0, sid=0) -> str:
    head = f"location_id,latitude,longitude\n{sid},{lat},{lon}\n\nlocation_id,time,temperature,precipitation\n"
    return head + "\n".join(f"{sid},2024-01-{i + 1:02d}T12:00,{t},0" for i, t in enumerate(days))


def test_eight_days_at_ten_one_at_nineteen(spark):
    cat = catalog(spark, {"a.csv": _station_file([10.0] * 8 + [19.0])})
    rows = sorted(anomalies.daily_anomalies(cat.attached()).collect(), key=lambda r: r.period_start)
    assert rows[-1].location_temp_mean == pytest.approx(11.0)
    assert rows[-1].location_temp_std == pytest.approx(3.0)
    assert rows[-1].temperature_zscore == pytest.approx(8 / 3)
    assert [r.is_temperature_anomaly for r in rows] == [False] * 8 + [True]


def test_threshold_is_inclusive(spark):
    cat = catalog(spark, {"a.csv": _station_file([9.0, 10.0, 11.0])})
    rows = sorted(
        anomalies.daily_anomalies(cat.attached(), threshold=1.0).collect(), key=lambda r: r.period_start
    )
    assert [round(r.temperature_zscore, 9) for r in rows] == [-1.0, 0.0, 1.0]
    assert [r.is_temperature_anomaly for r in rows] == [True, False, True]


def test_local_ids_are_per_file(spark):
    cat = catalog(
        spark,
        {"a.csv": _station_file([1.0, 2.0], lat=1.0), "b.csv": _station_file([5.0, 9.0], lat=3.0)},
    )
    by_hash = anomalies.daily_anomalies(cat.attached()).select("raw_location_hash").distinct().count()
    by_id = anomalies.daily_anomalies(cat.observations(), key="written_id").select("written_id").distinct().count()
    assert (by_hash, by_id) == (2, 1)


def test_crlf_quotes_and_odd_names(spark):
    plain = _station_file([1.0, 2.0]).replace("location_id,latitude,longitude", "location_id,latitude,longitude,name")
    plain = plain.replace("0,1.0,2.0\n", '0,1.0,2.0,"Roof, east ""A"""\n')
    crlf = "\r\n".join(plain.split("\n"))
    cat = catalog(spark, {"a+b c.csv": crlf, "plain.csv": plain})
    rows = cat.raw_series().collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file, []).append((r.line_no, r.observed_at, r.payload))
    assert set(by_file) == {"a+b c.csv", "plain.csv"}
    assert sorted(by_file["a+b c.csv"]) == sorted(by_file["plain.csv"])
    assert '"name":"Roof, east \\"A\\""' in rows[0].payload


def test_missing_temperature_left_out_of_payload(spark):
    cat = catalog(spark, {"a.csv": _station_file([1.0]).replace(",1.0,0", ",oops,0")})
    import json

    payload = json.loads(cat.raw_series().first().payload)
    assert "temperature" not in payload and payload["precipitation"] == 0


def test_profile_counts(spark):
    text = "location_id,latitude,longitude\n0,1,2\n\nlocation_id,time,temperature,v\n" + "\n".join(
        f"0,2024-01-01T0{i}:00,1,{v}" for i, v in enumerate(["b", "a", "b", "a", "", "NA"])
    )
    prof = {r.column_name: r for r in profile.profile_columns(catalog(spark, {"p.csv": text})).collect()}
    assert (prof["v"]["count"], prof["v"]["unique"], prof["v"]["top"], prof["v"]["freq"]) == (4, 2, "a", 2)
    assert prof["location_id"]["count"] == 6 and prof["location_id"]["unique"] == 1


def test_sample_is_keyed_and_nested(spark):
    text = "location_id,latitude,longitude\n0,1,2\n\nlocation_id,time,temperature\n" + "\n".join(
        f"0,2024-01-01T00:{i % 60:02d},1" for i in range(400)
    )
    cat = catalog(spark, {"s.csv": text})
    small = {(r.source_file, r.line_no) for r in profile.sampled_rows(cat, 0.1).collect()}
    large = {(r.source_file, r.line_no) for r in profile.sampled_rows(cat, 0.3).collect()}
    assert small <= large and 10 < len(small) < 80
    want = {
        ("s.csv", n)
        for n in range(5, 405)
        if int(hashlib.md5(f"42:s.csv:{n}".encode()).hexdigest()[:8], 16) < 0.1 * 2**32
    }
    assert small == want
    assert len(profile.sampled_rows(cat, 1.0).collect()) == 400
