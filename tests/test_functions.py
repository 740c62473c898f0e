"""Column functions against plain Python."""

import hashlib
import math
import random
import struct
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationlake.functions import (
    floor_to_day,
    format_fixed,
    location_hash,
    location_label,
    normalize_name,
    parse_id,
    parse_number,
    parse_time,
)


def test_fixed_decimals_match_python(spark):
    rnd = random.Random(7)
    vals = [0.35, 0.25, -0.04, -0.0, 0.0, 0.0078125, 2.5, -2.5, 0.05, 1.0005, 47.0832115, 8.4407731]
    for _ in range(3000):
        k = rnd.random()
        if k < 0.4:
            v = round(rnd.uniform(-180, 180), rnd.randint(0, 9))
        elif k < 0.8:
            v = rnd.randint(-10**7, 10**7) / 10 ** rnd.randint(1, 8)
        else:
            v = struct.unpack("d", struct.pack("Q", rnd.getrandbits(62)))[0]
        if abs(v) < 1e8:
            vals.append(v)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select("x", *[format_fixed("x", d).alias(f"f{d}") for d in (1, 3, 6)]).collect()
    for r in rows:
        for d in (1, 3, 6):
            assert r[f"f{d}"] == f"{r.x:.{d}f}", (r.x, d)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=20))
def test_fixed_decimals_property(spark, xs):
    rows = spark.createDataFrame([(x,) for x in xs], "x double").select("x", format_fixed("x", 3).alias("f")).collect()
    assert all(r.f == f"{r.x:.3f}" for r in rows)


def test_fixed_decimals_null_and_nan(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double").select(
        format_fixed("x", 1).alias("f")
    ).collect()
    assert [r.f for r in rows] == [None, None, None]


def test_location_hash_fixture(spark):
    r = spark.range(1).select(
        location_hash(F.lit(0.0078125), F.lit(20.0)).alias("h"),
        location_hash(F.lit(10.0), F.lit(20.0)).alias("a"),
        location_hash(F.lit(None).cast("double"), F.lit(20.0)).alias("n"),
    ).first()
    assert r.h == "ceaaa1c1687985a1b4614c36be9d42410bbdbfbd"
    assert r.a == hashlib.sha1(b"10.000000:20.000000").hexdigest()
    assert r.n is None


def test_label(spark):
    r = spark.range(1).select(location_label(F.lit(-51.4349), F.lit(-177.7771)).alias("l")).first()
    assert r.l == "-51.435, -177.777"


@pytest.mark.parametrize(
    "text,value",
    [
        ("12.5", 12.5), (" -3 ", -3.0), ("1e2", 100.0), ("+4.25", 4.25), (".5", 0.5),
        ("NaN", None), ("NA", None), ("n/a", None), ("--", None), ("err", None), ("oops", None),
        ("#VALUE!", None), ("1d", None), ("0x10", None), ("", None), ("   ", None), ("5.", None),
        ("1e999", None), ("Infinity", None), (None, None),
    ],
)
def test_parse_number(spark, text, value):
    r = spark.createDataFrame([(text,)], "t string").select(parse_number("t").alias("v")).first()
    assert r.v == value


def test_parse_number_reads_each_text_once(spark, capsys):
    df = spark.createDataFrame([("-1e999",), ("2",)], "t string").select(parse_number("t").alias("v"))
    assert [r.v for r in df.collect()] == [None, 2.0]
    df.explain()
    assert capsys.readouterr().out.count("regexp_extract") == 1


def test_parse_id(spark):
    rows = spark.createDataFrame([("3",), ("3.0",), ("3.5",), ("x",), (" 7 ",)], "t string").select(
        parse_id("t").alias("v")
    ).collect()
    assert [r.v for r in rows] == [3, 3, None, None, 7]


@pytest.mark.parametrize("tz", ["UTC", "Asia/Tokyo", "America/Sao_Paulo"])
def test_parse_time_and_day(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    data = [
        ("2024-01-03T05:00", datetime(2024, 1, 3, 5, 0)),
        ("2024-01-03 23:30:15", datetime(2024, 1, 3, 23, 30, 15)),
        (" 2024-03-31T02:30 ", datetime(2024, 3, 31, 2, 30)),
        ("bad", None), ("2024-02-30T10:00", None), ("2024-13-01T00:00", None),
        ("2024-01-02T24:00", None), ("2024-01-02T10:00+03:00", None), ("2024-01-02", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in data], "t string")
    rows = df.select(parse_time("t").alias("v")).select("v", floor_to_day("v").alias("d")).collect()
    spark.conf.unset("spark.sql.session.timeZone")
    for (t, want), r in zip(data, rows):
        assert r.v == want, t
        if want is not None:
            assert r.d == want.replace(hour=0, minute=0, second=0)


def test_normalize_names(spark):
    names = ["temperature_2m (°C)", "wind_speed_10m (km/h)", "relative_humidity_2m (%)", " Location_ID", "Time "]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select(normalize_name("n").alias("x")).collect()
    got = [r.x for r in rows]
    assert got == ["temperature_2m_degc", "wind_speed_10m_km_h", "relative_humidity_2m_pct", "location_id", "time"]
    again = spark.createDataFrame([(g,) for g in got], "n string").select(normalize_name("n").alias("x")).collect()
    assert [r.x for r in again] == got
