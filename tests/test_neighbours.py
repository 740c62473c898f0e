"""The nearest stations of unusual days against a plain search over all pairs."""

import math
import random
from datetime import datetime

import pytest

from stationlake.operators.neighbours import neighbour_check
from stationlake.plans import jobs


def km(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def searched(scored, places, count):
    """The expected rows; ``places`` maps a hash to its coordinates."""
    places = {h: p for h, p in places.items() if None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180}
    known = [r for r in scored if r.avg_temperature is not None and r.location_temp_std is not None and r.raw_location_hash in places]
    out = {}
    for r in scored:
        if r.is_temperature_anomaly:
            own = places.get(r.raw_location_hash)
            others = [o for o in known if o.period_start == r.period_start and o.raw_location_hash != r.raw_location_hash] if own else []
            near = sorted((km(own, places[o.raw_location_hash]), o.raw_location_hash, o.temperature_zscore) for o in others)[:count]
            mean, far = (sum(n[2] for n in near) / len(near), near[-1][0]) if near else (None, None)
            out[r.raw_location_hash, r.period_start] = (r.temperature_zscore, len(near), mean, far)
    return out


def compare(checked, want):
    got = checked.collect()
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[2:] == tuple(v if v is None else pytest.approx(v, rel=1e-9, abs=1e-9) for v in want[r.raw_location_hash, r.period_start])


def test_nearest_stations(spark):
    """Made-up stations: a dense town, lone ones, both poles, the date line, and
    some off the globe; days with many, few and one of them."""
    draw = random.Random(3)
    places = {f"town{k}": (47 + draw.random() / 50, 8 + draw.random() / 50) for k in range(60)}
    places |= {f"lone{k}": (math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for k in range(60)}
    places |= {"north": (90.0, 0.0), "south": (-90.0, 10.0), "east": (1.0, 179.99), "west": (1.0, -179.99), "equal": (1.0, -180.0)}
    places |= {"off": (91.0, 0.0), "far": (0.0, 181.0), "bare": (None, 3.0)}
    rows = []
    for day, part in enumerate((1.0, 0.5, 0.05, 0.0), 1):
        for name in places:
            if name == "town1" or draw.random() < part:
                z = draw.gauss(0, 2)
                rows.append((name, datetime(2024, 1, day), None if draw.random() < 0.1 else 3.0, None if draw.random() < 0.1 else 1.0, z, abs(z) > 1 or name == "town1"))
    scored = spark.createDataFrame(
        rows, "raw_location_hash string, period_start timestamp_ntz, avg_temperature double, location_temp_std double, temperature_zscore double, is_temperature_anomaly boolean"
    )
    stations = spark.createDataFrame([(n, *p) for n, p in places.items()], "raw_location_hash string, latitude double, longitude double")
    for count in (5, 1):
        want = searched(scored.collect(), places, count)
        assert {v[1] for v in want.values()} >= {0, count}
        compare(neighbour_check(scored, stations, count), want)
    assert neighbour_check(scored.limit(0), stations).isEmpty()


def test_exports(spark, odd_dir):
    places = {r.raw_location_hash: (r.latitude, r.longitude) for r in jobs.transform_locations(spark, odd_dir).collect()}
    want = searched(jobs.daily_anomalies(spark, odd_dir).collect(), places, 5)
    assert want
    compare(jobs.anomaly_neighbour_check(spark, odd_dir), want)
