"""The Spark export reading against a line-by-line Python reading of the
same tables (tests/brute.py), on the odd table set and on sf0.01."""

import json
from collections import defaultdict
import os

import pytest

import brute
from stationlake.plans import jobs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark):
    from conftest import data_root

    d = os.path.join(data_root(), request.param)
    return d, brute.Exports(os.path.join(d, "export_lines.parquet"))


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_skipped_files(spark, case):
    d, ex = case
    got = {(r.file_name, r.reason, r.line_count) for r in jobs.skipped_file_report(spark, d).collect()}
    want = {(f, lay["reason"], lay["line_count"]) for f, lay in ex.layout.items() if not lay["usable"]}
    assert got == want


def test_station_rows(spark, case):
    d, ex = case
    got = {(r.source_file, r.line_no): r for r in jobs.scan_station_metadata(spark, d).collect()}
    want = {(s["source_file"], s["line_no"]): s for s in ex.station_rows()}
    assert set(got) == set(want)
    for k, s in want.items():
        g = got[k]
        for c in ("location_id", "utc_offset_seconds", "timezone", "timezone_abbreviation", "raw_location_hash"):
            assert getattr(g, c) == s[c], (k, c)
        for c in ("latitude", "longitude", "elevation"):
            assert close(getattr(g, c), s[c]), (k, c)


def test_observation_texts(spark, case):
    d, ex = case
    got = {(r.source_file, r.line_no): r for r in jobs.scan_observations(spark, d).collect()}
    want = {(o["source_file"], o["line_no"]): o["texts"] for o in ex.observation_rows(only_usable=False)}
    assert set(got) == set(want)
    for k, t in want.items():
        g = got[k]
        assert (g.location_id, g.time, g.temperature, g.precipitation) == (
            t["location_id"], t["time"], t["temperature"], t["precipitation"]
        ), k


def test_attach_station_metadata(spark, case):
    d, ex = case
    got = {(r.source_file, r.line_no): r for r in jobs.attach_station_metadata(spark, d).collect()}
    want = {(o["source_file"], o["line_no"]): o for o in ex.attached()}
    assert set(got) == set(want)
    for k, o in want.items():
        assert got[k].raw_location_hash == o["raw_location_hash"], k
        assert got[k].location_id == o["location_id"], k


def test_daily_metrics(spark, case):
    d, ex = case
    rows = jobs.transform_daily_metrics(spark, d).collect()
    got = {
        (r.period_start, r.location_id, r.latitude, r.longitude, r.elevation, r.timezone, r.timezone_abbreviation): (
            r.avg_temperature,
            r.total_precipitation,
        )
        for r in rows
    }
    want = brute.daily_metrics(ex)
    assert len(rows) == len(got)
    assert set(got) == set(want)
    for k, (a, t) in want.items():
        assert close(got[k][0], a) and close(got[k][1], t), k
    assert all(r.period_level == "day" for r in rows)


@pytest.mark.parametrize("key", ["raw_location_hash", "location_id"])
def test_daily_anomalies(spark, case, key):
    d, ex = case
    q = jobs.daily_anomalies if key == "raw_location_hash" else jobs.daily_anomalies_by_local_id
    rows = q(spark, d).collect()
    want = brute.daily_anomalies(ex, key)
    got = {(getattr(r, key), r.period_start): r for r in rows}
    assert len(rows) == len(want) == len(got)
    for k, w in want.items():
        g = got[k]
        assert close(g.avg_temperature, w["avg"]) and close(g.total_precipitation, w["total"]), k
        assert close(g.location_temp_mean, w["mean"]) and close(g.location_temp_std, w["std"], 1e-7), k
        assert close(g.temperature_zscore, w["z"], 1e-7), k
        assert g.is_temperature_anomaly == w["flag"], k


def test_transform_locations(spark, case):
    d, ex = case
    got = {r.raw_location_hash: r for r in jobs.transform_locations(spark, d).collect()}
    want = brute.transform_locations(ex)
    assert set(got) == set(want)
    for h, s in want.items():
        assert (got[h].source_file, got[h].location_id, got[h].timezone) == (
            s["source_file"], s["location_id"], s["timezone"]
        )
        assert close(got[h].latitude, s["latitude"]) and close(got[h].elevation, s["elevation"])


def test_raw_series_payloads(spark, case):
    d, ex = case
    got = {(r.source_file, r.line_no): r for r in jobs.transform_raw_series(spark, d).collect()}
    want = brute.raw_payloads(ex)
    assert set(got) == set(want)
    for k, (h, t, payload) in want.items():
        g = got[k]
        assert (g.raw_location_hash, g.observed_at) == (h, t), k
        assert json.loads(g.payload) == payload, k


def test_profile_columns(spark, case):
    d, ex = case
    got = {r.column_name: (r["count"], r["unique"], r["top"], r["freq"]) for r in jobs.profile_columns(spark, d).collect()}
    assert got == brute.profile(ex)


def test_file_quality_summary(spark, case):
    d, ex = case
    got = {
        r.source_file: (r.observation_rows, r.bad_time, r.bad_temperature, r.bad_precipitation, r.no_station,
                        r.repeated_lines, r.station_rows)
        for r in jobs.file_quality_summary(spark, d).collect()
    }
    assert got == brute.file_quality(ex)


def test_duplicate_observations(spark, case):
    d, ex = case
    got = {
        (r.raw_location_hash, r.observed_at): (r.row_count, r.file_count, r.temperature_values)
        for r in jobs.duplicate_observations(spark, d).collect()
    }
    assert got == brute.duplicates(ex)


def test_header_catalog(spark, case):
    d, ex = case
    want = defaultdict(int)
    for f, lay in ex.layout.items():
        if not f.endswith(".csv"):
            continue
        if lay["station_header"] is not None:
            want[("station", lay["station_header"])] += 1
        if lay["obs_header"] is not None:
            want[("observation", lay["obs_header"])] += 1
    got = {(r.section, r.header): r.file_count for r in jobs.header_catalog(spark, d).collect()}
    assert got == dict(want)


def test_station_coverage(spark, case):
    d, ex = case
    stations = [s for s in ex.station_rows(only_usable=True) if s["raw_location_hash"] is not None]
    obs = [r for r in ex.attached() if r["raw_location_hash"] is not None and r["observed_at"] is not None]
    want = {}
    for h in {s["raw_location_hash"] for s in stations}:
        mine = [s for s in stations if s["raw_location_hash"] == h]
        days = [r["observed_at"].date() for r in obs if r["raw_location_hash"] == h]
        want[h] = (
            len({s["source_file"] for s in mine}),
            len({(s["source_file"], s["location_id"]) for s in mine}),
            min(days) if days else None,
            max(days) if days else None,
            len(set(days)),
            len(days),
        )
    got = {
        r.raw_location_hash: (
            r.file_count, r.local_id_count,
            r.first_day.date() if r.first_day else None, r.last_day.date() if r.last_day else None,
            r.day_count, r.observation_rows,
        )
        for r in jobs.station_coverage(spark, d).collect()
    }
    assert got == want


def test_text_readers(spark, case):
    d, ex = case
    texts = [o["texts"] for o in ex.observation_rows(only_usable=False)]
    nums = {t[k] for t in texts for k in ("temperature", "precipitation") if t[k] is not None}
    got = {r.text: r.value for r in jobs.coerce_numeric(spark, d).collect()}
    assert got == {t: brute.number(t) for t in nums}
    times = {t["time"] for t in texts if t["time"] is not None}
    got = {r.text: r.observed_at for r in jobs.parse_observed_at(spark, d).collect()}
    assert got == {t: brute.when(t) for t in times}


def test_header_names_and_roles(spark, case):
    d, ex = case
    raw = set()
    roles = set()
    for f, lay in ex.layout.items():
        if not f.endswith(".csv"):
            continue
        for section, header, names in (
            ("station", lay["station_header"], lay["sn"]),
            ("observation", lay["obs_header"], lay["on"]),
        ):
            if header is None:
                continue
            raw.update(brute.fields(header) or [""])
            if len(set(names)) == len(names):
                for role in brute.ROLES:
                    p = brute.role_pos(names, role)
                    if p is not None:
                        roles.add((f, section, role, names[p]))
    got = {r.raw_name: r.normalised_name for r in jobs.normalize_columns(spark, d).collect()}
    assert got == {n: brute.normalise(n) for n in raw}
    got = {(r.file_name, r.section, r.role, r.column_name) for r in jobs.resolve_columns(spark, d).collect()}
    assert got == roles


def test_flat_csv_cells(spark, case):
    d, ex = case
    want = {}
    for f, lines in ex.files.items():
        if f.endswith(".csv"):
            header = brute.fields(lines[0][1]) or [""]
            for n, text in lines[1:]:
                if text != "":
                    row = brute.fields(text)
                    want |= {(f, n, k + 1): (name, brute.at(row, k)) for k, name in enumerate(header)}
    got = {(r.source_file, r.line_no, r.column_position): (r.column_name, r.value) for r in jobs.scan_flat_csv(spark, d).collect()}
    assert got == want


def test_drop_incomplete(spark, case):
    d, ex = case
    got = sorted((r.source_file, r.line_no, r.location_id, r.observed_at) for r in jobs.drop_incomplete(spark, d).collect())
    rows = ex.observation_rows(only_usable=False)
    assert got == sorted((r["source_file"], r["line_no"], r["location_id"], r["observed_at"]) for r in rows if r["location_id"] is not None and r["observed_at"] is not None)


def upserted_ids(d, ex):
    """Hash to warehouse id after the load: stored ids stay, new hashes follow in byte order."""
    import pyarrow.parquet as pq

    stored = pq.read_table(os.path.join(d, "locations.parquet")).to_pylist()
    ids = {s["raw_location_hash"] or brute.coord_hash(s["latitude"], s["longitude"]): s["location_id"] for s in stored}
    top = max(ids.values())
    return ids | {h: top + k for k, h in enumerate(sorted(set(brute.transform_locations(ex)) - set(ids)), 1)}


def test_resolved_ids(spark, case):
    d, ex = case
    ids = upserted_ids(d, ex)
    got = sorted((r.source_file, r.line_no, r.location_id) for r in jobs.resolve_location_ids(spark, d).collect())
    assert got == sorted((*place, ids[h]) for place, (h, _, _) in brute.raw_payloads(ex).items())


def test_anomalies_by_warehouse_id_and_unusual_days(spark, case):
    d, ex = case
    ids, stations, days = upserted_ids(d, ex), brute.transform_locations(ex), brute.daily_anomalies(ex)
    got = {(r.location_id, r.period_start): r for r in jobs.anomalies_with_warehouse_ids(spark, d).collect()}
    assert set(got) == {(ids[h], day) for h, day in days}
    for (h, day), v in days.items():
        r = got[ids[h], day]
        values = (r.avg_temperature, r.max_temperature, r.min_temperature, r.total_precipitation, r.location_temp_mean, r.location_temp_std)
        assert all(close(a, b, 1e-6) for a, b in zip(values, (v["avg"], v["max"], v["min"], v["total"], v["mean"], v["std"]), strict=True)), (h, day)
    unusual = {(r.raw_location_hash, r.period_start): (r.latitude, r.longitude) for r in jobs.unusual_station_days(spark, d).collect()}
    assert unusual == {(h, day): (stations[h]["latitude"], stations[h]["longitude"]) for (h, day), v in days.items() if v["flag"]}


def test_sample_profile(spark, case):
    import copy
    import hashlib

    d, ex = case
    sampled = copy.copy(ex)
    chosen = [o for o in ex.observation_rows() if int(hashlib.md5(f"42:{o['source_file']}:{o['line_no']}".encode()).hexdigest()[:8], 16) < 0.1 * 2**32]
    sampled.observation_rows = lambda only_usable=True: chosen
    got = {r.column_name: (r["count"], r.unique, r.top, r.freq) for r in jobs.sample_profile(spark, d).collect()}
    assert got == brute.profile(sampled)


def test_location_changes(spark, case):
    import pyarrow.parquet as pq

    d, ex = case
    incoming = brute.transform_locations(ex)
    want = {}
    for s in pq.read_table(os.path.join(d, "locations.parquet")).to_pylist():
        h = s["raw_location_hash"] or brute.coord_hash(s["latitude"], s["longitude"])
        new = incoming.get(h)
        if new is None:
            continue
        for f in ("elevation", "timezone", "timezone_abbreviation"):
            if s[f] != new[f]:
                text = (lambda v: None if v is None else repr(float(v))) if f == "elevation" else (lambda v: v)
                want[(s["location_id"], f)] = (h, text(s[f]), text(new[f]))
    got = {
        (r.location_id, r.field): (r.raw_location_hash, r.old_value, r.new_value)
        for r in jobs.location_changes(spark, d).collect()
    }
    assert got == want


def test_upserted_locations(spark, case):
    import pyarrow.parquet as pq

    d, ex = case
    incoming = brute.transform_locations(ex)
    stored = pq.read_table(os.path.join(d, "locations.parquet")).to_pylist()
    want = {}
    seen = set()
    for s in stored:
        h = s["raw_location_hash"] or brute.coord_hash(s["latitude"], s["longitude"])
        row = dict(s, raw_location_hash=h)
        if h in incoming:
            seen.add(h)
            for f in ("elevation", "timezone", "timezone_abbreviation"):
                row[f] = incoming[h][f]
        want[s["location_id"]] = row
    top = max(s["location_id"] for s in stored)
    for i, h in enumerate(sorted(set(incoming) - seen), start=1):
        n = incoming[h]
        want[top + i] = {
            "location_id": top + i, "latitude": n["latitude"], "longitude": n["longitude"],
            "elevation": n["elevation"], "timezone": n["timezone"],
            "timezone_abbreviation": n["timezone_abbreviation"], "raw_location_hash": h,
        }
    got = {r.location_id: r.asDict() for r in jobs.upserted_locations(spark, d).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for c in ("latitude", "longitude", "elevation", "timezone", "timezone_abbreviation", "raw_location_hash"):
            assert got[k][c] == w[c], (k, c)


def test_sample_rows(spark, case):
    import hashlib

    d, ex = case
    want = {
        (o["source_file"], o["line_no"])
        for o in ex.observation_rows()
        if int(hashlib.md5(f"42:{o['source_file']}:{o['line_no']}".encode()).hexdigest()[:8], 16) < 0.1 * 2**32
    }
    got = {(r.source_file, r.line_no) for r in jobs.sample_rows(spark, d).collect()}
    assert got == want
