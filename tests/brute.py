"""A plain-Python reading of export lines, written independently of the
Spark code and used only as a reference in tests.  It walks each file line
by line with the ``csv`` module and applies the reading rules directly."""

from __future__ import annotations

import csv
import hashlib
import math
import re
import statistics
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq

ROLES = {
    "time": ["time", "timestamp"],
    "location_id": ["location_id", "station_id"],
    "latitude": ["latitude", "lat"],
    "longitude": ["longitude", "lon", "lng"],
    "elevation": ["elevation", "elev_m", "elev"],
    "timezone": ["timezone", "tz"],
    "timezone_abbreviation": ["timezone_abbreviation", "tz_abbreviation", "tz_abbrev"],
    "temperature": ["temperature_2m", "temperature_2m_degc", "temperature"],
    "precipitation": ["precipitation", "precipitation_mm"],
}
LOCATION = ["location_id", "latitude", "longitude", "elevation", "timezone", "timezone_abbreviation"]
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(:(\d{2}))?")


def normalise(name: str) -> str:
    n = name.lower().strip().replace(" ", "_").replace("(", "").replace(")", "")
    return n.replace("°", "deg").replace("%", "pct").replace("/", "_")


def fields(line: str) -> list[str]:
    if line == "":
        return []
    return next(csv.reader([line]))


def number(text):
    if text is None:
        return None
    t = text.strip()
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return None if math.isinf(v) else v


def ident(text):
    v = number(text)
    if v is None or v != math.floor(v):
        return None
    return int(v)


def when(text):
    if text is None:
        return None
    m = TIME.fullmatch(text.strip())
    if not m:
        return None
    try:
        return datetime(*[int(m.group(i)) for i in (1, 2, 3, 4, 5)], int(m.group(7) or 0))
    except ValueError:
        return None


def coord_hash(lat, lon):
    if lat is None or lon is None:
        return None
    return hashlib.sha1(f"{lat:.6f}:{lon:.6f}".encode()).hexdigest()


def role_pos(names, role):
    for c in ROLES[role]:
        if c in names:
            return names.index(c)
    return None


def at(row, pos):
    if pos is None or pos >= len(row):
        return None
    v = row[pos]
    return None if v == "" else v


class Exports:
    def __init__(self, path: str):
        t = pq.read_table(path).to_pylist()
        by_file = defaultdict(list)
        for r in t:
            text = r["text"]
            if text.endswith("\r"):
                text = text[:-1]
            by_file[r["file_name"]].append((r["line_no"], text))
        self.files = {f: sorted(v) for f, v in by_file.items()}
        self.layout = {f: self._layout(f, v) for f, v in self.files.items()}

    def _layout(self, name, lines):
        out = {"line_count": len(lines), "usable": False}
        blanks = [n for n, t in lines if t == ""]
        b = blanks[0] if blanks else None
        out["b"] = b
        station_header = None
        if b is None or b > 1:
            station_header = lines[0][1]
        obs = [(n, t) for n, t in lines if b is not None and n > b and t != ""]
        h = obs[0] if obs else None
        out["station_header"] = station_header
        out["obs_header"] = h[1] if h else None
        out["h"] = h[0] if h else None
        sn = [normalise(x) for x in fields(station_header)] if station_header is not None else []
        on = [normalise(x) for x in fields(h[1])] if h else []
        out["sn"], out["on"] = sn, on
        clash = len(set(sn)) < len(sn) or len(set(on)) < len(on)
        reason = None
        if not name.endswith(".csv"):
            reason = "not_csv"
        elif all(t == "" for _, t in lines):
            reason = "empty"
        elif b is None:
            reason = "no_blank_line"
        elif b <= 2:
            reason = "no_station_rows"
        elif h is None:
            reason = "no_observation_header"
        elif clash:
            reason = "name_clash"
        elif role_pos(on, "time") is None:
            reason = "no_time_role"
        elif role_pos(on, "temperature") is None and role_pos(on, "precipitation") is None:
            reason = "no_measure_role"
        out["reason"] = reason
        out["usable"] = reason is None
        out["has_stations"] = name.endswith(".csv") and b is not None and b >= 3
        out["has_obs"] = out["has_stations"] and h is not None and not clash
        out["implicit"] = (
            b is not None and b - 2 == 1 and role_pos(sn, "location_id") is None and role_pos(on, "location_id") is None
        )
        return out

    def station_rows(self, only_usable=False):
        rows = []
        for f, lines in self.files.items():
            lay = self.layout[f]
            if not lay["has_stations"] or (only_usable and not lay["usable"]):
                continue
            sn = lay["sn"]
            for n, t in lines:
                if 1 < n < lay["b"]:
                    row = fields(t)
                    p = {r: role_pos(sn, r) for r in LOCATION}
                    lat, lon = number(at(row, p["latitude"])), number(at(row, p["longitude"]))
                    off = sn.index("utc_offset_seconds") if "utc_offset_seconds" in sn else None
                    rows.append(
                        {
                            "source_file": f,
                            "line_no": n,
                            "location_id": 0 if lay["implicit"] else ident(at(row, p["location_id"])),
                            "latitude": lat,
                            "longitude": lon,
                            "elevation": number(at(row, p["elevation"])),
                            "utc_offset_seconds": ident(at(row, off)),
                            "timezone": at(row, p["timezone"]),
                            "timezone_abbreviation": at(row, p["timezone_abbreviation"]),
                            "raw_location_hash": coord_hash(lat, lon),
                            "_row": row,
                            "_sn": sn,
                        }
                    )
        return rows

    def observation_rows(self, only_usable=True):
        rows = []
        for f, lines in self.files.items():
            lay = self.layout[f]
            if not lay["has_obs"] or (only_usable and not lay["usable"]):
                continue
            on = lay["on"]
            p = {r: role_pos(on, r) for r in ("location_id", "time", "temperature", "precipitation")}
            for n, t in lines:
                if n > lay["h"] and t != "":
                    row = fields(t)
                    texts = {r: at(row, p[r]) for r in p}
                    rows.append(
                        {
                            "source_file": f,
                            "line_no": n,
                            "texts": texts,
                            "location_id": 0 if lay["implicit"] else ident(texts["location_id"]),
                            "written_id": ident(texts["location_id"]),
                            "observed_at": when(texts["time"]),
                            "temperature": number(texts["temperature"]),
                            "precipitation": number(texts["precipitation"]),
                            "line": t,
                            "_row": row,
                            "_on": on,
                            "_p": p,
                        }
                    )
        return rows

    def attached(self):
        stations = {}
        for s in self.station_rows(only_usable=True):
            if s["location_id"] is None:
                continue
            key = (s["source_file"], s["location_id"])
            if key not in stations or s["line_no"] < stations[key]["line_no"]:
                stations[key] = s
        out = []
        for o in self.observation_rows():
            s = stations.get((o["source_file"], o["location_id"])) if o["location_id"] is not None else None
            d = dict(o)
            for c in ("raw_location_hash", "latitude", "longitude", "elevation", "timezone", "timezone_abbreviation"):
                d[c] = s[c] if s else None
            d["_station"] = s
            out.append(d)
        return out


def daily_metrics(ex: Exports):
    groups = defaultdict(list)
    for r in ex.attached():
        if r["observed_at"] is None or r["latitude"] is None or r["longitude"] is None:
            continue
        day = r["observed_at"].replace(hour=0, minute=0, second=0)
        key = (day, r["location_id"], r["latitude"], r["longitude"], r["elevation"], r["timezone"], r["timezone_abbreviation"])
        groups[key].append(r)
    out = {}
    for k, rs in groups.items():
        temps = [r["temperature"] for r in rs if r["temperature"] is not None]
        prec = [r["precipitation"] for r in rs if r["precipitation"] is not None]
        out[k] = (sum(temps) / len(temps) if temps else None, sum(prec) if prec else 0.0)
    return out


def daily_anomalies(ex: Exports, key="raw_location_hash", threshold=2.5):
    source = ex.attached() if key == "raw_location_hash" else ex.observation_rows()
    field = key if key == "raw_location_hash" else "written_id"
    groups = defaultdict(list)
    for r in source:
        if r["observed_at"] is None or r[field] is None:
            continue
        groups[(r[field], r["observed_at"].replace(hour=0, minute=0, second=0))].append(r)
    daily = {}
    for k, rs in groups.items():
        temps = [r["temperature"] for r in rs if r["temperature"] is not None]
        prec = [r["precipitation"] for r in rs if r["precipitation"] is not None]
        daily[k] = {
            "avg": sum(temps) / len(temps) if temps else None,
            "max": max(temps) if temps else None,
            "min": min(temps) if temps else None,
            "total": sum(prec) if prec else 0.0,
        }
    by_station = defaultdict(list)
    for (s, _), v in daily.items():
        if v["avg"] is not None:
            by_station[s].append(v["avg"])
    out = {}
    for (s, day), v in daily.items():
        vals = by_station[s]
        mean = sum(vals) / len(vals) if vals else None
        std = statistics.stdev(vals) if len(vals) >= 2 else None
        if std == 0:
            std = None
        z = (v["avg"] - mean) / std if (v["avg"] is not None and mean is not None and std) else 0.0
        out[(s, day)] = dict(v, mean=mean, std=std, z=z, flag=abs(z) >= threshold)
    return out


def transform_locations(ex: Exports):
    best = {}
    for s in ex.station_rows(only_usable=True):
        h = s["raw_location_hash"]
        if h is None:
            continue
        k = (s["source_file"], s["line_no"])
        if h not in best or k < (best[h]["source_file"], best[h]["line_no"]):
            best[h] = s
    return best


def raw_payloads(ex: Exports):
    out = {}
    for r in ex.attached():
        if r["observed_at"] is None or r["raw_location_hash"] is None:
            continue
        payload = {}
        on, row, p = r["_on"], r["_row"], r["_p"]
        st = r["_station"]
        st_names = st["_sn"]
        st_excl = {role_pos(st_names, x) for x in LOCATION}
        for i, name in enumerate(on):
            if i == p["location_id"] or name in [n for j, n in enumerate(st_names) if j not in st_excl]:
                continue
            v = at(row, i)
            if i in (p["temperature"], p["precipitation"]):
                v = number(v)
            if v is not None:
                payload[name] = v
        for i, name in enumerate(st_names):
            if i in st_excl:
                continue
            v = at(st["_row"], i)
            if name == "utc_offset_seconds":
                v = number(v)
            if v is not None:
                payload[name] = v
        out[(r["source_file"], r["line_no"])] = (r["raw_location_hash"], r["observed_at"], payload)
    return out


MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}


def profile(ex: Exports):
    values = defaultdict(lambda: defaultdict(int))
    columns = set()
    for f, lay in ex.layout.items():
        if lay["usable"]:
            columns.update(lay["on"])
    for o in ex.observation_rows():
        for i, name in enumerate(o["_on"]):
            v = o["_row"][i] if i < len(o["_row"]) else None
            if v is None or v in MISSING:
                continue
            values[name][v] += 1
    out = {}
    for c in columns:
        counts = values.get(c, {})
        if not counts:
            out[c] = (0, 0, None, None)
            continue
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))
        out[c] = (sum(counts.values()), len(counts), top[0], top[1])
    return out


def file_quality(ex: Exports):
    out = {}
    rows = defaultdict(list)
    for r in ex.attached():
        rows[r["source_file"]].append(r)
    for f, lay in ex.layout.items():
        if not lay["usable"]:
            continue
        rs = rows.get(f, [])
        out[f] = (
            len(rs),
            sum(r["observed_at"] is None for r in rs),
            sum(r["texts"]["temperature"] is not None and r["temperature"] is None for r in rs),
            sum(r["texts"]["precipitation"] is not None and r["precipitation"] is None for r in rs),
            sum(r["_station"] is None for r in rs),
            len(rs) - len({r["line"] for r in rs}),
            lay["b"] - 2,
        )
    return out


def duplicates(ex: Exports):
    groups = defaultdict(list)
    for r in ex.attached():
        if r["raw_location_hash"] is not None and r["observed_at"] is not None:
            groups[(r["raw_location_hash"], r["observed_at"])].append(r)
    return {
        k: (len(v), len({r["source_file"] for r in v}), len({r["temperature"] for r in v if r["temperature"] is not None}))
        for k, v in groups.items()
        if len(v) >= 2
    }
