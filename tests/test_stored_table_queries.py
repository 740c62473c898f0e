"""Queries over the stored tables against their reference SQL, run by DuckDB
over the same Parquet files."""

import math
import os

import duckdb
import pytest

from conftest import data_root
from stationlake.plans import jobs

TABLES = ["climate_metrics_staging", "raw_climate", "locations", "export_lines"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def as_bag(rows):
    out = {}
    for r in rows:
        k = tuple(norm(x) for x in r)
        out[k] = out.get(k, 0) + 1
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data(request):
    d = os.path.join(data_root(), request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


def test_scan_metrics_table_unreadable(spark, tmp_path):
    df = jobs.scan_metrics_table(spark, str(tmp_path / "missing"))
    assert df.count() == 0
    assert df.columns == ["period_start", "period_level", "latitude", "longitude", "avg_temperature", "total_precipitation"]


def test_approx_profile_within_stated_error(spark, data):
    d, _ = data
    exact = {r.column_name: (r["count"], r["unique"]) for r in jobs.profile_columns(spark, d).collect()}
    approx = {r.column_name: (r["count"], r["approx_unique"]) for r in jobs.approx_profile_columns(spark, d).collect()}
    assert set(exact) == set(approx)
    for c, (n, u) in exact.items():
        an, au = approx[c]
        assert an == n and au <= n and (au == 0) == (n == 0), c
        assert abs(au - u) <= (1 if u < 20 else 0.05 * u), (c, u, au)
