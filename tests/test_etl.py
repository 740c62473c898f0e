"""The ETL loads over a fresh warehouse seeded with the stored tables."""

import json
import os

import pytest

from conftest import data_root
from stationlake.plans import jobs


@pytest.fixture(scope="module")
def d():
    return os.path.join(data_root(), "sf0.001")


def rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_profile_job_writes_one_wide_csv(spark, d, tmp_path):
    out = str(tmp_path / "profile.csv")
    prof = {r.column_name: r for r in jobs.sample_profile(spark, d, output=out).collect()}
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    assert len(parts) == 1
    wide = spark.read.option("header", True).csv(out).collect()
    assert [r["stat"] for r in wide] == ["count", "unique", "top", "freq"]
    by_stat = {r["stat"]: r for r in wide}
    for name, r in prof.items():
        assert by_stat["count"][name] == str(r["count"])
        assert by_stat["unique"][name] == str(r["unique"])


def test_anomaly_job_overwrites_its_output(spark, d, tmp_path):
    out = str(tmp_path / "anomalies.parquet")
    first = jobs.daily_anomalies(spark, d, output=out).count()
    again = jobs.daily_anomalies(spark, d, output=out).count()
    assert first == again == jobs.scored_days(spark, d).count()
