"""Rows that break the warehouse's rules, among rows made up for the test, and the
drift between stored metrics and facts."""

import collections
import math
import os

import pytest

import brute
from stationlake.operators.constraints import broken_constraints

BAD = ['{"a":1} x', '{"a":1}]', "", "{'a':1}", '{"a":NaN}', '{"a":1,}', '{"a":01}', '{"a":"\t"}', '{"a":"\\x"}', "{} {}", "\u00a01"]
GOOD = ['{"a":1}', " {} \n", '{"a":1,"a":2}', '{"a":"\\u00e9 \\" ,", "b": -0.5e+7}', "3", '[{"a":[null]}]', '"text"', '{"a":' + "1" * 5000 + "}"]


def test_every_broken_rule_is_named(spark):
    top, nan = 2**63 - 1, math.nan
    stations = [(1, 47.0, 8.0, "a"), (2, 47.0, 8.0, "b"), (3, 0.0, 1.0, "b"), (4, -0.0, 1.0, None), (5, nan, nan, None), (6, nan, nan, "A"), (top, 9.0, 9.0, "c")]
    locations = spark.createDataFrame(stations, "location_id long, latitude double, longitude double, raw_location_hash string")
    facts = [(k, top, p) for k, p in enumerate(GOOD)] + [(100 + k, 1, p) for k, p in enumerate(BAD)] + [(-(2**63), 77, "[")]
    raw = spark.createDataFrame(facts, "id long, location_id long, payload string")
    want = {("locations", k, "unique_coordinates") for k in (1, 2, 3, 4, 5, 6)} | {("locations", k, "unique_hash") for k in (2, 3)}
    want |= {("raw_climate", 100 + k, "valid_json") for k in range(len(BAD))}
    want |= {("raw_climate", -(2**63), rule) for rule in ("valid_json", "known_location")}
    got = [tuple(r) for r in broken_constraints(locations, raw).collect()]
    assert set(got) == want and len(got) == len(want)
    assert broken_constraints(locations.where("location_id > 6"), raw.where("id BETWEEN 0 AND 50")).isEmpty()
