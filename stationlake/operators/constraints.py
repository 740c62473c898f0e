"""Stored rows that a relational warehouse would refuse.

Parquet files enforce no keys and no types inside text, so a load into a database
with constraints can fail on a single row.  This finds all such rows first."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from stationlake.session import join_small, measured_bytes, persist_small

# A flat JSON object: what nearly all payloads are.
_SPACE = r"[ \t\n\r]*+"
_TEXT = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_MEMBER = f"{_SPACE}{_TEXT}{_SPACE}:{_SPACE}(?:{_TEXT}|{_NUMBER}|true|false|null){_SPACE}"
FLAT_OBJECT = rf"\A{_SPACE}\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}{_SPACE}\z"


def _refuse(word: str) -> None:
    raise ValueError(f"{word} is no JSON value")


def is_json(text: str | None) -> bool:
    """Whether the text is exactly one JSON value by the standard."""
    try:
        json.loads(text or "", parse_constant=_refuse, parse_int=len, parse_float=len)
    except ValueError:
        return False
    return True


@F.pandas_udf(BooleanType())
def _no_json(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: not is_json(text)).astype(bool)


def _sharing(rows: DataFrame, key: str, columns: list[str], rule: str) -> DataFrame:
    """The rows whose ``columns`` another row has too."""
    shared = persist_small(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows"))
    found = join_small(rows.sparkSession, rows, shared, columns, "left_semi", measured_bytes(shared))
    return found.select(F.col(key).alias("row_id"), F.lit(rule).alias("rule"))


def broken_constraints(locations: DataFrame, raw: DataFrame) -> DataFrame:
    """``table_name, row_id, rule`` for every stored row and rule that it breaks.

    Stations need coordinates and a hash (if any) of their own; facts need a stored
    station and a payload that is one JSON value.  A table without faults gives no
    rows."""
    ids = persist_small(locations.select("location_id").distinct())
    unknown = join_small(raw.sparkSession, raw.select("id", "location_id"), ids, "location_id", "left_anti", measured_bytes(ids))
    # Only what is no flat object, next to nothing, leaves the JVM to be read in full.
    unusual = raw.where(~F.coalesce(F.col("payload").rlike(FLAT_OBJECT), F.lit(False))).select("id", "payload")
    stations = _sharing(locations, "location_id", ["latitude", "longitude"], "unique_coordinates").unionByName(
        _sharing(locations.where("raw_location_hash IS NOT NULL"), "location_id", ["raw_location_hash"], "unique_hash")
    )
    facts = unknown.select(F.col("id").alias("row_id"), F.lit("known_location").alias("rule")).unionByName(
        unusual.where(_no_json("payload")).select(F.col("id").alias("row_id"), F.lit("valid_json").alias("rule"))
    )
    out = stations.withColumn("table_name", F.lit("locations")).unionByName(facts.withColumn("table_name", F.lit("raw_climate")))
    return out.select("table_name", "row_id", "rule")
