"""Reading weather-station exports.

An export file has two sections: a station header and one row per station,
one blank line, then an observation header and one row per observation.  The
files arrive as lines, one row per line (``file_name, line_no, text``), either
from a stored table or from files read by :mod:`stationlake.sources.files`.

The section boundary differs per file.  Two aggregate passes over line numbers
alone find the boundary and the observation header of every file; the header and
station lines are then picked by number and give the per-file *layout* (one row
per file: boundary line, resolved column roles, usability).  The main pass joins
every line with its file's layout and parses it.  The layout and the station
rows are broadcast if they are measured small.  Otherwise both joins share one
shuffle of the lines, by file and block of line numbers, so no long file meets in
one task.

Field parsing is positional: every line becomes an array of fields, and each
file's header decides which position holds which role.  The plan therefore grows
neither with the number of header layouts nor with their width.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import (
    id_from_number,
    location_hash,
    normalize_name,
    parse_number,
    parse_time,
)
from stationlake.functions.payload import json_key, json_object, line_members, payload_members
from stationlake.session import computed_once, fits_broadcast, join_small, measured_bytes, persist_small, spread_small_input

# Column roles and the header names that can play them, first present wins.
ROLE_CANDIDATES: dict[str, list[str]] = {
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
ROLE_ORDER = list(ROLE_CANDIDATES)
LOCATION_ROLES = [
    "location_id",
    "latitude",
    "longitude",
    "elevation",
    "timezone",
    "timezone_abbreviation",
]
OBSERVATION_ROLES = ["location_id", "time", "temperature", "precipitation"]
UTC_OFFSET = "utc_offset_seconds"

# Reasons a delivered file cannot be used, in the order they are tested.
SKIP_REASONS = [
    "not_csv",
    "empty",
    "no_blank_line",
    "no_station_rows",
    "no_observation_header",
    "name_clash",
    "no_time_role",
    "no_measure_role",
]

# Layout columns that the line passes join to every line (the broadcast side).
_PER_LINE_LAYOUT = [
    "first_blank",
    "obs_header_line",
    "implicit_id",
    "usable",
    "ob_location_id",
    "ob_time",
    "ob_temperature",
    "ob_precipitation",
    "payload_obs_keys",
    "payload_obs_num",
    "obs_names",
]

# A comma and the field after it: quoted (doubled quotes inside, maybe cut off
# before the closing one) or plain.
_FIELD = r',(?:"([^"]*+(?:""[^"]*+)*+)"?([^,]*+)|([^,]*+))'
_FIELD_END = "\uffff"  # no character of any text

#: Lines of a file that stay together when lines are shuffled.
BLOCK_LINES = 1 << 20
#: Payload columns that are written out one by one; wider files use a loop.
UNROLLED = 32


def clean_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line``: the text with one trailing CR removed."""
    t = F.col("text")
    line = F.when(F.endswith(t, F.lit("\r")), F.expr("substring(text, 1, length(text) - 1)")).otherwise(t)
    return lines.select("file_name", "line_no", line.alias("line"))


def is_export_name(name: Column) -> Column:
    """An export file is a ``.csv`` file; the suffix is case sensitive."""
    return F.endswith(name, F.lit(".csv"))


def csv_fields(line: Column) -> Column:
    """A CSV line as an array of its fields, empty ones as empty text.

    Lines without quotes, nearly all, are only split; in others the commas
    between fields are told from those inside quotes first."""
    marked = F.regexp_replace(F.concat(F.lit(","), line), _FIELD, _FIELD_END + "$1$2$3")
    quoted = F.split(F.replace(F.substring(marked, F.lit(2), F.length(marked)), F.lit('""'), F.lit('"')), _FIELD_END, -1)
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def role_position(names: Column, role: str) -> Column:
    """1-based position of the first candidate of ``role`` in ``names``."""
    return F.coalesce(
        *[F.nullif(F.array_position(names, F.lit(c)), F.lit(0)) for c in ROLE_CANDIDATES[role]]
    ).cast("int")


def name_position(names: Column, name: str) -> Column:
    return F.nullif(F.array_position(names, F.lit(name)), F.lit(0)).cast("int")


def has_clash(names: Column) -> Column:
    return F.coalesce(F.size(F.array_distinct(names)) < F.size(names), F.lit(False))


def with_fields(df: DataFrame) -> DataFrame:
    """Add ``fields``, those of the CSV text in ``line``."""
    return df.withColumn("fields", computed_once(csv_fields(F.col("line"))))


def field(fields: Column, position: Column) -> Column:
    """The field at a 1-based position; NULL if it is empty or missing."""
    return F.nullif(F.try_element_at(fields, position), F.lit(""))


@dataclass
class ExportCatalog:
    """Lines of delivered export files, split into sections.

    Build one with :meth:`from_lines`; it computes and keeps the per-file
    layout, and hands out lazily planned DataFrames for station rows,
    observation rows and their joins.
    """

    spark: SparkSession
    lines: DataFrame
    layout: DataFrame
    widest: int
    layout_bytes: int
    station_lines: DataFrame
    _stations: tuple[DataFrame, int] | None = None
    _station_rows: DataFrame | None = None

    # ------------------------------------------------------------------ build
    @classmethod
    def from_lines(cls, lines: DataFrame) -> "ExportCatalog":
        spark = lines.sparkSession
        cl = clean_lines(lines)
        blank = F.col("line") == ""

        # Where each file's first blank line is, and the first line with text
        # after it.  Only numbers are aggregated.
        first = persist_small(
            cl.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("line_count"),
                F.count_if(~blank).alias("nonblank_count"),
                F.max("line_no").alias("last_line"),
                F.min(F.when(blank, F.col("line_no"))).alias("first_blank"),
            )
        )
        bounds = first.where(F.col("first_blank") < F.col("last_line")).select("file_name", "first_blank")
        filled = cl.where(~blank).select("file_name", "line_no")
        after = (
            join_small(spark, filled, bounds, "file_name", "inner", measured_bytes(bounds))
            .where(F.col("line_no") > F.col("first_blank"))
            .groupBy("file_name")
            .agg(F.min("line_no").alias("obs_header_line"))
        )
        places = persist_small(first.join(after, "file_name", "left"))

        # The header and station lines, picked by number.  They are at the
        # beginning of the files, so other lines are not even joined.
        sections = places.select("file_name", "first_blank", "obs_header_line")
        last = places.agg(F.max(F.greatest(F.lit(1), "first_blank", "obs_header_line"))).first()[0] or 1
        n = F.col("line_no")
        heads = join_small(spark, cl.where(n <= int(last)), sections, "file_name", "inner", measured_bytes(sections))
        heads = persist_small(
            heads.where((n == 1) | (n < F.col("first_blank")) | (n == F.col("obs_header_line"))).select(
                "file_name", "line_no", "line", (n == F.col("obs_header_line")).alias("is_obs_header"), "first_blank"
            )
        )
        station_lines = heads.where((n > 1) & (n < F.col("first_blank"))).select("file_name", "line_no", "line")
        first_lines = heads.where(n == 1).select("file_name", F.col("line").alias("first_line"))
        obs_headers = heads.where("is_obs_header").select("file_name", F.col("line").alias("obs_header"))
        layout = places.join(first_lines, "file_name", "left").join(obs_headers, "file_name", "left")
        layout = persist_small(cls._resolve(layout))
        widest = layout.where("usable").agg(F.max(F.size("obs_fields"))).first()[0] or 1
        layout_bytes = measured_bytes(layout.select("file_name", *_PER_LINE_LAYOUT))
        return cls(spark, lines, layout, int(widest), layout_bytes, station_lines)

    @staticmethod
    def _resolve(layout: DataFrame) -> DataFrame:
        """Header parsing, role resolution and usability, per file."""
        b = F.col("first_blank")
        has_station_header = b.isNull() | (b > 1)
        station_header = F.when(has_station_header, F.col("first_line"))
        df = layout.withColumns(
            {
                "is_export": is_export_name(F.col("file_name")),
                "station_header": station_header,
                "station_row_count": F.when(b.isNotNull(), F.greatest(b - 2, F.lit(0))).cast("long"),
            }
        )
        df = df.withColumns(
            {
                "station_fields": csv_fields(F.col("station_header")),
                "obs_fields": csv_fields(F.col("obs_header")),
            }
        )
        df = df.withColumns(
            {
                "station_names": F.transform("station_fields", normalize_name),
                "obs_names": F.transform("obs_fields", normalize_name),
            }
        )
        sn, on = F.col("station_names"), F.col("obs_names")
        positions = {f"st_{r}": role_position(sn, r) for r in LOCATION_ROLES}
        positions["st_utc_offset"] = name_position(sn, UTC_OFFSET)
        positions.update({f"ob_{r}": role_position(on, r) for r in OBSERVATION_ROLES})
        df = df.withColumns(positions)
        clash = has_clash(sn) | has_clash(on)
        reason = (
            F.when(~F.col("is_export"), "not_csv")
            .when(F.col("nonblank_count") == 0, "empty")
            .when(b.isNull(), "no_blank_line")
            .when(b <= 2, "no_station_rows")
            .when(F.col("obs_header").isNull(), "no_observation_header")
            .when(clash, "name_clash")
            .when(F.col("ob_time").isNull(), "no_time_role")
            .when(F.col("ob_temperature").isNull() & F.col("ob_precipitation").isNull(), "no_measure_role")
        )
        has_sections = F.col("is_export") & b.isNotNull() & (b >= 3)
        df = df.withColumns(
            {
                "skip_reason": reason,
                "usable": reason.isNull(),
                "has_station_rows": has_sections,
                "has_observations": has_sections & F.col("obs_header").isNotNull() & ~clash,
                "implicit_id": (F.col("station_row_count") == 1)
                & F.col("st_location_id").isNull()
                & F.col("ob_location_id").isNull(),
            }
        )
        # Payload layout, per header position: the key (NULL when the column
        # is not part of the payload) and whether its value is a number.
        # Observation columns except the id role; station columns except the
        # six location roles.  A station column sharing a name with an
        # observation column wins.
        st_excluded = F.array(*[F.col(f"st_{r}") for r in LOCATION_ROLES])
        st_keys = F.transform(
            sn,
            lambda n, i: F.when(
                ~F.coalesce(F.array_contains(st_excluded, (i + 1).cast("int")), F.lit(False)), n
            ),
        )
        df = df.withColumn("payload_station_keys", st_keys)
        ob_keys = F.transform(
            on,
            lambda n, i: F.when(
                F.coalesce((i + 1) != F.col("ob_location_id"), F.lit(True))
                & ~F.coalesce(F.array_contains(F.col("payload_station_keys"), n), F.lit(False)),
                n,
            ),
        )
        ob_num = F.transform(
            on,
            lambda n, i: F.coalesce(
                ((i + 1) == F.col("ob_temperature")) | ((i + 1) == F.col("ob_precipitation")),
                F.lit(False),
            ),
        )
        st_num = F.transform(sn, lambda n: n == F.lit(UTC_OFFSET))
        df = df.withColumns(
            {
                "payload_obs_keys": F.transform(ob_keys, json_key),
                "payload_obs_num": ob_num,
                "payload_station_keys": F.transform(F.col("payload_station_keys"), json_key),
                "payload_station_num": st_num,
            }
        )
        return df

    # -------------------------------------------------------------- per file
    def files(self) -> DataFrame:
        return self.layout

    def export_files(self) -> DataFrame:
        return self.layout.where("is_export")

    def usable_files(self) -> DataFrame:
        return self.layout.where("usable")

    def _with_layout(self, cols: list[str], condition: str) -> DataFrame:
        small = self.layout.where(condition).select("file_name", "last_line", *cols)
        # Parsing is the heavy pass: a small input is spread over all cores.
        lines = clean_lines(spread_small_input(self.lines, ["file_name", "line_no"]))
        return self._join_files(lines, small, ["file_name"], "inner", self.layout_bytes)

    def _join_files(self, lines: DataFrame, small: DataFrame, keys: list[str], how: str, size: int) -> DataFrame:
        """Join lines with rows of their files, broadcast if they are measured
        small.  Otherwise both sides are shuffled by file and block of lines, and a
        second such join finds the lines in place."""
        if fits_broadcast(self.spark, size):
            return lines.join(F.broadcast(small.drop("last_line")), keys, how)
        small = small.withColumn("block", F.explode(F.expr(f"sequence(0L, last_line div {BLOCK_LINES})"))).drop("last_line")
        small = small.repartition(keys[0], "block")
        # Lets Spark keep lines in place that lie together by file and block when
        # a join has the station id as a further key.
        self.spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        same = [f"line.{k} = own.{k}" for k in keys] + [f"line.line_no div {BLOCK_LINES} = own.block"]
        joined = lines.alias("line").join(small.hint("merge").alias("own"), F.expr(" AND ".join(same)), how)
        return joined.select("line.*", *[f"own.{c}" for c in small.columns if c not in (*keys, "block")])

    # --------------------------------------------------------- station rows
    def station_rows(self, only_usable: bool = False) -> DataFrame:
        """One row per station line of every export file with a station
        section: typed roles, the coordinate hash, the station part of the
        raw payload and the coordinate texts.  Station rows are the small
        side of every join, so they are computed once and kept."""
        if self._station_rows is None:
            self._station_rows = persist_small(self._parse_station_rows())
        rows = self._station_rows
        return rows.where("usable") if only_usable else rows

    def _parse_station_rows(self) -> DataFrame:
        cond = "has_station_rows"
        cols = [f"st_{r}" for r in LOCATION_ROLES] + [
            "st_utc_offset",
            "last_line",
            "implicit_id",
            "usable",
            "payload_station_keys",
            "payload_station_num",
        ]
        small = self.layout.where(cond).select("file_name", *cols)
        df = self.station_lines.join(small, "file_name")
        df = with_fields(df)

        def fv(role: str) -> Column:
            return field(F.col("fields"), F.col(f"st_{role}"))

        # Staged projections keep each parsed value a column, so the hash
        # and formatting expressions reference it instead of re-parsing.
        texts = df.select(
            F.col("file_name").alias("source_file"),
            "line_no",
            "last_line",
            "implicit_id",
            "usable",
            "fields",
            fv("location_id").alias("id_text"),
            fv("latitude").alias("lat_text"),
            fv("longitude").alias("lon_text"),
            fv("elevation").alias("elev_text"),
            field(F.col("fields"), F.col("st_utc_offset")).alias("offset_text"),
            fv("timezone").alias("timezone"),
            fv("timezone_abbreviation").alias("timezone_abbreviation"),
            payload_members(
                F.col("payload_station_keys"), F.col("fields"), F.col("payload_station_num")
            ).alias("station_payload"),
        )
        numbers = texts.select(
            "source_file",
            "line_no",
            "last_line",
            "implicit_id",
            parse_number(F.col("id_text")).alias("id_number"),
            parse_number(F.col("lat_text")).alias("latitude"),
            parse_number(F.col("lon_text")).alias("longitude"),
            parse_number(F.col("elev_text")).alias("elevation"),
            parse_number(F.col("offset_text")).alias("offset_number"),
            "timezone",
            "timezone_abbreviation",
            "station_payload",
            "usable",
            "lat_text",
            "lon_text",
        )
        out = numbers.select(
            "source_file",
            "line_no",
            "last_line",
            F.when(F.col("implicit_id"), F.lit(0).cast("long"))
            .otherwise(id_from_number(F.col("id_number")))
            .alias("location_id"),
            "latitude",
            "longitude",
            "elevation",
            id_from_number(F.col("offset_number")).alias("utc_offset_seconds"),
            "timezone",
            "timezone_abbreviation",
            location_hash(F.col("latitude"), F.col("longitude")).alias("raw_location_hash"),
            "station_payload",
            "usable",
            "lat_text",
            "lon_text",
        )
        return out

    # ----------------------------------------------------- observation rows
    def observation_lines(self, only_usable: bool = True) -> DataFrame:
        """Parsed observation lines: ``source_file, line_no, line, fields``
        plus the file's role positions."""
        cond = "usable" if only_usable else "has_observations"
        cols = [f"ob_{r}" for r in OBSERVATION_ROLES] + [
            "obs_header_line",
            "implicit_id",
            "payload_obs_keys",
            "payload_obs_num",
            "obs_names",
            "usable",
        ]
        df = self._with_layout(cols, cond).where(
            (F.col("line_no") > F.col("obs_header_line")) & (F.col("line") != "")
        )
        return with_fields(df).withColumnRenamed("file_name", "source_file")

    def observation_texts(self, only_usable: bool = False) -> DataFrame:
        """Observation rows as untyped role texts (``location_id, time,
        temperature, precipitation``), stacked across headers."""
        df = self.observation_lines(only_usable)
        return df.select(
            "source_file",
            "line_no",
            *[field(F.col("fields"), F.col(f"ob_{r}")).alias(r) for r in OBSERVATION_ROLES],
        )

    def observations(self, keep_fields: bool = False, only_usable: bool = True) -> DataFrame:
        """Typed observation rows: ``source_file, line_no, location_id,
        observed_at, temperature, precipitation`` (of usable files unless
        ``only_usable`` is False)."""
        df = self.observation_lines(only_usable)
        extra = [
            "fields",
            "payload_obs_keys",
            "payload_obs_num",
            "line",
            "ob_temperature",
            "ob_precipitation",
        ]
        texts = df.select(
            "source_file",
            "line_no",
            "implicit_id",
            *[field(F.col("fields"), F.col(f"ob_{r}")).alias(f"{r}_text") for r in OBSERVATION_ROLES],
            *(extra if keep_fields else []),
        )
        keep = extra if keep_fields else []
        numbers = texts.select(
            "source_file",
            "line_no",
            "implicit_id",
            parse_number(F.col("location_id_text")).alias("id_number"),
            parse_time(F.col("time_text")).alias("observed_at"),
            parse_number(F.col("temperature_text")).alias("temperature"),
            parse_number(F.col("precipitation_text")).alias("precipitation"),
            *keep,
        )
        return numbers.select(
            "source_file",
            "line_no",
            computed_once(
                F.when(F.col("implicit_id"), F.lit(0).cast("long")).otherwise(id_from_number(F.col("id_number")))
            ).alias("location_id"),
            id_from_number(F.col("id_number")).alias("written_id"),
            "observed_at",
            "temperature",
            "precipitation",
            *keep,
        )

    # ------------------------------------------------------------- joining
    def stations_for_join(self) -> tuple[DataFrame, int]:
        """Station rows of usable files, one per ``(source_file, location_id)``
        (the first line wins if a station line was resent), persisted and
        measured so the join with observations can broadcast them safely."""
        if self._stations is None:
            self._stations = self._join_stations()
        return self._stations

    def _join_stations(self) -> tuple[DataFrame, int]:
        st = self.station_rows(only_usable=True).where(F.col("location_id").isNotNull())
        first = st.groupBy("source_file", "location_id").agg(F.min("line_no").alias("line_no"))
        st = st.join(first, ["source_file", "location_id", "line_no"], "left_semi")
        st = persist_small(st.drop("usable", "lat_text", "lon_text"))
        return st, measured_bytes(st)

    def attached(
        self, keep_fields: bool = False, first_file_only: bool = False, ids: DataFrame | None = None
    ) -> DataFrame:
        """Every observation row of a usable file with its station row of the
        same file and id; station columns are NULL when there is none.

        ``ids`` (``raw_location_hash``, ``warehouse_id``) adds the warehouse's id of
        each station.  It is put on the station rows, so no line is shuffled for it.

        ``first_file_only`` reproduces the original ETL, which de-duplicated
        stations by hash before this join: a station's rows in any file but
        the first (by name) find no station and drop out of the metrics."""
        obs = self.observations(keep_fields=keep_fields)
        st, st_bytes = self.stations_for_join()
        if first_file_only:
            first = st.groupBy("raw_location_hash").agg(F.min(F.struct("source_file", "line_no")).alias("f"))
            st = st.join(
                first.select(F.col("f.source_file").alias("source_file"), F.col("f.line_no").alias("line_no")),
                ["source_file", "line_no"],
                "left_semi",
            )
        if ids is not None:
            st = st.join(ids, "raw_location_hash", "left")
        st = st.select(
            "source_file",
            "location_id",
            "last_line",
            F.col("line_no").alias("station_line_no"),
            "raw_location_hash",
            "latitude",
            "longitude",
            "elevation",
            "timezone",
            "timezone_abbreviation",
            *(["station_payload"] if keep_fields else []),
            *(["warehouse_id"] if ids is not None else []),
        )
        return self._join_files(obs, st, ["source_file", "location_id"], "left", st_bytes)

    def raw_series(self, ids: DataFrame | None = None) -> DataFrame:
        """Observation rows with valid time and a hashed station, each with a
        flat JSON payload of its non-location columns.  With ``ids`` (see
        :meth:`attached`) only those whose station has one, and with it."""
        df = self.attached(keep_fields=True, ids=ids).where(
            F.col("observed_at").isNotNull() & F.col("raw_location_hash").isNotNull()
        )
        if ids is not None:
            df = df.where(F.col("warehouse_id").isNotNull())
        numbers = [(F.col(f"ob_{r}"), F.col(r)) for r in ("temperature", "precipitation")]
        parts = [F.col(c) for c in ("payload_obs_keys", "line", "fields", "payload_obs_num")]
        own = line_members(*parts, numbers, min(self.widest, UNROLLED))
        payload = json_object([F.nullif(own, F.lit("")), F.nullif(F.col("station_payload"), F.lit(""))])
        return df.select(
            "source_file",
            "line_no",
            "raw_location_hash",
            "observed_at",
            payload.alias("payload"),
            *(["warehouse_id"] if ids is not None else []),
        )


def export_catalog(lines: DataFrame) -> ExportCatalog:
    return ExportCatalog.from_lines(lines)
