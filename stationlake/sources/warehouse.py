"""The warehouse: stored tables as versioned Parquet folders.

Plain Parquet has no transactions, so a table is a folder of complete
versions, ``<root>/<table>/v=<n>``, and a version becomes current only when
its ``_COMMITTED`` marker is written after all its files.  Readers take the
newest committed version, so they see the old table or the new one, never a
mix, and a writer stopped half-way leaves an uncommitted folder that the next
run ignores.  A table may start from a seed path (the table as delivered)
until its first version is written.  One writer per table is assumed.

A large table whose rows come from files grows by *loads* instead: a load,
``<root>/<table>/load=<n>``, holds only new rows and the names of the files whose
earlier rows they replace.  Readers leave replaced rows out, so loading one file
writes that file's rows and touches nothing else.  After many loads the table is
written as one complete version again.

Tables can also be written over JDBC (see :func:`write_jdbc`).
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.session import fits_broadcast, measured_bytes

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
TAG_PREFIX = "_TAG_"
LOAD = "load_number"  # column of the rows of a load, and of its list of files
REPLACED = "replaced_files"
_ENTRY = re.compile(r"^(v|load)=(\d+)$")
#: Loads that readers combine, before a complete version takes their place.
MOST_LOADS = 64
REPORT_SCHEMA = (
    "period_start timestamp_ntz, period_level string, latitude double, longitude double, "
    "avg_temperature double, total_precipitation double"
)
REPORT_COLUMNS = ["period_start", "period_level", "latitude", "longitude", "avg_temperature", "total_precipitation"]


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (metadata only)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def folder_state(spark: SparkSession, path: str) -> str:
    """The entries of a folder with their sizes and times of change, as text that
    differs once any of them does.  One listing; no file is opened."""
    fs, p = _fs(spark, path)
    listed = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(p))
    return re.sub(r"access_time=\d+", "", listed)


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


@dataclass
class Warehouse:
    """Versioned tables under ``root``; ``seeds`` maps a table to the path
    that holds it before this warehouse wrote any version."""

    spark: SparkSession
    root: str
    seeds: dict[str, str] = field(default_factory=dict)

    def table_dir(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _entries(self, table: str, committed: bool = True) -> list[tuple[int, str]]:
        """Numbers and kinds (``v`` or ``load``) of what was written, ascending."""
        base, out = self.table_dir(table), []
        for name in list_names(self.spark, base):
            m = _ENTRY.match(name)
            if m and (not committed or path_exists(self.spark, f"{base}/{name}/{COMMIT_MARKER}")):
                out.append((int(m.group(2)), m.group(1)))
        return sorted(out)

    def versions(self, table: str) -> list[int]:
        """Committed complete versions, ascending."""
        return [n for n, kind in self._entries(table) if kind == "v"]

    def current_path(self, table: str) -> str | None:
        """The newest complete version; later loads are not in it."""
        v = self.versions(table)
        if v:
            return f"{self.table_dir(table)}/v={v[-1]}"
        return self.seeds.get(table)

    def exists(self, table: str) -> bool:
        return bool(self._entries(table)) or table in self.seeds

    def read(self, table: str) -> DataFrame:
        """The table as it is now."""
        entries = self._entries(table)
        start = max((n for n, kind in entries if kind == "v"), default=0)
        loads = [f"{self.table_dir(table)}/load={n}" for n, kind in entries if n > start]
        path = self.current_path(table)
        if path is None and not loads:
            raise FileNotFoundError(f"table {table} has no version under {self.root}")
        whole = None if path is None else self.spark.read.parquet(path)
        if not loads:
            return whole
        rows = self.spark.read.parquet(*[f"{load}/rows" for load in loads])
        if whole is not None:
            rows = whole.withColumn(LOAD, F.lit(start)).unionByName(rows)
        lists = [f"{load}/{REPLACED}" for load in loads if path_exists(self.spark, f"{load}/{REPLACED}")]
        if lists:
            latest = self.spark.read.parquet(*lists).groupBy("source_file").agg(F.max(LOAD).alias("latest"))
            size = measured_bytes(latest)
            latest = (F.broadcast(latest) if fits_broadcast(self.spark, size) else latest).alias("replaced")
            rows = rows.alias("row").join(latest, F.expr(f"row.source_file = replaced.source_file AND row.{LOAD} < latest"), "left_anti")
        return rows.drop(LOAD)

    def last_tag(self, table: str) -> int:
        """The tag (a streaming batch id) of the newest version or load, or -1."""
        entries = self._entries(table)
        if not entries:
            return -1
        n, kind = entries[-1]
        tags = [name for name in list_names(self.spark, f"{self.table_dir(table)}/{kind}={n}") if name.startswith(TAG_PREFIX)]
        return int(tags[0][len(TAG_PREFIX):]) if tags else -1

    def _next(self, table: str, kind: str) -> tuple[int, str]:
        """A new number and its folder.  One left by a stopped writer is never
        reused: the number is above all that are present, committed or not."""
        number = max((n for n, _ in self._entries(table, committed=False)), default=0) + 1
        return number, f"{self.table_dir(table)}/{kind}={number}"

    def write_load(
        self, table: str, rows: DataFrame, files: DataFrame | None = None, tag: int | None = None, commit: bool = True
    ) -> str:
        """Add ``rows`` to a table.  Rows that it had of the source files named in
        ``files`` (``source_file``) no longer count, even where there is no new row
        of them.  Returns the folder of the new rows."""
        number, path = self._next(table, "load")
        rows.withColumn(LOAD, F.lit(number)).write.parquet(f"{path}/rows")
        if files is not None:
            files.select("source_file", F.lit(number).alias(LOAD)).distinct().write.parquet(f"{path}/{REPLACED}")
        if commit:
            self.commit_load(table, f"{path}/rows", tag)
        return f"{path}/rows"

    def commit_load(self, table: str, rows: str, tag: int | None = None) -> None:
        """Make written rows part of the table.  After many loads all current rows
        are written as one complete version."""
        self.commit(rows.removesuffix("/rows"), tag)
        last = self._entries(table)[-MOST_LOADS:]
        if len(last) == MOST_LOADS and all(kind == "load" for _, kind in last):
            self.write_version(table, self.read(table), tag=tag)

    def write_version(
        self,
        table: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        tag: int | None = None,
        commit: bool = True,
    ) -> str:
        """Write ``df`` as the next version and commit it.  ``df`` may read
        the current version: the new one goes to a new folder."""
        _, path = self._next(table, "v")
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if commit:
            self.commit(path, tag)
        return path

    def commit(self, path: str, tag: int | None = None) -> None:
        """Make a written version current (its files are all in place)."""
        if tag is not None:
            touch(self.spark, f"{path}/{TAG_PREFIX}{int(tag)}")
        touch(self.spark, f"{path}/{COMMIT_MARKER}")


def scan_metrics_table(spark: SparkSession, path: str) -> DataFrame:
    """The six report columns of the stored metrics table, repeats kept; an
    empty result (and a logged error) when the table cannot be read."""
    try:
        df = spark.read.parquet(path).select(*REPORT_COLUMNS)
        df.schema  # resolves the columns now, so a bad table fails here
        return df
    except Exception as exc:  # the report must still render
        log.error("metrics table %s could not be read: %s", path, exc)
        return spark.createDataFrame([], REPORT_SCHEMA)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Write ``df`` to a relational table over JDBC, in batches per partition."""
    props = {"batchsize": "10000"}
    props.update(properties or {})
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
