"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Upper bound, in bytes, for a side that is broadcast to every executor.
#: Overridable per session with ``spark.conf.set(BROADCAST_LIMIT_KEY, ...)``.
BROADCAST_LIMIT_KEY = "stationlake.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach, so it
    is read from the session.  Only a local session with no setting gets a
    fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for this cluster"
        )
    local = tempfile.mkdtemp(prefix="stationlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/stationlake/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def broadcast_limit(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_LIMIT_KEY, None)
    return int(value) if value else DEFAULT_BROADCAST_LIMIT


def fits_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    """True when a measured size is known and within the broadcast limit."""
    return size_bytes is not None and size_bytes <= broadcast_limit(spark)


def measured_bytes(df: DataFrame, per_row_overhead: int = 64) -> int:
    """Measure a (small, already persisted) DataFrame: the bytes of each row
    written as JSON plus a fixed overhead per row, an estimate that errs high
    for the broadcast copy whatever the column types.  One aggregate; only
    the number reaches the driver."""
    size = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns]))).cast("long")
    row = df.agg(F.coalesce(F.sum(size + F.lit(per_row_overhead)), F.lit(0)).alias("b")).first()
    return int(row["b"])


def join_small(
    spark: SparkSession,
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    small_bytes: int | None = None,
) -> DataFrame:
    """Join ``big`` with a side whose size was measured.

    The small side is broadcast only when its measured size is within the
    limit; otherwise the join is left to a shuffle, where adaptive execution
    splits skewed keys.
    """
    if fits_broadcast(spark, small_bytes):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def persist_small(df: DataFrame) -> DataFrame:
    """Keep a small, reused intermediate.  It is checkpointed to the shared
    folder so a lost executor does not force the whole scan again."""
    spark = df.sparkSession
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def ensure_dir(path: str) -> None:
    if "://" not in path or path.startswith("file:"):
        os.makedirs(local_path(path), exist_ok=True)


def spread_small_input(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Give a small input (fewer scan splits than cores) one partition per
    core.  Large inputs already have many splits and are left alone, so this
    never adds a shuffle at scale.  With ``keys`` the rows are hash
    partitioned on them, which is deterministic on retry without the sort a
    round-robin repartition needs."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys) if keys else df.repartition(cores)
    return df


def computed_once(c):
    """Mark a derived column so the optimizer keeps it computed once.

    The optimizer pushes filters through projections and inlines projected
    expressions into their consumers; for a parsed field that means parsing
    again for every filter or lambda that reads it.  Neither happens through
    a non-deterministic expression, and ``spark_partition_id() >= 0`` is
    always true, so wrapping a column in it changes no value."""
    return F.when(F.spark_partition_id() >= 0, c)
