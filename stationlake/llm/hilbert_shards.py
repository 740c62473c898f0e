"""Shards of equal row counts, cut from a Hilbert curve through the metadata.

Rows near each other on the curve are near in every dimension, so each shard
covers a small box of the metadata space, and a reader that filters on any of
the dimensions skips most files by their minimum and maximum.  All steps are
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import saved

BITS = 8


def log_scale(value: Column) -> Column:
    """A size as one of 256 steps, sixteen to a doubling; NULL is 0."""
    return F.least(F.lit(255), F.floor(F.log2(F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)) + 1) * 16)).cast("int")


def category(value: Column) -> Column:
    """A name as one of 256 steps, the same in every table; NULL is 0."""
    return F.coalesce(F.pmod(F.xxhash64(value), F.lit(255)) + 1, F.lit(0)).cast("int")


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def hilbert_index(dimensions: list[Column], bits: int = BITS) -> Column:
    """The place on the Hilbert curve of a point with coordinates below 2**bits.

    This is the transpose method: from the highest bit down, each coordinate
    whose bit is set inverts the lower bits of the first, and otherwise trades
    them with it; then the coordinates are Gray-coded and their bits interleaved.
    """
    n = len(dimensions)

    def turn(x: Column, step: Column) -> Column:
        i, q = step["dimension"], step["bit"]
        low = q - 1
        own = F.get(x, i)
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        inverts = own.bitwiseAND(q) != 0
        return F.transform(
            x,
            lambda value, k: F.when(inverts, F.when(k == 0, value.bitwiseXOR(low)).otherwise(value))
            .when((k == 0) | (k == i), value.bitwiseXOR(swap))
            .otherwise(value),
        )

    steps = F.array(*[F.struct(F.lit(i).alias("dimension"), F.lit(1 << b).alias("bit")) for b in range(bits - 1, 0, -1) for i in range(n)])
    turned = F.aggregate(steps, F.array(*[d.cast("int") for d in dimensions]), turn)
    coded = F.aggregate(
        F.sequence(F.lit(1), F.lit(n - 1)),
        turned,
        lambda x, i: F.transform(x, lambda value, k: F.when(k == i, value.bitwiseXOR(F.get(x, i - 1))).otherwise(value)),
    )

    def flips(x: Column) -> Column:
        last = F.get(x, F.lit(n - 1))
        masks = [F.when(last.bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)) for b in range(1, bits)]
        return reduce(lambda a, b: a.bitwiseXOR(b), masks)

    places = F.array(*[F.struct(F.lit(i).alias("dimension"), F.lit(b).alias("bit")) for b in range(bits - 1, -1, -1) for i in range(n)])

    def interleaved(x: Column) -> Column:
        bit = lambda at: F.getbit(F.get(x, at["dimension"]), at["bit"]).cast("long")
        return F.aggregate(places, F.lit(0).cast("long"), lambda index, at: F.shiftleft(index, 1).bitwiseOR(bit(at)))

    return _with(_with(coded, lambda x: _with(flips(x), lambda f: F.transform(x, lambda value: value.bitwiseXOR(f)))), interleaved)


def hilbert_shards(rows: DataFrame, dimensions: list[Column], shards: int, tie: str = "doc_id") -> DataFrame:
    """Add ``curve_index``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0,
    without gaps).  Shard sizes differ by one row at most.

    Rows are ordered by curve index, then by ``tie``; columns of the new names
    are replaced.  Equal rows each get their own slot, NULL metadata counts as
    the lowest step, and an empty table stays empty.  A hot value is no hot
    task: ranges are cut from the index and the tie together.
    """
    placed = rows.withColumn("curve_index", hilbert_index(dimensions))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, "curve_index", tie).sortWithinPartitions("curve_index", tie)
    # Written once with their numbers: ranges may be cut elsewhere if computed again.
    numbered = saved(ordered.withColumn("shard", F.spark_partition_id()).withColumn("slot", F.monotonically_increasing_id()), "hilbert")
    local = F.col("slot").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = numbered.groupBy("shard").agg(F.count(F.lit(1)).alias("_rows"))  # a row per partition
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_all")
    )
    return (
        numbered.join(F.broadcast(starts), "shard")
        .withColumn("_rank", F.col("_before") + F.col("slot").bitwiseAND(F.lit((1 << 33) - 1)))
        .withColumn("shard", F.expr(f"int(((_rank + 1) * {shards} - 1) div _all)"))
        .withColumn("slot", F.expr(f"_rank - (shard * _all) div {shards}"))
        .drop("_rank", "_before", "_all")
    )


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in curve order, for pruning by file."""
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
