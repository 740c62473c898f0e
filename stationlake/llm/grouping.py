"""Groups of alike items, from buckets that alike items tend to share.

The members of a large bucket are first tested against a few of them, which joins
most of a crowd of copies.  All pairs that are then still in different groups are
compared in blocks of bounded size: counts of their parts rule out most, and the
rest is tested.  Links and groups stay in tables; none is sent to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storage import join_measured, saved

SMALL = 12  # members of a bucket whose pairs are all compared
PIVOTS = 4  # members that all others of a larger bucket are compared with first
BLOCK = 256  # members of a larger bucket, about, that one step compares with as many
CLOSE = 9.0  # counts of alike items differ by their sum divided by this at most, unless said otherwise


def components(links: DataFrame) -> DataFrame:
    """``item`` and ``group_id`` (the smallest item of its connected component)
    of all items in ``links`` (columns ``a`` and ``b``), by turns of the
    large-star and small-star steps until each item has one link, to a root."""
    edges = links.select("a", "b")
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        edges = saved(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large-star")
        down = edges.where("a > b")
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        moved = down.join(lowest, "a")
        small = moved.select("b", "low").union(lowest.select("a", "low")).toDF("a", "b").where("a > b").distinct()
        edges = saved(small, "small-star")
        ends = edges.select(F.col("a").alias("item"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
        unsettled = ends.groupBy("item").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("links")).where("up > 0 AND links > 1")
        if not unsettled.count():
            roots = edges.select(F.col("b").alias("item"), F.col("b").alias("group_id")).distinct()
            return edges.toDF("item", "group_id").union(roots)


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of buckets with two items at least, and how many ``members`` it has.

    Rows may say whether the bucket is the item's ``own``.  Two items to which it is not
    need no comparison, so buckets that are nobody's own are left out.  The rows are
    shuffled once, for the count and for the join with it."""
    rows = buckets if "own" in buckets.columns else buckets.withColumn("own", F.lit(True))
    rows = rows.repartition("bucket")
    found = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min("item").alias("low"), F.max("item").alias("high"), F.max("own").alias("owned"))
    return saved(rows.join(found.where("low < high AND owned").select("bucket", "members"), "bucket"), "buckets")


def _close(members: pa.Table, close: float) -> pa.Table:
    """Pairs of one block, or across two, in different groups with close counts."""
    items, groups, blocks = (members.column(c).to_numpy() for c in ("item", "group_id", "block"))
    counts = np.frombuffer(b"".join(members.column("counts").to_pylist()), np.int32).reshape(len(items), -1)
    totals, across = counts.sum(axis=1), blocks.min() != blocks.max()
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k in range(len(items) - 1):
        others = k + 1 + np.flatnonzero((groups[k + 1 :] != groups[k]) & ((blocks[k + 1 :] != blocks[k]) | (not across)))
        others = others[close * np.abs(totals[others] - totals[k]) <= totals[others] + totals[k]]
        others = others[close * np.abs(counts[others] - counts[k]).sum(axis=1) <= totals[others] + totals[k]]
        left.append(np.minimum(items[others], items[k]))
        right.append(np.maximum(items[others], items[k]))
    return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})


def linked_groups(buckets: DataFrame, linked: Callable[[DataFrame], DataFrame], counts: DataFrame, full: int = SMALL, close: float = CLOSE) -> DataFrame:
    """Groups of the items (whole numbers) in ``buckets``: ``item``, ``group_id``.

    ``linked`` takes distinct pairs ``a`` < ``b`` and returns those that are
    alike.  Any two alike items that share a bucket are in one group, however
    large the bucket is.  ``counts`` has for each ``item`` how many of its parts
    fall into each of some classes, as 32-bit integers; those of alike items
    must differ by their sum divided by ``close`` at most.  Small buckets may say which
    items they are the ``own`` of, see :func:`shared_buckets`.  Items without a link are not
    in the result.
    """
    small, large = buckets.where(F.col("members") <= full), buckets.where(F.col("members") > full)
    own = F.col("own") if "own" in buckets.columns else F.lit(True)
    left, right = (small.select("bucket", F.col("item").alias(name), own.alias(f"own_{name}")) for name in ("a", "b"))
    pairs = left.join(right, "bucket").where("a < b AND (own_a OR own_b)").select("a", "b")
    chosen = large.groupBy("bucket").agg(*[F.min_by("item", F.xxhash64("item", F.lit(k))).alias(f"item_{k}") for k in range(PIVOTS)])
    pivots = chosen.select("bucket", F.explode(F.array(*[f"item_{k}" for k in range(PIVOTS)])).alias("other"))
    tested = large.join(pivots, "bucket").where("item != other").select(F.least("item", "other").alias("a"), F.greatest("item", "other").alias("b"))
    links = saved(linked(saved(pairs.union(tested).distinct(), "pairs")), "links")
    groups = saved(components(links), "groups")
    if large.isEmpty():
        return groups

    members = join_measured(large, groups, "item", "left").select("bucket", "members", "item", F.coalesce("group_id", "item").alias("group_id"))
    open_buckets = members.groupBy("bucket").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low < high").select("bucket")
    members = saved(members.join(open_buckets, "bucket"), "open-members")
    crowd = saved(join_measured(counts, saved(members.select("item").distinct(), "crowd"), "item", "left_semi"), "counts")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = members.withColumn("blocks", blocks).withColumn("block", F.expr("int(pmod(xxhash64(item), blocks))"))
    placed = placed.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)"))).join(crowd, "item")
    placed = placed.select("bucket", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"), "item", "group_id", "block", "counts")
    pairs = placed.groupBy("bucket", "one", "two").applyInArrow(lambda members: _close(members, close), "a BIGINT, b BIGINT")
    found = saved(linked(saved(pairs.distinct(), "close-pairs")), "more-links")
    return saved(components(links.union(found)), "groups")
