"""Exact duplicates across loads, found through a stored index of digests.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by digest.  A load compares its own digests with it by a sort-merge
anti-join, for which the index needs no shuffle, and appends those that are
new.  All steps are DataFrame or SQL functions.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import saved

#: Texts with more than this share of a load's rows are joined by broadcast.
HOT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with runs of white space as one space; NULL is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


class DigestIndex:
    """The index in the folder ``path``.  A later session that names the same
    folder and number of buckets goes on with it."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 200):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{zlib.crc32(path.encode()):08x}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, texts: DataFrame) -> None:
        """Add those of the distinct ``texts`` that the index does not have."""
        known = self.rows().select("text_sha256").hint("merge")
        new = texts.join(known, "text_sha256", "left_anti").select("text_sha256", "keep_id")
        new.repartition(self.buckets, "text_sha256").write.insertInto(self.table)


def deduplicate(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Load documents into the index and say which of them stay.

    Returns a row per document row: ``doc_id``, ``keep_id`` (the document that
    stays), ``group_size`` (equal texts in this load), ``kept`` and
    ``text_sha256``.  Of equal texts the one loaded first stays, within a load
    the one with the smallest id; a NULL id is larger than any other and is
    never kept beside one.  Rows that repeat an id share its decision, an empty
    table adds nothing, and a load that is run again gives the same answer.
    Other columns, whatever their names, are not looked at.
    """
    digests = saved(documents.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "digests")
    groups = saved(digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "digest-groups")
    index.append(groups)
    staying = saved(groups.drop("keep_id").join(index.rows().hint("merge"), "text_sha256"), "digest-decisions")
    # A thousand texts at most can have such a share, so they are broadcast, and no
    # task has to take all copies of one.
    is_hot = F.col("group_size") > (groups.agg(F.sum("group_size")).first()[0] or 0) * HOT_SHARE
    hot = F.broadcast(staying.where(is_hot))
    rare = digests.join(hot.select("text_sha256"), "text_sha256", "left_anti").join(staying.where(~is_hot).hint("merge"), "text_sha256")
    return (
        digests.join(hot, "text_sha256")
        .unionByName(rare)
        .select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256")
    )
