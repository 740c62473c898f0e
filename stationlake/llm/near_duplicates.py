"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A shingle's weight is how often the text has it.  Each shingle sends arrivals
of a Poisson process with that rate to random places of the signature, and a
place keeps the shingle that came first; a shingle stops as soon as its next
arrival is later than all that are kept.  Two signatures agree in a place with
the probability Jaccard similarity of the texts.  Bands of places are buckets
of candidates, which are then compared by their whole sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.grouping import linked_groups, shared_buckets
from stationlake.llm.storage import join_measured, saved
from stationlake.llm.words import Words, grams, hash_words, mixed, pieces, runs_hashed, text_buffer
from stationlake.session import spread_small_input

SHINGLE_WORDS = 5
SIMILARITY = 0.8
PLACES = 64
BANDS = 16  # 0.02 % of pairs with a similarity of 0.8 share none


def shingles(words: Words, size: int) -> Words:
    """The shingles of each text; one of fewer words is one shingle."""
    counts = np.diff(words.first)
    own = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(own)])
    at = np.repeat(words.first[:-1] - first[:-1], own) + np.arange(first[-1])
    values = grams(np.append(words.hashes, np.zeros(size, np.uint64)), size)[at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    filled = np.flatnonzero(counts > 0)
    if len(short):
        values[first[short]] = runs_hashed(words.hashes, words.first[filled])[np.searchsorted(filled, short)]
    return Words(values, first)


def signatures(found: Words, places: int = PLACES) -> np.ndarray:
    """A row of ``places`` shingles for each text with any."""
    texts = len(found.first) - 1
    keys = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(found.first)) << np.uint64(44) | found.hashes >> np.uint64(20)
    keys, weight = np.unique(keys, return_counts=True)
    text, item = (keys >> np.uint64(44)).astype(np.int64), mixed(keys & np.uint64((1 << 44) - 1))
    earliest, holder = np.full(texts * places, np.inf), np.zeros(texts * places, np.uint64)
    time, turn = np.zeros(len(item)), 0
    while len(item):
        turn += 1
        draw = mixed(item + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        place = text * places + (draw & np.uint64(2047)).astype(np.int64) % places
        np.minimum.at(earliest, place, time)
        kept = earliest[place] == time
        holder[place[kept]] = item[kept]
        going = time < earliest.reshape(texts, places).max(axis=1)[text]
        text, item, weight, time = text[going], item[going], weight[going], time[going]
    return holder.reshape(texts, places)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, a digest of the words, and a bucket for each band."""
    for batch in pieces(batches):
        words = hash_words(*text_buffer(batch.column("text")))
        rows = signatures(shingles(words, SHINGLE_WORDS)).reshape(batch.num_rows, BANDS, -1)
        bands = grams(rows.reshape(-1), rows.shape[2])[:: rows.shape[2]].reshape(-1, BANDS) + np.arange(BANDS, dtype=np.uint64)
        bands = mixed(bands).view(np.int64)
        digests = [xxhash.xxh3_128_digest(words.hashes[a:b].tobytes()) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        ends = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1)))
        yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(digests, pa.binary()), lists], names=["doc_id", "digest", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found = shingles(hash_words(*text_buffer(batch.column("text"))), SHINGLE_WORDS)
        values = (found.hashes >> np.uint64(32)).astype(np.uint32)
        sets = [np.unique(values[a:b]).tobytes() for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary())], names=["item", "shingles"])


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of each set fall into each of 512 classes.  Sets with a
    similarity of 0.8 differ in a ninth of their shingles together at most."""
    for batch in batches:
        sets = [np.frombuffer(s, np.uint32) % 512 for s in batch.column("shingles").to_pylist()]
        counts = [np.bincount(s, minlength=512).astype(np.int32).tobytes() for s in sets]
        yield pa.record_batch([batch.column("item"), pa.array(counts, pa.binary())], names=["item", "counts"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True):
            a, b = np.frombuffer(left, np.uint32), np.frombuffer(right, np.uint32)
            if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
                keep.append(False)
                continue
            both = np.sort(np.concatenate([a, b]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(common >= SIMILARITY * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of its class) and ``kept`` for
    each document row.

    Documents are alike if their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; a class is what links connect.  Equal texts are
    one item from the start, so a crowd of copies costs no comparisons.  All
    texts without words (NULL too) are equal.  Rows that repeat an id share its
    class; a NULL id is in a class of its own (NULL) and stays.  Other columns
    are not read.
    """
    source = documents.select("doc_id", "text")
    signed = saved(spread_small_input(source).mapInArrow(_signed, "doc_id BIGINT, digest BINARY, bands ARRAY<BIGINT>"), "signatures")
    texts = signed.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("item"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    texts = saved(texts, "texts")
    buckets = shared_buckets(texts.select(F.explode("bands").alias("bucket"), "item"))
    wanted = saved(buckets.select(F.col("item").alias("doc_id")).distinct(), "candidates")
    sets = saved(join_measured(source, wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_shingle_sets, "item BIGINT, shingles BINARY"), "sets")

    def linked(pairs: DataFrame) -> DataFrame:
        left = pairs.join(sets.toDF("a", "left"), "a")
        return left.join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right").mapInArrow(_alike, "a BIGINT, b BIGINT")

    groups = saved(linked_groups(buckets, linked, sets.mapInArrow(_classes, "item BIGINT, counts BINARY")), "classes")
    moved = texts.join(groups, "item", "left").where("copies > 1 OR group_id IS NOT NULL")
    moved = saved(moved.select("digest", F.coalesce("group_id", "item").alias("class_id")), "members")
    rows = join_measured(signed.select("doc_id", "digest"), moved, "digest", "left")
    rows = rows.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"))
    return rows.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))
