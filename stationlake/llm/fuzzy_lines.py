"""Repeated and nearly repeated lines: one occurrence of each stays.

Lines are normalised (ASCII letters to lower case, digits to 0, punctuation and
white space to one space).  Equal ones are one item.  Longer lines get min-wise
hashes of their words, or of their letters if they have few words; each agrees in two
lines with the Jaccard similarity of these.  Bands of them are the join keys.  Shorter
lines are cut into one piece more than the edits they may differ in, so that alike
ones surely have a piece in common, which is their key.  Lines that share a key are
compared by the edit distance of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.edits import within_edits
from stationlake.llm.grouping import linked_groups, shared_buckets
from stationlake.llm.storage import join_measured, saved, with_results
from stationlake.llm.words import BLANK, grams, hash_words, mixed, pieces, runs_hashed, text_buffer
from stationlake.session import computed_once, spread_small_input

SIMILARITY = 0.9
SHORT = 80  # lines with fewer letters are matched by their pieces
SHORT_TOO = 90  # so are those that may be alike to one of them
LENGTHS = 5  # so many lengths of short lines are cut alike
LEAST_WORDS = 8  # longer lines with fewer words are matched by their letters
FEW_WORDS = 16  # so are those that may be alike to one of them
LETTERS = 4  # neighbouring ones that count as a word there
BANDS, BAND_PLACES = 12, 7  # 0.6 % of lines with 3 of 40 words changed share none
COMPARED = 64  # lines with one key that are all compared with one another
PAIR_BITS = 8  # of the class of two neighbouring letters
#: A tenth of the longer line's length in edits changes four times as many pairs at
#: most, and both lines have 1.9 times that length.
CLOSE = 4.75
COUNTED_BYTES = 1 << 18  # text of lines whose letters are counted at once

NORMAL = np.arange(256, dtype=np.uint8)
NORMAL[[*map(ord, punctuation)]] = ord(" ")
NORMAL[ord("0") : ord("9") + 1] = ord("0")
NORMAL[ord("A") : ord("Z") + 1] += 32
FACTORS = mixed(np.arange(1, BANDS * BAND_PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of keys for each run of word hashes; runs begin at ``starts``."""
    if not len(starts):
        return np.zeros((0, BANDS), np.uint32)
    least = np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in FACTORS], axis=1)
    return (grams(least.reshape(-1), BAND_PLACES)[::BAND_PLACES] >> np.uint64(32)).astype(np.uint32).reshape(-1, BANDS)


def letter_keys(texts: list[str]) -> np.ndarray:
    """As :func:`band_keys`, from the neighbouring letters of each text (``LETTERS`` at least)."""
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(text) for text in texts], np.int64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    counts = sizes - LETTERS + 1
    return band_keys(grams(letters, LETTERS)[np.flatnonzero(left >= LETTERS)], np.cumsum(counts) - counts)


def allowed_edits(letters: int) -> int:
    """Of two alike lines, the longer with so many letters."""
    return int((1 - SIMILARITY) * letters + 1e-6)


def _pieces(edits: int, low: int, size: int) -> Iterator[tuple[int, int, int]]:
    """Number, beginning and end of ``edits + 1`` pieces, ``low`` letters in all, of a line
    of ``size`` letters.  The first half lies at its beginning, the others at its end, so
    lines of several lengths have the same pieces."""
    for k in range(edits + 1):
        begin, end = low * k // (edits + 1), low * (k + 1) // (edits + 1)
        moved = 0 if 2 * k <= edits else size - low
        yield k, begin + moved, end + moved


def _low(size: int, edits: int) -> int:
    """The length whose pieces a line has as the shorter of two that may differ by so many edits."""
    return max(size // LENGTHS * LENGTHS, int(edits * SIMILARITY / (1 - SIMILARITY)))


def _key(edits: int, low: int, piece: int, text: bytes) -> int:
    return (1 << 20 | low << 10 | edits << 5 | piece) << 32 | crc32(text)


def own_keys(text: str) -> set[int]:
    """Keys of the pieces of a line, for each number of edits that a line of its length
    or a longer one may need.  With one edit, both lines have a text in common that
    lacks one letter at most."""
    data, size = text.encode("utf-32-le"), len(text)
    keys, longest = set(), size
    while longest + 1 - size <= allowed_edits(longest + 1):
        longest += 1
    for edits in range(allowed_edits(size), allowed_edits(longest) + 1):
        if edits == 1:
            keys.add(1 << 40 | crc32(data))
            keys.update(1 << 40 | crc32(data[: 4 * k] + data[4 * k + 4 :]) for k in range(size))
        elif edits:
            low = _low(size, edits)
            keys.update(_key(edits, low, k, data[4 * begin : 4 * end]) for k, begin, end in _pieces(edits, low, size))
    return keys


def piece_keys(text: str) -> set[int]:
    """Keys of which any two alike lines share one, which is an own key of the shorter.

    The shorter line has one piece more than there may be edits.  So for some piece ``k``
    there is no edit in it, ``k`` before it and no more than the others after it: it is in
    the longer line too, moved by no more than the edits between it and its end of the line."""
    data, size = text.encode("utf-32-le"), len(text)
    keys, edits = own_keys(text), allowed_edits(size)
    if edits < 2:
        return keys
    for low in {_low(other, edits) for other in range(size - edits, size + 1)}:
        others = [other for other in range(size - edits, size + 1) if _low(other, edits) == low]
        least, most = size - others[-1], size - others[0]  # letters more than the shorter line has
        for k, begin, end in _pieces(edits, low, size):
            after = edits - k
            first, last = (max(-k, least - after), min(k, most + after)) if 2 * k <= edits else (max(-after, -k - most), min(after, k - least))
            places = range(max(begin + first, 0), min(begin + last, size - end + begin) + 1)
            keys.update(_key(edits, low, k, data[4 * at : 4 * (at + end - begin)]) for at in places)
    return keys


def _text_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of short lines and of those with few words, and which are ``own`` ones."""
    for batch in pieces(batches, "own_text", COUNTED_BYTES):
        texts, items = batch.column("own_text").to_pylist(), batch.column("item").to_numpy()
        found = [piece_keys(text) if len(text) < SHORT_TOO else () for text in texts]
        few = [k for k, text in enumerate(texts) if len(text) >= SHORT and text.count(" ") < FEW_WORDS - 1]
        bands = letter_keys([texts[k] for k in few]).astype(np.int64) + (np.arange(BANDS, 2 * BANDS) << 32)
        buckets = np.concatenate([np.array([key for keys in found for key in keys], np.int64), bands.reshape(-1)])
        own = [key in mine for text, keys in zip(texts, found, strict=True) if keys for mine in [own_keys(text)] for key in keys]
        owners = np.concatenate([np.repeat(items, [len(keys) for keys in found]), np.repeat(items[few], BANDS)])
        own = np.concatenate([np.array(own, bool), np.ones(bands.size, bool)])
        yield pa.record_batch([pa.array(buckets), pa.array(owners), pa.array(own)], names=["bucket", "item", "own"])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with words: its place, a digest and, for long ones, a key for each band,
    for short ones and those with few words the normalised text."""
    for batch in pieces(batches):
        data, offsets = text_buffer(batch.column("text"))
        breaks = np.flatnonzero(data == ord("\n"))
        starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        held = np.diff(np.searchsorted(breaks, offsets)) + 1
        text = np.repeat(np.arange(len(held)), held)
        line = np.arange(len(text)) - np.repeat(np.cumsum(held) - held, held)
        normal, edges = NORMAL[data], np.append(starts, len(data))
        words = hash_words(normal, edges)
        counts = np.diff(words.first)
        own = np.flatnonzero(counts)
        first = words.first[own]
        digests = np.stack([runs_hashed(words.hashes, first, base) for base in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)], axis=1)
        begun = np.append(0, np.cumsum(~BLANK[normal] & (normal & 0xC0 != 0x80)))  # letters, without later bytes of one
        letters = (np.diff(begun[edges]) + counts - 1)[own]
        long = (letters >= SHORT) & (counts[own] >= LEAST_WORDS)
        keys = band_keys(words.hashes, first)[long]
        texts = [None] * len(own)
        for k in np.flatnonzero((letters < SHORT_TOO) | (counts[own] < FEW_WORDS)):
            texts[k] = b" ".join(normal[edges[own[k]] : edges[own[k] + 1]].tobytes().split()).decode(errors="replace")
        ends = np.concatenate([[0], np.cumsum(long * BANDS)]).astype(np.int32)
        yield pa.record_batch(
            [
                batch.column("doc_id").cast(pa.int64()).take(pa.array(text[own])),
                pa.array(line[own].astype(np.int32)),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(own), [None, pa.py_buffer(digests.tobytes())]).cast(pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int32))),
                pa.array(texts, pa.string()),
            ],
            names=["doc_id", "line", "digest", "bands", "own_text"],
        )


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The normalised texts of chosen lines."""
    table = NORMAL.tobytes()
    for batch in batches:
        items, texts = [], []
        for text, wanted in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("wanted").to_pylist(), strict=True):
            lines = (text or b"").split(b"\n")
            items += [w["item"] for w in wanted]
            texts += [b" ".join(lines[w["line"]].translate(table).split()).decode(errors="replace") for w in wanted]
        yield pa.record_batch([pa.array(items, pa.int64()), pa.array(texts, pa.string())], names=["item", "line_text"])


def letter_pairs(texts: list[str]) -> np.ndarray:
    """How often each text has the pairs of neighbouring letters of each class, a row
    for each text.  The first letter has a blank before it."""
    letters = np.frombuffer("".join([" " + text for text in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(text) for text in texts], np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    pairs = (letters[:-1] * np.uint32(0x9E3779B1) + letters[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(32 - PAIR_BITS)
    own = np.ones(len(letters), bool)
    own[first] = False  # these begin a text
    rows = np.repeat(np.arange(len(texts)), sizes)
    return np.bincount((rows << PAIR_BITS) + pairs[own[1:]], minlength=len(texts) << PAIR_BITS).reshape(len(texts), -1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "line_text", COUNTED_BYTES):
        counts = letter_pairs(batch.column("line_text").to_pylist()).astype(np.int32)
        yield pa.record_batch([batch.column("item"), pa.array([c.tobytes() for c in counts], pa.binary())], names=["item", "counts"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of lines with the required similarity.  Those whose letters show that
    they need more edits are left out first: an edit takes away two pairs of
    neighbouring letters at most, and adds two."""
    for batch in pieces(batches, "left", COUNTED_BYTES):
        left, right = batch.column("left").to_pylist(), batch.column("right").to_pylist()
        allowed = np.floor((1 - SIMILARITY) * np.maximum([len(text) for text in left], [len(text) for text in right]) + 1e-6).astype(np.int64)
        close = np.flatnonzero(np.abs(letter_pairs(left) - letter_pairs(right)).sum(axis=1) <= 4 * allowed)
        close = close[within_edits([left[k] for k in close], [right[k] for k in close], allowed[close])]
        yield batch.select(["a", "b"]).take(pa.array(close))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed_lines`` (places from 0) of documents that lose any.

    Lines are alike if their normalised texts have an edit similarity of 0.9 or
    more; a group is what links connect.  Of a group the occurrence with the smallest document id, then place, stays.
    Lines without words are never removed.
    """
    source = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    lines = saved(spread_small_input(source).mapInArrow(_lines, "doc_id BIGINT, line INT, digest BINARY, bands ARRAY<INT>, own_text STRING"), "lines")
    place = F.struct("doc_id", "line")
    kept = [F.min(place).alias("place"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"), F.first("own_text").alias("own_text")]
    distinct = lines.groupBy("digest").agg(*kept)
    distinct = saved(distinct.withColumn("item", F.monotonically_increasing_id()), "distinct-lines")

    keys = distinct.select(F.posexplode("bands").alias("band", "key"), "item")
    keys = keys.select((F.shiftleft(F.col("band").cast("long"), 32) + F.col("key")).alias("bucket"), "item", F.lit(True).alias("own"))
    others = distinct.where("own_text IS NOT NULL").select("item", "own_text").mapInArrow(_text_keys, "bucket BIGINT, item BIGINT, own BOOLEAN")
    buckets = shared_buckets(keys.union(others))
    wanted = join_measured(distinct.select("item", "place"), saved(buckets.select("item").distinct(), "bucket-items"), "item", "left_semi")
    wanted = wanted.groupBy(F.col("place.doc_id").alias("doc_id")).agg(F.collect_list(F.struct("item", F.col("place.line").alias("line"))).alias("wanted"))
    texts = join_measured(source, saved(wanted, "wanted-lines"), "doc_id").select("text", "wanted").mapInArrow(_picked, "item BIGINT, line_text STRING")
    texts = saved(texts.dropDuplicates(["item"]), "line-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
        return both.mapInArrow(_alike, "a BIGINT, b BIGINT")

    groups = saved(linked_groups(buckets, linked, texts.mapInArrow(_counts, "item BIGINT, counts BINARY"), COMPARED, CLOSE), "line-groups")
    grouped = distinct.join(groups, "item", "left").where("copies > 1 OR group_id IS NOT NULL").withColumn("group_id", F.coalesce("group_id", "item"))
    first = grouped.groupBy("group_id").agg(F.min("place").alias("kept_place"))
    repeated = saved(grouped.select("digest", "group_id").join(first, "group_id").select("digest", "kept_place"), "repeated-lines")
    gone = join_measured(lines, repeated, "digest").where(place != F.col("kept_place"))
    return saved(gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed_lines")), "removed-lines")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with ``text`` without repeated lines and ``removed_lines``
    (NULL if it keeps all) added.

    A document that has only repeats stays, with an empty text.  NULL texts stay
    NULL; rows without an id keep their text; rows that repeat an id lose the
    same lines.  ``removed_lines`` replaces a column of that name.
    """
    found = with_results(documents, repeated_lines(documents))
    changed = F.col("text").isNotNull() & F.col("removed_lines").isNotNull()
    split = found.withColumn("_lines", computed_once(F.when(changed, F.split("text", "\n", -1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "removed_lines")
    text = F.array_join(F.transform(kept, lambda place: F.get("_lines", place)), "\n")
    return split.withColumn("text", F.when(F.col("_lines").isNotNull(), text).otherwise(F.col("text"))).drop("_lines")
