"""Passages that occur more than once anywhere in the corpus, cut from the texts.

Every window of ``WINDOW`` words has an anchor, the smallest hash of the short
word runs in it, so equal windows have equal anchors wherever they stand.  Where
all passages around an anchor have one digest, they repeat as a whole.  Only where
they differ are the words fetched, once for each different passage.  These are
the reference, dealt into shards by anchor: each shard builds suffix automata of its
own passages and streams the passages through them for matching statistics.
Anchors with too many different passages for one task count whole windows by
digest instead, which gives the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storage import join_measured, saved
from stationlake.llm.words import grams, hash_words, mixed, pieces, powers, text_buffer
from stationlake.session import spread_small_input

WINDOW = 35
ANCHOR_WORDS = 12
SPAN = WINDOW - ANCHOR_WORDS + 1  # windows of a passage, and runs in a window
SHARD_PASSAGES = 2000  # different passages of one anchor that one task takes
KEY = ["doc_id", "text_hash"]
PASSAGE = ["anchor", "digest"]
BASE = 0x9E3779B97F4A7C15
#: A place and its repeated windows are one number: the place times this, and a bit for each window.
BITS = 1 << SPAN


def window_anchors(runs: np.ndarray, span: int = SPAN) -> np.ndarray:
    """The smallest of each ``span`` consecutive values."""
    width = 1
    while width * 2 <= span:
        runs, width = np.minimum(runs[:-width], runs[width:]), width * 2
    return np.minimum(runs[: len(runs) - span + width], runs[span - width :])


def run_digests(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A digest of the words from each start to before its end, equal for equal
    words wherever they stand."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, len(hashes))[: len(hashes)])])
    back = powers(pow(BASE, -1, 1 << 64), len(hashes))
    return mixed((total[ends] - total[starts]) * back[starts])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor: its hash, a digest of the passage, the first
    window, how many, and whether the anchor stands there more than once, so that
    windows may repeat within."""
    for batch in pieces(batches):
        words = hash_words(*text_buffer(batch.column("text")))
        counts = np.diff(words.first) - WINDOW + 1
        if counts.max(initial=0) <= 0:
            continue
        held = np.maximum(counts, 0)
        text = np.repeat(np.arange(len(held)), held)
        window = np.arange(len(text)) - np.repeat(np.cumsum(held) - held, held)
        runs_of_words = grams(words.hashes, ANCHOR_WORDS)
        anchor = window_anchors(runs_of_words)[words.first[text] + window]
        changes = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(text) != 0)) + 1
        runs = np.concatenate([[0], changes])
        lengths = np.diff(runs, append=len(anchor))
        parts = -(-lengths // SPAN)
        turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at = np.repeat(runs, parts) + turn * SPAN
        many = np.minimum(np.repeat(lengths, parts) - turn * SPAN, SPAN)
        near = np.arange(2 * SPAN - 1)
        inside = np.minimum((words.first[text[at]] + window[at])[:, None] + near, len(runs_of_words) - 1)
        again = ((runs_of_words[inside] == anchor[at][:, None]) & (near < many[:, None] + SPAN - 1)).sum(axis=1) > 1
        rows = batch.select(KEY).take(pa.array(text[at]))
        begin = words.first[text[at]] + window[at]
        digest = run_digests(words.hashes, begin, begin + many + WINDOW - 1)
        columns = [pa.array(anchor[at].view(np.int64)), pa.array(digest.view(np.int64)), pa.array(window[at].astype(np.int32)), pa.array(many.astype(np.int32)), pa.array(again)]
        yield pa.record_batch([*rows.columns, *columns], names=[*KEY, *PASSAGE, "start", "windows", "again"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words (as 32-bit hashes) of the chosen passages of each text."""
    for batch in pieces(batches):
        words = hash_words(*text_buffer(batch.column("text")))
        short = (words.hashes >> np.uint64(32)).astype(np.uint32)
        items, found = [], []
        for first, wanted in zip(words.first[:-1].tolist(), batch.column("wanted").to_pylist(), strict=True):
            for p in wanted:
                start, windows = divmod(p["place"], BITS)
                items.append(p["item"])
                found.append(short[first + start : first + start + windows + WINDOW - 1].tobytes())
        yield pa.record_batch([pa.array(items, pa.int64()), pa.array(found, pa.binary())], names=["item", "words"])


class SuffixAutomaton:
    """All substrings of the sequences added, with how often each occurs."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, length: int, moves: dict[int, int], link: int, count: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.count.append(count)
        return len(self.next) - 1

    def add(self, sequence: list[int], times: int) -> None:
        """Add a sequence that stands for ``times`` equal ones."""
        moves, link, length = self.next, self.link, self.length
        last = 0
        for symbol in sequence:
            known = moves[last].get(symbol)
            if known is not None and length[known] == length[last] + 1:
                last = known
                self.count[last] += times
                continue
            new = None if known is not None else self._state(length[last] + 1, {}, 0, times)
            state = last
            while new is not None and state >= 0 and symbol not in moves[state]:
                moves[state][symbol] = new
                state = link[state]
            if state >= 0:
                other = moves[state][symbol]
                if length[other] != length[state] + 1:
                    copy = self._state(length[state] + 1, dict(moves[other]), link[other], 0)
                    link[other] = copy
                    while state >= 0 and moves[state].get(symbol) == other:
                        moves[state][symbol] = copy
                        state = link[state]
                    other = copy
                if new is None:
                    new = other
                    self.count[new] += times
                else:
                    link[new] = other
            last = new

    def finish(self) -> None:
        """Give each substring the occurrences of the longer ones it ends."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.count[self.link[state]] += self.count[state]

    def repeated(self, sequence: list[int], size: int) -> int:
        """Bit i is set if the ``size`` symbols from place i occur twice or more."""
        state, matched, found = 0, 0, 0
        for place, symbol in enumerate(sequence):
            state, matched = self.next[state][symbol], matched + 1
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if matched >= size and self.count[state] > 1:
                found |= 1 << (place - size + 1)
        return found


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages in order of their anchors to their repeated windows."""

    def shard(rows: list[dict]) -> list[tuple[bytes, int]]:
        automaton, texts = SuffixAutomaton(), [np.frombuffer(r["words"], np.uint32).tolist() for r in rows]
        for row, text in zip(rows, texts, strict=True):
            automaton.add(text, row["copies"])
        automaton.finish()
        return [(row["item"], automaton.repeated(text, WINDOW)) for row, text in zip(rows, texts, strict=True)]

    def table(found: list[tuple[bytes, int]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([p for p, _ in found], pa.int64()), pa.array([m for _, m in found], pa.int64())], names=["item", "repeated"])

    held: list[dict] = []
    for batch in batches:
        found: list[tuple[bytes, int]] = []
        for row in batch.to_pylist():
            if held and held[0]["anchor"] != row["anchor"]:
                found += shard(held)
                held = []
            held.append(row)
        yield table(found)
    if held:
        yield table(shard(held))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all windows of each passage."""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            data = row["words"]
            for k in range(len(data) // 4 - WINDOW + 1):
                rows.append((row["item"], 1 << k, row["copies"], xxhash.xxh3_128_digest(data[4 * k : 4 * (k + WINDOW)])))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["item", "bit", "copies", "window"])


def repeated_windows(documents: DataFrame) -> DataFrame:
    """Per text (``doc_id`` and ``text_hash``) with any: ``repeats``, a list of
    places and, as bits, the windows from there that occur elsewhere too."""
    anchors = saved(spread_small_input(documents).mapInArrow(_anchors, "doc_id BIGINT, text_hash BIGINT, anchor BIGINT, digest BIGINT, start INT, windows INT, again BOOLEAN"), "anchors")
    several = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    several = several.where("n > 1 OR again").select("anchor", (F.col("again") | (F.col("low") != F.col("high"))).alias("differ"))
    hits = saved(anchors.drop("again").join(several, "anchor"), "repeated-anchors")

    # Each different passage is read where it stands first.
    place = F.struct(*KEY, (F.col("start").cast("long") * BITS + F.col("windows")).alias("place"))
    distinct = hits.where("differ").groupBy(*PASSAGE).agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"))
    distinct = saved(distinct.withColumn("item", F.monotonically_increasing_id()), "different-passages")
    wanted = distinct.groupBy("first.doc_id", "first.text_hash").agg(F.collect_list(F.struct("item", "first.place")).alias("wanted"))
    chosen = join_measured(documents, saved(wanted, "wanted-passages"), KEY)
    words = saved(chosen.mapInArrow(_passages, "item BIGINT, words BINARY").dropDuplicates(["item"]), "passages")

    sizes = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"))
    compared = saved(distinct.select("anchor", "item", "copies").join(sizes, "anchor").join(words, "item"), "compared-passages")
    shards = compared.where(F.col("different") <= SHARD_PASSAGES).repartition("anchor").sortWithinPartitions("anchor")
    matched = shards.select("anchor", "item", "words", "copies").mapInArrow(_matched, "item BIGINT, repeated BIGINT")
    windows = compared.where(F.col("different") > SHARD_PASSAGES).select("item", "words", "copies")
    windows = saved(windows.mapInArrow(_windows, "item BIGINT, bit BIGINT, copies BIGINT, window BINARY"), "windows")
    twice = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    counted = windows.join(twice, "window").groupBy("item").agg(F.bit_or("bit").alias("repeated"))
    found = matched.union(counted).where("repeated != 0").join(distinct.select("item", *PASSAGE), "item").select(*PASSAGE, "repeated")

    whole = hits.where("NOT differ").select(*KEY, "start", F.expr("shiftleft(1L, windows) - 1").alias("repeated"))
    partly = join_measured(hits.where("differ").select(*KEY, "start", *PASSAGE), saved(found, "repeats"), PASSAGE).select(*KEY, "start", "repeated")
    rows = whole.union(partly).select(*KEY, (F.col("start").cast("long") * BITS + F.col("repeated")).alias("repeat"))
    return saved(rows.groupBy(*KEY).agg(F.collect_set("repeat").alias("repeats")), "text-repeats")


def _cut(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts, totals, removed = [], [], []
        for text, repeats in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("repeats").to_pylist(), strict=True):
            words = (text or b"").split()
            totals.append(len(words))
            if repeats:
                edge = np.zeros(len(words) + WINDOW + SPAN, np.int32)
                for repeat in repeats:
                    start, bits = divmod(repeat, BITS)
                    starts = start + np.flatnonzero(bits >> np.arange(SPAN) & 1)
                    edge[starts] += 1
                    edge[starts + WINDOW] -= 1
                words = [word for word, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        made = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        others = batch.column("others")
        made |= {field.name: column for field, column in zip(others.type, others.flatten(), strict=True)}
        yield pa.record_batch([made[n] for n in names], names=names)


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents with ``text`` reduced to the words kept, joined by single
    spaces, and with ``n_words`` and ``n_removed`` added.

    A word goes if it lies in a window of 35 words that also starts at another
    place, in the same text or any other; all occurrences go.  Words are compared
    byte by byte.  Texts under 35 words lose nothing; NULL becomes empty.  Rows
    are told apart by id and text, so repeated rows are copies of one another.
    Columns named like the new ones are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in ("n_words", "n_removed")]
    # The caller's other columns travel in one, so that no name can clash.
    others = F.struct(*[documents[f"`{c}`"] for c in kept if c.lower() != "text"]).alias("others")
    keyed = documents.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text", others)
    rows = join_measured(keyed, repeated_windows(keyed.drop("others")), KEY, "left")
    names = ["text" if c.lower() == "text" else c for c in kept] + ["n_words", "n_removed"]
    schema = documents.select(*[documents[f"`{c}`"].alias(n) for c, n in zip(kept, names)], F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return rows.select("text", "others", "repeats").mapInArrow(partial(_cut, names=names), schema)
