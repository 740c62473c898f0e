"""Spelling variants: words of a corpus that differ in one letter, by a bit-sliced index.

For every position and letter the index has a bitset of the words with that
letter there.  A word runs along its letters and keeps three sets at once, a
word of 64 others in each step: those that match so far, those with one letter
replaced, and those with one letter more, which match at the next position.

Two words with one difference share their first half or their last half, so the
vocabulary is dealt by halves and each index holds only words that may match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storage import join_measured, saved
from stationlake.llm.words import pieces
from stationlake.session import spread_small_input

LEAST_LETTERS, LEAST_COUNT = 5, 3
GROUP = 1 << 15  # words of all lengths whose halves are dealt to one place, about
CROWD = 1 << 15  # words with the same half, beyond which several tasks look for them
COUNTED = 300_000  # words that a task counts before it hands them on
BLOCK = 1 << 17  # 64-bit parts of the sets that are worked on at once

#: Latin-1 bytes: capital ASCII letters become small, other letters stay, the rest is blank.
RUN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def runs(text: str) -> list[bytes]:
    """The runs of letters up to U+00FF in a text, as Latin-1, A to Z as small letters."""
    return text.encode("latin-1", "replace").translate(RUN).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and how often each occurs, in parts."""
    counts: Counter[bytes] = Counter()

    def part() -> pa.RecordBatch:
        own = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= LEAST_LETTERS]
        counts.clear()
        return pa.record_batch([pa.array([w for w, _ in own], pa.string()), pa.array([n for _, n in own], pa.int64())], names=["word", "n"])

    for batch in pieces(batches):
        counts.update(runs(" ".join(text for text in batch.column("text").to_pylist() if text)))
        if len(counts) > COUNTED:
            yield part()
    yield part()


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words with five
    letters and three occurrences or more.  NULL texts have no words."""
    parts = spread_small_input(documents.select("text")).mapInArrow(_counted, "word STRING, n BIGINT")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(f"n >= {LEAST_COUNT}")


def bit_index(letters: np.ndarray, size: int) -> np.ndarray:
    """A bitset of the rows for each column and letter (0 to ``size`` - 1)."""
    rows, columns = letters.shape
    index = np.zeros((columns, size, -(-rows // 64) * 8), np.uint8)
    for place in range(columns):
        index[place, :, : -(-rows // 8)] = np.packbits(letters[:, place] == np.arange(size)[:, None], axis=1, bitorder="little")
    return index.view(np.uint64)


def one_apart(letters: np.ndarray, long: np.ndarray, asked: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an ``asked`` row and another row that is one replaced or one more letter apart.

    All rows have as many letters as there are columns but one, or, where
    ``long``, one letter more; the asked ones are not ``long``.
    """
    index = bit_index(letters, size)
    shorter, longer = bit_index(long[:, None], 2)[0]
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = max(1, BLOCK // len(longer))
    for begin in range(0, len(asked), step):
        block = asked[begin : begin + step]
        same = np.full((len(block), len(longer)), ~np.uint64(0))
        replaced, inserted = np.zeros_like(same), np.zeros_like(same)
        for place in range(letters.shape[1] - 1):
            letter = letters[block, place]
            here = index[place][letter]
            replaced = (replaced & here) | (same & ~here)
            inserted = (inserted | same) & index[place + 1][letter]
            same &= here
        near = (replaced & shorter) | ((inserted | same) & longer)
        row, part = np.nonzero(near)
        which, bit = np.nonzero(np.unpackbits(near[row, part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left.append(block[row[which]])
        right.append(part[which] * 64 + bit)
    return np.concatenate(left), np.concatenate(right)


def _near(members: pa.Table) -> pa.Table:
    """For the words of one place: how many near words with the same half each
    has, and the most frequent of them.  Pairs that share both halves count
    where they share the first."""
    words = np.array(members.column("word").to_pylist())
    base, key, n = members.column("base")[0].as_py(), members.column("key").to_numpy(), members.column("n").to_numpy()
    last, asks = members.column("last").to_numpy(), members.column("asks").to_numpy()
    codes = words.view(np.uint32).reshape(len(words), -1)
    if codes.shape[1] == base:  # no word has one letter more
        codes = np.concatenate([codes, np.zeros((len(words), 1), np.uint32)], axis=1)
    used, letters = np.unique(codes, return_inverse=True)
    letters, long = letters.reshape(codes.shape), codes[:, base] > 0
    a, b = one_apart(letters, long, np.flatnonzero(asks & ~long), len(used))
    half = base // 2
    mine = key[a] == key[b]
    a, b = a[mine], b[mine]
    mine = ~last[a] | (letters[a, :half] != letters[b, :half]).any(axis=1)
    a, b = a[mine], b[mine]
    # Words of equal length find each other; longer ones are only found.
    a, b = np.concatenate([a, b[long[b]]]), np.concatenate([b, a[long[b]]])
    order = np.lexsort((words, -n))
    rank, best = np.empty(len(words), np.int64), np.full(len(words), len(words))
    rank[order] = np.arange(len(words))
    np.minimum.at(best, a, rank[b])
    counts = np.bincount(a, minlength=len(words))
    own = np.flatnonzero(counts)
    chosen = order[best[own]]
    return pa.table({"word": words[own], "n_near": counts[own], "near_n": n[chosen], "near": words[chosen]}, schema=pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())]))


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word (``near_n``, ``near``;
    of equal ones the first in code-point order) of all words that have any.

    ``counts`` has each ``word`` once, with its ``n``.
    """
    def half(base: str) -> list[str]:
        return [f"struct({base} AS base, false AS last, left(word, {base} div 2) AS part)", f"struct({base} AS base, true AS last, right(word, {base} - {base} div 2) AS part)"]

    rows = counts.withColumn("letters", F.char_length("word"))
    rows = rows.select("word", "n", "letters", F.explode(F.expr(f"array({', '.join(half('letters') + half('(letters - 1)'))})")).alias("half"))
    rows = rows.select("word", "n", "letters", "half.base", "half.last", F.xxhash64("half.base", "half.last", "half.part").alias("key"))
    several = rows.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("letters") == F.col("base")).alias("short")).where("members > 1 AND short > 0")
    members = saved(rows.join(several, "key"), "word-halves")
    places = max(1, members.count() // GROUP)
    tasks = F.ceil(F.col("members") / CROWD).cast("int")
    members = members.withColumn("tasks", tasks).withColumn("task", F.explode(F.expr("sequence(0, tasks - 1)")))
    members = members.withColumn("asks", F.expr("pmod(xxhash64(word), tasks) = task"))
    # A crowded half has places of its own.
    members = members.withColumn("place", F.expr(f"if(tasks = 1, pmod(key, {places}), key)")).withColumn("crowd", F.expr("tasks > 1"))
    found = members.groupBy("base", "crowd", "place", "task").applyInArrow(_near, "word STRING, n_near BIGINT, near_n BIGINT, near STRING")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return near.select("word", "n_near", (-F.col("best.order")).alias("near_n"), F.col("best.near").alias("near"))


def followed(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, where the links from ``word`` to ``form`` end.
    Each turn doubles the distance; links must not form a circle."""
    reached = saved(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = join_measured(reached, further, "root", "left")
        moved = saved(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of each word in ``counts`` (``word``, ``n``).

    Near words differ by exactly one inserted, deleted or replaced letter; there
    are ``n_near`` of them.  The most frequent one is the word's ``form`` if it is
    at least twice as frequent, else ``form`` and ``form_n`` are NULL.  ``root`` is
    where forms lead to, or the word itself.  Rows that repeat a word are added
    up; NULL and empty words are left out; other columns are not read.
    """
    words = saved(counts.where("word != ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    found = saved(join_measured(words, saved(near_words(words), "near-words"), "word", "left"), "words-with-near")
    taken = F.col("near_n") >= 2 * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(taken, F.col("near")).alias("form"), F.when(taken, F.col("near_n")).alias("form_n"))
    roots = followed(found.where("form IS NOT NULL"))
    return join_measured(found, roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
