"""Packing token sequences of a fixed capacity with as few left open as possible.

Only the histogram of piece lengths is solved for, which has at most as many
rows as the capacity, whatever the corpus.  A linear program over
configurations (which length classes share a sequence) is solved by
multiplicative weights: each round a knapsack dynamic program finds the
configuration worth most at the current weights.  The program's solution is
rounded down, its places are given to actual lengths, and what is left goes
where it fits best.  Spark then looks up each piece's place by its length and
its rank among pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import saved
from stationlake.llm.token_ids import ID, WordTokenizer
from stationlake.llm.words import pieces
from stationlake.session import spread_small_input

CAPACITY = 4096
CLASSES = 256  # length classes of the linear program
STEP = 0.1  # share of a class that one round may cover
ROUNDS = 4000

Bins = tuple[int, tuple[int, ...]]  # so many sequences, each with pieces of these lengths


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids, ``end_id`` last, in pieces of at most ``capacity``.

    Gives ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian 32-bit integers).  NULL and empty texts have the end id
    alone; repeated rows and NULL ids are kept; other columns are not read.
    """
    end, width = np.array([end_id], ID).tobytes(), capacity * ID.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.of(tokenizer)
        for batch in pieces(batches):
            rows = []
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), words.ids(batch.column("text").cast(pa.binary()).to_pylist()), strict=True):
                own += end
                for piece, at in enumerate(range(0, len(own), width)):
                    ids = np.frombuffer(own[at : at + width], ID).astype("<u4")
                    rows.append((doc_id, piece, at // ID.itemsize, len(ids), ids.tobytes()))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["doc_id", "piece", "start", "length", "ids"])

    rows = spread_small_input(documents.select("doc_id", "text"))
    return rows.mapInArrow(cut, "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY")


def best_configuration(values: np.ndarray) -> np.ndarray:
    """How many of each class (size i + 1 of ``len(values)``) to put together for
    the largest total value; a knapsack with repetition."""
    size = len(values)
    best, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        worth = best[room - 1 :: -1][:room] + values[:room]
        last[room] = worth.argmax()
        best[room] = worth[last[room]]
    chosen, room = np.zeros(size, np.int64), size
    while room > 0:
        chosen[last[room]] += 1
        room -= last[room] + 1
    return chosen


def solve_configurations(demand: np.ndarray) -> list[tuple[float, np.ndarray]]:
    """A fractional solution of the covering program: sequences per configuration."""
    covered, needed = np.zeros(len(demand)), np.maximum(demand, 1)
    found: dict[bytes, float] = defaultdict(float)
    for _ in range(ROUNDS):
        open_ = (demand > 0) & (covered < 1)
        if not open_.any():
            break
        weights = np.where(open_, np.exp(-covered / STEP), 0)
        chosen = best_configuration(weights / needed) * open_
        used = chosen > 0
        amount = (STEP * needed[used] / chosen[used]).min()
        covered += amount * chosen / needed
        found[chosen.tobytes()] += amount
    return [(amount, np.frombuffer(key, np.int64)) for key, amount in found.items()]


def best_fit(counts: dict[int, int], bins: list[Bins], capacity: int) -> list[Bins]:
    """Put the longest pieces first into the fullest sequences that have room,
    handling equal pieces and equal sequences together."""
    free: dict[int, list[Bins]] = defaultdict(list)
    for many, lengths in bins:
        free[capacity - sum(lengths)].append((many, lengths))
    rooms = sorted(free)
    done: list[Bins] = []

    def opened(room: int, group: Bins) -> None:
        if room == 0:
            done.append(group)
            return
        if not free.get(room):
            insort(rooms, room)
            free[room] = []
        free[room].append(group)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                each = capacity // length
                if left >= each:
                    opened(capacity - each * length, (left // each, (length,) * each))
                if left % each:
                    opened(capacity - left % each * length, (1, (length,) * (left % each)))
                break
            room = rooms[k]
            many, lengths = free[room].pop()
            if not free[room]:
                rooms.pop(k)
                del free[room]
            taken = min(left, many)
            if many > taken:
                opened(room, (many - taken, lengths))
            opened(room - length, (taken, (*lengths, length)))
            left -= taken
    return done + [group for groups in free.values() for group in groups]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Bins]:
    """Which lengths share a sequence, and how many sequences are made so."""
    grid = -(-capacity // CLASSES)
    left, demand = dict(histogram), np.zeros(capacity // grid, np.int64)
    by_class: dict[int, list[int]] = defaultdict(list)
    for length in sorted(histogram):
        size = -(-length // grid)
        if length > capacity // 32 and size <= len(demand):  # short ones are kept to fill gaps
            by_class[size - 1].append(length)
            demand[size - 1] += histogram[length]
    bins: list[Bins] = []
    for amount, chosen in solve_configurations(demand):
        places = [k for k in np.flatnonzero(chosen).tolist() for _ in range(chosen[k])]
        many = int(amount)
        while many:
            lengths: list[int] = []
            for k in places:
                while by_class[k] and not left[by_class[k][-1]]:
                    by_class[k].pop()
                lengths += by_class[k][-1:]
            used = {x: lengths.count(x) for x in set(lengths)}
            now = min([many, *(left[x] // n for x, n in used.items())])
            if not now or len(lengths) < len(places):
                break  # what is left of a class goes in by best fit
            for x, n in used.items():
                left[x] -= now * n
            bins.append((now, tuple(lengths)))
            many -= now
    filled = best_fit({k: n for k, n in left.items() if n}, bins, capacity)
    plain = best_fit(histogram, [], capacity)
    return min(filled, plain, key=lambda groups: sum(many for many, _ in groups))


def pack(rows: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces no longer than ``capacity``.

    Sequences are numbered from 0 and filled without gaps.  Rows are told apart
    by place alone, so repeated rows each get their own; columns of the new
    names are replaced; an empty table stays empty.
    """
    spark = rows.sparkSession
    kept = saved(rows.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    histogram = {r[0]: r[1] for r in kept.groupBy(length).count().collect()}  # a row per length
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    plan, taken, first = [], defaultdict(int), 0
    for many, lengths in plan_sequences(histogram, capacity):
        offset = 0
        for own in lengths:
            plan.append((own, taken[own], taken[own] + many, first - taken[own], offset))
            taken[own] += many
            offset += own
        first += many
    columns = pa.table(dict(zip(("_length", "_from", "_to", "_shift", "offset"), [pa.array(c, pa.int64()) for c in zip(*plan, strict=True)] or [pa.array([], pa.int64())] * 5, strict=True)))
    places = spark.createDataFrame(columns)

    def earlier(*keys: str) -> Column:
        return F.coalesce(F.sum("_count").over(Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parted = kept.withColumn("_part", F.shiftright("_row", 33)).withColumn("_length", F.col(length))
    counts = parted.groupBy("_part", "_length").agg(F.count(F.lit(1)).alias("_count"))
    before = counts.select("_part", "_length", earlier("_length").alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part", "_length").orderBy("_row")) - 1
    ranked = parted.select("_row", "_part", "_length", place.alias("_place")).join(before, ["_part", "_length"])
    ranked = ranked.select("_row", "_length", (F.col("_before") + F.col("_place")).alias("_rank"))
    within = (ranked["_length"] == places["_length"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    placed = ranked.join(F.broadcast(places), within).select("_row", (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset")
    return kept.join(placed, "_row").drop("_row")
