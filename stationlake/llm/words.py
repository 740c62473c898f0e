"""Words of whole Arrow text columns, hashed without creating Python strings.

Words are runs of bytes other than space and the control characters 9 to 13,
the same as ``bytes.split()`` gives.  A batch is cut into pieces of bounded
size first, so memory does not follow the batch; one long text stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one for each word of all texts
    first: np.ndarray  # words before each text, and at last the number of all


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``size`` bytes of text, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(lengths, dtype=np.int64), 0
        while begin < batch.num_rows:
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset of each; NULL is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    found = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and len(at) else np.zeros(0, np.uint8)
    return found, at - at[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; at least ``count`` of them."""
    return _powers(base, 1 << max(10, int(count - 1).bit_length()))


def runs_hashed(values: np.ndarray, starts: np.ndarray, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of each run of ``values`` that begins at ``starts`` (rising,
    from 0) and ends where the next begins; zeros at a run's end do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    return mixed(np.add.reduceat(values * powers(base, int(lengths.max()))[place], starts))


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash every word; ``offsets`` says where in ``data`` each text begins."""
    blank = BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = ~blank[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first)
    values = np.where(blank, 0, data.astype(np.uint64) + np.uint64(1))[starts[0] :]
    return Words(runs_hashed(values, starts - starts[0]), first)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words, by the place of the first.
    Those that cross from one text into the next are for the caller to skip."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + count]
    return mixed(out)
