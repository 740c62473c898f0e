"""Fingerprints of texts that survive insertions: sets of content-defined chunks.

A gear hash of the last 16 bytes ends a chunk where its top bits are zero, so
boundaries move along with the text.  They are normalised: up to the usual
length a boundary needs more zero bits, after it fewer.  A fingerprint lists a
text's distinct chunks, each with a digest and its length in bytes, as hex.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stationlake.llm.words import mixed, runs_hashed, text_buffer

LEAST, USUAL, MOST = 16, 32, 128
STRICT_BITS, LOOSE_BITS = 6, 4
GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
CHUNK_BYTES = 5  # four of the digest, one of the length
PIECE_ROWS = 500


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte the hash of the 16 bytes that end there: the sum of their
    gears, each doubled once for every byte after it."""
    out = GEAR[data]
    for span in (1, 2, 4, 8):
        out[span:] += out[:-span] << span
    return out


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts begin; all texts are cut side by side."""
    hashes = gear_hashes(data)
    end = np.array([len(data) + MOST])
    strict = np.append(np.flatnonzero(hashes < 1 << 16 - STRICT_BITS) + 1, end)
    loose = np.append(np.flatnonzero(hashes < 1 << 16 - LOOSE_BITS) + 1, end)
    at, stop, found = offsets[:-1], offsets[1:], []
    while True:
        going = at < stop
        at, stop = at[going], stop[going]
        if not len(at):
            return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
        found.append(at)
        cut = strict[np.searchsorted(strict, at + LEAST)]
        late = cut > at + USUAL
        cut[late] = np.minimum(loose[np.searchsorted(loose, at[late] + USUAL)], at[late] + MOST)
        at = cut


def chunk_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct chunks of each text in rising order; a chunk is one number,
    its 32-bit digest followed by its length in 8 bits."""
    data, offsets = text_buffer(texts)
    starts = chunk_starts(data, offsets)
    digests = runs_hashed(data.astype(np.uint64) + np.uint64(1), starts) >> np.uint64(32)
    chunks = digests << np.uint64(8) | np.diff(starts, append=len(data)).astype(np.uint64)
    first = np.searchsorted(starts, offsets)
    return [np.unique(chunks[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def written(chunks: np.ndarray) -> str:
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, -CHUNK_BYTES:].tobytes().hex()


def read(text: str | None) -> np.ndarray:
    data = np.frombuffer(bytes.fromhex(text or ""), np.uint8).reshape(-1, CHUNK_BYTES)
    return np.pad(data, ((0, 0), (8 - CHUNK_BYTES, 0))).view(">u8")[:, 0].astype(np.uint64)


def share_within(inner: np.ndarray, outer: np.ndarray) -> float:
    """The share of the bytes in ``inner``'s chunks whose chunks ``outer`` has
    too.  Two empty sets contain each other."""
    if not len(inner) or not len(outer):
        return float(len(inner) == len(outer))
    lengths = (inner & np.uint64(255)).astype(np.int64)
    both = outer[np.minimum(np.searchsorted(outer, inner), len(outer) - 1)] == inner
    return float(lengths[both].sum() / lengths.sum())


def fingerprint(documents: DataFrame, columns: dict[str, str], compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace each text column in ``columns`` by its fingerprint, under the new
    name.  NULL and empty texts have the empty fingerprint, equal texts equal
    ones; all other columns and rows stay as they are.

    ``compared`` adds columns: each has the share of the first text column's
    chunks that the second one has too, as ``containment`` gives it.
    """
    compared = compared or {}
    made = {*columns, *columns.values(), *compared}
    others = [c for c in documents.columns if c not in made]

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, PIECE_ROWS):
                batch = whole.slice(begin, PIECE_ROWS)
                sets = {c: chunk_sets(batch.column(c)) for c in columns}
                prints = [pa.array(map(written, sets[c]), pa.string()) for c in columns]
                shares = [pa.array(map(share_within, sets[a], sets[b]), pa.float64()) for a, b in compared.values()]
                yield pa.record_batch([*[batch.column(c) for c in others], *prints, *shares], names=[*others, *columns.values(), *compared])

    kept = documents.select(*others, *columns)
    schema = kept.select(*others, *[F.lit("").alias(c) for c in columns.values()], *[F.lit(0.0).alias(c) for c in compared]).schema
    return kept.mapInArrow(replaced, schema)


@F.pandas_udf(DoubleType())
def containment(inner: pd.Series, outer: pd.Series) -> pd.Series:
    """How much of one stored fingerprint is in another, by bytes: 0 to 1.  NULL
    counts as empty, and two empty ones contain each other."""
    return pd.Series([share_within(read(a), read(b)) for a, b in zip(inner, outer, strict=True)], dtype=float)
