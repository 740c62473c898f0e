"""Byte-level BPE from a rank file, encoded and decoded without its library.

A text is split by the vocabulary's pattern.  Each part is first looked up
whole in a minimal perfect hash of the vocabulary, which holds every token in
one array without gaps.  Parts that are no token are merged from bytes: a heap
gives the pair of lowest rank, and links join it to its neighbours.  Parts seen
before come from memory.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from stationlake.llm.words import pieces
from stationlake.session import spread_small_input

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 700_000


def read_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> list[bytes]:
    """The tokens of a rank file; a token's place is its id."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


class PerfectHash:
    """Maps n distinct keys to the places 0 to n - 1, and any other to none.

    Keys share a bucket by one half of their hash; each bucket has a shift that
    sends all its keys to free places.  A bucket of one key names its place.
    """

    def __init__(self, keys: list[bytes]):
        size = len(keys)
        self.shifts = [0] * (size // 3 + 1)
        buckets: dict[int, list[tuple[int, int]]] = {}
        for number, key in enumerate(keys):
            value = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(value % len(self.shifts), []).append((value >> 20, number))
        self.places: list[tuple[bytes, int] | None] = [None] * size
        for bucket in sorted(buckets, key=lambda b: -len(buckets[b])):
            own = buckets[bucket]
            if len(own) == 1:
                break
            shift = 1
            while len(free := {(value * shift >> 13) % size for value, _ in own}) < len(own) or any(self.places[p] for p in free):
                shift += 1
            self.shifts[bucket] = shift
            for value, number in own:
                self.places[(value * shift >> 13) % size] = (keys[number], number)
        rest = iter([place for place, held in enumerate(self.places) if held is None])
        for bucket, own in buckets.items():
            if len(own) == 1:
                self.shifts[bucket] = -next(rest) - 1
                self.places[-self.shifts[bucket] - 1] = (keys[own[0][1]], own[0][1])

    def get(self, key: bytes) -> int | None:
        value = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[value % len(self.shifts)]
        held = self.places[-shift - 1 if shift < 0 else ((value >> 20) * shift >> 13) % len(self.places)]
        return held[1] if held[0] == key else None


class ByteBpe(dict):
    """Encodes and decodes; as a dict it holds the ids of the parts seen."""

    _made: dict[int, ByteBpe] = {}

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self.tokens, self.whole, self.split = tokens, PerfectHash(tokens), regex.compile(PATTERN).findall
        self.ranks = {token: rank for rank, token in enumerate(tokens)}

    @classmethod
    def of(cls, tokens: list[bytes]) -> ByteBpe:
        """The encoder of this Python process for a vocabulary."""
        key = xxhash.xxh3_64_intdigest(b"\0".join(tokens))
        if key not in cls._made:
            cls._made[key] = cls(tokens)
        return cls._made[key]

    def __missing__(self, part: str) -> bytes:
        data = part.encode()
        rank = self.whole.get(data)
        ids = np.array([rank] if rank is not None else self.merge(data), "<u4").tobytes()
        self[part] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Join neighbours of the lowest rank, the leftmost first, while any can be."""
        size, ranks = len(data), self.ranks
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(data[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, left, end = heappop(heap)
            right = after[left]
            if right < 0 or right >= size or after[right] != end:
                continue  # one of the two has been joined to another since
            after[left], after[right] = end, -1
            if end < size:
                before[end] = left
                stop = after[end]
                if (rank := ranks.get(data[left:stop])) is not None:
                    heappush(heap, (rank, left, stop))
            start = before[left]
            if start >= 0 and (rank := ranks.get(data[start:end])) is not None:
                heappush(heap, (rank, start, end))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[data[at : after[at]]])
            at = after[at]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``doc_id``, ``ids`` of the whole text and ``decoded``, the bytes that the
    ids stand for.  NULL and empty texts have no ids; repeated rows and NULL
    ids are kept; other columns are not read."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(tokens)
        for batch in pieces(batches):
            if len(bpe) > REMEMBERED:
                bpe.clear()
            ids = [bpe.encode(text or "") for text in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "ids", "decoded"])

    return spread_small_input(documents.select("doc_id", "text")).mapInArrow(encode, "doc_id BIGINT, ids BINARY, decoded BINARY")
