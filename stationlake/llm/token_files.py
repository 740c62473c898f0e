"""Token ids of a corpus as compressed files, in the order of document ids.

A row of the files is a page: whole documents of about ``PAGE_TOKENS`` ids,
with their ids and lengths, the page's frequency table and its coded blocks
(see ``rans``).  Pages are numbered by range and place, so any page can be read
alone, and the position of its first token follows from the sizes before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm import rans
from stationlake.llm.token_ids import ID, WordTokenizer
from stationlake.llm.words import pieces

PAGE_TOKENS = 8 << 20
PAGES = "range INT, page INT, tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, frequencies BINARY, blocks ARRAY<BINARY>"


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write its ids, ``end_id`` last, to ``path``.

    NULL and empty texts have the end id alone.  Rows with equal ids are all
    written, in any order; a NULL id comes first.  An empty table gives files
    without pages.  Only ``doc_id`` and ``text`` are read.
    """
    end = np.array([end_id], ID).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, page = [], [], 0
        words, part = WordTokenizer.of(tokenizer), TaskContext.get().partitionId()

        def closed() -> pa.RecordBatch:
            symbols = np.frombuffer(b"".join(texts), ID)
            table = rans.frequencies(symbols)
            row = {
                "range": part, "page": page, "tokens": len(symbols), "doc_ids": list(ids), "lengths": [len(t) // ID.itemsize for t in texts],
                "frequencies": rans.pack_table(table), "blocks": rans.encode(symbols, table),
            }
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.binary())]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))

        held = 0
        for batch in pieces(batches):
            found = words.ids(batch.column("text").cast(pa.binary()).to_pylist())
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), found, strict=True):
                ids.append(doc_id)
                texts.append(own + end)
                held += len(texts[-1]) // ID.itemsize
                if held >= PAGE_TOKENS:
                    yield closed()
                    ids, texts, page, held = [], [], page + 1, 0
        if ids:
            yield closed()

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, PAGES).write.parquet(path)


def read_token_files(pages: DataFrame) -> DataFrame:
    """Documents of the pages: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` (little-endian 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = rans.decode(row["blocks"], rans.unpack_table(row["frequencies"])).astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                for a in range(0, len(ends), 1000):
                    own = slice(a, a + 1000)
                    data = [ids[b:e].tobytes() for b, e in zip(begins[own], ends[own], strict=True)]
                    yield pa.record_batch(
                        [pa.array(row["doc_ids"][own], pa.int64()), pa.array(begins[own] + row["before"], pa.int64()), pa.array(data, pa.binary())],
                        names=["doc_id", "start", "ids"],
                    )

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = pages.groupBy("range").agg(F.sum("tokens").alias("_sum"))  # a row per task that wrote
    starts = ranges.select("range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_range_start"))
    within = Window.partitionBy("range").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        pages.select("range", "page", F.coalesce(F.sum("tokens").over(within), F.lit(0)).alias("_page_start"))
        .join(F.broadcast(starts), "range")
        .select("range", "page", (F.col("_range_start") + F.col("_page_start")).alias("before"))
    )
    return pages.join(places, ["range", "page"]).mapInArrow(decode, "doc_id BIGINT, start BIGINT, ids BINARY")
