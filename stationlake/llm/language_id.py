"""The language of a text, from the average of its subwords' embeddings.

Subwords are three and four bytes in a row, small letters with a blank for all
that is no letter, numbered by hash.  A linear softmax over their average says
how likely each language is.  Embeddings and softmax are trained together by
stochastic gradient descent.  Texts kept from training set the softmax's
temperature, so that scores are the share of right answers, and the score below
which an answer is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storage import saved
from stationlake.llm.words import pieces, text_buffer
from stationlake.session import spread_small_input

#: Labelled documents that a model is fitted on at most, about as many of each language.
SAMPLE_DOCUMENTS = 4000
UNKNOWN = "und"  # the answer for texts without letters
SIZES = (3, 4)  # bytes of a subword
SUBWORDS = 1 << 15
DIMENSIONS = 12
ROUNDS, BATCH, RATE = 12, 32, 0.3
#: Share of right answers that those above the rejection score must have.
TRUSTED = 0.99
STEP = 1 << 17  # bytes that are looked up at once

SMALL = np.arange(256, dtype=np.uint8)
SMALL[ord("A") : ord("Z") + 1] += 32
SMALL[[b for b in range(128) if not chr(b).isalpha()]] = 32


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Numbers of the subwords that begin at each byte, in steps of bounded size:
    the texts concerned, where each begins in the step, and the numbers.
    ``SUBWORDS`` stands for none, where a text ends."""
    for begin in range(0, len(data), STEP):
        size = min(STEP, len(data) - begin)
        part = SMALL[data[begin : begin + size + max(SIZES)]].astype(np.uint32)
        texts = slice(int(np.searchsorted(offsets, begin, "right")) - 1, int(np.searchsorted(offsets, begin + size, "left")))
        starts = np.maximum(offsets[texts], begin) - begin
        for length in SIZES:
            count = max(0, min(size, len(part) - length + 1))
            value = np.full(count, length, np.uint32)
            for k in range(length):
                value = (value + part[k : k + count]) * np.uint32(0x9E3779B1)
                value ^= value >> np.uint32(15)
            numbers = np.full(size, SUBWORDS, np.uint32)
            numbers[:count] = value % np.uint32(SUBWORDS)
            for k in range(1, length):
                late = offsets[1:] - begin - k
                numbers[late[(late >= 0) & (late < size)]] = SUBWORDS
            yield texts, starts, numbers


class LanguageModel(NamedTuple):
    languages: list[str]
    embeddings: np.ndarray  # a row for each subword, and one of zeros for none
    weights: np.ndarray  # a column for each language
    temperature: float
    rejected: float  # answers with a lower score are not to be trusted

    def chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How likely each language is, a row for each text."""
        total = np.zeros((len(offsets) - 1, self.embeddings.shape[1]))
        for texts, starts, numbers in subwords(data, offsets):
            total[texts] += np.add.reduceat(self.embeddings[numbers], starts)
        return softmax(averaged(total) @ self.weights / self.temperature)


def averaged(total: np.ndarray) -> np.ndarray:
    """Sums with the number of their parts in the last column, as averages."""
    return total / np.maximum(total[:, -1:], 1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(shares: list[tuple[np.ndarray, np.ndarray]], languages: list[str]) -> LanguageModel:
    """Learn from texts, each as the numbers of its subwords and their shares."""
    names = sorted(set(languages))
    found = np.searchsorted(names, languages) if names else np.zeros(0, int)
    draw = np.random.default_rng(7)
    table = np.concatenate([draw.normal(0, 0.1, (SUBWORDS, DIMENSIONS)), np.ones((SUBWORDS, 1))], axis=1).astype(np.float32)
    weights = np.zeros((DIMENSIONS + 1, len(names)), np.float32)
    if len(names) < 2:  # one language, or none, to choose from
        return LanguageModel(names, np.append(table, np.zeros((1, DIMENSIONS + 1), np.float32), axis=0), weights, 1.0, 0.0)

    def rows(texts: np.ndarray) -> np.ndarray:
        out = np.zeros((len(texts), SUBWORDS), np.float32)
        for row, k in zip(out, texts.tolist(), strict=True):
            row[shares[k][0]] = shares[k][1]
        return out

    order = draw.permutation(len(shares))
    kept, learned = order[: len(order) // 5], order[len(order) // 5 :]
    seen = [np.full(table.shape, 1e-8, np.float32), np.full(weights.shape, 1e-8, np.float32)]
    for _ in range(ROUNDS):
        for batch in np.array_split(draw.permutation(learned), -(-len(learned) // BATCH)):
            share = rows(batch)
            middle = share @ table
            error = (np.eye(len(names), dtype=np.float32)[found[batch]] - softmax(middle @ weights)) / len(batch)
            slopes = share.T @ (error @ weights.T), middle.T @ error
            for values, slope, squares in zip((table, weights), slopes, seen, strict=True):
                squares += slope**2
                values += RATE * slope / np.sqrt(squares)
            table[:, -1] = 1  # the constant part of each average
    scores = np.concatenate([rows(part) @ table @ weights for part in np.array_split(kept, -(-len(kept) // BATCH))]) if len(kept) else np.zeros((0, len(names)))
    temperature, rejected = calibrated(scores, found[kept])
    return LanguageModel(names, np.append(table, np.zeros((1, DIMENSIONS + 1), np.float32), axis=0), weights, temperature, rejected)


def calibrated(scores: np.ndarray, right: np.ndarray) -> tuple[float, float]:
    """The temperature that makes ``right`` likeliest, and the lowest score above
    which enough answers are right (1 if there is none)."""
    if not len(right):
        return 1.0, 0.0
    places = np.arange(len(right))
    choices = np.geomspace(0.1, 20, 60)
    temperature = float(min(choices, key=lambda t: -np.log(softmax(scores / t)[places, right] + 1e-12).sum()))
    chances = softmax(scores / temperature)
    order = np.argsort(-chances.max(axis=1), kind="stable")
    share = np.cumsum(chances.argmax(axis=1)[order] == right[order]) / (places + 1)
    enough = np.flatnonzero(share >= TRUSTED)
    return temperature, float(chances.max(axis=1)[order[enough[-1]]]) if len(enough) else 1.0


def _padded(documents: DataFrame, *columns: str) -> DataFrame:
    """The texts with a blank before and after them, so that words at both ends count as words."""
    return documents.select(*columns, F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" ")).alias("text"))


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The subwords of each text and their shares, however long it is."""
    for batch in batches:
        for k in range(batch.num_rows):
            counts = np.zeros(SUBWORDS + 1, np.int64)
            for _, _, numbers in subwords(*text_buffer(batch.column("text").slice(k, 1))):
                counts += np.bincount(numbers, minlength=SUBWORDS + 1)
            used = np.flatnonzero(counts[:-1])
            share = (counts[used] / max(1, counts[:-1].sum())).astype(np.float32)
            yield pa.record_batch([batch.column("lang").slice(k, 1), pa.array([used.astype("<u2").tobytes()]), pa.array([share.tobytes()])], names=["lang", "subwords", "shares"])


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Fit on at most ``SAMPLE_DOCUMENTS`` documents with a ``lang`` and a text with letters."""
    known = documents.where("lang IS NOT NULL AND doc_id IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
    counts = saved(known.groupBy("lang").agg(F.count(F.lit(1)).alias("many")), "languages")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("many")  # rises alike in each language
    chosen = known.select("doc_id", "lang").join(counts, "lang").orderBy(place, "doc_id").limit(SAMPLE_DOCUMENTS)
    chosen = saved(chosen.select("doc_id").distinct(), "language-sample")
    rows = _padded(known.join(F.broadcast(chosen), "doc_id"), "lang").mapInArrow(_shares, "lang STRING, subwords BINARY, shares BINARY")
    found = sorted(rows.limit(SAMPLE_DOCUMENTS).collect())
    return fit([(np.frombuffer(r["subwords"], "<u2"), np.frombuffer(r["shares"], np.float32)) for r in found], [r["lang"] for r in found])


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``trusted`` of each document row,
    from its whole text alone.

    ``lang_pred`` is the likeliest language of the model and ``score`` how likely
    it is; it is ``trusted`` unless the score is below the model's rejection
    score.  Texts that are NULL or have no letter are ``und``, with a score of 0.
    Repeated rows and NULL ids are kept; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 2 MB for any input

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = pa.array([*own.languages, UNKNOWN], pa.string())
        for batch in pieces(batches):
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool) & bool(own.languages)
            chances = own.chances(*text_buffer(batch.column("text"))) if own.languages else np.zeros((len(lettered), 1))
            best = np.where(lettered, chances.argmax(axis=1), len(own.languages))
            score = np.where(lettered, chances.max(axis=1), 0.0)
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), names.take(pa.array(best)), pa.array(score), pa.array(lettered & (score >= own.rejected))], names=["doc_id", "lang_pred", "score", "trusted"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = _padded(spread_small_input(documents.select("doc_id", "text")).select("doc_id", "text", lettered), "doc_id", "lettered")
    return rows.mapInArrow(identify, "doc_id BIGINT, lang_pred STRING, score DOUBLE, trusted BOOLEAN")
