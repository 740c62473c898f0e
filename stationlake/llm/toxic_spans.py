"""Toxic spans by a linear-chain conditional random field, and a score from them.

Each word is a token with the tag clean or toxic.  What a word's beginning,
end and whole say about its tag, and how tags follow one another, is learned
from labelled tokens.  Where only whole documents have labels, a token of a
toxic one is taken as toxic if it has a feature that hardly ever occurs in
clean ones.  The marginals of forward-backward give the spans, and the number
of toxic tokens they expect gives a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import punctuation
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.near_duplicates import shingles
from stationlake.llm.storage import saved
from stationlake.llm.words import hash_words, mixed, pieces, text_buffer
from stationlake.session import spread_small_input

#: Labelled documents that a model is fitted on at most, taken by hash of the id.
SAMPLE_DOCUMENTS = 2000
FEATURES = 1 << 21  # features are numbered by hash, so a model has a fixed size
SEGMENT = 64  # tokens of a training sequence
ROUNDS = 60
REMEMBERED = 250_000  # words whose log-odds a task keeps
THRESHOLD = 0.3
#: Log-odds of the toxic tag for a word of which nothing is known.
UNKNOWN = -8.0
LOWER = bytes(b" "[0] if chr(b) in punctuation else b + 32 if 65 <= b <= 90 else b for b in range(256))
TOKEN = regex.compile(rb"[^\x20\x09-\x0D]+")


def tokens(text: bytes | None) -> list[bytes]:
    """Words without ASCII punctuation and capitals."""
    return (text or b"").translate(LOWER).split()


def features(word: bytes) -> list[int]:
    """Beginnings of two to seven letters, ends of three and four, the whole word."""
    own = word.decode(errors="replace")
    size = len(own)
    parts = [f"^{own[:k]}" for k in range(2, min(7, size) + 1)] + [f"{own[-k:]}$" for k in (3, 4) if size > k] + [f"^{own}$"]
    return [crc32(part.encode()) % FEATURES for part in parts]


def marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The probability of the toxic tag at each token, all sequences side by side.

    ``scores`` are log-odds of the tokens, ``first`` the tokens before each
    sequence, ``moves`` the weights of tag pairs (from, to).  Only the ratio of
    the two tags is carried along, so long texts do not underflow.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, sizes = first[:-1][order], lengths[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), "right")
    odds, ((cc, ct), (tc, tt)) = np.exp(np.clip(scores, -30, 30)), moves
    forward, backward = np.empty(len(scores)), np.ones(len(scores))
    ratio = np.ones(0)
    for step, many in enumerate(active):
        at = begin[:many] + step
        ratio = odds[at] * ((ct + tt * ratio[:many]) / (cc + tc * ratio[:many]) if step else 1.0)
        forward[at] = ratio
    for step in range(len(active) - 2, -1, -1):
        at = begin[: active[step + 1]] + step
        later = odds[at + 1] * backward[at + 1]
        backward[at] = (tc + tt * later) / (cc + ct * later)
    both = forward * backward
    return both / (1 + both)


class Model(NamedTuple):
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    slope: float
    shift: float

    def emission(self, word: bytes) -> float:
        return self.bias + sum(map(self.weights.__getitem__, features(word)))


def originals(texts: list[list[bytes]]) -> np.ndarray:
    """Which texts are no copies, near ones included, of one before them: those
    that share none of three smallest shingles with it."""
    least = np.zeros((len(texts), 3), np.uint64)
    for k, text in enumerate(texts):
        found = shingles(hash_words(*text_buffer(pa.array([b" ".join(text)], pa.binary()))), 5).hashes
        if len(found):
            least[k] = [mixed(found + np.uint64(seed)).min() for seed in range(3)]
    kept = np.ones(len(texts), bool)
    for column in least.T:
        again = np.ones(len(texts), bool)
        again[np.unique(column, return_index=True)[1]] = False
        kept &= ~again
    return kept


def toxic_words(texts: list[np.ndarray], toxic: np.ndarray, feature: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which words count as toxic in toxic texts: those with a feature that is
    found there far more often than chance explains, and almost nowhere else."""
    seen = np.zeros((2, int(feature.max()) + 1), np.int32)
    ends = np.append(starts[1:], len(feature))
    for text, label in zip(texts, toxic.tolist(), strict=True):
        own = np.unique(text)
        if len(own):
            seen[label, np.unique(np.concatenate([feature[a:b] for a, b in zip(starts[own], ends[own], strict=True)]))] += 1
    every = seen.sum(axis=0)
    chance = np.log(1 + (every > 2).sum()) + 1
    marked = (seen[1] >= 0.95 * every) & (seen[1] * -np.log(toxic.mean()) > chance)
    return np.logical_or.reduceat(marked[feature], starts)


def fit(texts: list[list[bytes]], toxic: np.ndarray, tagged: list[np.ndarray] | None = None) -> Model:
    """Learn from texts whose tokens are ``tagged`` (1 toxic), or from labels of
    whole texts, where copies of a text are no further evidence.  Without both
    labels, or any word, every score is the share of toxic texts."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0) or not any(texts):
        return Model(np.zeros(FEATURES, np.float32), -30.0, np.ones((2, 2)), 0.0, np.log((share + 1e-9) / (1 - share + 1e-9)))
    words = {word: k for k, word in enumerate(dict.fromkeys(w for text in texts for w in text))}
    counts = np.fromiter((len(features(word)) for word in words), np.int64, len(words))
    feature = np.fromiter((f for word in words for f in features(word)), np.int32, counts.sum())
    used, feature = np.unique(feature, return_inverse=True)
    starts, spread = np.cumsum(counts) - counts, np.repeat(np.arange(len(words)), counts)
    sizes = np.array([len(text) for text in texts])
    first = np.concatenate([[0], np.cumsum(sizes)])
    token = np.fromiter((words[w] for text in texts for w in text), np.int64, first[-1])
    if tagged is None:
        new = originals(texts)
        own = [token[a:b] if fresh else token[:0] for a, b, fresh in zip(first[:-1], first[1:], new, strict=True)]
        tags = (toxic_words(own, toxic, feature, starts)[token] & np.repeat(toxic, sizes).astype(bool)).astype(float)
    else:
        tags = np.concatenate(tagged).astype(float)
    cuts = np.unique(np.concatenate([first, *[np.arange(a, b, SEGMENT) for a, b in zip(first[:-1], first[1:], strict=True)]]).astype(np.int64))
    inner = np.ones(len(token), bool)
    inner[cuts[:-1]] = False  # tokens with one before them in their sequence
    here = np.flatnonzero(inner)
    weights, bias, moves = np.zeros(len(used)), UNKNOWN, np.zeros((2, 2))
    seen = {"w": np.full(len(used), 1e-8), "m": np.full((2, 2), 1e-8)}
    pairs = lambda a, b: np.array([[((1 - a) * (1 - b)).sum(), ((1 - a) * b).sum()], [(a * (1 - b)).sum(), (a * b).sum()]])
    for _ in range(ROUNDS):
        score = bias + np.add.reduceat(weights[feature], starts)
        found = marginals(score[token], cuts, np.exp(moves))
        error = np.bincount(token, tags - found, len(words))
        # Steps by AdaGrad; tag pairs are compared as if neighbours were independent.
        for name, slope in (("w", np.bincount(feature, error[spread], len(used)) - 0.01 * weights), ("m", pairs(tags[here - 1], tags[here]) - pairs(found[here - 1], found[here]))):
            seen[name] = seen[name] + slope**2
            change = 0.5 * slope / np.sqrt(seen[name])
            if name == "w":
                weights = weights + change
            else:
                moves = np.clip(moves + change, -3, 3)
    expected = np.add.reduceat(np.append(marginals(score[token], first, np.exp(moves)), 0), first[:-1]) * (sizes > 0)
    slope, shift = fit_logistic(np.log(expected + 1e-3), toxic)
    table = np.zeros(FEATURES, np.float32)
    table[used] = weights
    return Model(table, bias, np.exp(moves), slope, shift)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through ``y``, lightly held to zero."""
    rows, beta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        change = rows.T @ (y - p) - 0.1 * beta
        beta = beta + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), change)
    return float(beta[0]), float(beta[1])


def fit_documents(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most ``SAMPLE_DOCUMENTS`` documents that ``labels`` marks
    ``toxic`` 0 or 1; those without an id, a text or a label are left out."""
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = saved(chosen.orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS), "toxicity-sample")
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL").orderBy("doc_id").collect()
    known: dict[bytes, bytes] = {}  # one object for each word, not each token
    texts = [[known.setdefault(word, word) for word in tokens(r["text"].encode())] for r in rows]
    return fit(texts, np.array([int(r["toxic"]) for r in rows]))


class Emissions(dict):
    """Log-odds of the words seen, computed when first asked for."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: bytes) -> float:
        self[word] = value = self.model.emission(word)
        return value


def _spans(text: bytes, flagged: np.ndarray) -> list[dict[str, int]]:
    """Code points from the first to past the last word of each run of toxic words."""
    places = [m.span() for m in TOKEN.finditer(text.translate(LOWER))]
    out: list[dict[str, int]] = []
    for k in np.flatnonzero(flagged).tolist():
        start, end = (len(text[:at].decode()) for at in places[k])
        if out and k and flagged[k - 1]:
            out[-1]["end"] = end
        else:
            out.append({"start": start, "end": end})
    return out


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` (offsets of toxic words in
    code points) of each document row, from its whole text alone.

    NULL and empty texts have the score of a text without toxic words; repeated
    rows and NULL ids are kept; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 8 MB for any input

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = Emissions(shared.value), shared.value
        for batch in pieces(batches):
            if len(known) > REMEMBERED:
                known.clear()
            raw = batch.column("text").cast(pa.binary()).to_pylist()
            texts = [tokens(text) for text in raw]
            first = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
            odds = np.fromiter((value for text in texts for value in map(known.__getitem__, text)), float, first[-1])
            found = marginals(odds, first, own.moves)
            expected = np.diff(np.concatenate([[0], np.cumsum(found)])[first])
            scores = 1 / (1 + np.exp(-np.clip(own.slope * np.log(np.maximum(expected, 0) + 1e-3) + own.shift, -30, 30)))
            flagged = found >= 0.5
            hit = np.diff(np.concatenate([[0], np.cumsum(flagged)])[first]) > 0
            spans = [_spans(raw[k], flagged[first[k] : first[k + 1]]) if hit[k] else [] for k in range(len(raw))]
            yield pa.record_batch(
                [batch.column("doc_id").cast(pa.int64()), pa.array(scores), pa.array(spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))],
                names=["doc_id", "score", "spans"],
            )

    return spread_small_input(documents.select("doc_id", "text")).mapInArrow(score, "doc_id BIGINT, score DOUBLE, spans ARRAY<STRUCT<start: INT, end: INT>>")
