"""Repeated passages against a count of all windows, with columns of any name."""

import collections
import random

from stationlake.llm import repeated_passages
from stationlake.llm.repeated_passages import WINDOW, drop_repeated_passages


def kept_words(texts: dict[int, str]) -> dict[int, str]:
    words = {k: t.split() for k, t in texts.items()}
    counts = collections.Counter(tuple(w[i : i + WINDOW]) for w in words.values() for i in range(len(w) - WINDOW + 1))
    out = {}
    for k, own in words.items():
        gone = {i + j for i in range(len(own) - WINDOW + 1) if counts[tuple(own[i : i + WINDOW])] > 1 for j in range(WINDOW)}
        out[k] = " ".join(word for i, word in enumerate(own) if i not in gone)
    return out


def test_passages_equal_a_count_of_all_windows(spark, monkeypatch):
    draw = random.Random(12)
    shared = [[draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(90)] for _ in range(4)]
    texts = {}
    for k in range(60):
        own = [draw.choice("klmnopq") + str(draw.randint(1, 99)) for _ in range(draw.randint(1, 60))]
        part = list(draw.choice(shared))
        if k % 3:
            part[draw.randrange(90)] = f"other{k}"  # passages around one anchor that differ
        texts[k] = " ".join(own + part[draw.randint(0, 20) : draw.randint(50, 90)] + own[::-1])
    texts[60] = "again and " * 50
    rows = spark.createDataFrame([(k, t, "x", "y", k) for k, t in texts.items()], "doc_id long, text string, _id string, text_hash string, repeats int")
    for limit in (repeated_passages.SHARD_PASSAGES, 2):  # 2: nearly all are counted by digest
        monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", limit)
        got = drop_repeated_passages(rows).collect()
        assert {r.doc_id: r.text for r in got} == kept_words(texts)
        assert all((r._id, r.text_hash, r.repeats) == ("x", "y", r.doc_id) for r in got)
