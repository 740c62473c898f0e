"""Language identification on texts of made-up languages, by held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm import language_id

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ra", "ne"], "bb": ["sch", "ein", "ung", "ber", "zü", "ka"], "cc": ["eau", "oi", "ré", "ment", "lo", "que"]}


def text(language: str, seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text(lang, k, 2 + k % 40), lang, 0.5) for k, lang in enumerate(["aa", "aa", "aa", "bb", "cc"] * 80)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double")


@pytest.fixture(scope="module")
def model(documents):
    return language_id.fit_languages(documents.where("doc_id % 4 != 0"))


def test_held_out_texts_are_recognised(documents, model):
    held_out = documents.where("doc_id % 4 = 0")
    found = held_out.select("doc_id", "lang").join(language_id.identify_languages(held_out, model), "doc_id")
    right, trusted, all_ = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.when(F.col("trusted"), (F.col("lang") == F.col("lang_pred")).cast("int"))), F.count("*")).first()
    assert all_ == 100 and right >= 0.95 and trusted >= 0.97


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "12 34 -- \n"), (4, "日本語"), (None, text("bb", 9, 50)), (6, text("cc", 9, 60_000)), (6, "k")]
    found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()
    by_id = {r.doc_id: r for r in found if r.lang_pred != "und"}
    assert sorted(r.doc_id for r in found if r.lang_pred == "und") == [1, 2, 3]
    assert all((r.score, r.trusted) == (0.0, False) for r in found if r.lang_pred == "und")
    assert by_id[None].lang_pred == "bb" and len(found) == 7 and 0 <= by_id[4].score <= 1


def test_no_labels_no_answers(spark, documents):
    model = language_id.fit_languages(documents.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(documents.limit(5), model).collect()} == {"und"}
    one = language_id.fit_languages(documents.where("lang = 'bb'"))
    assert {r.lang_pred for r in language_id.identify_languages(documents.limit(5), one).collect()} == {"bb"}


def test_averages_do_not_depend_on_the_cut(model, monkeypatch):
    texts = [" " + text("aa", k, 30) + " " for k in range(20)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *[len(t.encode()) for t in texts]])
    whole = model.chances(data, offsets)
    monkeypatch.setattr(language_id, "STEP", 50)
    assert np.allclose(model.chances(data, offsets), whole)
    alone = [model.chances(data[a:b], np.array([0, b - a]))[0] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    assert np.allclose(alone, whole)
