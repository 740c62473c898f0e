"""Spelling variants against a comparison of all pairs of words."""

import random

import numpy as np
import pytest

from stationlake.llm import spelling_variants as variants


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one letter is inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def found(table) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in table.collect()}


@pytest.fixture(scope="module")
def vocabulary():
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(5, 9))): draw.randint(3, 400) for _ in range(600)}
    words |= {"x" * 3000: 9, "x" * 3001: 20, "x" * 2999 + "y": 4}  # one letter more fits many places
    return words


@pytest.mark.parametrize("crowd", [variants.CROWD, 7])
def test_forms_equal_a_comparison_of_all_pairs(spark, vocabulary, monkeypatch, crowd):
    monkeypatch.setattr(variants, "CROWD", crowd)  # 7: nearly all halves are crowded
    rows = spark.createDataFrame([*vocabulary.items()], "word string, n bigint")
    assert found(variants.spelling_variants(rows)) == expected(vocabulary)


def test_repeated_null_and_empty_words(spark):
    rows = spark.createDataFrame([("house", 1, "x"), ("house", 3, "y"), ("houses", 9, "z"), (None, 5, "z"), ("", 5, "z")], "word string, n bigint, form string")
    assert found(variants.spelling_variants(rows)) == {"house": ("houses", "houses", 4, 1, 9), "houses": (None, "houses", 9, 1, None)}
    assert found(variants.spelling_variants(rows.limit(0))) == {}


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Señor señor SEÑOR", None, "", "señor,señor 3señor_ [日本語señor", "Above aboveœabove ABOVE", "short it is short"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    # Only A to Z become small letters, so the Ñ makes a word of its own, with one occurrence.
    assert {r.word: r.n for r in variants.word_counts(rows).collect()} == {"señor": 6, "above": 4}


def test_index_finds_words_in_many_parts():
    draw = np.random.default_rng(1)
    letters = draw.integers(1, 4, (300, 7))
    long = draw.random(300) < 0.5
    letters[~long, 6] = 0
    a, b = variants.one_apart(letters, long, np.flatnonzero(~long), 4)
    words = ["".join(map(str, row[row > 0])) for row in letters]
    want = {(i, j) for i in np.flatnonzero(~long).tolist() for j in range(300) if one_edit(words[i], words[j])}
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == want and len(a) == len(want)
