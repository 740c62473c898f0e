"""What lines differ in, against letter-by-letter comparison."""

import random

import numpy as np

from stationlake.llm.edits import within_edits
from stationlake.llm.fuzzy_lines import SHORT, allowed_edits, letter_keys, letter_pairs, own_keys, piece_keys, repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_pairs_within_their_allowed_edits():
    draw = random.Random(3)
    for letters in ("ab", "aé日\U0001f600 ", "".join(map(chr, range(0x4E00, 0x4E00 + 400)))):
        left = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(600)]
        right = []
        for text in left:
            changed = list(text)
            for _ in range(draw.randint(0, 8)):
                at = draw.randint(0, len(changed))
                changed[at : at + draw.randint(0, 2)] = draw.choices(letters, k=draw.randint(0, 2))
            right.append("".join(changed))
        exact = np.array([distance(a, b) for a, b in zip(left, right, strict=True)])
        assert within_edits(left, right, exact).all() and not within_edits(left, right, exact - 1).any()
        mixed = np.array([draw.randint(0, 12) for _ in left])
        assert (within_edits(left, right, mixed) == (exact <= mixed)).all()
    assert within_edits([], [], np.zeros(0)).tolist() == []
    long = "".join(draw.choices("abcdef", k=30000))
    assert within_edits([long, long], [long[7:] + "x", long[::-1]], np.array([8, 50])).tolist() == [True, False]


def test_letter_pairs():
    draw = random.Random(3)
    texts = ["".join(draw.choices("aé日", k=draw.randint(0, 9))) for _ in range(500)]
    counts = letter_pairs(texts)
    assert counts.sum(axis=1).tolist() == [len(t) for t in texts]
    assert (counts == np.concatenate([letter_pairs([t]) for t in texts])).all()
    assert letter_pairs([""]).sum() == 0


def test_alike_short_lines_share_a_key():
    draw = random.Random(5)
    for _ in range(3000):
        text = draw.choices("abcdefghijklmnopqrstuvwxyzé日 ", k=draw.randint(9, SHORT - 1))
        changed = list(text)
        for _ in range(allowed_edits(len(text) + 1)):
            at = draw.randint(0, len(changed))
            changed[at : at + draw.randint(0, 1)] = draw.choices("xyz", k=draw.randint(0, 1))
        if distance(text, changed) <= allowed_edits(max(len(text), len(changed))):
            assert piece_keys("".join(text)) & piece_keys("".join(changed))


def test_short_lines_need_few_keys():
    draw = random.Random(8)
    for size in range(10, SHORT):
        text = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=size))
        assert len(piece_keys(text)) <= 100
        for changed in (text[1:], text[:-1], text[: size // 2] + text[size // 2 + 1 :]):
            assert own_keys(changed) & piece_keys(text)


def test_letter_keys_do_not_depend_on_other_lines():
    texts = ["abcdefgh", "日本語の文章", "abcdefgh"]
    assert (letter_keys(texts) == np.concatenate([letter_keys([t]) for t in texts])).all() and not len(letter_keys([]))


def test_short_lines_with_few_edits_are_removed(spark):
    draw = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Made up for the test: three to eight words, a letter of every second word changed.
    lines = [["".join(draw.choices(letters, k=draw.randint(6, 9))) for _ in range(3 + n % 6)] for n in range(160)]
    edited = [[("é" + w[1:]) if k % 2 else w for k, w in enumerate(line)] for line in lines]
    one = ["".join(draw.choices(letters, k=14)) + " " + " ".join("".join(draw.choices(letters, k=13)) for _ in range(6))]
    rows = [(1, "\n".join([*map(" ".join, lines), *one])), (2, "\n".join([*map(" ".join, edited), one[0][:40] + "é" + one[0][41:]]))]
    removed = {r.doc_id: r.removed_lines for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert removed == {2: list(range(161))}
