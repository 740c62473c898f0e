"""Which pairs of texts are within a number of edits, many pairs at once.

An edit inserts, deletes or replaces one code point.  For each number of edits
and each lane (how much further one is in the second text than in the first)
only the furthest place that can be reached counts, so two long texts with few
differences take few steps.
"""

from __future__ import annotations

import numpy as np

UNREACHED = -(1 << 40)


def _letters(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def _words(letters: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, int]:
    """For each place the letters from there on that fit into 64 bits, and how many do."""
    width = 1 if len(kinds) <= 1 << 8 else 2 if len(kinds) <= 1 << 16 else 4
    numbers = np.append(np.searchsorted(kinds, letters), np.zeros(8, np.int64)).astype(f"<u{width}")
    return np.ascontiguousarray(np.ndarray(len(letters) + 1, "<u8", numbers, strides=(width,))), 8 // width


def _in_common(one: np.ndarray, two: np.ndarray, at: np.ndarray, other: np.ndarray, most: np.ndarray, fit: int) -> np.ndarray:
    """How many letters from the places ``at`` and ``other`` on are equal, up to ``most``."""
    count, going = np.zeros(len(at), np.int64), np.flatnonzero(most > 0)
    while len(going):
        done = count[going]
        apart = one[at[going] + done] ^ two[other[going] + done]
        same = np.bitwise_count((apart & (~apart + np.uint64(1))) - np.uint64(1)).astype(np.int64) * fit // 64
        count[going] = done = np.minimum(done + same, most[going])
        going = going[(same == fit) & (done < most[going])]
    return count


def within_edits(left: list[str], right: list[str], allowed: np.ndarray) -> np.ndarray:
    """Whether each two texts need at most as many edits as ``allowed`` for them.

    Pairs with allowances of like size are handled together, so memory follows
    the sum of the allowances and not the largest one.
    """
    close = np.zeros(len(left), bool)
    sizes = [np.array([len(text) for text in texts], np.int64) for texts in (left, right)]
    letters = [_letters(texts) for texts in (left, right)]
    kinds = np.unique(np.concatenate(letters))
    (one, fit), (two, _) = (_words(data, kinds) for data in letters)
    begins = [np.cumsum(size) - size for size in sizes]
    allowed = np.asarray(allowed, np.int64)
    possible = np.abs(sizes[1] - sizes[0]) <= allowed
    scale = np.frexp(allowed.astype(float))[1]
    for own_scale in np.unique(scale[possible]):
        pair = np.flatnonzero(possible & (scale == own_scale))
        middle = int(allowed[pair].max()) + 1
        reached = np.full((len(pair), 2 * middle + 1), UNREACHED)
        reached[:, middle] = 0
        edits = 0
        while len(pair):
            lanes = np.arange(-edits, edits + 1)
            low, high = middle - edits, middle + edits + 1
            n, m = sizes[0][pair, None], sizes[1][pair, None]
            place = reached[:, low:high]
            if edits:
                place = np.maximum(np.maximum(place, reached[:, low + 1 : high + 1]) + 1, reached[:, low - 1 : high - 1])
            place = np.minimum(place, np.minimum(n, m - lanes))
            # A lane counts while the edits left can lead from it to the lane of both ends.
            useful = (place >= 0) & (np.abs(m - n - lanes) <= allowed[pair, None] - edits)
            row, lane = np.nonzero(useful)
            at = place[row, lane]
            other, who = at + lanes[lane], pair[row]
            most = np.minimum(sizes[0][who] - at, sizes[1][who] - other)
            place[row, lane] = at + _in_common(one, two, begins[0][who] + at, begins[1][who] + other, most, fit)
            reached[:, low:high] = np.where(useful, place, UNREACHED)
            ended = reached[np.arange(len(pair)), (m - n)[:, 0] + middle] == n[:, 0]
            close[pair[ended]] = True
            edits += 1
            going = ~ended & (allowed[pair] >= edits)
            if not going.all():
                pair, reached = pair[going], reached[going]
    return close
