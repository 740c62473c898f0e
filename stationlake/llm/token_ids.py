"""Token ids of whole texts from a ``tokenizers`` vocabulary that drops white space.

Such a tokenizer treats every word (a run without white space) by itself, so
the ids of words seen before come from memory and the library encodes only new
ones.  Ids are kept as bytes, two for each id, and a text's ids are its words'
bytes in a row.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

ID = np.dtype("<u2")
#: Words kept in memory; beyond it they are forgotten and encoded again.
REMEMBERED = 1_000_000


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The definition of a tokenizer, read once where the job starts and sent
    to the tasks, which then need no local files."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    _made: dict[int, WordTokenizer] = {}

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        if size > 1 << 16:
            raise ValueError(f"{size} ids do not fit two bytes")
        self.ends = np.zeros(size, dtype=bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.ends[number] = token.endswith("</w>")
        self.known: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> WordTokenizer:
        """The tokenizer of this Python process, with the words it has seen."""
        key = hash(definition)
        if key not in cls._made:
            cls._made[key] = cls(definition)
        return cls._made[key]

    def ids(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text as little-endian 16-bit integers; NULL has none."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = [text.lower().split() if text else [] for text in texts]  # the tokenizer lowers case itself
        found = [list(map(self.known.get, own)) for own in words]
        self._learn(list({word for own, ids in zip(words, found, strict=True) for word, seen in zip(own, ids, strict=True) if seen is None}))
        known = self.known
        return [
            b"".join([known[word] if seen is None else seen for word, seen in zip(own, ids, strict=True)])
            for own, ids in zip(words, found, strict=True)
        ]

    def _learn(self, new: list[bytes]) -> None:
        known = self.known
        for mark in (b",", b"."):
            known[mark] = known.get(mark) or self._encoded([mark])[0]
        # Letters and one mark after them are separate parts for the tokenizer.
        cores = [word[:-1] if word[-1] in b",." else word for word in new]
        letters = [core.decode().isalpha() for core in cores]
        runs = list({core for core, plain in zip(cores, letters, strict=True) if plain and core not in known})
        known.update(zip(runs, self._runs(runs), strict=True))
        other = []
        for word, core, plain in zip(new, cores, letters, strict=True):
            if not plain:
                other.append(word)
            elif core is not word:
                known[word] = known[core] + known[word[-1:]]
        known.update(zip(other, self._encoded(other), strict=True))

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(x.ids, dtype=ID).tobytes() for x in found]

    def _runs(self, words: list[bytes]) -> list[bytes]:
        """Encode runs of letters together; each ends with an end-of-word token."""
        if not words:
            return []
        ids = np.array(self.tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, dtype=ID)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(words):  # some letters fall apart when normalised
            return self._encoded(words)
        data, width = ids.tobytes(), ID.itemsize
        return [data[a * width : b * width] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
