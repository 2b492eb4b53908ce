"""Quality of documents: naive Bayes support vectors over n-grams of words and of their forms.

Some text is unfit for training by its form: shouting, strewn symbols, repeated words, tables
torn into prose. So words enter by form: runs of capitals, small letters and digits count as
one each, longer runs of another mark as two, and a word that repeats the one before is a form
of its own. Other text, such as advertising or boilerplate, looks like good prose and differs
only in what it says. So the words enter too, in lower case. The indicators are runs of one to
three forms and of one or two words.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import Column, DataFrame

from shopgauge.llm import support_vectors

#: Words kept per Python worker; past this the store starts afresh.
KEPT_WORDS = 500_000


class _Kinds(dict):
    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = kind = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        return kind


_KINDS = _Kinds()


def word_form(kinds: str) -> str:
    """The form of a word whose letters and digits are already A, a and 0: "Aaaa***" is "Aa**"."""
    return re.sub(r"([^Aa0])\1+", r"\1\1", re.sub(r"([Aa0])\1+", r"\1", kinds), flags=re.DOTALL)


class WordGrams:
    """The runs of one to three word forms and of one or two lower-case words of a text, as 64-bit keys."""

    def __init__(self):
        self._words: dict[bytes, int] = {}
        self._forms: dict[str, int] = {}

    def _learn(self, words: list[bytes]) -> None:
        texts = b" ".join(words).decode()
        kinds, lower = texts.translate(_KINDS).split(" "), texts.lower().split(" ")
        if len(self._forms) > KEPT_WORDS:
            self._forms.clear()
        for kind in set(kinds).difference(self._forms):
            self._forms[kind] = zlib.crc32(word_form(kind).encode()) << 32
        self._words.update((w, self._forms[k] | zlib.crc32(low.encode())) for w, k, low in zip(words, kinds, lower, strict=True))

    def __call__(self, text: bytes):
        import numpy as np

        words = text.split()
        if new := set(words).difference(self._words):
            if len(self._words) > KEPT_WORDS:
                self._words.clear()
                new = set(words)
            self._learn(list(new))
        both = np.fromiter(map(self._words.__getitem__, words), np.uint64, len(words))
        one = both >> np.uint64(32)
        one[1:][both[1:] == both[:-1]] = 1
        mix = np.uint64(0x9E3779B97F4A7C15)
        two = (one[:-1] + np.uint64(1)) * mix + one[1:]
        three = (two[:-1] + np.uint64(1)) * mix + one[2:]
        word = ((both & np.uint64(0xFFFFFFFF)) + np.uint64(2)) * mix
        pair = (word[:-1] + np.uint64(1)) * mix + word[1:]
        return np.concatenate([one, two, three, word, pair]).view(np.int64)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 10_000) -> support_vectors.Classifier:
    """Learns from at most about ``most`` labelled documents; ``labels`` has doc_id and ``label`` (0 or 1)."""
    return support_vectors.fit(docs, labels, label, WordGrams, most)


def text_quality(text: Column, model: support_vectors.Classifier) -> Column:
    """The score of a text, 0 to 1; higher means fitter for training. A null or empty text has
    the score of one without any known n-gram."""
    return support_vectors.probability(text, model, WordGrams)
