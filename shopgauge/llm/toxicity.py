"""Toxicity of documents: a linear classifier of character n-grams, scaled by log-count ratios.

The n-grams are pieces of the lower-case words, whose ends count as characters too. So the
endings, compounds and misspellings of an abusive word share most of their pieces with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from shopgauge.llm import support_vectors

#: Lengths of the n-grams, in characters.
SHORTEST, LONGEST = 3, 6

#: The least log-count ratio of an n-gram, and the most that one text can move the model. Both did best in
#: cross-validation with two thirds of 3,000 labelled texts.
RATIO, COST = 0.5, 0.01


def character_grams(text: bytes, across: bool = True):
    """Keys of the character n-grams of a text, its white space evened out to single spaces.

    ``across``: also those that reach from one word into another, which no model knows.
    """
    import numpy as np

    even = f" {' '.join(text.decode().lower().split())} "
    codes = np.frombuffer(even.encode("utf-32-le"), np.uint32).astype(np.uint64)
    spaces = np.concatenate([[0], np.cumsum(codes == 32)])
    step, mix, keys, found = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15), codes + np.uint64(1), []
    for n in range(2, min(LONGEST, len(codes)) + 1):
        keys = keys[:-1] * step + codes[n - 1 :]
        if n >= SHORTEST:
            own = keys if across else keys[spaces[n - 1 : -1] == spaces[1 : len(spaces) - n + 1]]
            found.append(own * mix >> np.uint64(32))
    return np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)


def word_grams(text: bytes):
    return character_grams(text, across=False)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 6_000) -> support_vectors.Classifier:
    """Learns from at most about ``most`` labelled documents; ``labels`` has doc_id and ``label`` (0 or 1)."""
    return support_vectors.fit(docs, labels, label, lambda: word_grams, most, ratio=RATIO, cost=COST)


def text_toxicity(text: Column, model: support_vectors.Classifier) -> Column:
    """The score of a text, 0 to 1; higher means more likely toxic. A null or empty text has the
    score of one without any known n-gram."""
    return support_vectors.probability(text, model, lambda: character_grams)
