"""Word shingles of texts as 64-bit keys."""

from __future__ import annotations

#: Words in a shingle.
WIDTH = 5

#: Words kept per Python worker; past this the store starts afresh.
KEPT_WORDS = 700_000


class Shingles:
    """The distinct runs of five words of a text, lower case, in ascending order of their keys.

    Words are what stands between ASCII white space. A text with fewer words is one shingle
    of them all; a text without words has none.
    """

    def __init__(self):
        self._words: dict[bytes, int] = {}

    def __call__(self, text: bytes):
        import numpy as np
        import xxhash

        words = text.lower().split()
        if new := set(words).difference(self._words):
            if len(self._words) > KEPT_WORDS:
                self._words.clear()
                new = set(words)
            self._words.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
        one = np.fromiter(map(self._words.__getitem__, words), np.uint64, len(words))
        width = min(WIDTH, len(words))
        keys = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
        for i in range(width):
            keys = (keys ^ one[i : i + len(keys)]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
        keys = np.sort(keys * np.uint64(0xD6E8FEB86659FD93))
        return keys[np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]])]
