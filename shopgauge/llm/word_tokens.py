"""Token ids of whole texts from a public tokenizer file, one distinct word at a time.

The tokenizers this module accepts never build a token across white space, so the
ids of a text are the ids of its words joined in order. Each task keeps the ids of
the words it has met, and the library encodes only words that are new to it.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache

#: ASCII white space, where bytes.split() cuts. Every tokenizer accepted here treats each of these as a break.
BREAKS = " \t\n\r\v\f"

#: Words kept per Python worker unless a caller has memory for more; past this the store starts
#: afresh, which costs time only.
KEPT_WORDS = 500_000

#: Texts are cut, at white space, into slices of about this many bytes, so one long text stays small in memory.
SLICE_BYTES = 1 << 20

#: Lower-case Latin letters of composed form, and the mark that may follow them.
_PLAIN = re.compile("([a-z\u00df-\u00f6\u00f8-\u017e]+)([.,]?)")

#: White space that words may hold, as bytes.split() doesn't cut there.
_INNER_SPACE = re.compile(r"[^\S ]")

_NEXT_BREAK = re.compile(rb"[ \t\n\r\v\f]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def file_digest(path: str) -> str:
    """Names a tokenizer's version: the SHA-256 of its file."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


@lru_cache(maxsize=1)
def _letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it's printable,
    else the next free one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _byte_letters(text: str) -> str:
    return text.encode().decode("latin-1").translate(_letters())


def slices(text: bytes):
    """``text`` in order, cut only at white space, in parts of about SLICE_BYTES."""
    start = 0
    while len(text) - start > SLICE_BYTES and (gap := _NEXT_BREAK.search(text, start + SLICE_BYTES)):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:] if start else text


class WordTokens:
    """Encodes texts with the file's tokenizer, as the library does without added special tokens."""

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._kept = kept
        self._library = Tokenizer.from_file(path)
        self._library.no_padding()
        self._library.no_truncation()
        self._code = "H" if self._library.get_vocab_size() <= 1 << 16 else "I"
        self._normal = self._library.normalizer
        self._model = self._library.model
        self._words: dict[bytes, bytes] = {}
        self._marks = {m: self._pack(self._ids(m)) for m in ",."}
        self._check()

    def _ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _check(self) -> None:
        for gap in BREAKS:
            if self._ids(f"ab{gap}cd") != self._ids("ab") + self._ids("cd"):
                raise ValueError("this tokenizer's tokens depend on white space; encode whole texts instead")
        for word in ("Token", "übergrößen", "ciónmenté", "élève"):
            if self._ids(f"{word},") != self._plain(word.lower()) + self._ids(","):
                raise ValueError("this tokenizer doesn't fold case and split punctuation off; encode whole texts instead")

    def _plain(self, core: str) -> list[int]:
        """The ids of lower-case Latin letters, which the library's first steps pass to its model as they are."""
        return [t.id for t in self._model.tokenize(core if core.isascii() else _byte_letters(core))]

    @property
    def vocabulary(self) -> int:
        """How many ids there are."""
        return self._library.get_vocab_size()

    @property
    def dtype(self) -> str:
        """The little-endian type of the packed ids."""
        return {"H": "<u2", "I": "<u4"}[self._code]

    def _learn(self, words: list[bytes]) -> None:
        """Adds the ids of new words. Those of plain letters, with one comma or full stop at the
        end or none, go straight to the model in lower case; the library takes all others."""
        texts, others = b" ".join(words).decode(), []
        if _INNER_SPACE.search(texts):  # the normaliser could add or remove words there
            others = [w for w in words if _INNER_SPACE.search(w.decode())]
            words = list(set(words).difference(others))
            texts = b" ".join(words).decode()
        lower = self._normal.normalize_str(texts).split(" ") if words else []
        pack, known = self._pack, self._words
        for word, low in zip(words, lower, strict=True):
            if not (m := _PLAIN.fullmatch(low)):
                others.append(word)
                continue
            core, mark = m.groups()
            if (ids := known.get(key := core.encode())) is None:
                ids = known[key] = pack(self._plain(core))
            known[word] = ids + self._marks[mark] if mark else ids
        for at in range(0, len(others), 4096):
            part = others[at : at + 4096]
            found = self._library.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            known.update((w, pack(e.ids)) for w, e in zip(part, found, strict=True))

    def _pack(self, ids: list[int]) -> bytes:
        return array(self._code, ids).tobytes()

    def packed(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian integers of ``dtype``."""
        parts = []
        for part in slices(text):
            words = part.split()
            if new := set(words).difference(self._words):
                if len(self._words) > self._kept:
                    self._words.clear()
                    new = set(words)
                self._learn(list(new))
            parts.append(b"".join(map(self._words.__getitem__, words)))
        return b"".join(parts)

    def count(self, text: bytes) -> int:
        """How many tokens a UTF-8 text has."""
        return len(self.packed(text)) // int(self.dtype[-1])


@lru_cache(maxsize=2)
def word_tokens(path: str, kept: int = KEPT_WORDS) -> WordTokens:
    """The encoder for a file, made once in each Python worker."""
    return WordTokens(path, kept)
