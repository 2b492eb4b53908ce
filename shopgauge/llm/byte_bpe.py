"""Byte-level BPE by tree reduction: halves are encoded apart and joined at their seam.

The tokens of a text form a monoid. Each half of a text is encoded on its own, down to
short leaves. A join encodes a window around the seam once more and widens it until both
of its edges are places where no encoding of the whole text can differ from the halves:

* between two characters that the split pattern never puts in one match, or
* inside one long match, between two tokens that encode to themselves when put together.
  If every neighbouring pair of a token sequence does, the sequence is the encoding.

So a text of any length, even a single unbroken word, takes near-linear time.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabularies handled here split a text; each match is encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longest part, in characters, that is encoded in one go.
LEAF = 1 << 10

#: Text, in characters, whose ids are held in memory at once; a longer document's all are.
PART = 1 << 21

#: Characters on each side of a seam in its first window. Each next window is four times as wide.
SEAM = 32


class ByteBpe:
    """Encodes and decodes with a file of ranks, without special tokens."""

    def __init__(self, path: str, pattern: str = PATTERN, leaf: int = LEAF):
        import regex
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._leaf = leaf
        # After a letter comes no letter, after a digit no digit, after another mark a digit or
        # space: a match ends there, whatever surrounds it.
        self._cuts = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}])(?=[\s\p{N}])")
        self._one_kind = regex.compile(r"\p{L}+|\p{N}+|\s+|[^\s\p{L}\p{N}]+")
        self._size = self._encoding.decode_single_token_bytes

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, the same as those of the library's encode_ordinary."""
        if len(text) <= self._leaf:
            return self._encoding.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``: those of both halves, one after the other."""
        if len(ids) <= self._leaf:
            return self._encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _join(self, text: str, seam: int, left: list[int], right: list[int]) -> list[int]:
        width = SEAM
        while True:
            start, end = max(0, seam - width), min(len(text), seam + width)
            first, last = self._first_cut(text, start, seam), self._last_cut(text, seam, end)
            if first is not None and last is not None:
                kept = len(left) - self._tokens(reversed(left), len(text[first:seam].encode()))
                skipped = self._tokens(right, len(text[seam:last].encode()))
                return left[:kept] + self._encoding.encode_ordinary(text[first:last]) + right[skipped:]
            if width > 8 * SEAM and self._one_kind.fullmatch(text, start, end) and (ids := self._join_match(left, right, width)):
                return ids
            if start == 0 and end == len(text):
                return self._encoding.encode_ordinary(text)
            width *= 4

    def _first_cut(self, text: str, start: int, seam: int) -> int | None:
        """A sure end of a match in the left half, if there is one from ``start`` on."""
        if start == 0:
            return 0
        found = self._cuts.search(text, start, seam)
        return found.start() if found and found.start() < seam else None

    def _last_cut(self, text: str, seam: int, end: int) -> int | None:
        """A sure end of a match in the right half, if there is one before ``end``."""
        if end == len(text):
            return end
        found = self._cuts.search(text, seam + 1, end)
        return found.start() if found and found.start() < end else None

    def _tokens(self, ids, size: int) -> int:
        """How many of ``ids`` make up ``size`` bytes. A sure end of a match is one of a token too."""
        n = 0
        for i in ids:
            if size <= 0:
                break
            size -= len(self._size(i))
            n += 1
        if size:
            raise AssertionError("a token reaches over the end of a match")
        return n

    def _join_match(self, left: list[int], right: list[int], width: int) -> list[int] | None:
        """Joins two halves of one match, which reaches at least ``width`` characters to each side.

        Encodes the nearest tokens again and checks the pairs at the window's two edges.
        """
        n = min(self._within(reversed(left), width), self._within(right, width)) - 1
        for near in (n // 8, n // 4, n // 2, n):
            if near < 1:
                continue
            window = b"".join(map(self._size, left[-near:] + right[:near]))
            middle = self._encoding._encode_single_piece(window)
            if self._stable(left[-near - 1], middle[0]) and self._stable(middle[-1], right[near]):
                return left[:-near] + middle + right[near:]
        return None

    def _within(self, ids, size: int) -> int:
        """How many of ``ids`` lie wholly in the first ``size`` bytes, less one for the match's own end."""
        n = 0
        for i in ids:
            size -= len(self._size(i))
            if size < 1:
                break
            n += 1
        return n

    def _stable(self, a: int, b: int) -> bool:
        return self._encoding._encode_single_piece(self._size(a) + self._size(b)) == [a, b]


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder for a file, made once in each Python worker."""
    return ByteBpe(path)


def _parts(batch) -> Iterator:
    """A batch's rows in order, in parts of about PART characters of text."""
    import pyarrow.compute as pc

    start, size = 0, 0
    for at, more in enumerate(pc.utf8_length(batch.column("text")).to_pylist(), 1):
        size += more
        if size >= PART or at == len(batch):
            yield batch.slice(start, at - start)
            start, size = at, 0


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and ids (array<int>) of every row.

    ``docs`` needs doc_id and text; other columns are ignored and repeated rows stay. A null
    or empty text gives no ids. ``path`` is a file of ranks, at the same place on every machine.
    """

    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        bpe = byte_bpe(path)
        for part in (p for batch in batches for p in _parts(batch)):
            # Typed arrays, as a list of numbers takes ten times their memory.
            ids = [array("i", bpe.encode(t.as_py())) for t in part.column("text")]
            ends = pa.array([0, *accumulate(map(len, ids))], pa.int32())
            every = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(ids))])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, every)], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def digest_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids with commas between) and decoded_sha256 of every row.

    The latter is of the bytes that the ids stand for. Nothing else leaves the Python workers.
    """

    def digest(batches: Iterator) -> Iterator:
        import pyarrow as pa

        bpe = byte_bpe(path)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py())
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                of_text.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return _texts(docs).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
