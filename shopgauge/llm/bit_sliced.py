"""Exact top rows by integer inner product, from a bit-sliced index.

Components become integers, and a bit of one component over all rows of a block is one
bitmap: a slice. For a query, the slices of all components are added with bitmap
arithmetic, each shifted by the set bits of the query's own component. That gives the
slices of every row's score at once. The best rows are then selected from the most
significant slice downward: while enough rows have a slice's bit set, the others go.
What remains at the end are rows with equal scores, of which the smallest ids are taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.llm.vector_blocks import best_matches, usable_vectors


def bit_slices(values):
    """Bitmaps of non-negative integers, as an array by bit, column and 64 rows."""
    import numpy as np

    bits = max(1, int(values.max(initial=0)).bit_length())
    rows = -(-len(values) // 64) * 64
    padded = np.zeros((values.shape[1], rows), np.uint64)
    padded[:, : len(values)] = values.T
    return np.stack([np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1, bitorder="little").view(np.uint64) for b in range(bits)])


def add_slices(columns: dict) -> list:
    """The slices of a sum. ``columns`` has, by weight, lists of arrays of slices to add."""
    import numpy as np

    total, weight = [], 0
    while weight <= max(columns, default=-1):
        stack, carried = np.concatenate(columns.pop(weight, None) or [np.zeros((0, 0), np.uint64)]), columns.setdefault(weight + 1, [])
        while len(stack) > 2:
            third = len(stack) // 3
            a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
            either = a ^ b
            carried.append(a & b | either & c)
            stack = np.concatenate([either ^ c, stack[3 * third :]])
        if len(stack) == 2:
            carried.append(stack[:1] & stack[1:])
            stack = stack[:1] ^ stack[1:]
        if not carried:
            del columns[weight + 1]
        total.append(stack[0] if len(stack) else None)
        weight += 1
    return total


def top_positions(total: list, rows, k: int):
    """Positions of the ``k`` largest scores among ``rows`` (a bitmap), the first of equal ones."""
    import numpy as np

    sure, n_sure, rest = np.zeros_like(rows), 0, rows
    for slice_ in reversed(total):
        if slice_ is None:
            continue
        upper = rest & slice_
        n = int(np.bitwise_count(upper).sum())
        if n_sure + n >= k:
            rest = upper
        else:
            sure, n_sure, rest = sure | upper, n_sure + n, rest & ~slice_
    positions = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    return np.concatenate([positions(sure), positions(rest)[: k - n_sure]])


def signed_digits(weights):
    """Two arrays whose difference is ``weights``, with as few set bits as there can be: 7 is 8 - 1."""
    import numpy as np

    size = np.abs(weights)
    half, more = size >> 1, size + (size >> 1)
    plus, minus = more & (half ^ more), half & (half ^ more)
    return np.where(weights < 0, minus, plus), np.where(weights < 0, plus, minus)


def search_slices(ids, vectors, query_ids, query_vectors, k: int):
    """The ``k`` best rows of a block for each query, by inner product of whole numbers."""
    import numpy as np

    values, asked = vectors.astype(np.int64), query_vectors.astype(np.int64)
    slices = bit_slices((values - values.min(initial=0)).astype(np.uint64))
    everyone = bit_slices(np.ones((len(ids), 1), np.uint64))[0, 0]
    # Times a negative component, a large value counts as little as its complement does times a positive one.
    signed = slices, ~slices
    found = []
    for query, weights in zip(query_ids, asked, strict=True):
        columns: dict = {}
        for negative, digits in enumerate(signed_digits(weights)):
            for shift in range(int(digits.max(initial=0)).bit_length()):
                chosen = np.flatnonzero(digits >> shift & 1)
                for bit, slice_ in enumerate(signed[negative]):
                    columns.setdefault(shift + bit, []).append(slice_[chosen])
        rows = everyone.copy()
        if (at := np.searchsorted(ids, query)) < len(ids) and ids[at] == query:
            rows[at // 64] ^= np.uint64(1) << np.uint64(at % 64)
        best = top_positions(add_slices(columns), rows, k)
        found.append((np.full(len(best), query), ids[best], values[best] @ weights))
    return [np.concatenate(column) for column in zip(*found, strict=True)]


def top_products(table: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` rows that suit each query best.

    ``table`` and ``queries`` need vec_id and embedding; other columns are ignored. Every
    component x counts as floor(``scale`` * x); the score is the inner product of those
    integers and must fit 64 bits. A query's own vec_id is no match for it, and equal scores
    go to the smaller vec_id. Vectors that are null or hold null or non-finite components
    take no part; shorter vectors count as filled up with zeros; a repeated vec_id counts once.
    """
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("embedding")
    rows, asked = (usable_vectors(t).select("vec_id", whole) for t in (table, queries))
    return best_matches(rows, asked, k, search_slices, "long", table.count(), queries.count())
