"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A vector's code holds the signs of its components after several learned rotations. Codes
are split into bytes and each byte has its own index. If two codes differ in at most r bits,
then at least one of their bytes differs in very few (the pigeonhole principle), so probing
all near values of every byte finds each code within radius r. Those rows are ranked by the
inner product of the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.llm.vector_blocks import best_matches, matrix, usable_vectors


@dataclass(frozen=True)
class Codes:
    """Maps vectors to binary codes. ``longest`` is the greatest length of a vector: a further
    component makes all rows equally long, so that the nearest is the one of largest product."""

    mean: object
    rotation: object
    longest: float
    radius: int

    def extended(self, vectors, query: bool = False):
        import numpy as np

        lengths = np.einsum("ij,ij->i", vectors, vectors)
        last = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - lengths, 0))
        return np.column_stack([vectors, last])

    def of(self, vectors, query: bool = False):
        """Codes as bytes, a row for each vector. A query is drawn to the rows' length first."""
        import numpy as np

        if query:
            length = np.linalg.norm(vectors, axis=1, keepdims=True)
            vectors = vectors * (self.longest / np.where(length > 0, length, 1))
        return np.packbits((self.extended(vectors, query) - self.mean) @ self.rotation > 0, axis=1)


def learn_codes(sample, longest: float, k: int, bits: int = 256, recall: float = 0.98, rounds: int = 30, seed: int = 7) -> Codes:
    """Learns rotations whose signs keep most of the vectors' shape, and the radius to search.

    Each rotation starts at random in the space of the sample's main directions and is fitted
    to its own signs in turns. The radius takes in ``recall`` of the ``k`` nearest rows of the
    sample, which lie farther off than those of the whole table.
    """
    import numpy as np

    random = np.random.default_rng(seed)
    codes = Codes(0.0, None, longest, 0)
    full = codes.extended(sample)
    mean = full.mean(axis=0)
    directions = np.linalg.svd(full - mean, full_matrices=False)[2][: max(1, sample.shape[1])].T
    inner, rotations = (full - mean) @ directions, []
    while sum(r.shape[1] for r in rotations) < bits:
        turn = np.linalg.qr(random.normal(size=(inner.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(inner.T @ np.sign(inner @ turn))
            turn = u @ v
        rotations.append(directions @ turn)
    codes = Codes(mean, np.concatenate(rotations, axis=1)[:, :bits], longest, 0)
    asked = sample[random.permutation(len(sample))[:256]]
    near = np.argsort(-(asked @ sample.T), axis=1)[:, : k + 1]
    own, others = codes.of(asked, query=True), codes.of(sample)
    apart = np.bitwise_count(own[:, None] ^ others[near]).sum(axis=2)
    return Codes(mean, codes.rotation, longest, int(np.quantile(apart, recall)))


def byte_tables(codes, radius: int):
    """For each byte of the codes and each of its 256 values, the bitmap of rows near enough.

    Codes within ``radius`` have a byte among the first ``radius % n + 1`` of ``n`` that
    differs in at most ``radius // n`` bits, or a later one that differs in fewer.
    """
    import numpy as np

    n, values = codes.shape[1], np.arange(256, dtype=np.uint8)
    apart = np.bitwise_count(values[:, None] ^ values)
    tables = np.zeros((n, 256, -(-len(codes) // 8)), np.uint8)
    for i in range(n):
        most = radius // n - (i > radius % n)
        if most >= 0:
            tables[i] = np.packbits(apart[:, codes[:, i]] <= most, axis=1)
    return tables


def search_codes(codes: Codes):
    """A search of one block of rows, as ``best_matches`` takes it."""

    def search(ids, vectors, query_ids, query_vectors, k: int):
        import numpy as np

        own, asked = codes.of(vectors), codes.of(query_vectors, query=True)
        tables, at = byte_tables(own, codes.radius), np.arange(own.shape[1])
        words, found = np.ascontiguousarray(own.view(np.uint64).T), []
        bits_apart = lambda words, code: sum(np.bitwise_count(w ^ c).astype(np.uint16) for w, c in zip(words, code, strict=True))
        for query, vector, code in zip(query_ids, query_vectors, asked.view(np.uint64), strict=True):
            probed = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(tables[at, code.view(np.uint8)]), count=len(ids)))
            apart = bits_apart(words[:, probed], code)
            near = probed[apart <= codes.radius]
            if len(near) <= k:  # too few: the radius grows until it holds enough
                apart = bits_apart(words, code)
                near = np.flatnonzero(apart <= np.partition(apart, min(k, len(ids) - 1))[min(k, len(ids) - 1)])
            near = near[ids[near] != query]
            score = np.einsum("ij,j->i", vectors[near], vector)
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), query), ids[near][best], score[best]))
        return [np.concatenate(column) for column in zip(*found, strict=True)]

    return search


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 20, sample: int = 20_000, bits: int = 256) -> DataFrame:
    """query_id, rank, vec_id and score of about the ``k`` rows with the largest inner product.

    ``table`` and ``queries`` need vec_id and embedding; other columns are ignored. The codes
    are learned from about ``sample`` rows and index every row; ``bits`` is a multiple of 64.
    Scores are exact inner products in double precision. A query's own vec_id is no match for
    it, and equal scores go to the smaller vec_id. Vectors that are null, empty, all zeros or
    hold null or non-finite components take no part; a repeated vec_id counts once.
    """
    nonzero = F.exists("embedding", lambda x: x != 0)
    rows, asked = (usable_vectors(t).where(nonzero) for t in (table, queries))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    n_rows, longest = rows.agg(F.count("*"), F.max(length)).first()
    if not n_rows:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, sample / n_rows)
    learned = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    codes = learn_codes(matrix(learned.select("embedding").toArrow()["embedding"]), longest, k, bits)
    return best_matches(rows, asked, k, search_codes(codes), "double", n_rows, queries.count())
