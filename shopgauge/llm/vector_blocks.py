"""Searches of many query vectors against all rows of a table, one block of rows at a time.

Rows are dealt into blocks of bounded size by a hash of their id, and queries into parts.
Each pair of a block and a part meets in one task, which returns only the best few rows
of its block for each query; a window then merges those.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that meet in one task at most, on average.
BLOCK_ROWS = 8192
PART_QUERIES = 4096


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id and embedding (array<double>) of rows with a non-null id and only finite components.

    Rows with the same vec_id count once, with the smallest of their vectors.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def matrix(column, width: int = 0):
    """A numpy matrix of a column of arrays; short ones are filled up with zeros."""
    import numpy as np
    import pyarrow as pa

    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = column.offsets.to_numpy()
    sizes, values = np.diff(ends), column.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def best_matches(rows: DataFrame, queries: DataFrame, k: int, search: Callable, score: str, n_rows: int, n_queries: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best rows, ties to the smaller vec_id.

    ``search(ids, vectors, query_ids, query_vectors, k)`` gets one block of rows in ascending
    order of their ids and one part of the queries, and returns matching arrays of query
    ids, row ids and scores: at most ``k`` rows for each query, without the query's own row.
    """
    blocks, parts = math.ceil(max(n_rows, 1) / BLOCK_ROWS), math.ceil(max(n_queries, 1) / PART_QUERIES)

    def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)
        return table.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), every).groupBy("block", "part")

    def match(block, part):
        import numpy as np
        import pyarrow as pa

        found = [np.zeros(0, np.int64)] * 3
        if block.num_rows and part.num_rows:
            ids, vectors = block["vec_id"].to_numpy(), matrix(block["embedding"])
            asked, query_vectors = part["vec_id"].to_numpy(), matrix(part["embedding"], vectors.shape[1])
            if query_vectors.shape[1] > vectors.shape[1]:
                vectors = np.pad(vectors, ((0, 0), (0, query_vectors.shape[1] - vectors.shape[1])))
            order = np.argsort(ids)
            found = search(ids[order], vectors[order], asked, query_vectors, k)
        kinds = pa.int64(), pa.int64(), pa.int64() if score == "long" else pa.float64()
        return pa.table([pa.array(a, kind) for a, kind in zip(found, kinds, strict=True)], ["query_id", "vec_id", "score"])

    found = (
        dealt(rows, "block", blocks, "part", parts)
        .cogroup(dealt(queries, "part", parts, "block", blocks))
        .applyInArrow(match, f"query_id long, vec_id long, score {score}")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
