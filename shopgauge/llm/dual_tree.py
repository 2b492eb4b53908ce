"""Ranked lexical search: the best documents of a corpus for each item of a query set, exactly.

A score is the inner product of an item's term weights with a document's damped term counts.
Neither has negative coordinates, so the largest coordinates of a group of items and of a group
of documents give a bound on every score between the two groups. Both sides form a tree of such
groups, and the search walks down both at once. It leaves out a pair of groups as soon as their
bound falls short of the weakest k-th score that an item of the group has so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.session import new_run_dir

#: Items searched for in one pass over the documents.
ITEMS = 1024

#: Cells of the table that holds one block of documents while it is searched.
CELLS = 1 << 23

#: Documents, or groups of them, in a group.
FAN = 8

#: One in so many documents is searched beforehand, for scores that every item's k-th best reaches.
SCOUTS = 64

#: Stands for a null doc_id inside the search.
UNNAMED = -(1 << 63)

#: Letters of terms as they are, with A-Z lower-cased; all other bytes become spaces.
FOLD = bytes(ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))

_VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return text.translate(FOLD).split()


def term_vectors(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms) and, for ``known`` terms, their numbers and counts, for documents with terms."""

    def count(batches: Iterator) -> Iterator:
        from collections import Counter

        import pyarrow as pa

        for batch in batches:
            sizes, numbers, counts = [], [], []
            for text in batch.column("text"):
                found = Counter(words := terms(text.as_buffer().to_pybytes()))
                both = known.keys() & found.keys()
                sizes.append(len(words))
                numbers.append([known[w] for w in both])
                counts.append([found[w] for w in both])
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (numbers, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(UNNAMED)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, _VECTORS).where("n > 0")


@dataclass(frozen=True)
class Group:
    """Items by number, all their terms, and those terms' weights: the items' largest coordinates."""

    items: object
    terms: object
    weights: object
    parts: tuple[Group, ...]


def item_tree(items: list, weights, members=None) -> Group:
    """A binary tree over items, given as arrays of term numbers. Items that share heavy terms stay together."""
    import numpy as np

    members = np.arange(len(items)) if members is None else members
    parts = ()
    if len(members) > 1:
        near = np.zeros(len(weights))
        near[items[members[0]]] = weights[items[members[0]]]
        order = members[np.argsort([-near[items[i]].sum() for i in members], kind="stable")]
        parts = tuple(item_tree(items, weights, half) for half in np.array_split(order, 2))
    every = np.unique(np.concatenate([items[i] for i in members]))
    return Group(members, every, weights[every], parts)


class Search:
    """The ``k`` best documents for each item among all blocks given to ``add``."""

    def __init__(self, items: list, weights, k: int, floors):
        import numpy as np

        self._tree, self._weights, self._k = item_tree(items, weights), weights, k
        self._floors = np.maximum(1, floors)  # scores of 0 don't count
        self._best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]

    def add(self, ids, rows, numbers, values) -> None:
        """Documents with their ``ids``; each of ``values`` belongs to a row and a term number."""
        import numpy as np

        # Documents led by the same term get the same group, whose largest coordinates then stay telling.
        lead, strength = np.zeros(len(ids), np.int64), self._weights[numbers] * values
        order = np.argsort(strength, kind="stable")
        lead[rows[order]] = numbers[order]
        order = np.argsort(lead, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        table = np.zeros((len(ids), len(self._weights)), np.float32)  # values stay below 2^24, so they are exact
        table[place[rows], numbers] = values
        self._ids, self._levels = ids[order], [table]
        while len(table) > FAN:
            table = np.maximum.reduceat(table, np.arange(0, len(table), FAN))
            self._levels.append(table)
        self._visit(self._tree, len(self._levels) - 1, np.arange(len(table)))

    def _visit(self, group: Group, level: int, nodes) -> None:
        import numpy as np

        bounds = self._levels[level][np.ix_(nodes, group.terms)].astype(np.float64) @ group.weights
        reach = bounds >= self._floors[group.items].min()
        nodes = nodes[reach]
        if not len(nodes):
            return
        if group.parts and len(group.items) > level * FAN:
            for part in group.parts:
                self._visit(part, level, nodes)
        elif level:
            below = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
            self._visit(group, level - 1, below[below < len(self._levels[level - 1])])
        else:  # one item and single documents: the bounds are the scores
            self._keep(int(group.items[0]), self._ids[nodes], bounds[reach].astype(np.int64))

    def _keep(self, item: int, ids, scores) -> None:
        import numpy as np

        ids, scores = (np.concatenate(pair) for pair in zip(self._best[item], (ids, scores), strict=True))
        best = np.lexsort((ids, -scores))[: self._k]
        self._best[item] = ids[best], scores[best]
        if len(best) == self._k:
            self._floors[item] = max(self._floors[item], scores[best[-1]])

    def found(self) -> list:
        """For each item, the ids and scores of its best documents."""
        return self._best


def _best(vectors: DataFrame, names: list, items: list, weights, k: int, n_docs: int, n_terms: int, floors) -> DataFrame:
    """item_id, doc_id and score of the ``k`` best documents of each item, from each task."""

    def search(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        found, most = Search(items, weights, k, floors), max(FAN, CELLS // len(weights))
        for batch in batches:
            for at in range(0, len(batch), most):
                part = batch.slice(at, most)
                numbers, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                rows = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy())
                length = 50 + 50 * part.column("n").to_numpy() * n_docs // n_terms
                values = 1_000_000_000 * counts // (1000 * counts + 20 * length[rows])
                found.add(part.column("doc_id").to_numpy(), rows, numbers, values)
        for name, (ids, scores) in zip(names, found.found(), strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "item_id long, doc_id long, score long")


def _ranked(best: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, block: list, k: int) -> DataFrame:
    import numpy as np

    spark, known = docs.sparkSession, {}
    items = [np.array(sorted({known.setdefault(t, len(known)) for t in terms(row["text"].encode())}), np.int64) for row in block]
    names = [row["item_id"] for row in block]
    path = new_run_dir(spark, "term-vectors")
    term_vectors(docs, known).write.parquet(path)
    vectors = spark.read.schema(_VECTORS).parquet(path)
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not known or not n_docs:
        return spark.createDataFrame([], "item_id long, doc_id long, score long, rank int")
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each of the items' terms
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(known))], np.float64)
    places = {name: i for i, name in enumerate(names)}
    floors = np.zeros(len(items), np.int64)
    scouts = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(SCOUTS)) == 0)
    for row in _ranked(_best(scouts, names, items, weights, k, n_docs, n_terms, floors), k).where(F.col("rank") == k).collect():
        floors[places[row["item_id"]]] = row["score"]
    return _ranked(_best(vectors, names, items, weights, k, n_docs, n_terms, floors), k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for every item; fewer if fewer score above 0.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored. The rarer
    a term is among documents, the more it weighs; the longer a document is, the less each of
    its terms counts. Equal scores are ranked by doc_id, nulls first. Repeated documents are each
    ranked; rows that share an item_id, or have none, are one item with the terms of all. Items without terms, and
    all items if there are no documents, have no rows. Needs a checkpoint folder.
    """
    whole = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long, rank int")
    for block in batched(whole.orderBy("item_id").toLocalIterator(), ITEMS):
        found = found.unionByName(_search_block(docs, list(block), k))
    named = F.when(F.col("doc_id") != UNNAMED, F.col("doc_id")).alias("doc_id")
    return found.select("item_id", "rank", named, "score")
