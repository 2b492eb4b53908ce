"""Naive Bayes support vectors: a linear classifier of texts by the n-grams they hold.

Each n-gram is an indicator, scaled by its log-count ratio: how much more common it is in
texts of one class than in those of the other. A linear model with hinge loss is fitted to
the scaled indicators by dual coordinate descent, and a logistic curve, fitted to texts the
model has not seen, turns its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.session import new_run_dir


@dataclass(frozen=True)
class Classifier:
    """``keys`` are the known n-grams in ascending order; ``weights`` hold model times ratio."""

    keys: object
    weights: object
    bias: float
    slope: float
    shift: float

    def scorer(self) -> Callable:
        """A function from a text's n-gram keys, in which they may repeat, to the probability of label 1."""
        import math

        import numpy as np

        # Most keys aren't known; a table by 20 of their bits drops nearly all of those at once.
        maybe = np.zeros(1 << 20, bool)
        maybe[self._bits(self.keys)] = True
        keys = np.append(self.keys, 0)

        def probability(grams) -> float:
            grams = grams[maybe[self._bits(grams)]].astype(np.int32)
            at = np.searchsorted(self.keys, grams)
            known = np.unique(at[keys[at] == grams])
            margin = self.slope * (self.weights[known].sum() + self.bias) + self.shift
            return 1 / (1 + math.exp(-min(max(margin, -500), 500)))

        return probability

    @staticmethod
    def _bits(keys):
        return keys & 0xFFFFF


def log_count_ratios(positions, ends, labels, n: int, smooth: float = 1.0):
    """For each of ``n`` n-grams, the log of its share in texts of label 1 over that in the others."""
    import numpy as np

    of = np.repeat(labels, np.diff(ends))
    shares = []
    for label in (1, 0):
        counts = np.bincount(positions[of == label], minlength=n) + smooth
        shares.append(counts / (max(1, (labels == label).sum()) + 2 * smooth))
    return np.log(shares[0] / shares[1])


def descend(positions, ends, ratios, labels, cost: float, rounds: int, seed: int):
    """Weights of scaled indicators and of a constant, which minimise hinge loss.

    Solves the dual problem one text at a time: its multiplier moves to the best place
    between 0 and ``cost``, and the weights follow.
    """
    import numpy as np

    signs, random = np.where(labels == 1, 1.0, -1.0), np.random.default_rng(seed)
    weights, bias, multipliers = np.zeros(len(ratios)), 0.0, np.zeros(len(labels))
    rows = [positions[a:b] for a, b in zip(ends, ends[1:], strict=False)]
    scales = [ratios[r] for r in rows]
    sizes = [float(s @ s) + 1 for s in scales]
    for _ in range(rounds):
        moved = 0.0
        for i in random.permutation(len(rows)):
            slope = signs[i] * (weights[rows[i]] @ scales[i] + bias) - 1
            new = min(max(multipliers[i] - slope / sizes[i], 0), cost)
            if step := (new - multipliers[i]) * signs[i]:
                weights[rows[i]] += step * scales[i]
                bias += step
                moved, multipliers[i] = max(moved, abs(step)), new
        if moved < 1e-3 * cost:
            break
    return weights, bias


def logistic_curve(margins, labels, rounds: int = 50):
    """Slope and shift of the curve that gives each margin the probability of label 1."""
    import numpy as np

    hits = labels.sum()
    goal = np.where(labels == 1, (hits + 1) / (hits + 2), 1 / (len(labels) - hits + 2))
    x, at = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -500, 500)))
        at -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - goal) + 1e-3 * at)
    return float(at[0]), float(at[1])


def telling_keys(rows: DataFrame, least: int, ratio: float):
    """N-grams that ``least`` texts hold and whose log-count ratio is ``ratio`` or more either way, in order.

    ``rows`` has grams (distinct keys) and label. They are counted where they are; only the telling ones come back.
    """
    import numpy as np

    texts, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = rows.select("label", F.explode("grams").alias("gram")).groupBy("gram").agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
    shares = F.log((F.col("ones") + 1) / (ones + 2)) - F.log((F.col("n") - F.col("ones") + 1) / (texts - ones + 2))
    found = counts.where((F.col("n") >= least) & (F.abs(shares) >= ratio)).select("gram").toArrow()
    return np.sort(found["gram"].to_numpy())


def train(keys, found: list, labels, cost: float = 0.05, rounds: int = 40, folds: int = 4, seed: int = 3) -> Classifier:
    """Fits a classifier to texts, given as arrays of the places in ``keys`` of the n-grams they hold.

    Every text is scored once by a model fitted without it, for the curve. With
    texts of only one class, or none, the probability is that class's smoothed share.
    """
    import numpy as np

    labels = np.asarray(labels, np.int64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2 or not sum(map(len, found)):
        return Classifier(np.zeros(0, np.int64), np.zeros(0), 0.0, 0.0, float(np.log(share / (1 - share))))
    positions, ends = np.concatenate(found), np.concatenate([[0], np.cumsum([len(f) for f in found])])
    keys = keys.astype(np.int64)
    rows = np.arange(len(labels))

    def fitted(on):
        of = np.repeat(on, np.diff(ends))
        some, their = positions[of], np.concatenate([[0], np.cumsum(np.diff(ends)[on])])
        ratios = log_count_ratios(some, their, labels[on], len(keys))
        weights, bias = descend(some, their, ratios, labels[on], cost, rounds, seed)
        return weights * ratios, bias

    margins = np.zeros(len(labels))
    for fold in range(folds):
        weights, bias = fitted(rows % folds != fold)
        totals = np.concatenate([[0], np.cumsum(weights[positions])])
        out = rows % folds == fold
        margins[out] = (totals[ends[1:]] - totals[ends[:-1]])[out] + bias
    weights, bias = fitted(rows >= 0)
    return Classifier(keys, weights, float(bias), *logistic_curve(margins, labels))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """text and label of about ``most`` labelled documents at most, chosen by a hash of doc_id.

    Labels other than 0 and 1 don't count. Of several labels for a doc_id, the largest counts.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    part = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) <= int(share * (1 << 30)))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(part), "doc_id")


def fit(docs: DataFrame, labels: DataFrame, label: str, grams: Callable, most: int, least: int = 3, ratio: float = 0.7, **how) -> Classifier:
    """Learns ``label`` from at most about ``most`` documents, and from the n-grams that ``telling_keys`` picks.

    ``grams()`` makes a function from a UTF-8 text to its n-gram keys; it runs inside the tasks.
    Needs a checkpoint folder.
    """

    def distinct(batches: Iterator) -> Iterator:
        import numpy as np

        of = grams()
        for batch in batches:
            found = [np.unique(of(t.as_buffer().to_pybytes()).astype(np.int32)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int32())), batch.column("label")], ["doc_id", "grams", "label"])

    path, schema = new_run_dir(docs.sparkSession, "labelled-grams"), "doc_id long, grams array<int>, label int"
    labelled_sample(docs, labels, label, most).select("doc_id", "text", "label").mapInArrow(distinct, schema).write.parquet(path)
    rows = docs.sparkSession.read.schema(schema).parquet(path)
    keys = telling_keys(rows, least, ratio)

    def places(batches: Iterator) -> Iterator:
        import numpy as np

        for batch in batches:
            held = [np.flatnonzero(np.isin(keys, g.values.to_numpy(), assume_unique=True)).astype(np.int32) for g in batch.column("grams")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(held, pa.list_(pa.int32())), batch.column("label")], ["doc_id", "grams", "label"])

    table = rows.mapInArrow(places, schema).toArrow().sort_by("doc_id")
    return train(keys, [g.values.to_numpy() for g in table["grams"]], table["label"].to_numpy(), **how)


def probability(text: Column, model: Classifier, grams: Callable) -> Column:
    """The probability of label 1 for a column of texts. ``grams`` is as in ``fit``; a null text counts as empty."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        keys, of = grams(), model.scorer()
        for batch in batches:
            yield pa.array([of(keys(t.as_buffer().to_pybytes())) for t in batch], pa.float64())

    return scores(F.coalesce(text, F.lit("")))
