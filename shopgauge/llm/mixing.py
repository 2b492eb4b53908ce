"""Mixing documents so that domains reach target weights, with soft membership in domains.

A classifier trained on a labelled table gives each document its chances of belonging to each
domain. Rates then say how often each document should be seen: they are fitted by projected
gradient steps on the squared gaps between the domains' expected token totals and their targets.
A step needs only one sum for each domain over all documents, and moves every rate by its own
chances, never below 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.llm.word_tokens import KEPT_WORDS, word_tokens


@dataclass(frozen=True)
class Domains:
    """For each domain, its name, and per token id the log of its share of the domain's tokens."""

    names: list[str]
    scores: object
    sharpness: float

    def chances(self, ids):
        """The chances of each domain for one text. Without tokens, all are alike."""
        import numpy as np

        if not self.names:
            return np.zeros(0)
        total = self.scores.take(ids, axis=0).sum(axis=0) * (self.sharpness / math.sqrt(max(1, len(ids))))
        each = np.exp(total - total.max())
        return each / each.sum()


def learn_domains(labelled: DataFrame, path: str, most: int = 10_000) -> Domains:
    """Learns domains from about ``most`` rows at most of ``labelled`` (text and domain).

    Rows without a domain don't count, and repeated ones count once. Without any row, there are no domains. A quarter of the rows decides how sharp the chances are.
    """
    import numpy as np

    known = labelled.where(F.col("domain").isNotNull()).select(F.col("domain").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    share = min(1.0, most / max(1, known.agg(F.approx_count_distinct(F.xxhash64("text", "domain"))).first()[0]))
    part = known.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) <= int(share * (1 << 30))).distinct()

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = word_tokens(path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("domain"), pa.array([encoder.packed(t.as_buffer().to_pybytes()) for t in batch.column("text")], pa.binary())], ["domain", "ids"]
            )

    found = part.mapInArrow(count, "domain string, ids binary").toArrow().to_pylist()
    # Sorted, as the order after a shuffle can change from run to run.
    rows = [(domain, np.frombuffer(ids, word_tokens(path).dtype)) for domain, ids in sorted((r["domain"], r["ids"]) for r in found)]
    names = sorted({domain for domain, _ in rows})
    size = word_tokens(path).vocabulary
    counts = np.full((size, len(names)), 0.1)
    for i, (domain, ids) in enumerate(rows):
        if i % 4:
            counts[:, names.index(domain)] += np.bincount(ids, minlength=size)
    scores = np.log(counts / counts.sum(axis=0))

    def surprise(sharpness: float) -> float:
        model = Domains(names, scores, sharpness)
        return -sum(math.log(model.chances(ids)[names.index(domain)] + 1e-9) for domain, ids in rows[::4])

    if not names:
        return Domains(names, counts, 1.0)
    return Domains(names, scores, min((2.0**n for n in range(-6, 5)), key=surprise))


def domain_chances(docs: DataFrame, domains: Domains, path: str, kept: int = KEPT_WORDS) -> DataFrame:
    """doc_id, n_tokens and chances (one for each domain) of every row. A null text counts as empty."""

    def score(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        encoder = word_tokens(path, kept)
        for batch in batches:
            found = [np.frombuffer(encoder.packed(t.as_buffer().to_pybytes()), encoder.dtype) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, found), pa.int64()), pa.array(map(domains.chances, found), pa.list_(pa.float64()))],
                ["doc_id", "n_tokens", "chances"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(score, "doc_id long, n_tokens long, chances array<double>")


def _dot(values: list[float]) -> Column:
    return sum((F.element_at("chances", i + 1) * float(v) for i, v in enumerate(values)), F.lit(0.0))


def fit_rates(members: DataFrame, weights: list[float], tokens: float | None = None, close: float = 1e-4, patience: int = 10) -> DataFrame:
    """``members`` (n_tokens and chances) with a column rate, 0 or more.

    The expected token total of each domain, over all documents times their rates, is its
    weight's share of ``tokens``, up to ``close`` of the whole. By default, ``tokens`` is the
    least total for which no domain has to shrink, so that no document need be left out.
    Some weights can't be reached, such as any for two domains that every document belongs to alike. Then the
    search ends after ``patience`` steps without a closer fit, with the closest one it found.
    """
    sums = lambda rate: [F.sum(rate * F.col("n_tokens") * F.element_at("chances", i + 1)) for i in range(len(weights))]
    have = [x or 0.0 for x in members.agg(*sums(F.lit(1.0))).first()] if weights else []
    if not sum(have) or not sum(weights):
        return members.withColumn("rate", F.lit(1.0))
    goal = [w / sum(weights) for w in weights]
    tokens = tokens or max(h / g for h, g in zip(have, goal, strict=True) if g)
    # All steps are added up before the projection, so that a rate is one short expression however many there were.
    moved, best, since = [0.0] * len(goal), (math.inf, F.lit(1.0)), 0
    while since < patience:
        rate = F.greatest(F.lit(0.0), 1 - _dot(moved))
        total = have if not any(moved) else members.agg(*sums(rate)).first()
        gaps = [t - g * tokens for t, g in zip(total, goal, strict=True)]
        worst = max(map(abs, gaps))
        since = 0 if worst < 0.99 * best[0] else since + 1
        best = min(best, (worst, rate), key=lambda found: found[0])
        if worst <= close * tokens:
            break
        # Dividing by what a domain holds keeps the step safe and moves rare domains as fast as common ones.
        moved = [m + (gap / h if h else 0.0) for m, gap, h in zip(moved, gaps, have, strict=True)]
    return members.withColumn("rate", best[1])


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], path: str, tokens: float | None = None, kept: int = KEPT_WORDS
) -> DataFrame:
    """doc_id, n_tokens, domain (the likeliest), chances (by domain) and rate of every row.

    ``docs`` needs doc_id and text, ``labelled`` text and domain; other columns are ignored.
    ``targets`` are the domains' weights; those of domains without labelled rows don't count,
    and domains without a weight have weight 0. Without any domain, every rate is 1. Empty texts have no tokens and sway nothing.
    ``path`` is the tokenizer's file, and ``kept`` how many words' ids a Python worker keeps, at about
    200 bytes each; more save time. Repeated rows each get a row. Needs a checkpoint folder.
    """
    domains = learn_domains(labelled, path)
    members = domain_chances(docs, domains, path, kept).checkpoint()
    rated = fit_rates(members, [targets.get(name, 0.0) for name in domains.names], tokens)
    names = F.array(*map(F.lit, domains.names)).cast("array<string>")
    likeliest = F.get(names, F.array_position("chances", F.array_max("chances")).cast("int") - 1)
    return rated.select("doc_id", "n_tokens", likeliest.alias("domain"), F.map_from_arrays(names, "chances").alias("chances"), "rate")
