"""Ranked search and text rules against plain versions, on small tables made up for the tests."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shopgauge.llm import dual_tree, text_rules

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_search(docs, items, k):
    """item_id, rank, doc_id and score, by scoring every pair."""
    counted = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    found = set()
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in TERM.findall((text or "").translate(LOWER))}
        scores = []
        for i, c, n in counted:
            length = 50 + 50 * n * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t, w in weights.items() if t in c)
            scores += [(-score, i)] if score > 0 else []
        found |= {(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    rnd = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["Été", "naïve", "漢字"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, "-".join(rnd.choices(words, weights, k=rnd.randrange(1, 90)))) for i in range(1500)]
    docs += [(1500, None), (1501, ""), (1502, " !? "), (1503, docs[3][1]), (1504, docs[3][1].upper()), (1505, "w299 " * 30_000)]
    items = [(i, " ".join(rnd.choices(words, k=12))) for i in range(30)] + [(30, None), (31, "..."), (32, "unheard")]
    tables = (
        spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, score int, rank string").repartition(3),
        spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, doc_id string"),
    )
    expected = plain_search(docs, items, 7)
    assert {tuple(r) for r in dual_tree.search_documents(*tables, 7).collect()} == expected
    # Many small blocks of documents and items give the same.
    monkeypatch.setattr(dual_tree, "CELLS", 1 << 14)
    monkeypatch.setattr(dual_tree, "ITEMS", 20)
    assert {tuple(r) for r in dual_tree.search_documents(*tables, 7).collect()} == expected


def test_search_on_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "item_id long, text string")
    rows = {(r["item_id"], r["rank"], r["doc_id"]) for r in dual_tree.search_documents(docs, items).collect()}
    assert rows == {(1, 1, None), (1, 2, 2), (1, 3, 2), (None, 1, 3)}
    assert dual_tree.search_documents(docs.limit(0), items).count() == dual_tree.search_documents(docs, items.limit(0)).count() == 0


def test_search_leaves_out_most_pairs(spark):
    """Documents that can't reach an item's best scores aren't compared with it one by one."""
    import numpy as np

    rnd = np.random.default_rng(4)
    weights, items = np.full(400, 5000.0), [np.arange(20 * i, 20 * i + 20) for i in range(20)]
    search, compared = dual_tree.Search(items, weights, 5, np.zeros(20, np.int64)), []
    search._keep = lambda item, ids, scores, keep=search._keep: (compared.append(len(ids)), keep(item, ids, scores))
    for block in range(10):
        topics = np.repeat(rnd.integers(0, 20, 512), 10)
        numbers = topics * 20 + np.tile(np.arange(10), 512)
        search.add(np.arange(512) + 512 * block, np.repeat(np.arange(512), 10), numbers, rnd.integers(1000, 900_000, len(numbers)))
    assert sum(compared) < 0.05 * 20 * 5120


def plain_counts(text):
    """The five counts of a text, by looking at every window."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_rules_count_like_a_plain_version(spark):
    rnd = random.Random(6)
    texts = [None, "", " \n\t ", "漢字 é# x\u0085y", "a " * 9, "x" * 50_000, "same line\nsame line\n \n \nsame line "]
    texts += [" ".join(rnd.choice("ab") for _ in range(rnd.randrange(60))).replace("a b", "a\nb") for _ in range(150)]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = sorted(text_rules.apply_rules(table).collect())
    assert len(rows) == len(texts)
    for row in rows:
        counts = plain_counts(texts[row["doc_id"]] or "")
        assert tuple(row)[1:6] == counts
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        # No language is known here, so only the base rules decide.
        assert (row["base_failed"], row["kept"]) == (failed, not failed)
    assert text_rules.apply_rules(table.limit(0)).count() == 0


def test_rules_tell_junk_from_prose(spark, data_dir):
    judged = text_rules.apply_rules(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")).where("not base_failed")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    kept = {r["quality"]: r["kept"] for r in judged.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_distances_are_those_of_jensen_and_shannon():
    import numpy as np

    one, other = np.array([[0.5, 0.5, 0.0], [0.0, 0.0, 1.0]]), np.array([0.5, 0.5, 0.0])
    assert np.allclose(text_rules.distances(one, other), [0, 1])
    middle = [0.75, 0.25]
    expected = math.sqrt(sum(0.5 * p * math.log2(p / m) for row in ([1.0, 0.0], [0.5, 0.5]) for p, m in zip(row, middle) if p))
    assert np.isclose(text_rules.distances(np.array([[1.0, 0.0]]), np.array([0.5, 0.5]))[0], expected)
