"""Near-duplicate documents: all that share three quarters of their word shingles, in groups.

Texts with equal shingle sets form a class, and only classes are compared. Of each set, the
sketch is the part with the smallest keys. Two sets over the threshold share at least a known
number of sketch keys, so it is enough to compare sets that meet in a prefix of their
sketches, ordered from the rarest key of the whole corpus to the most common one.

Prefixes adapt: where the keys of a prefix promise many candidates, it takes in more keys, and
a candidate must share as many more of them before it is verified against the whole sets.

A key that very many classes look under, such as one of a much-copied text, would still give
all their pairs. So its members meet in blocks of bounded size instead: there their whole sets
are compared, and only as many links come out as it takes to join what is
linked. Versions of one text share most of their keys, so keys with much the same members form
a crowd, whose members meet once and not again under each key.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.llm.shingles import Shingles
from shopgauge.operators.components import connected_components
from shopgauge.session import stored

#: Keys in a sketch.
SKETCH = 48

#: Sketch keys that sets over the threshold share. With random keys, a pair just at the threshold
#: shares fewer with a chance of about one in 10^10; more similar pairs practically never do.
SHARED = 15

#: Members of a key that still meet pair by pair; those of a more common one meet in blocks.
FEW = 64

#: Members in a block, on average.
BLOCK = 4096

#: Cost of verifying one candidate, in candidates found.
VERIFY = 20


def _enough(shared, one, other):
    """Whether sets of ``one`` and ``other`` keys that share ``shared`` are over the threshold."""
    return 100 * shared >= 75 * (one + other - shared)


def _least_shared(n: Column) -> Column:
    """Sketch keys that a set of ``n`` keys shares with any set over the threshold.

    Sets that are hardly longer than a sketch leave it little room to differ.
    """
    whole = F.ceil(n * 3 / 4)
    return F.greatest(F.least(whole, SKETCH - F.floor(n / 3)), F.least(F.lit(SHARED), whole)).cast("int")


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, class (equal for equal sets, null without shingles) and sketch of every row."""

    def sketch(batches: Iterator) -> Iterator:
        import hashlib

        import numpy as np
        import pyarrow as pa

        shingles = Shingles()
        for batch in batches:
            sets = [shingles(t.as_buffer().to_pybytes()) for t in batch.column("text")]
            names = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array(names, pa.int64()),
                    pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "class", "sketch"],
            )

    return _texts(docs).mapInArrow(sketch, "doc_id long, n_shingles long, class long, sketch array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def prefixes(classes: DataFrame) -> DataFrame:
    """key, class and need: the keys under which each class looks for candidates.

    ``classes`` has class, n_shingles and sketch. Keys that no other sketch holds lead to
    nobody, and classes with too few other keys drop out here. ``need`` is how many keys
    the class wants to share with a candidate, if that one wants no fewer.
    """
    keys = classes.select("class", "n_shingles", F.explode("sketch").alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    held = (
        keys.join(common, "key")
        .groupBy("class")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "key"))).alias("keys"), _least_shared(F.first("n_shingles")).alias("least"))
        .where(F.size("keys") >= F.col("least"))
    )
    room = F.size("keys") - F.col("least")

    def choice(need: int) -> Column:
        met = F.aggregate(F.slice("keys", 1, room + need), F.lit(0.0), lambda total, k: total + k["holders"] - 1)
        return F.when(F.col("least") >= need, F.struct((met * (1 + VERIFY / need)).alias("cost"), F.lit(need).alias("need")))

    best = F.array_min(F.array_compact(F.array(*map(choice, (1, 2, 4, 8)))))["need"]
    return held.withColumn("need", best).select("class", "need", F.explode(F.slice("keys", 1, room + F.col("need"))["key"]).alias("key"))


def with_crowds(posts: DataFrame) -> DataFrame:
    """``posts`` with the crowd of each key that more than FEW classes look under, null for other keys.

    A crowd is named after the smallest class under its keys. Classes are random numbers, so two
    keys fall into one crowd with a chance equal to the similarity of their members: those of
    near copies nearly always do, and unlike ones seldom make a crowd larger than its keys.
    """
    crowds = posts.groupBy("key").agg(F.count("*").alias("n"), F.min("class").alias("crowd")).where(F.col("n") > FEW)
    return posts.join(crowds.select("key", "crowd"), "key", "left")


def _candidates(posts: DataFrame) -> DataFrame:
    """a and b: pairs that share as many keys as either needs."""
    theirs = posts.select("key", F.col("class").alias("b"), F.col("need").alias("their_need"))
    pairs = posts.join(theirs, "key").where("class < b").groupBy(F.col("class").alias("a"), "b")
    return pairs.agg(F.count("*").alias("shared"), F.min(F.least("need", "their_need")).alias("need")).where("shared >= need").select("a", "b")


def _similar_sketches(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keeps the pairs whose sketches share enough keys for sets over the threshold."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("class").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("n_shingles").alias(f"n_{side}")), side)
    shared = F.size(F.array_intersect("sketch_a", "sketch_b"))
    sizes = F.least("n_a", "n_b") * 4 >= F.greatest("n_a", "n_b") * 3
    return pairs.where(sizes & (shared >= F.greatest(_least_shared(F.col("n_a")), _least_shared(F.col("n_b"))))).select("a", "b")


def shingle_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """class and its whole set, as bytes, for the documents whose doc_id ``members`` lists."""

    def sets(batches: Iterator) -> Iterator:
        import hashlib

        import pyarrow as pa

        shingles = Shingles()
        for batch in batches:
            found = [shingles(t.as_buffer().to_pybytes()).tobytes() for t in batch.column("text")]
            names = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), "little", signed=True) for s in found]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(found, pa.binary())], ["class", "set"])

    return _texts(docs).join(members, "doc_id", "left_semi").mapInArrow(sets, "class long, set binary").dropDuplicates(["class"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keeps the pairs whose whole sets are over the threshold."""

    def verify(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            kept = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                one, other = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                both = np.sort(np.concatenate([one, other]), kind="stable")
                kept.append(bool(_enough(int((both[1:] == both[:-1]).sum()), len(one), len(other))))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("class").alias(side), F.col("set").alias(f"set_{side}")), side)
    return pairs.mapInArrow(verify, "a long, b long")


def joining_links(sets: list):
    """Pairs of positions that join all of ``sets`` which are linked, directly or through others.

    Starts anywhere and follows links to sets not met so far. Each set is compared with all
    others at once, by counting the holders of its keys.
    """
    import numpy as np

    sizes = np.array([len(s) for s in sets], np.int64)
    _, keys, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[np.argsort(keys, kind="stable")]
    ends, own = np.cumsum(holders), np.split(keys, np.cumsum(sizes)[:-1])
    left, found = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        queue = [start] if left[start] else []
        left[start] = False
        while queue:
            at = queue.pop()
            shared = np.bincount(np.concatenate([owners[ends[k] - holders[k] : ends[k]] for k in own[at]]), minlength=len(sets))
            new = np.flatnonzero(left & _enough(shared, sizes[at], sizes))
            left[new] = False
            found += [(at, n) for n in new.tolist()]
            queue += new.tolist()
    return np.array(found, np.int64).reshape(-1, 2)


def _links_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """a and b: links that join all classes which share a crowd in ``members`` and are linked."""

    def compare(table):
        import numpy as np
        import pyarrow as pa

        names = table["class"].to_numpy()
        links = joining_links([np.frombuffer(s.as_buffer(), np.uint64) for s in table["set"]])
        return pa.table({"a": names[links[:, 0]], "b": names[links[:, 1]]})

    blocks = members.groupBy("crowd").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class"), "blocks").cast("int").alias("own")
    members = members.join(blocks, "crowd").select("crowd", "class", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return members.join(sets, "class").groupBy("crowd", F.least("own", "other"), F.greatest("own", "other")).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row: groups of documents joined by links.

    Two documents link when their sets of five-word shingles share at least 75 % of their
    union. component_id is the smallest doc_id that can be reached by links, itself included.
    ``docs`` needs doc_id and text; other columns are ignored. Null and empty texts have no
    shingles and no links. Repeated rows each get a row. Needs a checkpoint folder.
    """
    rows = sketches(docs).checkpoint()
    classes = (
        rows.where("n_shingles > 0")
        .groupBy("class")
        .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("r"))
        .select("class", "r.*")
        .checkpoint()
    )
    posts = stored(with_crowds(stored(prefixes(classes), "posts")), "crowds")
    active = classes.join(posts.select("class").distinct(), "class", "left_semi").checkpoint()
    sets = shingle_sets(docs, active.select("doc_id")).checkpoint()
    links = _verified(_similar_sketches(_candidates(posts.where("crowd is null")), active), sets)
    links = links.union(_links_in_blocks(posts.where("crowd is not null").select("crowd", "class").distinct(), sets))
    groups = connected_components(links)
    rows = rows.select("doc_id", "n_shingles", "class").join(groups, F.col("class") == F.col("node"), "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("component", "class").alias("group"))
    least = rows.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
