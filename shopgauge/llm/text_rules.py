"""Quality rules: drop texts that are too short, repeat themselves, or don't look like any known language.

What a text looks like is told by two histograms, of its kinds of characters and of the commonest
words of a few languages. Each language's reference is the mean histogram of the corpus's own documents
in it. A text stays if its Jensen-Shannon distances to one language's references lie within limits.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopgauge.session import new_run_dir

#: Words that make up a good part of any prose in English, German, French and Spanish.
COMMON = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which you were "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach "
    "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son "
    "el que y los se del las por con para una su al lo como más pero sus le ya o este sí porque esta entre cuando muy sin sobre"
).split()

#: Kinds of characters, by first byte in UTF-8: a-z, A-Z, digits, white space, marks of prose, other ASCII characters, all beyond ASCII.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\r\v\f", ".,;:!?'\"()-")

#: Characters that prose has few of.
SYMBOLS = b"#*$%&|<>"

#: Words of a window, for finding repeats.
WINDOW = 8

#: A text needs this many words, and at most this percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30

#: Largest distances from a language's kinds of characters and common words; 0 means equal, 1 nothing in common.
#: The histograms of shorter texts stray further by chance, so a limit grows by its second number over the
#: square root of the text's characters or words.
CHARACTER_LIMIT, WORD_LIMIT = (0.15, 1.3), (0.15, 1.6)

#: Texts of fewer words hold too few common ones to compare, and don't count for references.
WORDS_TO_COMPARE = 60

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """How many of ``words`` lie in a window of eight that occurs twice or more."""
    import numpy as np

    numbers: dict[bytes, int] = {}
    runs = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    size = 1
    while size < WINDOW and len(runs) > size:
        # A number for each distinct pair of neighbouring runs, so for each distinct run of twice the size.
        kinds, runs, counts = np.unique(runs[:-size] * len(words) + runs[size:], return_inverse=True, return_counts=True)
        if len(kinds) == len(runs):
            return 0
        size *= 2
    if size < WINDOW:
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[runs] > 1)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


class Measures:
    """Counts and histograms of UTF-8 texts."""

    def __init__(self):
        import numpy as np

        self._kinds = np.full(256, len(KINDS))
        for i, letters in enumerate(KINDS):
            self._kinds[list(letters.encode())] = i
        self._kinds[0x80:0xC0], self._kinds[0xC0:] = len(KINDS) + 2, len(KINDS) + 1  # later bytes of a character; its first
        self._common = [w.encode() for w in dict.fromkeys(COMMON)]

    def __call__(self, text: bytes):
        """The five counts, the histogram of characters and that of common words, with all other words last."""
        from collections import Counter

        import numpy as np

        each = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        characters = np.bincount(self._kinds, each, len(KINDS) + 3)[:-1]
        words = text.split()
        found = Counter(words)
        common = [found[w] for w in self._common]
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts = (
            len(words),
            int(characters.sum() - characters[3]),
            int(each[list(SYMBOLS)].sum()),
            len(lines) - len(set(lines)),
            repeated_words(words),
        )
        return counts, characters.astype(np.int32), [*common, len(words) - sum(common)]


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the five counts and both histograms of every row. Without a lang column, lang is null."""
    integers = ", ".join(f"{c} long" for c in COUNTS)

    def measure(batches: Iterator) -> Iterator:
        import pyarrow as pa

        of = Measures()
        for batch in batches:
            found = [of(t.as_buffer().to_pybytes()) for t in batch.column("text")]
            counts = [pa.array([f[0][i] for f in found], pa.int64()) for i in range(len(COUNTS))]
            histograms = [pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *counts, *histograms], ["doc_id", "lang", *COUNTS, "characters", "common"]
            )

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    texts = docs.select(F.col("doc_id").cast("long"), lang.alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(measure, f"doc_id long, lang string, {integers}, characters array<int>, common array<int>")


def base_failed() -> Column:
    """Whether a text is too short or repeats itself too much."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _shares(histograms):
    """An Arrow column of histograms as a matrix whose rows sum up to 1; those of empty texts to 0."""
    import numpy as np

    table = histograms.flatten().to_numpy().reshape(len(histograms), -1).astype(np.float64)
    return table / np.maximum(1, table.sum(axis=1, keepdims=True))


def distances(histograms, reference):
    """Jensen-Shannon distances, from 0 to 1, of the rows of ``histograms`` to a reference."""
    import numpy as np

    def entropy(shares):
        return -(shares * np.log2(np.where(shares > 0, shares, 1))).sum(axis=-1)

    return np.sqrt(np.maximum(0, entropy((histograms + reference) / 2) - (entropy(histograms) + entropy(reference)) / 2))


def language_references(texts: DataFrame) -> list[tuple]:
    """For each language among ``measured`` texts, the mean histograms of characters and of common words.

    Only texts that pass the base rules and are long enough to compare count.
    """
    import numpy as np

    def add_up(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            shares = np.hstack([_shares(batch.column(c)) for c in ("characters", "common")])
            langs = np.array(batch.column("lang").to_pylist(), object)
            names = sorted(set(langs))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([shares[langs == n].sum(axis=0) for n in names], pa.list_(pa.float64()))], ["lang", "total"])

    known = texts.where(~base_failed() & (F.col("n_words") >= WORDS_TO_COMPARE) & F.col("lang").isNotNull())
    sums = known.select("lang", "characters", "common").mapInArrow(add_up, "lang string, total array<double>")
    bins = sums.select("lang", F.posexplode("total").alias("bin", "part")).groupBy("lang", "bin").agg(F.sum("part").alias("total"))
    # One short row for each language.
    rows = bins.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("bin", "total")))["total"].alias("totals")).orderBy("lang").collect()
    split = len(KINDS) + 2
    return [tuple(np.array(part) / sum(part) for part in (r["totals"][:split], r["totals"][split:])) for r in rows]


def apply_rules(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, five counts, base_failed, distances to the nearest language, and whether it is kept.

    ``docs`` needs doc_id and text, and lang to learn references from; other columns are ignored.
    Null and empty texts have no words and fail the base rules, so they aren't kept. Where no document has a language,
    only the base rules decide. Repeated rows each get a row. Needs a checkpoint folder.
    """
    path = new_run_dir(docs.sparkSession, "text-measures")
    measured(docs).write.parquet(path)
    texts = docs.sparkSession.read.parquet(path)
    references = language_references(texts)

    def compare(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            characters, common = (_shares(batch.column(c)) for c in ("characters", "common"))
            words, letters = (np.maximum(1, batch.column(c).to_numpy()) for c in ("n_words", "word_chars"))
            nearest, best = np.zeros((2, len(batch))), np.full(len(batch), np.inf)
            for their_characters, their_words in references:
                pair = np.stack([distances(characters, their_characters), distances(common, their_words)])
                # How much of its limit a text uses up, by the worse of both histograms.
                used = pair / [CHARACTER_LIMIT[0] + CHARACTER_LIMIT[1] / np.sqrt(letters), WORD_LIMIT[0] + WORD_LIMIT[1] / np.sqrt(words)]
                used = np.where(words < WORDS_TO_COMPARE, used[0], used.max(axis=0))
                nearest, best = np.where(used < best, pair, nearest), np.minimum(used, best)
            like = (best <= 1) if references else np.ones(len(batch), bool)
            kept = [batch.column(c) for c in ("doc_id", *COUNTS)]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, nearest), pa.array(like)], ["doc_id", *COUNTS, "character_distance", "word_distance", "like"])

    integers = ", ".join(f"{c} long" for c in COUNTS)
    judged = texts.drop("lang").mapInArrow(compare, f"doc_id long, {integers}, character_distance double, word_distance double, like boolean")
    failed = base_failed()
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & F.col("like")).alias("kept"), "character_distance", "word_distance")
