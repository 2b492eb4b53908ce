"""Secrets in texts: known forms of credentials, and tokens that pass for random strings.

Known forms are found by pattern. Any other long token of letters and digits goes through a
battery of tests of randomness. Its encoding is the smallest alphabet that holds it: that says
what random keys of that encoding look like. A chi-squared test compares how often each symbol
occurs, a runs test counts changes between kinds of symbols, and two serial tests look for
correlation with the symbol before and the one before that. Together they give the chance
that a random string looks no more regular: near 0 for words and paths, anything from 0 to 1
for real keys.

How many tokens pass by luck depends on their length, so the threshold does too. For each
length, it is the lowest at which at most a set share of the accepted tokens can be ordinary
text, judging by how many of the tokens have high chances. Everything is built from column
functions and runs inside Spark's own execution.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms: kind, pattern, and the group and length that a match must reach to count.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
KINDS = [*(kind for kind, *_ in FORMS), "random"]

#: Tokens that the tests of randomness are for.
TOKEN = r"\b[A-Za-z0-9+/_-]{20,}+"

#: A text in which none of these can be found has no secrets. They are quick to look for.
HINTS = [r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6}", r"AKIA", r"[0-9a-f]{24}", TOKEN]

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Encodings from the smallest alphabet up: a pattern for its tokens, and its symbols by kind.
ENCODINGS = [
    (r"^[0-9a-f]+$", [DIGITS, LOWER[:6]]),
    (r"^[0-9A-F]+$", [DIGITS, UPPER[:6]]),
    (r"^[A-Z2-7]+$", [UPPER, DIGITS[2:8]]),
    (r"^[0-9a-z]+$", [DIGITS, LOWER]),
    (r"^[0-9A-Z]+$", [DIGITS, UPPER]),
    (r"^", [UPPER, LOWER, DIGITS + "+/"]),
]

#: Tokens share a threshold with others of the same eighth of their length, up to this many eighths.
LENGTHS = 32
BINS = 20


def _spans(text: Column, order: int, pattern: str, group: int, least: int) -> Column:
    """start, order, end and token of each match in turn; later steps drop those that are too short."""
    all_ = lambda of: F.regexp_extract_all(text, F.lit(pattern), F.lit(of))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"), all_(0).alias("match"), all_(group).alias("token"))
    kind = "array<struct<start:int,order:int,end:int,token:string>>"

    def add(seen: Column, step: Column) -> Column:
        start = seen["at"] + step["gap"]
        end = start + F.length(step["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), step["token"].alias("token"))
        return F.struct(end.alias("at"), F.when(F.length(step["token"]) >= least, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    none = F.array().cast(kind)
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])
    return found


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _encoding(token: Column) -> Column:
    """The smallest alphabet that holds the token: its symbols, the kind of each, how many there
    are, and the chances that two neighbours of a random token are of one kind, or three."""
    found = F.lit(None)
    for pattern, groups in reversed(ENCODINGS):
        k = sum(map(len, groups))
        facts = {
            "symbols": "".join(groups),
            "kinds": "".join(str(i) * len(g) for i, g in enumerate(groups)),
            "k": float(k),
            "two": sum((len(g) / k) ** 2 for g in groups),
            "three": sum((len(g) / k) ** 3 for g in groups),
        }
        found = F.when(token.rlike(pattern), F.struct(*(F.lit(v).alias(name) for name, v in facts.items()))).otherwise(found)
    return found


def _regularity(token: Column, code: Column) -> Column:
    """The sum of the squares of four standard scores: about chi-squared, with 4 degrees of freedom, for random tokens."""
    n, k = F.length(token).cast("double"), code["k"]
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    repeats = total(F.transform(F.split(code["symbols"], ""), lambda c: F.pow(n - F.length(F.replace(token, c)), F.lit(2))))
    uniform = (repeats * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    kinds = F.call_function("translate", token, code["symbols"], code["kinds"])
    changes = F.length(F.regexp_replace(kinds, r"(.)(?=\1|$)", "")).cast("double")
    runs = (changes - (n - 1) * (1 - code["two"])) / F.sqrt((n - 1) * code["two"] * (1 - code["two"]) + 2 * (n - 2) * (code["three"] - code["two"] * code["two"]))

    def serial(places: Column, lag: int) -> Column:
        pairs = F.zip_with(F.slice(places, 1, F.size(places) - lag), F.slice(places, 1 + lag, F.size(places)), lambda a, b: a * b)
        return total(pairs) / ((k * k - 1) / 12 * F.sqrt(n - lag))

    places = F.transform(F.split(token, ""), lambda c: F.instr(code["symbols"], c) - (k + 1) / 2)
    squares = _bound(places, lambda p: F.pow(serial(p, 1), F.lit(2)) + F.pow(serial(p, 2), F.lit(2)))
    return F.pow(uniform, F.lit(2)) + F.pow(runs, F.lit(2)) + squares


def chance_of_random(token: Column) -> Column:
    """The chance that a random token of the same length and encoding looks at least as regular."""
    token = F.translate(token, "-_", "+/")
    total = _bound(_encoding(token), lambda code: _regularity(token, code))
    return _bound(total, lambda t: F.exp(-t / 2) * (1 + t / 2))


def _length_class(token: Column) -> Column:
    return F.least(F.floor(F.length(token) / 8), F.lit(LENGTHS)).cast("int")


def randomness_thresholds(docs: DataFrame, false_share: float = 0.05) -> list[float]:
    """For each class of lengths, the chance from which a token counts as random.

    Real keys have evenly spread chances, so twice the number above one half estimates how
    many there are; what else a threshold lets in is ordinary text. Reads all documents, counts
    a repeated token once, and collects one count for each class and twentieth.
    """
    tokens = docs.where(F.col("text").rlike(TOKEN)).select(F.explode(_spans(F.col("text"), 0, TOKEN, 0, 20)["token"]).alias("token")).distinct()
    tokens = tokens.select(
        _length_class(F.col("token")).alias("length"), F.least(F.floor(chance_of_random(F.col("token")) * BINS), F.lit(BINS - 1)).cast("int").alias("bin")
    )
    counts = [[0] * BINS for _ in range(LENGTHS + 1)]
    for row in tokens.groupBy("length", "bin").count().collect():
        counts[row["length"]][row["bin"]] = row["count"]
    thresholds = []
    for row in counts:
        real = 2 * sum(row[BINS // 2 :])
        for low in range(1, BINS // 2 + 1):
            accepted, expected = sum(row[low:]), real * (1 - low / BINS)
            # The root of the count is left for chance.
            if accepted - expected <= false_share * accepted + math.sqrt(accepted):
                break
        thresholds.append(low / BINS)
    return thresholds


def secret_spans(text: Column, thresholds: list[float]) -> Column:
    """start, kind and end of each find in a text, in order; none for null.

    Positions are code points, ends exclusive. Known forms are found leftmost first without
    overlaps within a kind. A random token counts only where it touches no known form.
    """
    text, limits = F.coalesce(text, F.lit("")), F.array(*map(F.lit, thresholds))
    known = F.concat(*(_spans(text, i, pattern, group, least) for i, (_, pattern, group, least) in enumerate(FORMS)))
    tokens = _spans(text, KINDS.index("random"), TOKEN, 0, 20)

    def all_spans(known: Column) -> Column:
        clear = F.filter(tokens, lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
        return F.concat(known, F.filter(clear, lambda s: chance_of_random(s["token"]) >= F.element_at(limits, _length_class(s["token"]) + 1)))

    kinds = F.array(*map(F.lit, KINDS))
    found = F.transform(
        F.array_sort(F.element_at(F.transform(F.array(known), all_spans), 1)),
        lambda s: F.struct(s["start"].alias("start"), F.element_at(kinds, s["order"] + 1).alias("kind"), s["end"].alias("end")),
    )
    hinted = reduce(Column.__or__, (text.rlike(hint) for hint in HINTS))
    return F.when(hinted, found).otherwise(F.array().cast("array<struct<start:int,kind:string,end:int>>"))


def written_spans(spans: Column) -> Column:
    """kind:start:end of each span, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """doc_id, finds by known form (n_assign, n_access, n_hex), base_sha256 and spans of every row.

    base_sha256 digests the written spans of the known forms; spans also holds random tokens.
    A null or empty text has no finds. Other columns are ignored; repeated rows each get a row.
    """
    found = docs.select("doc_id", secret_spans(F.col("text"), randomness_thresholds(docs, false_share)).alias("secrets"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = written_spans(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *map(number, KINDS[:-1]), F.sha2(base, 256).alias("base_sha256"), written_spans(F.col("secrets")).alias("spans"))


def masked_text(text: Column, thresholds: list[float], mask: str = "[secret]") -> Column:
    """``text`` with ``mask`` in place of each secret; finds that touch or overlap become one."""

    def add(seen: Column, s: Column) -> Column:
        gap = F.when(s["start"] > seen["at"], F.concat(F.substring(text, seen["at"] + 1, s["start"] - seen["at"]), F.lit(mask)))
        first = F.when((seen["at"] == 0) & (s["start"] == 0), F.lit(mask))
        return F.struct(
            F.greatest(seen["at"], s["end"]).alias("at"),
            F.array_append(seen["parts"], F.coalesce(gap, first, F.lit(""))).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda seen: F.concat(F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text)))
    return _bound(secret_spans(text, thresholds), lambda spans: F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(text))
