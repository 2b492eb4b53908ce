"""Repairs the structure of conversations with the lightest edits that make their roles alternate.

A sound conversation is empty, or has a system turn or none, followed by pairs of a user's and an
assistant's turn. The items of the search say how far a conversation is read and which role spoke last; a
deduction takes an item and one edit to a new item, and adds the edit's cost and letter. Adding
never makes a (cost, letters) pair smaller and keeps the order of two pairs, so Knuth's generalisation of Dijkstra's algorithm holds:
the smallest pair on the agenda is final for its item, and the search ends when the goal is.

Conversations of any length are read in blocks. Only the few items at a block's end are carried over.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.session import new_run_dir

#: ASCII white space.
SPACE = " \t\n\v\f\r"

#: What edits cost. Keeping costs nothing; a truncated turn that stays adds its own cost.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: Initials that may follow each other, with the first one alone.
NEXT = {"s", "u", "su", "ua", "au"}

#: Names for the initials of turns that get a new role or are put in.
ROLES = {"u": "user", "a": "assistant"}

#: Turns of a conversation that are searched at once.
BLOCK = 256

#: More than this can't be made up for: whatever follows one item can follow any other at this extra cost.
CATCH_UP = DELETE + INSERT

_TURNS = "conv_id long, place long, turn long, role string, text string, fault string"
_FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Agenda:
    """The lightest edits of one conversation, whose turns are added one by one."""

    def __init__(self):
        self._items = {"": (0, "")}  # last initial: cost, letters
        self._sure: list[str] = []  # letters that all items begin with
        self._turns: list[tuple[str, str | None]] = []

    def add(self, initial: str, fault: str | None) -> None:
        self._turns.append((initial, fault))
        if len(self._turns) == BLOCK:
            self._items = self._search(last=False)
            common = os.path.commonprefix([letters for _, letters in self._items.values()])
            self._sure.append(common)
            self._items = {state: (cost, letters[len(common) :]) for state, (cost, letters) in self._items.items()}
            self._turns = []

    def finish(self) -> tuple[int, str]:
        """Cost and letters (Keep, Rerole, Delete, Insert) of the best repair; of equal costs, the first in ASCII order."""
        ((cost, letters),) = self._search(last=True).values()
        return cost, "".join([*self._sure, letters])

    def _search(self, last: bool) -> dict[str, tuple[int, str]]:
        agenda = [(cost, letters, 0, state) for state, (cost, letters) in self._items.items()]
        heapq.heapify(agenda)
        final, ends = set(), {}
        while agenda:
            cost, letters, at, state = heapq.heappop(agenda)
            if (at, state) in final:
                continue
            if ends and cost > min(ends.values())[0] + CATCH_UP:
                break
            final.add((at, state))
            if at == len(self._turns):
                if last and state in ("", "a"):
                    return {state: (cost, letters)}
                ends = ends if last else ends | {state: (cost, letters)}
            for more, letter, after, new in self._deductions(at, state):
                heapq.heappush(agenda, (cost + more, letters + letter, after, new))
        return ends

    def _deductions(self, at: int, state: str) -> Iterator[tuple[int, str, int, str]]:
        for role in ROLES:
            if state + role in NEXT:
                yield INSERT, "I", at, role
        if at == len(self._turns):
            return
        initial, fault = self._turns[at]
        yield DELETE, "D", at + 1, state
        if fault in ("blank", "duplicate"):
            return
        more = TRUNCATED if fault == "truncated" else 0
        if state + initial in NEXT:
            yield more, "K", at + 1, initial
        for role in ROLES:
            if state + role in NEXT:
                yield REROLE + more, "R", at + 1, role


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation, from 1, and its first fault, if it has any.

    Ordered by turn, role and text. Faults are blank, duplicate (role and text came before) and
    truncated (the text doesn't end like a sentence).
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *texts).repartition("conv_id")
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    # Both windows run inside the partitions by conv_id.
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    fault = F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~end.isin(*".!?"), "truncated")
    return rows.withColumn("again", again).select("conv_id", place.alias("place"), "turn", "role", "text", fault.alias("fault"))


def _in_order(turns: DataFrame) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")


def _rows(batches: Iterable) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _tables(rows: Iterator[tuple], schema, size: int = 1024) -> Iterator:
    """Arrow batches of at most ``size`` rows."""
    from itertools import batched

    import pyarrow as pa

    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), schema.types, strict=True)], schema.names)


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``ordered_turns``: what is wrong with it, and its lightest edits.

    gaps counts missing turn numbers, illegal neighbours whose roles may not follow each other.
    """

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def found():
            for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
                agenda, faults, before, illegal = Agenda(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), None, 0
                first = latest = None
                distinct = 0
                for _, turn, initial, fault in rows:
                    agenda.add(initial, fault)
                    if fault:
                        faults[fault] += 1
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if turn is not None and turn != latest:
                        first, latest, distinct = turn if first is None else first, turn, distinct + 1
                gaps = latest - first + 1 - distinct if distinct else 0
                yield conv_id, gaps, *faults.values(), illegal, *agenda.finish()

        names = ["conv_id", *(c.split()[0] for c in _FOUND.split(", "))]
        yield from _tables(found(), pa.schema(zip(names, [pa.int64()] * 7 + [pa.string()], strict=True)))

    return _in_order(turns.select("conv_id", "place", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")).drop("place").mapInArrow(
        search, f"conv_id long, {_FOUND}"
    )


def _with_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Turns in order; the first of each conversation holds all that was found out about it."""
    found = repairs.select(F.col("conv_id").alias("of"), F.lit(1).cast("long").alias("first"), F.struct(*repairs.columns[1:]).alias("found"))
    joined = turns.join(found, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("first")), "left")
    return _in_order(joined.select("conv_id", "place", "role", "text", "found"))


def _edited(rows: Iterable[tuple], audit: str) -> Iterator[tuple[str, str, str]]:
    """Letter, role and text of each turn that a conversation has after its edits."""
    # Only a system turn in front makes the number of turns odd.
    role = 1 if (len(audit) - audit.count("D")) % 2 else 0
    names, letters = ("user", "assistant"), iter(audit)

    def speaker() -> str:
        return names[role % 2]

    for _, _, own, text, _ in rows:
        while (letter := next(letters)) == "I":
            yield letter, speaker(), ""
            role += 1
        if letter != "D":
            yield letter, own if letter == "K" else speaker(), text
            role += 1
    for letter in letters:
        yield letter, speaker(), ""
        role += 1


def _conversations(batches: Iterable) -> Iterator[tuple]:
    """conv_id, findings and edited turns of each conversation, to be read in order."""
    from itertools import chain

    for conv_id, rows in groupby(_rows(batches), lambda row: row[0]):
        first = next(rows)
        yield conv_id, first[4], _edited(chain([first], rows), first[4]["audit"])


def repaired_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), edit, role and text of every turn that the repaired conversations have.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns are ordered by turn,
    nulls first. A null role or text counts as empty, and rows with a null conv_id are one conversation. Repeated rows
    are duplicates, which go. Needs a checkpoint folder.
    """

    def edit(batches: Iterator) -> Iterator:
        import pyarrow as pa

        rows = ((conv_id, i, *turn) for conv_id, _, edited in _conversations(batches) for i, turn in enumerate(edited, 1))
        yield from _tables(rows, pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))

    rows = _stored(turns)
    return _with_repairs(rows, find_repairs(rows)).mapInArrow(edit, "conv_id long, place long, edit string, role string, text string")


def _stored(turns: DataFrame) -> DataFrame:
    path = new_run_dir(turns.sparkSession, "turns")
    ordered_turns(turns).write.parquet(path)
    return turns.sparkSession.read.schema(_TURNS).parquet(path)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For each conversation its faults, the cost and letters of its repair, and the SHA-256 of what it becomes.

    That is over its ``role:text`` lines. ``turns`` is as in ``repaired_turns``. ``conversations`` may list more
    conv_ids, once each; those without any turn have nothing to repair.
    """

    def digest(batches: Iterator) -> Iterator:
        import hashlib

        import pyarrow as pa

        def digests():
            for conv_id, found, edited in _conversations(batches):
                whole, gap = hashlib.sha256(), ""
                for _, role, text in edited:
                    whole.update(f"{gap}{role}:{text}".encode())
                    gap = "\n"
                yield conv_id, *found.values(), whole.hexdigest()

        names = ["conv_id", *(c.split()[0] for c in _FOUND.split(", ")), "repaired_sha256"]
        yield from _tables(digests(), pa.schema(zip(names, [pa.int64()] * 7 + [pa.string()] * 2, strict=True)))

    rows = _stored(turns)
    report = _with_repairs(rows, find_repairs(rows)).mapInArrow(digest, f"conv_id long, {_FOUND}, repaired_sha256 string")
    if conversations is None:
        return report
    every = conversations.select(F.col("conv_id").cast("long").alias("listed"))
    joined = every.join(report, F.col("listed").eqNullSafe(F.col("conv_id")), "left")
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return joined.select(F.col("listed").alias("conv_id"), *[F.coalesce(c, nothing.get(c, F.lit(0).cast("long"))).alias(c) for c in report.columns[1:]])
