"""Conversation repair against trying every edit, on conversations made up for the tests."""

import hashlib
import random
from functools import cache

from shopgauge.llm import lightest_repair
from shopgauge.llm.lightest_repair import Agenda, repair_report, repaired_turns


def plain_repair(turns):
    """The least (cost, letters), from every sequence of edits with at most two insertions between turns."""

    @cache
    def rest(at, state, inserted):
        found = [(0, "")] if at == len(turns) and state in ("", "a") else []
        steps = [(3, "I", at, r) for r in "ua"] if inserted < 2 else []
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((4, "D", at + 1, None))
            if fault not in ("blank", "duplicate"):
                cut = 3 if fault else 0
                steps += [(cut, "K", at + 1, initial)] + [(3 + cut, "R", at + 1, r) for r in "ua"]
        for cost, letter, after, role in steps:
            if role is not None and state + role not in ("s", "u", "su", "ua", "au"):
                continue
            if tail := rest(after, state if role is None else role, inserted + 1 if letter == "I" else 0):
                found.append((cost + tail[0], letter + tail[1]))
        return min(found, default=None)

    return rest(0, "", 0)


def test_agenda_finds_the_lightest_repair(monkeypatch):
    rnd = random.Random(2)
    cases = [[(rnd.choice("suuaa "), rnd.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rnd.randrange(12))] for _ in range(600)]
    for block in (256, 3, 1):  # in one block or in many
        monkeypatch.setattr(lightest_repair, "BLOCK", block)
        for turns in cases:
            agenda = Agenda()
            for turn in turns:
                agenda.add(*turn)
            assert agenda.finish() == plain_repair(turns), turns


def test_report_and_repaired_turns(spark):
    # Made-up chat turns, some of them damaged on purpose.
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "assistant", "Bye."),
        (2, None, "system", "Be kind."), (2, 3, "user", "And then"), (3, 1, "user", " "), (4, 5, None, None),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "You."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string").repartition(3)
    listed = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 9, None)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns, listed).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    whole = sha("user:Who?", "assistant:You.")
    assert got == {
        1: (2, 0, 1, 0, 2, 7, "KKDIK", sha("user:Hello.", "assistant:Hi!", "user:", "assistant:Bye.")),
        2: (0, 0, 0, 1, 0, 6, "KKI", sha("system:Be kind.", "user:And then", "assistant:")),
        3: (0, 1, 0, 0, 0, 4, "D", sha()),
        4: (0, 1, 0, 0, 0, 4, "D", sha()),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
        None: (0, 0, 0, 0, 0, 0, "KK", whole),
    }
    edited = [tuple(r)[1:] for r in repaired_turns(turns).where("conv_id = 1").orderBy("place").collect()]
    assert edited == [(1, "K", "user", "Hello."), (2, "K", "assistant", "Hi!"), (3, "I", "user", ""), (4, "K", "assistant", "Bye.")]
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0


def test_long_conversation(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000) if i != 2500]
    (row,) = repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert (row["gaps"], row["illegal"], row["cost"]) == (1, 1, 3)
    assert row["audit"] == "K" * 2500 + "I" + "K" * 2499
