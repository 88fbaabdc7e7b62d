"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

from chargevol.llm import turn_repair

WELL_FORMED = re.compile("(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, fault string"


def all_edits(rows: list[tuple[str, str | None]], insertions: int = 2) -> tuple[int, str]:
    """The cheapest edits of ``(initial, fault)`` rows, found by trying everything."""
    best = (1000, "")

    def go(at: int, initials: str, cost: int, edits: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if at == len(rows) and WELL_FORMED.fullmatch(initials):
            best = min(best, (cost, edits))
        if inserted < insertions:
            for role in "ua":
                go(at, initials + role, cost + 5, edits + "I", inserted + 1)
        if at < len(rows):
            initial, fault = rows[at]
            go(at + 1, initials, cost + 2, edits + "D", inserted)
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                go(at + 1, initials + initial, cost + extra, edits + "K", inserted)
                for role in "ua":
                    go(at + 1, initials + role, cost + 1 + extra, edits + "R", inserted)

    go(0, "", 0, "", 0)
    return best


def edits_of(rows: list[tuple[str, str | None]]) -> str:
    repair = turn_repair.Repair()
    found = [edit for no, row in enumerate(rows) for edit in repair.add(no, *row)] + list(repair.end())
    assert [no for _, no, _ in found if no is not None] == list(range(len(rows)))
    return "".join(edit for edit, _, _ in found)


def test_edits_are_the_cheapest_and_the_first_among_these():
    chance = random.Random(11)
    for _ in range(400):
        rows = [
            (chance.choice("suuaa?"), chance.choice([None, None, None, "truncated", "blank", "duplicate"]))
            for _ in range(chance.randint(0, 5))
        ]
        assert edits_of(rows) == all_edits(rows)[1], rows


def test_edits_become_final_while_the_conversation_goes_on():
    repair = turn_repair.Repair()
    for no in range(5000):
        list(repair.add(no, "ua"[no % 2], None))
        assert len(repair.waiting) < 10


def test_report_by_hand(spark):
    rows = [
        (1, 4, "user", "Is it?"), (1, 5, "assistant", "It is."), (1, 5, "assistant", "It is."), (1, 8, "user", "cut of"),
        (2, None, None, None), (3, 1, "assistant", "Fine."), (3, 2, "user", " \n"),
    ]
    turns = spark.createDataFrame([(*row, "clash") for row in rows], TURNS)
    listed = spark.createDataFrame([(1,), (2,), (3,), (9,), (9,)], "conv_id long")

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    edits = turn_repair.repaired(turns)
    assert [(r.edit, r.role, r.text) for r in edits.where("conv_id = 1").orderBy("step").collect()] == [
        ("K", "user", "Is it?"), ("K", "assistant", "It is."), ("D", "assistant", "It is."), ("D", "user", "cut of"),
    ]
    assert sorted(tuple(r) for r in turn_repair.report(edits, listed).collect()) == [
        (1, 2, 0, 1, 1, 1, 4, "KKDD", digest("user:Is it?\nassistant:It is.")),
        (2, 0, 1, 0, 0, 0, 2, "D", digest("")),
        (3, 0, 1, 0, 0, 0, 4, "DD", digest("")),
        (9, 0, 0, 0, 0, 0, 0, "", digest("")),
    ]
    assert turn_repair.report(turn_repair.repaired(turns.limit(0)), listed.limit(0)).count() == 0
