"""Repairing the order of turns in conversations at the least cost.

A well-formed conversation may open with a system turn, and then user and assistant take turns,
ending with the assistant.  Rows can be kept, given another role or deleted, and empty turns can be
inserted.  The cheapest edits are found by going through a conversation once and keeping, for each
state it can be in, the best way to get there (the *survivors*).

All ways are kept in one tree of edits that leads back to the conversation's start.  Branches that no
survivor needs are cut off, and as soon as all survivors share an ancestor, the edits up to it are
final and leave the tree.  So memory doesn't grow with the conversation, but with the stretch that is
still undecided.  Of equally cheap ways the one whose edits come first in ASCII order counts.
Two ways are compared over their whole undecided edits: survivors are ranked by these, and a way that
comes before another one stays before it, whatever follows.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargevol.llm.tables import stage

# White space that alone makes no text, and marks that may end one.
WHITE, ENDINGS = " \t\n\x0b\x0c\r", (".", "!", "?")

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
UNFINISHED = 5

# States: nothing yet, after the system, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}

# How much dearer the rest of a conversation can be from one state (row) than from another (column).
# A survivor that is dearer than another by more can never win.
_LEAD = ((0, 0, 5, 0), (10, 0, 5, 10), (7, 5, 0, 5), (2, 0, 5, 0))


def _after(state: int, initial: str) -> int | None:
    """The state after keeping a turn, or nothing if it can't stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    wanted = {"u": USER, "a": ASSISTANT}.get(initial)
    return wanted if wanted == _NEXT[state] else None


def _ways(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """The best edits for one row from each state to each: ``from, to, cost, edits``."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    extra = UNFINISHED if fault == "truncated" else 0
    for start in range(4):
        state = start
        for inserted in range(3):
            options = [(state, COSTS[DELETE], DELETE)]
            if fault not in ("blank", "duplicate"):
                options.append((_NEXT[state], COSTS[REROLE] + extra, REROLE))
                if (kept := _after(state, initial)) is not None:
                    options.append((kept, COSTS[KEEP] + extra, KEEP))
            for end, cost, edit in options:
                way = cost + inserted * COSTS[INSERT], INSERT * inserted + edit
                best[start, end] = min(best.get((start, end), way), way)
            state = _NEXT[state]
    return [(a, b, cost, edits) for (a, b), (cost, edits) in best.items()]


class _Edits:
    """One row's edits in the tree.  Nodes that no later one and no survivor refers to are cut off."""

    __slots__ = ("before", "later", "edits")

    def __init__(self, before: _Edits | None, edits: str):
        self.before, self.edits = before, edits
        self.later: list[_Edits] = []


class Repair:
    """Repairs one conversation whose rows come one by one."""

    WAYS = {(i, f): _ways(i, f) for i in ("s", "u", "a", "") for f in (None, "blank", "duplicate", "truncated")}
    LAST = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}

    def __init__(self):
        self.root = _Edits(None, "")
        # State: cost, rank of the edits so far, end of the branch.
        self.survivors = {START: (0, 0, self.root)}
        self.waiting: deque[tuple[int, str]] = deque()
        self.state = START

    def add(self, row: int, initial: str, fault: str | None) -> Iterator[tuple[str, int | None, str | None]]:
        """Takes the next row and returns what has become final: edit, row and new role."""
        self.waiting.append((row, initial))
        best: dict[int, tuple[int, int, str, _Edits]] = {}
        for start, end, cost, edits in self.WAYS[initial if initial in ("s", "u", "a") else "", fault]:
            if start in self.survivors:
                total, rank, branch = self.survivors[start]
                way = total + cost, rank, edits
                if end not in best or way < best[end][:3]:
                    best[end] = *way, branch
        hopeful = {
            end: way for end, way in best.items()
            if not any(other[0] + _LEAD[i][end] < way[0] for i, other in best.items())
        }
        previous = [branch for *_, branch in self.survivors.values()]
        self.survivors = {}
        for rank, (end, (cost, _, edits, branch)) in enumerate(sorted(hopeful.items(), key=lambda x: x[1][1:3])):
            node = _Edits(branch, edits)
            branch.later.append(node)
            self.survivors[end] = cost, rank, node
        for branch in previous:
            while not branch.later and branch.before is not None:
                branch.before.later.remove(branch)
                branch = branch.before
        while len(self.root.later) == 1:
            self.root = self.root.later[0]
            self.root.before = None
            yield from self._final(self.root.edits)

    def end(self) -> Iterator[tuple[str, int | None, str | None]]:
        """What was still undecided at the end of the conversation."""
        ways = [
            (cost + len(self.LAST[state]) * COSTS[INSERT], rank, self.LAST[state], branch)
            for state, (cost, rank, branch) in self.survivors.items()
        ]
        *_, last, branch = min(ways, key=lambda way: way[:3])
        path = [last]
        while branch.before is not None:
            path.append(branch.edits)
            branch = branch.before
        for edits in reversed(path):
            yield from self._final(edits)

    def _final(self, edits: str) -> Iterator[tuple[str, int | None, str | None]]:
        for edit in edits:
            row, initial = (None, "") if edit == INSERT else self.waiting.popleft()
            if edit == KEEP:
                self.state = _after(self.state, initial)
            elif edit != DELETE:
                self.state = _NEXT[self.state]
            yield edit, row, _ROLES[self.state] if edit in (REROLE, INSERT) else None


def ordered(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``row``, a number that grows in the order of each conversation.

    Missing turns come first; rows of one turn follow by role and text.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return stage(rows.orderBy("conv_id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id()), "turns")


def faults(rows: DataFrame) -> DataFrame:
    """``conv_id, row, initial, fault`` of :func:`ordered` rows.

    The fault is the first that applies: ``blank``, ``duplicate`` (role and text have been there
    earlier) or ``truncated`` (the text ends without a full stop or the like), else null.
    """
    stripped = F.rtrim("text", F.lit(WHITE))
    looked = rows.select(
        "conv_id", "row", F.substring("role", 1, 1).alias("initial"), "role", F.sha2("text", 256).alias("said"),
        (stripped == "").alias("blank"), (~F.right(stripped, F.lit(1)).isin(*ENDINGS)).alias("truncated"),
    )
    # The rows are joined by their own number, so a text that is said very often makes no hot key.
    first = looked.groupBy("conv_id", "role", "said").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    return looked.join(first, "row", "left").select("conv_id", "row", "initial", fault.alias("fault"))


def _repair_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, step, repair, out = None, 0, None, []

    def note(found):
        nonlocal step
        for edit, row, role in found:
            out.append((current, step, edit, row, role))
            step += 1

    def written() -> pd.DataFrame:
        frame = pd.DataFrame(out, columns=["conv_id", "step", "edit", "row", "role"]).astype({"row": "Int64"})
        out.clear()
        return frame

    for frame in frames:
        for conv_id, row, initial, fault in zip(frame["conv_id"], frame["row"], frame["initial"], frame["fault"]):
            if conv_id != current:
                if repair:
                    note(repair.end())
                current, step, repair = conv_id, 0, Repair()
            note(repair.add(row, initial, fault if isinstance(fault, str) else None))
        yield written()
    if repair:
        note(repair.end())
        yield written()


def repaired(turns: DataFrame) -> DataFrame:
    """The edits that make each conversation well-formed, with the turns as they are afterwards.

    ``turns`` has ``conv_id`` (a number), ``turn, role, text``; other columns are not read, and missing
    texts and roles count as empty.  Repeated rows are rows of their own, so all but the first are
    deleted as duplicates.  Returns a row for each edit: ``conv_id``, ``step`` (its place from 0),
    ``edit``, ``role`` and ``text`` (of deleted rows too), and ``turn``, ``was`` (the role before) and
    ``fault``, which inserted turns lack.  An empty table gives an empty one.
    """
    rows = ordered(turns)
    found = stage(faults(rows), "turn-faults")
    edits = found.repartition("conv_id").sortWithinPartitions("conv_id", "row").mapInPandas(
        _repair_all, "conv_id long, step long, edit string, row long, role string"
    )
    was = rows.select("row", "turn", F.col("role").alias("was"), "text").join(found.select("row", "fault"), "row")
    return stage(edits, "turn-edits").join(was, "row", "left").select(
        "conv_id", "step", "edit", F.coalesce("role", "was").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        "turn", "was", "fault",
    )


class _Report:
    """What is counted while a repaired conversation passes by."""

    FAULTS = ("blank", "duplicate", "truncated")

    def __init__(self):
        self.turns = self.illegal = self.cost = 0
        self.first = self.last = self.initial = None
        self.faults = dict.fromkeys(self.FAULTS, 0)
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), ""

    def add(self, edit, role, text, turn, was, fault) -> None:
        self.audit.append(edit)
        self.cost += COSTS[edit] + (UNFINISHED if fault == "truncated" and edit != DELETE else 0)
        if edit != DELETE:
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"
        if edit == INSERT:
            return
        if fault in self.faults:
            self.faults[fault] += 1
        if self.initial is not None and self.initial + was[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = was[:1]
        if not pd.isna(turn) and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self, conv_id: int) -> tuple:
        gaps = int(self.last - self.first) + 1 - self.turns if self.turns else 0
        return conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def report(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, from :func:`repaired` rows.

    ``conversations`` lists the ``conv_id`` to report on, repeated or not; those without rows have nothing
    wrong.  ``gaps`` are numbers missing between the first and the last turn, ``illegal`` counts roles
    that can't follow the one before, ``audit`` has one letter for each edit, and ``repaired_sha256`` is a
    digest of the repaired turns.  Each conversation passes one task row by row; only its letters are held.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, counted = None, None
        for frame in frames:
            done = []
            for conv_id, *edit in zip(*(frame[c] for c in frame.columns)):
                if conv_id != current:
                    if counted:
                        done.append(counted.row(current))
                    current, counted = conv_id, _Report()
                counted.add(*edit)
            yield pd.DataFrame(done, columns=names)
        if counted:
            yield pd.DataFrame([counted.row(current)], columns=names)

    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")
    names = [column.split()[0] for column in schema.split(", ")]
    rows = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    reports = rows.select("conv_id", "edit", "role", "text", "turn", "was", "fault").mapInPandas(run, schema)
    nothing = {name: F.lit(0).cast("long") for name in names[1:7]}
    nothing |= {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(b""), 256)}
    return conversations.select("conv_id").distinct().join(reports, "conv_id", "left").select(
        "conv_id", *[F.coalesce(name, value).alias(name) for name, value in nothing.items()]
    )
