"""Repairs the turn structure of conversations with the fewest costly edits.

A repaired conversation is empty, or it is an optional system turn followed by pairs of a
user's and an assistant's turn.  Every turn is kept, given another role or deleted, and turns
may be inserted; the cheapest sequence of edits is found by a Viterbi search over four
states: nothing kept yet, and after a system, a user's or an assistant's turn.

The search reads a conversation once, in order.  The edits of the surviving paths form a tree;
as soon as all survivors descend from one edit, everything up to it is final and leaves the
task, so a conversation may be far longer than memory.  Only turns that a later one can still
decide wait, such as a long run of blank turns after a question.  Equal costs are decided by the complete
sequences of edits: survivors are ranked by their sequences, and a longer one inherits the rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}
# A path in the first state that costs more than one in the second by over this much can never win: the
# second can do all that the first can, at this price at most.
DOMINATED = [(START, ASSISTANT, DELETE), (SYSTEM, ASSISTANT, 0), (USER, ASSISTANT, INSERT), (ASSISTANT, USER, INSERT)]
BATCH = 2048
INK = r"[^\x20\x09-\x0D]"
EDITS = "conv_id long, turn long, edit string, cost long, fault string, old_role string, role string, text string"


class Edit:
    """One edit in the tree of surviving paths; ``later`` holds the edits that follow it."""

    __slots__ = ("before", "later", "kind", "row", "role", "cost", "last")

    def __init__(self, before: Edit | None = None, kind: str = "", row: dict | None = None, role: str | None = None, cost: int = 0):
        self.before, self.kind, self.row, self.role, self.cost = before, kind, row, role, cost
        self.later: list[Edit] = []
        self.last = False  # whether a surviving path ends here
        if before is not None:
            before.later.append(self)

    def forget(self) -> None:
        """Removes a path that did not survive, back to where another one branches off."""
        edit = self
        while edit.before is not None and not edit.later and not edit.last:
            edit.before.later.remove(edit)
            edit = edit.before


@cache
def insertions(state: int) -> list[tuple[int, tuple[str, ...]]]:
    """States reachable by inserting turns, with their roles; no cheapest path visits a state twice."""
    found = [(state, ())]
    for at, roles in found:
        found += [(to, (*roles, ROLES[who])) for who, to in NEXT[at].items() if who in ROLES and len(roles) < 3]
    return found


@cache
def steps(state: int, initial: str, fault: str | None) -> list[tuple[int, int, str, tuple]]:
    """All ways to pass one turn: next state, cost, edits and, for each edit, its role (None: as it is) and cost."""
    out = []
    for at, inserted in insertions(state):
        ways = [(at, "D", None, DELETE)]
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault == "truncated" else 0
            if initial in NEXT[at]:
                ways.append((NEXT[at][initial], "K", None, more))
            ways += [(to, "R", ROLES[who], REROLE + more) for who, to in NEXT[at].items() if who in ROLES]
        for to, kind, role, cost in ways:
            edits = (*(("I", r, INSERT) for r in inserted), (kind, role, cost))
            out.append((to, cost + INSERT * len(inserted), "".join(e[0] for e in edits), edits))
    return out


class Repair:
    """The search over one conversation: turns go in, final edits come out."""

    def __init__(self):
        self.root = Edit()
        self.paths: dict[int, tuple[int, int, Edit]] = {START: (0, 0, self.root)}  # state: cost, rank, last edit

    def add(self, row: dict) -> Iterator[Edit]:
        best: dict[int, tuple] = {}
        initial = (row["role"] or "")[:1]
        for state, (cost, rank, last) in self.paths.items():
            for to, price, kinds, edits in steps(state, initial, row["fault"]):
                option = (cost + price, rank, kinds, state, edits)
                if to not in best or option[:3] < best[to][:3]:
                    best[to] = option
        for loser, winner, margin in DOMINATED:
            if loser in best and winner in best and best[loser][0] > best[winner][0] + margin:
                del best[loser]
        ranked = sorted(best, key=lambda to: best[to][1:3])
        paths = {}
        for rank, to in enumerate(ranked):
            cost, _, _, state, edits = best[to]
            paths[to] = (cost, rank, self._grown(self.paths[state][2], edits, row))
        yield from self._survive(paths)

    def finish(self) -> Iterator[Edit]:
        """The edits still open at the end of the conversation."""
        options = [
            (cost + INSERT * len(roles), rank, "I" * len(roles), state, tuple(("I", r, INSERT) for r in roles))
            for state, (cost, rank, _) in self.paths.items() for to, roles in insertions(state) if to in (START, ASSISTANT)
        ]
        cost, rank, _, state, edits = min(options)
        last = self._grown(self.paths[state][2], edits, None)
        yield from self._survive({ASSISTANT: (cost, rank, last)})

    @staticmethod
    def _grown(last: Edit, edits: tuple, row: dict | None) -> Edit:
        for kind, role, cost in edits:
            last = Edit(last, kind, None if kind == "I" else row, role, cost)
        return last

    def _survive(self, paths: dict[int, tuple[int, int, Edit]]) -> Iterator[Edit]:
        old = [last for _, _, last in self.paths.values()]
        for last in old:
            last.last = False
        for _, _, last in paths.values():
            last.last = True
        for last in old:
            last.forget()
        self.paths = paths
        while not self.root.last and len(self.root.later) == 1:
            self.root = self.root.later[0]
            self.root.before = None
            yield self.root


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault, again``: each turn's first fault, if it has one.

    ``blank``: no visible character; ``duplicate``: role and text occurred earlier in the conversation;
    ``truncated``: the last visible character ends no sentence.  Repeats are numbered by role and text, so
    a very long conversation is spread over many tasks here.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return rows.withColumn("again", F.row_number().over(same)).withColumn(
        "fault", F.when(~F.col("text").rlike(INK), "blank").when(F.col("again") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair: ``conv_id, turn, edit, cost, fault, old_role, role, text``.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored.  ``edit`` is K (kept), R (another
    role), D (deleted) or I (inserted, without text); ``role`` is the repaired one, null for deleted turns.
    Costs are 0, 1, 2 and 5, and 5 more for a truncated turn that stays; blank and duplicate turns must go.
    Among equally cheap repairs the alphabetically first sequence of edits is taken.

    Turns are ordered by ``turn``, missing ones first, then by role and text.  Rows with a null ``conv_id`` are
    left out; a null role or text is empty; a repeated row is a duplicate turn.  The rows of a conversation
    are returned in order, within one partition.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text", "again"]
    rows = with_faults(turns).repartition("conv_id").sortWithinPartitions(*order)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        conv, search = None, Repair()

        def note(edits: Iterator[Edit]) -> None:
            for e in edits:
                row = e.row or {"turn": None, "fault": None, "role": None, "text": ""}
                role = None if e.kind == "D" else e.role or row["role"]
                done.append((conv, row["turn"], e.kind, e.cost, row["fault"], row["role"], role, row["text"]))

        def batch_of_done() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*done), [pa.int64()] * 2 + [pa.string(), pa.int64()] + [pa.string()] * 4)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in EDITS.split(", ")])

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                for row in batch.slice(at, BATCH).to_pylist():
                    if row["conv_id"] != conv:
                        note(search.finish())
                        conv, search = row["conv_id"], Repair()
                    note(search.add(row))
                if done:
                    yield batch_of_done()
        note(search.finish())
        if done:
            yield batch_of_done()

    return rows.select("conv_id", "turn", "role", "text", "fault").mapInArrow(repair, EDITS)


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation from the rows of :func:`repaired_turns`, which must still be in order.

    ``gaps``: turn numbers missing between the lowest and the highest; ``blank, duplicate, truncated``: turns with
    that fault; ``illegal``: neighbours whose roles may not follow each other; ``cost`` and ``audit``: price and
    letters of all edits; ``repaired_sha256``: hash of the repaired turns as lines of role, colon and text.
    """
    counted = ("blank", "duplicate", "truncated")
    names = ("conv_id", "gaps", *counted, "illegal", "cost", "audit", "repaired_sha256")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, rows = None, []

        def closed() -> None:
            if conv is not None:
                gaps = high - low + 1 - distinct if distinct else 0
                rows.append((conv, gaps, *faults.values(), illegal, cost, "".join(audit), text.hexdigest()))

        for batch in batches:
            for r in batch.to_pylist():
                if r["conv_id"] != conv:
                    closed()
                    conv, low, high, distinct, illegal, cost, before = r["conv_id"], None, None, 0, 0, 0, None
                    faults, audit, text, first = dict.fromkeys(counted, 0), [], hashlib.sha256(), True
                audit.append(r["edit"])
                cost += r["cost"]
                if r["edit"] != "I":
                    if r["turn"] is not None and r["turn"] != high:
                        low, high, distinct = r["turn"] if low is None else low, r["turn"], distinct + 1
                    if r["fault"]:
                        faults[r["fault"]] += 1
                    illegal += before is not None and before + r["old_role"][:1] not in ("su", "ua", "au")
                    before = r["old_role"][:1]
                if r["edit"] != "D":
                    text.update(("" if first else "\n").encode() + f"{r['role']}:{r['text']}".encode())
                    first = False
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                rows = []
        closed()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    longs = ", ".join(f"{name} long" for name in names[:7])
    return edits.mapInArrow(report, f"{longs}, audit string, repaired_sha256 string")
