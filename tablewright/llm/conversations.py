"""Repairing the structure of conversations.

A well-formed conversation has an optional system turn, then pairs of a user's and an
assistant's turn. The repair keeps, relabels, deletes and inserts turns at the least total
cost, found by dynamic programming over the states a conversation can be in.

Turns stream through in order. The best way into each state is a path in a tree of edits whose
nodes count their references; a path that no state needs any more vanishes. Once all states
share an ancestor, the edits up to it are final and leave the tree, so memory holds only the
part still undecided, however long the conversation is. Equally cheap ways into a state are
told apart by their whole undecided parts, so ties are decided as if whole conversations had
been compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLANKS = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BATCH_ROWS, BATCH_CHARS = 10_000, 8 << 20

START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a turn with this initial leads to, from each state that allows it.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLE = {USER: "user", ASSISTANT: "assistant"}

EDITS = "step long, edit string, fault string, turn {turn}, old_role string, role string, text string, cost long"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Edit:
    """A node of the tree of edits; ``refs`` counts its children and the states whose best path ends here."""

    __slots__ = ("parent", "kind", "turn", "state", "cost", "refs")

    def __init__(self, parent: Edit | None, kind: str, turn: tuple | None, state: int, cost: int):
        self.parent, self.kind, self.turn, self.state, self.cost, self.refs = parent, kind, turn, state, cost, 1
        if parent is not None:
            parent.refs += 1

    def release(self) -> None:
        node = self
        node.refs -= 1
        while node.refs == 0 and node.parent is not None:
            node = node.parent
            node.refs -= 1


class Repair:
    """The cheapest edits of one conversation, given turn by turn."""

    def __init__(self):
        self.root = Edit(None, "", None, START, 0)
        self.best = {START: self.root}
        self._insert()

    def _undecided(self, node: Edit) -> str:
        kinds = []
        while node is not self.root:
            kinds.append(node.kind)
            node = node.parent
        return "".join(reversed(kinds))

    def _better(self, cost: int, parent: Edit, kind: str, than: tuple[int, Edit, str] | None) -> bool:
        if than is None or cost != than[0]:
            return than is None or cost < than[0]
        return self._undecided(parent) + kind < self._undecided(than[1]) + than[2]

    def _insert(self) -> None:
        """Reach states by inserting turns, and forget states that no cheapest repair can pass."""
        changed = True
        while changed:
            changed = False
            for node in list(self.best.values()):
                for role in "ua":
                    state = NEXT[role].get(node.state)
                    old = self.best.get(state)
                    if state is not None and self._better(node.cost + INSERT, node, "I", old and (old.cost, old, "")):
                        self.best[state] = Edit(node, "I", None, state, node.cost + INSERT)
                        changed = True
                        if old:
                            old.release()
        # whatever follows, going on after an assistant's turn costs at most this much more
        for state, more in ((START, DELETE), (SYSTEM, 0)):
            if state in self.best and self.best[state].cost > self.best[ASSISTANT].cost + more:
                self.best.pop(state).release()

    def add(self, turn: tuple) -> Iterator[Edit]:
        """Take the next turn ``(fault, turn, role, text)``; yield the edits that are now final."""
        fault, _, role, _ = turn
        found: dict[int, tuple[int, Edit, str]] = {}

        def offer(state: int | None, cost: int, node: Edit, kind: str) -> None:
            if state is not None and self._better(cost, node, kind, found.get(state)):
                found[state] = (cost, node, kind)

        for state, node in self.best.items():
            offer(state, node.cost + DELETE, node, "D")
            if fault not in ("blank", "duplicate"):
                cost = node.cost + TRUNCATED * (fault == "truncated")
                offer(NEXT.get(role[:1], {}).get(state), cost, node, "K")
                for initial in "ua":
                    offer(NEXT[initial].get(state), cost + RELABEL, node, "R")
        old, self.best = self.best, {s: Edit(node, kind, turn, s, cost) for s, (cost, node, kind) in found.items()}
        for node in old.values():
            node.release()
        self._insert()
        yield from self._final()

    def _final(self) -> Iterator[Edit]:
        """Move the root to the last edit that all states share; yield the edits on the way."""
        ends = list(self.best.values())
        if self.root.refs > 1 or self.root in ends:
            return
        path, node = [], ends[0]
        while node is not self.root:
            path.append(node)
            node = node.parent
        while self.root.refs == 1 and path and self.root not in ends:
            before, self.root = self.root, path.pop()
            yield self._emitted(self.root, before.cost)
            self.root.parent = None

    def _emitted(self, node: Edit, before: int) -> Edit:
        out = Edit(None, node.kind, node.turn, node.state, node.cost - before)
        node.turn = None
        return out

    def end(self) -> Iterator[Edit]:
        """Yield the edits left when no turn follows."""
        last = None
        for state in (START, ASSISTANT):
            node = self.best.get(state)
            if node and self._better(node.cost, node, "", last and (last.cost, last, "")):
                last = node
        path = []
        while last is not self.root:
            path.append(last)
            last = last.parent
        before = self.root.cost
        for node in reversed(path):
            yield self._emitted(node, before)
            before = node.cost


def _edit_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    repair, conversation, step, rows, size = None, None, 0, [], 0

    def take(edits: Iterator[Edit]) -> None:
        nonlocal step, size
        for e in edits:
            fault, turn, old_role, text = e.turn or (None, None, None, "")
            role = None if e.kind == "D" else old_role if e.kind == "K" else ROLE[e.state]
            rows.append((conversation, step, e.kind, fault, turn, old_role, role, text, e.cost))
            step += 1
            size += len(text)

    def flush() -> pa.RecordBatch:
        nonlocal rows, size
        columns, rows, size = list(zip(*rows)), [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if repair is None or conv != conversation:
                if repair:
                    take(repair.end())
                repair, conversation, step = Repair(), conv, 0
            take(repair.add(tuple(turn)))
            if len(rows) >= BATCH_ROWS or size >= BATCH_CHARS:
                yield flush()
    if repair:
        take(repair.end())
    if rows:
        yield flush()


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation well-formed, one row per edit, in order.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are left out. The result
    has ``conv_id``, ``step`` (from 0), ``edit`` (K keep, R relabel, D delete, I insert), the
    ``fault`` of the turn (blank, duplicate, truncated or null), ``turn``, ``old_role``, the new
    ``role`` (null for deleted turns), ``text`` and the edit's ``cost``. Rows with a role are
    the repaired conversation.

    Turns are taken by number, nulls first, equal numbers by role and text. A null role or text
    counts as empty; blank and repeated turns are always deleted. Rows without a ``conv_id``
    form one conversation. A conversation passes through one task as a stream; its turns are
    sorted on disk where they do not fit in memory.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = conversations.select("conv_id", F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    turns = turns.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    body = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = (
        F.when(body == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    ordered = turns.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
    ordered = ordered.select("conv_id", fault.alias("fault"), "turn", "role", "text")
    schema = StructType([turns.schema["conv_id"]]).simpleString()[7:-1].replace(":", " ", 1)
    schema = f"{schema}, {EDITS.format(turn=turns.schema['turn'].dataType.simpleString())}"
    arrow = _arrow_schema(conversations.sparkSession, schema)
    return ordered.mapInArrow(lambda batches: _edit_batches(batches, arrow), schema)


def _arrow_schema(spark, schema: str) -> pa.Schema:
    return spark.createDataFrame([], schema).toArrow().schema


class Report:
    """Counts and digests of one conversation, given edit by edit."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns = self.illegal = self.cost = 0
        self.first = self.last = self.initial = None
        self.audit, self.text = [], hashlib.sha256()
        self.empty = True

    def add(self, edit: str, fault: str | None, turn: int | None, old_role: str | None, role: str | None, text: str, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.turns += 1
                self.first, self.last = turn if self.first is None else self.first, turn
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
        if role is not None:
            self.text.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation: its missing turn numbers, faults, cost, edits and a digest of the repaired text.

    ``edits`` must come straight from :func:`repair_conversations`, whose order is used. ``illegal``
    counts neighbouring turns whose roles may not follow each other. The digest covers
    ``role:text`` of every turn left, joined by line feeds.
    """
    conv = StructType([edits.schema["conv_id"]]).simpleString()[7:-1].replace(":", " ", 1)
    schema = f"{conv}, {REPORT}"
    arrow = _arrow_schema(edits.sparkSession, schema)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, conversation, rows = None, None, []
        for batch in batches:
            for conv_id, step, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if step == 0:
                    if report:
                        rows.append((conversation, *report.row()))
                    report, conversation = Report(), conv_id
                report.add(*edit)
            if len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
                rows = []
        if report:
            rows.append((conversation, *report.row()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return edits.mapInArrow(add_up, schema)
