"""Repair the turn structure of dialogues with as few edits as possible.

A sound dialogue has the roles system (optional), then user and assistant in
turn, ending with the assistant. Every message is kept, given the other role or
deleted, and empty ones are put in where a turn is missing.

The cheapest edits are found in one pass over the messages (Viterbi). For each
state of the dialogue the best way there survives, as a branch of a tree. Once
all survivors share their first edits, these are settled and handed on, so a
task holds only what is still undecided, however long a dialogue is. Of equally
cheap ways the one whose initials come first is taken, by comparing all edits
in which they differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
_WHITE = " \t\n\x0b\x0c\r"
# The states are the initials of the last message that stays, and "" before there is one.
_NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
_ROLES = {"u": "user", "a": "assistant"}
_EDITS = "edit string, role string, text string, turn long, was string, fault string, cost long"
# Rows and characters of text that are handed on at once.
_ROWS, _CHARACTERS = 5000, 1 << 24


class _Edit:
    """An edit and the one before it; ``uses`` counts the survivors that end here, ``after`` holds later edits."""

    __slots__ = ("before", "depth", "row", "uses", "after")

    def __init__(self, before: _Edit | None, row: tuple):
        self.before, self.row, self.uses, self.after = before, row, 0, []
        self.depth = before.depth + 1 if before else 0


def _comes_first(a: _Edit, b: _Edit) -> bool:
    """Whether the initials of the edits up to ``a`` come before those up to ``b``."""
    ours, others = [], []
    while a is not b:
        if a.depth >= b.depth:
            ours.append(a.row[0][0])
            a = a.before
        else:
            others.append(b.row[0][0])
            b = b.before
    return ours[::-1] < others[::-1]


class DialogueRepair:
    """Takes the messages of one dialogue in order and gives back its edits as soon as they are settled."""

    def __init__(self):
        self.root = _Edit(None, ())
        self.best: dict[str, tuple[int, _Edit]] = {}
        self._survive(self._with_inserts({"": (0, self.root)}))

    def _offer(self, found: dict, state: str, cost: int, before: _Edit, row: tuple) -> None:
        known = found.get(state)
        if known is None or cost <= known[0]:
            new = _Edit(before, row)
            if known is None or cost < known[0] or _comes_first(new, known[1]):
                found[state] = (cost, new)

    def _with_inserts(self, found: dict) -> dict:
        for _ in range(2):  # two messages lead from any state to every state that inserts can reach
            for state, (cost, edit) in list(found.items()):
                for initial, role in _ROLES.items():
                    if (state, initial) in _NEXT:
                        self._offer(found, initial, cost + INSERT_COST, edit,
                                    ("insert", role, "", None, None, None, INSERT_COST))
        return found

    def _survive(self, found: dict) -> None:
        """Replace the survivors; ways that nothing can make the cheapest again are given up."""
        worst = float("inf")
        after_s = found.get("a", (worst,))[0]
        if found.get("s", (worst,))[0] > after_s:  # whatever follows a system message may follow an answer
            found.pop("s", None)
        # A system message yet to come can be deleted after an answer, or become the answer to a user.
        if found.get("", (worst,))[0] > min(after_s + DELETE_COST, found.get("u", (worst,))[0] + REROLE_COST):
            found.pop("", None)
        for _, edit in found.values():
            edit.uses += 1
            while edit.before and edit not in edit.before.after:
                edit.before.after.append(edit)
                edit = edit.before
        for _, edit in self.best.values():
            edit.uses -= 1
            while edit.before and not edit.uses and not edit.after:
                edit.before.after.remove(edit)
                edit = edit.before
        self.best = found

    def _settled(self) -> Iterator[tuple]:
        while len(self.root.after) == 1 and not self.root.uses:
            self.root = self.root.after[0]
            self.root.before = None
            yield self.root.row

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        """Take the next message; yields the edits (edit, role, text, turn, was, fault, cost) that it settles."""
        found: dict[str, tuple[int, _Edit]] = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, edit) in self.best.items():
            self._offer(found, state, cost + DELETE_COST, edit, ("delete", None, None, turn, role, fault, DELETE_COST))
            if fault in ("blank", "duplicate"):
                continue
            kept = _NEXT.get((state, role[:1]))
            if kept:
                self._offer(found, kept, cost + extra, edit, ("keep", role, text, turn, role, fault, extra))
            for initial, new in _ROLES.items():
                if (state, initial) in _NEXT:
                    self._offer(found, initial, cost + REROLE_COST + extra, edit,
                                ("rerole", new, text, turn, role, fault, REROLE_COST + extra))
        self._survive(self._with_inserts(found))
        return self._settled()

    def finish(self) -> Iterator[tuple]:
        """The edits left at the end of the dialogue."""
        ends = [self.best[s] for s in ("", "a") if s in self.best]
        best = ends[0]
        for end in ends[1:]:
            if end[0] < best[0] or end[0] == best[0] and _comes_first(end[1], best[1]):
                best = end
        left, edit = [], best[1]
        while edit is not self.root:
            left.append(edit.row)
            edit = edit.before
        return reversed(left)


def find_faults(messages: DataFrame) -> DataFrame:
    """Add ``fault`` to messages (dialogue, turn, role, text): blank, duplicate, truncated or NULL.

    A duplicate has the role and the text of an earlier message of its dialogue;
    a truncated message doesn't end a sentence. The first that holds is named.
    """
    seen = F.row_number().over(Window.partitionBy("dialogue", "role", "text").orderBy(F.asc_nulls_first("turn")))
    end = F.rtrim("text", F.lit(_WHITE))
    return messages.withColumn("fault", F.when(end == "", "blank").when(seen > 1, "duplicate").when(
        ~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repair_dialogues(messages: DataFrame, dialogue: str = "conv_id") -> DataFrame:
    """The edits (dialogue column, position, edit, role, text, turn, was, fault, cost) that repair every dialogue.

    ``messages`` has the columns ``dialogue``, ``turn``, ``role`` and ``text``;
    others are ignored. Those of a dialogue are taken by turn, NULL first, and
    equal turns by role and text. ``edit`` is keep, rerole, delete or insert;
    the rows that are not deleted are the repaired dialogue, by position.
    ``was`` is the role that the message had. NULL roles and texts count as
    empty, a NULL dialogue is a dialogue like others, and blank and repeated
    messages are always deleted. Everything of a dialogue is worked on in one
    task, as one stream.
    """
    kind = messages.select(F.col(f"`{dialogue}`")).schema
    rows = find_faults(messages.select(
        F.col(f"`{dialogue}`").alias("dialogue"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).repartition("dialogue"))
    ordered = rows.sortWithinPartitions("dialogue", F.asc_nulls_first("turn"), "role", "text",
                                        F.col("fault") == "duplicate")
    schema = StructType([*kind, *StructType.fromDDL("position long, " + _EDITS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        types, held, size = to_arrow_schema(schema), [], 0
        current, position, repair = None, 0, None

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types.types)], schema=types)

        def take(edits: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal position, held, size
            for edit in edits:
                position += 1
                held.append((current, position, *edit))
                size += len(edit[2] or "")
                if len(held) >= _ROWS or size >= _CHARACTERS:
                    yield batch_of()
                    held, size = [], 0

        for batch in batches:
            for key, *message in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or key != current:
                    if repair:
                        yield from take(repair.finish())
                    current, position, repair = key, 0, DialogueRepair()
                yield from take(repair.add(*message))
        if repair:
            yield from take(repair.finish())
        if held:
            yield batch_of()

    return ordered.mapInArrow(run, schema)


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per dialogue: its faults, what its repair costs, and a digest of the result.

    ``edits`` are those of ``repair_dialogues``, whose first column names the
    dialogue. ``gaps`` counts the turns missing between the first and the last,
    ``illegal`` the neighbours that no sound dialogue has, ``audit`` has the
    initial of every edit, and ``repaired_sha256`` is that of the repaired
    messages as ``role:text``, joined by line feeds.
    """
    kind = edits.select(F.col(f"`{edits.columns[0]}`")).schema
    schema = StructType([*kind, *StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string")])
    ordered = edits.repartition(F.col(f"`{edits.columns[0]}`")).sortWithinPartitions(edits.columns[0], "position")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        types, done, state = to_arrow_schema(schema), [], None

        def result() -> tuple:
            gaps = state["last"] - state["first"] + 1 - state["turns"] if state["turns"] else 0
            return (state["key"], gaps, *(state[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
                    state["audit"].decode(), state["hash"].hexdigest())

        def batch_of() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types.types)], schema=types)

        for batch in batches:
            for key, position, edit, role, text, turn, was, fault, cost in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 1:
                    if state:
                        done.append(result())
                    if len(done) >= _ROWS:
                        yield batch_of()
                        done = []
                    state = dict.fromkeys(("turns", "blank", "duplicate", "truncated", "illegal", "cost"), 0) | {
                        "key": key, "first": None, "last": None, "was": None, "audit": bytearray(),
                        "hash": hashlib.sha256(), "begun": False}
                state["audit"] += edit[0].upper().encode()
                state["cost"] += cost
                if edit != "delete":
                    state["hash"].update(("\n" * state["begun"] + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                    state["begun"] = True
                if edit == "insert":
                    continue
                if fault:
                    state[fault] += 1
                if state["was"] is not None and (state["was"][:1], was[:1]) not in (("s", "u"), ("u", "a"), ("a", "u")):
                    state["illegal"] += 1
                state["was"] = was
                if turn is not None and turn != state["last"]:
                    state["turns"] += 1
                    state["first"] = turn if state["first"] is None else state["first"]
                    state["last"] = turn
        if state:
            done.append(result())
        if done:
            yield batch_of()

    return ordered.mapInArrow(run, schema)
