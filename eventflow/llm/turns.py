"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role."""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F

from eventflow.llm.common import shared_folder

# States of a repaired conversation: nothing yet, or the initial of its last role.
# A whole one is empty or an optional system turn and then user and assistant in turns.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
WHOLE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# No state is worth more than this over another: two inserts and a deletion lead from any to the rest of any.
FAR = 2 * INSERT + DELETE
BLANKS = " \t\n\x0b\x0c\r"
HELD_ROWS = 1 << 20

Paths = tuple[tuple[str, int, int], ...]  # state, cost over the cheapest, place among the paths' edits in order
MOVES: list[dict[str, tuple[str, str]]] = []


@cache
def advance(paths: Paths, initial: str, fault: str | None) -> tuple[Paths, int, int]:
    """The cheapest way into each state after one more row, the rise in cost, and the number of these moves in ``MOVES``.

    ``MOVES`` gives for each state the one before and the edits between. Of equally
    cheap edits the first in order win; paths end in an edit of a row, so
    none begins another and their order settles that of all that follow.
    """
    best = {}
    for before, cost, place in paths:
        state = before
        for inserts in range(3):
            options = [(DELETE, "D", state)]
            if fault not in ("blank", "duplicate"):
                extra = CUT_OFF if fault == "truncated" else 0
                options.append((REROLE + extra, "R", NEXT[state]))
                if initial == NEXT[state] or initial == "s" and state == "":
                    options.append((extra, "K", initial))
            for price, edit, after in options:
                option = cost + inserts * INSERT + price, place, "I" * inserts + edit, before
                best[after] = min(best.get(after, option), option)
            state = NEXT[state]
    least = min(best.values())[0]
    best = {state: option for state, option in best.items() if option[0] <= least + FAR}
    order = sorted(best, key=lambda state: best[state][1:3])
    MOVES.append({state: (option[3], option[2]) for state, option in best.items()})
    return tuple((state, best[state][0] - least, k) for k, state in enumerate(order)), least, len(MOVES) - 1


def finish(paths: Paths) -> tuple[int, str, str]:
    """The cheapest end: its further cost, the state it starts from, and the turns to insert."""
    ends = []
    for state, cost, place in paths:
        after, inserts = state, 0
        while after not in WHOLE:
            after, inserts = NEXT[after], inserts + 1
        ends.append((cost + inserts * INSERT, place, "I" * inserts, state))
    cost, _, inserts, state = min(ends)
    return cost, state, inserts


class Backpointers:
    """The moves of each row of a conversation, four bytes a row; those of very long ones go to files in ``folder``."""

    def __init__(self, folder: str, held_rows: int):
        self.folder, self.held_rows, self.moves, self.files = folder, held_rows, array("i"), []

    def append(self, moves: int) -> None:
        self.moves.append(moves)
        if len(self.moves) == self.held_rows:
            filesystem, folder = fs.FileSystem.from_uri(self.folder)
            filesystem.create_dir(folder, recursive=True)
            self.files.append(f"{folder}/{uuid.uuid4().hex}.moves")
            with filesystem.open_output_stream(self.files[-1]) as out:
                out.write(self.moves.tobytes())
            self.moves = array("i")

    def backwards(self) -> Iterator[int]:
        yield from reversed(self.moves)
        filesystem = fs.FileSystem.from_uri(self.folder)[0] if self.files else None
        for path in reversed(self.files):
            with filesystem.open_input_stream(path) as file:
                yield from reversed(array("i", file.read()))
            filesystem.delete_file(path)

    def edits(self, state: str, last: str) -> str:
        """All edits in order, given the state after the last row and what is inserted there."""
        found = [last]
        for moves in self.backwards():
            state, edits = MOVES[moves][state]
            found.append(edits)
        return "".join(reversed(found))


class Conversation:
    """What is known of a conversation after some of its rows, whatever their number."""

    def __init__(self, key: str | None, folder: str, held_rows: int):
        self.key, self.pointers = key, Backpointers(folder, held_rows)
        self.paths: Paths = (("", 0, 0),)
        self.texts = {"": sha256()}  # of the repaired conversation so far, on the path to each state
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.low, self.high = 0, None, None
        self.cost = self.illegal = 0
        self.initial = None

    def add(self, turn: str | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and int(turn) != self.high:
            self.high = int(turn)
            self.low = self.high if self.low is None else self.low
            self.turns += 1
        said = text.rstrip(BLANKS)
        fault = "blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.paths, rise, moves = advance(self.paths, initial if initial in ("s", "u", "a") else "-", fault)
        self.cost += rise
        self.pointers.append(moves)
        self.texts = {state: self.told(before, edits, role, text) for state, (before, edits) in MOVES[moves].items()}

    def told(self, state: str, edits: str, role: str | None = None, text: str = ""):
        """The hash on the path to ``state``, carried on with ``edits``."""
        told = self.texts[state].copy()
        for edit in edits:
            if edit != "D":
                after = role[:1] if edit == "K" else NEXT[state]
                line = f"{role if edit == 'K' else ROLES[after]}:{'' if edit == 'I' else text}"
                told.update(("\n" + line if state else line).encode())
                state = after
        return told

    def row(self) -> tuple:
        more, state, inserts = finish(self.paths)
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost + more,
                self.pointers.edits(state, inserts), self.told(state, inserts).hexdigest())


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's rows in one partition, sorted by turn, and which of them repeat an earlier one's role and text."""
    rows = turns.select(F.col("conv_id").cast("string").alias("key"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).repartition("key")
    alike = Window.partitionBy("key", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return rows.withColumn("repeated", F.row_number().over(alike) > 1).sortWithinPartitions(
        "key", F.col("turn").asc_nulls_first(), "role", "text", "repeated")


def repair(turns: DataFrame, held_rows: int = HELD_ROWS) -> DataFrame:
    """One row per conversation of ``turns (conv_id, turn, role, text)``: its faults and the cheapest edits that make it whole.

    A whole conversation has an optional system turn and then user and
    assistant in turns. ``audit`` is a letter for each edit in order: K keeps a
    row, R (cost 1) gives it the role that is due, D (2) deletes it, I (5)
    inserts an empty turn; keeping a row that was cut off costs 5 more. Blank
    and repeated rows must go. Ties go to the least ``audit``.
    ``repaired_sha256`` is of the repaired ``role:text`` lines.

    Rows follow each other by turn, nulls first, then role and text. They
    stream through a task that keeps a few states a conversation and a number
    a row; every ``held_rows`` of these go to a file in the shared folder, so
    conversations can have any length. Null roles and texts count as empty, a null
    ``conv_id`` is a conversation of its own, other columns are ignored.
    """
    folder = f"{shared_folder(turns.sparkSession)}/conversations"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, current = ["key", *COUNTS, "audit", "repaired_sha256"], None
        for batch in batches:
            done = []
            for key, turn, role, text, repeated in zip(*[batch[c].tolist() for c in batch]):
                if current is None or key != current.key:
                    if current is not None:
                        done.append(current.row())
                    current = Conversation(key, folder, held_rows)
                current.add(turn, role, text, repeated)
            yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([current.row()], columns=names)

    rows = in_order(turns).withColumn("turn", F.col("turn").cast("string"))
    found = rows.mapInPandas(run, f"key string, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string")
    return found.select(F.col("key").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *COUNTS, "audit", "repaired_sha256")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` of all repaired conversations, turns numbered from 1; ``repairs`` is what ``repair`` found."""
    kind = turns.schema["conv_id"].dataType
    rows = in_order(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = repairs.select(F.col("conv_id").cast("string").alias("key"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                            F.lit("").alias("text"), F.lit(False).alias("repeated"), "audit")
    both = rows.union(audits).repartition("key").sortWithinPartitions(
        "key", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text", "repeated").select("key", "role", "text", "audit")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, turn, state = "", 0, 0, ""
        for batch in batches:
            told = []
            for key, role, text, edits in zip(*[batch[c].tolist() for c in batch]):
                if edits is not None:
                    audit, at, turn, state = edits, 0, 0, ""
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        state = role[:1] if edit == "K" else NEXT[state]
                        turn += 1
                        told.append((key, turn, role if edit == "K" else ROLES[state], text))
                while audit[at:at + 1] == "I":
                    state, turn, at = NEXT[state], turn + 1, at + 1
                    told.append((key, turn, ROLES[state], ""))
            yield pd.DataFrame(told, columns=["key", "turn", "role", "text"])

    return both.mapInPandas(run, "key string, turn long, role string, text string").select(F.col("key").cast(kind).alias("conv_id"), "turn", "role", "text")
