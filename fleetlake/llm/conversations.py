"""Repair of conversation structure: who speaks when, and which turns are unusable.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user
turn and an assistant turn.  Rows are dealt by conversation and sorted by turn; each task then
reads them as a stream and carries the state of a dynamic program from one Arrow batch to the
next.  For every way in which the repaired conversation could end so far, the program keeps the
cheapest edits that lead there.  The edits themselves are followed back only when the conversation
is over, from one small number for each row.

A conversation of any length takes bounded memory: past ``IN_MEMORY`` characters its rows and
numbers go to a temporary file of the task, as Spark's own sorts do.

Edits and costs: keep (K, 0), give the row the role that fits, user or assistant (R, 1), delete
(D, 2), insert an empty turn (I, 5).  A blank or repeated turn has to be deleted; a truncated one
that stays costs 5 more.  Among equally cheap repairs the one whose letters sort first is taken.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters of one conversation that a task holds before it writes them to a file.
IN_MEMORY = 16_000_000
#: Rows and characters that are returned together.
ROWS_OUT, CHARACTERS_OUT = 10_000, 16_000_000

WHITE = " \t\n\x0b\x0c\r"

# What a repaired conversation ends with so far.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Inserted turns that lead from one end to another.
INSERTS = {
    EMPTY: {EMPTY: "", USER: "I", ASSISTANT: "II"},
    SYSTEM: {SYSTEM: "", USER: "I", ASSISTANT: "II"},
    USER: {USER: "", ASSISTANT: "I"},
    ASSISTANT: {ASSISTANT: "", USER: "I"},
}
#: Faults of a row, as the jobs below number them.
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
INSERT_COST, TRUNCATED_COST = 5, 5

T = TypeVar("T")
State = tuple[tuple[int, int, int], ...]
Move = dict[int, tuple[int, str]]


def _after(end: int) -> int:
    """The only end that a user or assistant turn can lead to."""
    return ASSISTANT if end == USER else USER


def _edits(end: int, initial: str, fault: int) -> Iterator[tuple[int, str, int]]:
    """What can be done with a row after ``end``: the new end, the edit's letter and its cost."""
    yield end, "D", 2
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if initial == "s" and end == EMPTY:
        yield SYSTEM, "K", extra
    if initial == {USER: "u", ASSISTANT: "a"}[_after(end)]:
        yield _after(end), "K", extra
    yield _after(end), "R", extra + 1


class Steps:
    """The dynamic program as a table that fills itself.

    A state lists the ends that can still win, each with its cost above the cheapest and the
    rank of its letters.  There are few states, so each step is worked out once.
    """

    def __init__(self) -> None:
        self.states: dict[State, int] = {}
        self.ends: list[State] = []
        self.moves: list[Move] = []
        self.known: dict[tuple[int, str, int], tuple[int, int, int]] = {}
        self.start = self._number(((EMPTY, 0, 0),))

    def _number(self, state: State) -> int:
        if state not in self.states:
            self.states[state] = len(self.ends)
            self.ends.append(state)
        return self.states[state]

    def step(self, state: int, initial: str, fault: int) -> tuple[int, int, int]:
        """The next state, the number of the move to it, and what the cheapest end costs more."""
        key = (state, initial if initial in ("s", "u", "a") else "", fault)
        if key not in self.known:
            best: dict[int, tuple[int, int, str, int]] = {}
            for end, cost, rank in self.ends[state]:
                for between, inserts in INSERTS[end].items():
                    for new, letter, more in _edits(between, key[1], fault):
                        found = (cost + INSERT_COST * len(inserts) + more, rank, inserts + letter, end)
                        best[new] = min(best.get(new, found), found)
            best = {end: b for end, b in best.items() if not self._beaten(end, best)}
            least = min(b[0] for b in best.values())
            order = sorted(best, key=lambda end: best[end][1:3])
            after = tuple(sorted((end, best[end][0] - least, order.index(end)) for end in best))
            self.moves.append({end: (b[3], b[2]) for end, b in best.items()})
            self.known[key] = self._number(after), len(self.moves) - 1, least
        return self.known[key]

    @staticmethod
    def _beaten(end: int, best: dict[int, tuple[int, int, str, int]]) -> bool:
        """Whether another end leads to a cheaper repair whatever follows; keeps the table finite.

        After an assistant turn everything may follow that may follow ``end``, save a system
        turn, and deleting that costs 2.  After a user turn it takes an insert first.
        """
        bounds = {EMPTY: (2, 7), SYSTEM: (0, 5), USER: (5, None), ASSISTANT: (None, 5)}[end]
        rivals = zip((ASSISTANT, USER), bounds, strict=True)
        return any(gap is not None and other in best and best[end][0] > best[other][0] + gap for other, gap in rivals)

    def finish(self, state: int) -> tuple[int, str, int]:
        """The end to follow back, the turns to insert after the last row, and their cost."""
        closing = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        cost, _, end = min((cost + INSERT_COST * len(closing[end]), rank, end) for end, cost, rank in self.ends[state])
        return end, closing[end], cost


class Shelf:
    """Parts of a conversation, in memory or in a temporary file that goes with the shelf."""

    def __init__(self) -> None:
        self.file = None

    def put(self, part: T, to_file: bool) -> Callable[[], T]:
        """Keep ``part``; what is returned gives it back."""
        if not to_file:
            return lambda: part
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        data = pickle.dumps(part, pickle.HIGHEST_PROTOCOL)
        start = self.file.seek(0, 2)
        self.file.write(data)
        return lambda: self._read(start, len(data))

    def _read(self, start: int, size: int) -> T:
        self.file.seek(start)
        return pickle.loads(self.file.read(size))

    def close(self) -> None:
        if self.file is not None:
            self.file.close()


class Conversation:
    """One conversation while its rows stream by."""

    def __init__(self, conv_id: str | None, steps: Steps) -> None:
        self.conv_id, self.steps, self.state = conv_id, steps, steps.start
        self.cost = self.illegal = self.turns = self.size = 0
        self.faults = [0, 0, 0, 0]
        self.before: str | None = None
        self.first_turn = self.last_turn = 0
        self.shelf = Shelf()
        self.parts: list[tuple[Callable, Callable]] = []
        self._open()

    def _open(self) -> None:
        self.moves, self.roles, self.texts = array("I"), [], []
        self.size = 0

    def _close(self, to_file: bool) -> None:
        self.parts.append((self.shelf.put(self.moves, to_file), self.shelf.put((self.roles, self.texts), to_file)))
        self._open()

    def add(self, turns: list[int], numbered: list[bool], roles: list[str], texts: list[str], faults: list[int]) -> None:
        """Take the next rows.  ``turns`` counts where ``numbered``."""
        for turn, known, role, text, fault in zip(turns, numbered, roles, texts, faults, strict=True):
            if known and (not self.turns or turn != self.last_turn):
                self.first_turn = self.first_turn if self.turns else turn
                self.last_turn = turn
                self.turns += 1
            initial = role[:1]
            if self.before is not None:
                self.illegal += self.before + initial not in ("su", "ua", "au")
            self.before = initial
            self.faults[fault] += 1
            self.state, move, more = self.steps.step(self.state, initial, fault)
            self.cost += more
            self.moves.append(move)
            self.roles.append(role)
            self.texts.append(text)
            self.size += len(text) + 100
            if self.size > IN_MEMORY:
                self._close(to_file=True)

    def repair(self) -> Iterator[tuple[str, str, str]]:
        """Edit letter, role and text of every row and inserted turn, in order."""
        self._close(to_file=False)
        end, closing, more = self.steps.finish(self.state)
        self.cost += more
        letters = []
        for moves, _ in reversed(self.parts):
            part = []
            for move in reversed(moves()):
                end, done = self.steps.moves[move][end]
                part.append(done)
            letters.append(self.shelf.put(part[::-1], to_file=len(self.parts) > 1))
        at = EMPTY
        for (_, rows), part in zip(self.parts, reversed(letters), strict=True):
            for done, role, text in zip(part(), *rows(), strict=True):
                for _ in done[:-1]:
                    at = _after(at)
                    yield "I", ROLES[at], ""
                if done[-1] == "K" and role[0] == "s":
                    at = SYSTEM
                elif done[-1] != "D":
                    at = _after(at)
                    role = role if done[-1] == "K" else ROLES[at]
                yield done[-1], role, text
        for _ in closing:
            at = _after(at)
            yield "I", ROLES[at], ""
        self.shelf.close()

    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0


def _report(done: Conversation) -> Iterator[tuple]:
    """One row: what was wrong and what the repair did."""
    audit, digest, first = [], hashlib.sha256(), True
    for letter, role, text in done.repair():
        audit.append(letter)
        if letter != "D":
            digest.update(f"{'' if first else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            first = False
    faults = (done.faults[BLANK], done.faults[DUPLICATE], done.faults[TRUNCATED])
    yield done.conv_id, done.gaps(), *faults, done.illegal, done.cost, "".join(audit), digest.hexdigest()


def _turns(done: Conversation) -> Iterator[tuple]:
    """The turns of the repaired conversation."""
    kept = (x for x in done.repair() if x[0] != "D")
    for position, (letter, role, text) in enumerate(kept):
        yield done.conv_id, position, role, text, letter


def _stream(frames: Iterator[pd.DataFrame], output: Callable, columns: list[str]) -> Iterator[pd.DataFrame]:
    """Follow sorted rows from batch to batch, and return what ``output`` gives for each conversation."""
    steps, current = Steps(), None
    rows: list[tuple] = []
    size = 0

    def ended(conversation: Conversation | None) -> Iterator[pd.DataFrame]:
        nonlocal rows, size
        for row in output(conversation) if conversation else ():
            rows.append(row)
            size += sum(len(x) for x in row if isinstance(x, str))
            if len(rows) >= ROWS_OUT or size >= CHARACTERS_OUT:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0

    for frame in frames:
        ids, *columns_in = (frame[c].tolist() for c in ("conv_id", "turn", "numbered", "role", "text", "fault"))
        starts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        for start, stop in pairwise(starts if ids else []):
            if current is None or ids[start] != current.conv_id:
                yield from ended(current)
                current = Conversation(ids[start], steps)
            current.add(*(c[start:stop] for c in columns_in))
    yield from ended(current)
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def _sorted_rows(turns: DataFrame) -> DataFrame:
    """Rows with their faults, dealt by conversation and sorted by turn within each.

    One shuffle serves both orders: first copies of a text are found in the partitions that the
    stream then reads.
    """
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    shown = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(shown == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(F.right(shown, F.lit(1)).isin(".", "!", "?"), FINE)
        .otherwise(TRUNCATED)
    )
    return (
        rows.withColumn("copy", copy)
        .withColumn("fault", fault)
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
        .select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.isnotnull("turn").alias("numbered"), "role", "text", "fault")
    )


def _run(turns: DataFrame, output: Callable, schema: str) -> DataFrame:
    columns = [part.split()[0] for part in schema.split(",")]
    done = _sorted_rows(turns).mapInPandas(lambda frames: _stream(frames, output, columns), schema)
    return done.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns play no part.
    Returns ``conv_id``, ``position`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I).  Rows
    are taken by turn, null turns first, then by role and text; rows with a null id are one
    conversation.  A null role or text counts as an empty one.  Conversations of which nothing is
    left have no rows.
    """
    return _run(turns, _turns, "conv_id string, position long, role string, text string, edit string")


def conversation_reports(turns: DataFrame) -> DataFrame:
    """One row for every conversation in ``turns``: what was wrong, and what its repair did.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` rows by their
    first fault, and ``illegal`` neighbours that may not follow each other.  ``cost`` and ``audit``
    give the repair's cost and the letters of its edits.  ``repaired_sha256`` is a fingerprint of the
    repaired ``role:text`` lines.  Rows are taken as in :func:`repaired_conversations`.
    """
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return _run(turns, _report, f"conv_id string, {counts}, audit string, repaired_sha256 string")
