"""Repairs the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn. Turns are told apart by the initials of
their roles. The edits, one letter each, are D (delete a turn), I (insert an empty
user or assistant turn), K (keep a turn) and R (give a turn the role user or
assistant). Blank turns and turns whose role and text came before must go;
turns that break off cost extra unless they go.

Which edits are cheapest is found by iterative deepening: a depth-first search
tries the edits in the order of their letters under a cost bound, which grows
until a path is accepted, so that the first accepted path is the least in that
order among the cheapest. States that failed stay in a table with the cost that
they are now known to need. A long conversation is searched in blocks, from the
last one to the first, each ending at the costs found for the block after it, so
the work grows with its length.

Turns go by number, nulls first; turns with equal numbers go by role and a digest
of their text. Null roles and texts count as one space. A role without an initial
fits nowhere. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Costs of the edits, and of keeping a turn that breaks off.
DELETE, INSERT, KEEP, REROLE, BROKEN_OFF = 2, 5, 0, 1, 5
#: Turns that are searched at once.
BLOCK_TURNS = 64

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACE = " \t\n\x0b\x0c\r"
_ROLES = {"u": "user", "a": "assistant"}

#: What may stand next, by what stood last: nothing, a system, a user or an assistant turn.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Inserts that complete a conversation, by what stood last.
_COMPLETIONS = {"": "", "s": "II", "u": "I", "a": ""}


def _search(turns: list[tuple[str, str | None]], start: str, ends: dict[str, float]) -> tuple[float, str, str]:
    """The cheapest edits of some turns, each given by its initial and fault.

    `start` is what stood before them, and `ends` the cost of what follows, by what
    stands last. Returns the cost with what follows, the edits and what stands last.
    """
    least = [min(ends.values())]
    for initial, fault in reversed(turns):
        easy = KEEP if initial and initial in "sua" else REROLE
        least.append(least[-1] + (min(DELETE, easy) if fault is None else DELETE))
    least.reverse()
    needed: dict[tuple[int, str], float] = {}
    path: list[str] = []

    def need(i: int, last: str) -> float:
        return ends[last] if i == len(turns) else needed.get((i, last), least[i])

    def found(i: int, last: str, budget: float) -> str | None:
        """What stands last on the first path within the budget, whose edits are then in `path`."""
        if need(i, last) > budget:
            return None
        if i == len(turns):
            return last
        initial, fault = turns[i]
        following = _NEXT[last]
        edits = [("D", DELETE, i + 1, last), ("I", INSERT, i, following[-1])]
        if fault not in (BLANK, DUPLICATE):
            extra = BROKEN_OFF if fault else 0
            if initial and initial in following:
                edits.append(("K", KEEP + extra, i + 1, initial))
            edits.append(("R", REROLE + extra, i + 1, following[-1]))
        for edit, cost, at, then in edits:
            path.append(edit)
            reached = found(at, then, budget - cost)
            if reached is not None:
                return reached
            path.pop()
        needed[i, last] = min(cost + need(at, then) for _, cost, at, then in edits)
        return None

    bound = need(0, start)
    while (last := found(0, start, bound)) is None:
        bound = need(0, start)
    return bound, "".join(path), last


def cheapest_edits(turns: list[tuple[str, str | None]]) -> list[str]:
    """For each turn, given by its initial and fault, the inserts before it and its own edit.

    The last turn's edits end with the inserts that complete the conversation.
    """
    ends: dict[str, float] = {last: INSERT * len(inserts) for last, inserts in _COMPLETIONS.items()}
    blocks = []
    for at in range((len(turns) - 1) // BLOCK_TURNS * BLOCK_TURNS, -1, -BLOCK_TURNS):
        block = turns[at : at + BLOCK_TURNS]
        blocks.append({start: _search(block, start, ends) for start in (_NEXT if at else [""])})
        ends = {start: cost for start, (cost, _, _) in blocks[-1].items()}
    last, edits = "", []
    for block in reversed(blocks):
        _, path, last = block[last]
        inserts = ""
        for edit in path:
            inserts += edit
            if edit != "I":
                edits.append(inserts)
                inserts = ""
    edits[-1] += _COMPLETIONS[last]
    return edits


def _fault(trimmed_end: str, repeated: bool) -> str | None:
    if not trimmed_end:
        return BLANK
    return DUPLICATE if repeated else TRUNCATED if trimmed_end not in ".!?" else None


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds fault and edits to sorted turns without their texts.

    Batches are held until the conversations in them are complete.
    """
    held: deque[pa.RecordBatch] = deque()
    places: list[int] = []
    faults: list[str | None] = []
    edits: list[str] = []
    current, key = [], None

    def ready() -> Iterator[pa.RecordBatch]:
        while held and held[0].num_rows <= len(edits):
            batch = held.popleft()
            n = batch.num_rows
            names = ["conv_id", "turn", "role", "digest"]
            added = pa.array(places[:n], pa.int64()), pa.array(faults[:n], pa.string()), pa.array(edits[:n], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *added], [*names, "place", "fault", "edits"])
            del places[:n], faults[:n], edits[:n]

    for batch in batches:
        held.append(batch)
        columns = (batch[c].to_pylist() for c in ("conv_id", "role", "end", "repeated"))
        for conversation, role, end, repeated in zip(*columns, strict=True):
            if current and conversation != key:
                edits += cheapest_edits(current)
                current = []
            key = conversation
            places.append(len(current))
            faults.append(_fault(end, repeated))
            current.append((role[:1], faults[-1]))
        yield from ready()
    if current:
        edits += cheapest_edits(current)
    yield from ready()


_EDIT = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("place", pa.int64()),
        ("edit", pa.string()),
        ("turn", pa.int64()),
        ("fault", pa.string()),
        ("role", pa.string()),
        ("new_role", pa.string()),
        ("text", pa.large_string()),
    ]
)
#: Rows and characters of text after which a batch of output is handed on.
_BATCH_ROWS, _BATCH_CHARS = 10_000, 8_000_000


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), schema, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in columns], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies planned edits, which arrive just before the turns that they belong to."""
    planned: deque[tuple[str | None, str]] = deque()
    rows, chars = [], 0
    key, place, last = None, 0, ""
    for conversation, turn, role, fault, edits, text in _rows(batches):
        if edits is not None:
            planned.append((fault, edits))
            continue
        if conversation != key:
            key, place, last = conversation, 0, ""
        fault, edits = planned.popleft()
        for edit in edits:
            new_role = None
            if edit == "K":
                last, new_role = role[0], role
            elif edit != "D":
                last = _NEXT[last][-1]
                new_role = _ROLES[last]
            own = (turn, fault, role, new_role, text) if edit != "I" else (None, None, None, new_role, "")
            rows.append((conversation, place, edit, *own))
            place += 1
        chars += len(text)
        if len(rows) >= _BATCH_ROWS or chars >= _BATCH_CHARS:
            yield _batch(rows, _EDIT)
            rows, chars = [], 0
    if rows:
        yield _batch(rows, _EDIT)


def edited_turns(turns: DataFrame) -> DataFrame:
    """All edits that repair the conversations, in order.

    Columns: conv_id, place (of the edit in its conversation, from 0), edit, the
    turn's number, fault (blank, duplicate, truncated or null), role and text, and
    new_role, which is null for deleted turns. Inserted turns have no number, fault
    or role. The repaired conversations are the rows with a new_role.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    said = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), text("role"), text("text")
    ).withColumn("digest", F.unhex(F.sha2("text", 256)))
    key = ["conv_id", "turn", "role", "digest"]
    before = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    planned = (
        said.select(*key, end.alias("end"))
        .repartition("conv_id")
        .withColumn("repeated", F.row_number().over(before) > 1)
        .sortWithinPartitions(*key, "repeated")
        .mapInArrow(
            _planned, "conv_id bigint, turn bigint, role string, digest binary, place bigint, fault string, edits string"
        )
    )
    return (
        planned.unionByName(said, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions(*key, F.col("place").asc_nulls_last())
        .select("conv_id", "turn", "role", "fault", "edits", "text")
        .mapInArrow(_edited, from_arrow_schema(_EDIT))
    )


_REPORT = pa.schema(
    [("conv_id", pa.int64())]
    + [(c, pa.int64()) for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")]
    + [("audit", pa.large_string()), ("repaired_sha256", pa.string())]
)


class _Report:
    """Counts and running digest of one conversation's edits."""

    def __init__(self, key: int | None):
        self.key, self.audit, self.cost, self.illegal = key, [], 0, 0
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first_turn, self.last_turn, self.n_turns = None, None, 0
        self.initial: str | None = None
        self.digest, self.joint = hashlib.sha256(), ""

    def add(self, edit: str, turn: int | None, fault: str | None, role: str | None, new_role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.cost += {"D": DELETE, "I": INSERT, "K": KEEP, "R": REROLE}[edit]
        if fault:
            self.faults[fault] += 1
            self.cost += BROKEN_OFF * (fault == TRUNCATED and edit != "D")
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.n_turns += 1
        if role is not None:
            if self.initial is not None:
                self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
        if new_role is not None:
            self.digest.update(f"{self.joint}{new_role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        return self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    current: _Report | None = None
    for key, place, *edit in _rows(batches):
        if place == 0:
            if current is not None:
                rows.append(current.row())
            current = _Report(key)
            if len(rows) >= _BATCH_ROWS:
                yield _batch(rows, _REPORT)
                rows = []
        current.add(*edit)
    if current is not None:
        yield _batch([*rows, current.row()], _REPORT)


def repair_report(turns: DataFrame) -> DataFrame:
    """For each conversation, what is wrong with it, and the edits that repair it.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate, truncated
    (turns by fault), illegal (neighbouring turns whose roles don't follow each
    other), cost, audit (the edits' letters) and repaired_sha256 (of the repaired
    turns, each as role:text, joined by newlines).
    """
    return edited_turns(turns).mapInArrow(_reported, from_arrow_schema(_REPORT))
