"""Formats conversations as training text and marks where loss is taken.

A template says how each role's turns are wrapped and which of them are
learned. A finite-state machine follows the roles of a conversation: an
optional system turn, then user and assistant in turn. Conversations that leave
this order are formatted all the same, and reported with the first turn that
breaks it.

Markers inside texts are broken up with a backslash, so that a marker in the
output always is markup, and reading the output back gives the exact texts.

Turns go by number; turns with equal numbers go by role and text. Null roles
and texts count as empty. Repeated rows are repeated turns. Rows without a
conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema


@dataclass(frozen=True)
class Markup:
    """What stands before and after a turn's text, and whether the text is learned."""

    opening: str
    closing: str
    learned: bool = False


#: Markup by role. Roles that are not listed are written with their name between the two marks of OTHER.
TEMPLATE = {
    "system": Markup("[SYS] ", " [/SYS]"),
    "user": Markup("[INST] ", " [/INST]"),
    "assistant": Markup("[ANS] ", "</s>", learned=True),
}
OTHER = Markup("[ROLE]", " [/ROLE]")
OTHER_TEXT = "[TEXT] "

#: The machine: from a state, a role leads to the next state. Missing pairs break the order.
TURN_ORDER = {
    ("start", "system"): "opened",
    ("start", "user"): "asked",
    ("opened", "user"): "asked",
    ("asked", "assistant"): "answered",
    ("answered", "user"): "asked",
}

_MARKS = sorted({m.strip() for x in (*TEMPLATE.values(), OTHER) for m in (x.opening, x.closing)} | {OTHER_TEXT.strip()})
_PLAIN = re.compile("|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in _MARKS))
_BROKEN = re.compile("|".join(rf"{re.escape(m[0])}\\(?=\\*{re.escape(m[1:])})" for m in _MARKS))
_ROLE_OF = {m.opening: role for role, m in TEMPLATE.items()}
_OPENING = re.compile("|".join(map(re.escape, (*_ROLE_OF, OTHER.opening))))


def escape(text: str) -> str:
    """The text with a backslash after the first character of each marker in it."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undoes escape()."""
    return _BROKEN.sub(lambda m: m[0][0], text)


def segments(role: str, text: str) -> Iterator[tuple[str, bool]]:
    """The pieces of one turn in the output, each with its loss flag."""
    markup = TEMPLATE.get(role)
    if markup is None:
        yield f"{OTHER.opening}{escape(role)}{OTHER_TEXT}", False
        markup = OTHER
    else:
        yield markup.opening, False
    yield escape(text), markup.learned
    yield markup.closing, False


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    at = 0
    while at < len(formatted):
        opening = _OPENING.match(formatted, at)
        at = opening.end()
        if opening[0] == OTHER.opening:
            named = formatted.index(OTHER_TEXT, at)
            role, at, closing = unescape(formatted[at:named]), named + len(OTHER_TEXT), OTHER.closing
        else:
            role = _ROLE_OF[opening[0]]
            closing = TEMPLATE[role].closing
        end = formatted.index(closing, at)
        yield role, unescape(formatted[at:end])
        at = end + len(closing)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CONVERSATION = [
    ("formatted", pa.large_string()),
    ("loss_spans", pa.list_(_SPAN)),
    ("broken_at", pa.int64()),
]


class _Conversation:
    def __init__(self, key: int | None):
        self.key, self.pieces, self.loss, self.length = key, [], [], 0
        self.state, self.broken_at, self.n = "start", None, 0

    def add(self, role: str, text: str) -> None:
        following = TURN_ORDER.get((self.state, role))
        if following is None and self.broken_at is None:
            self.broken_at = self.n
        self.state = following or self.state
        self.n += 1
        for piece, learned in segments(role, text):
            if learned:
                self.loss.append({"start": self.length, "end": self.length + len(piece)})
            self.pieces.append(piece)
            self.length += len(piece)


#: Characters of formatted text after which a batch of output is handed on.
_BATCH_CHARS = 8_000_000
#: Rows after which it is.
_BATCH_ROWS = 10_000


def _in_order(turns: DataFrame) -> DataFrame:
    """Id, role and text of the turns; a conversation's turns lie in one partition, sorted."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    return (
        turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", text("role"), text("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans and broken_at.

    loss_spans are the code point ranges of `formatted` that are learned;
    broken_at is the place (from 0) of the first turn out of order, or null.
    One conversation is held at a time and must fit in one string; segments of
    conversations of any length come from conversation_segments().
    """
    schema = pa.schema([("conv_id", pa.int64()), *_CONVERSATION])

    def written(done: list[_Conversation]) -> pa.RecordBatch:
        rows = [(c.key, "".join(c.pieces), c.loss, c.broken_at) for c in done]
        return pa.RecordBatch.from_arrays(
            [pa.array(v, f.type) for v, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[_Conversation] = []
        current: _Conversation | None = None
        for batch in batches:
            for key, role, said in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or key != current.key:
                    if current is not None and sum(c.length for c in done) >= _BATCH_CHARS:
                        yield written(done)
                        done = []
                    current = _Conversation(key)
                    done.append(current)
                current.add(role, said)
        if done:
            yield written(done)

    return _in_order(turns).mapInArrow(run, from_arrow_schema(schema))


_SEGMENT = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("place", pa.int64()),
        ("segment", pa.large_string()),
        ("learned", pa.bool_()),
        ("in_order", pa.bool_()),
    ]
)
_DIGEST = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("broken_at", pa.int64()),
    ]
)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), schema, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in columns], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def segments_of_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of sorted turns (conv_id, role, text); no more than a batch is held."""
    rows, chars = [], 0
    current, turn, place, state = None, -1, 0, "start"
    for key, role, said in _rows(batches):
        if turn < 0 or key != current:
            current, turn, place, state = key, -1, 0, "start"
        turn += 1
        following = TURN_ORDER.get((state, role))
        state = following or state
        for piece, learned in segments(role, said):
            rows.append((key, turn, place, piece, learned, following is not None))
            place += 1
            chars += len(piece)
        if chars >= _BATCH_CHARS or len(rows) >= _BATCH_ROWS:
            yield _batch(rows, _SEGMENT)
            rows, chars = [], 0
    if rows:
        yield _batch(rows, _SEGMENT)


class _Digest:
    """Running digests of one conversation, which hold its latest turn only."""

    def __init__(self, key: int | None):
        self.key, self.n_turns, self.loss_chars, self.chars, self.broken_at = key, 0, 0, 0, None
        self.turns, self.loss, self.pieces = hashlib.sha256(), hashlib.sha256(), []

    def add(self, turn: int, piece: str, learned: bool, in_order: bool) -> None:
        if turn == self.n_turns:
            self.read()
            self.n_turns += 1
            if not in_order and self.broken_at is None:
                self.broken_at = turn
        self.pieces.append(piece)
        self.chars += len(piece)
        if learned:
            text = unescape(piece)
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def read(self) -> None:
        for role, text in read_turns("".join(self.pieces)):
            self.turns.update(f"{role}\n{text}\n".encode())
        self.pieces = []

    def row(self) -> tuple:
        self.read()
        digests = self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest()
        return self.key, self.n_turns, *digests, self.chars, self.broken_at


def digests_of_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose segments arrive in order."""
    rows: list[tuple] = []
    current: _Digest | None = None
    for key, turn, place, *segment in _rows(batches):
        if place == 0:
            if current is not None:
                rows.append(current.row())
            current = _Digest(key)
            if len(rows) >= _BATCH_ROWS:
                yield _batch(rows, _DIGEST)
                rows = []
        current.add(turn, *segment)
    if current is not None:
        yield _batch([*rows, current.row()], _DIGEST)


def conversation_segments(turns: DataFrame) -> DataFrame:
    """The formatted conversations, one row per segment.

    Columns: conv_id, turn and place (of the turn and the segment in their
    conversation, from 0), segment, learned, in_order (whether the turn keeps the
    order of roles). The segments of a conversation, joined by place, are its text.
    """
    return _in_order(turns).mapInArrow(segments_of_turns, from_arrow_schema(_SEGMENT))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back turn by turn and returns digests of what was read.

    Columns: conv_id, n_turns, turns_sha256 (of role, newline, text and newline of
    each turn), loss_chars and loss_sha256 (the learned texts, unescaped),
    formatted_chars, broken_at.
    """
    return conversation_segments(turns).mapInArrow(digests_of_segments, from_arrow_schema(_DIGEST))
