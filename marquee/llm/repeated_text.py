"""Removes long passages that occurred before, by a depth-limited radix sort of suffixes.

Every byte of the corpus starts a suffix. Suffixes are only told apart by their
first PASSAGE_BYTES bytes, so that equal suffixes are exactly the repeated
passages. The sort goes from the most significant digit on, and each pass only
keeps groups of several suffixes:

1. The first digit is a passage's anchor: of all its runs of ANCHOR_BYTES bytes,
   the one with the smallest hash. Equal passages have equal anchors. Neighbouring
   suffixes mostly share theirs, so one row stands for some thirty suffixes.
   Anchors that occur once in the corpus end here.
2. The second digit is the whole passage. Groups that fit a task are ordered in
   one, from the bytes around the anchor. Groups of any size above that are
   first reduced to their distinct surroundings; then every suffix becomes a row
   of its own, and the smallest start of each passage is an aggregate.

Whole copies of a text are found first, by its hash, and take no part in the sort.

A byte is removed if it lies in a passage that also starts earlier: in a
document with a smaller id, or earlier in the same one. This is judged on the
texts as they came, not on what is left.

Texts are UTF-8 bytes; null texts are empty. Rows that repeat an id count as one
document: passages at equal starts of them don't repeat each other. Documents
without an id come before all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import row_function, rows_function, utf8
from marquee.llm.hashing import SpanHasher
from marquee.llm.spans import merged

#: Shortest passage, and bytes of its anchor.
PASSAGE_BYTES, ANCHOR_BYTES = 100, 24
#: Occurrences of an anchor that one task may order; more are ordered by rows.
TASK_OCCURRENCES = 20_000
#: Bytes that a task orders at a time.
SLICE_BYTES = 4_000_000
#: Places are told apart modulo this number, which is far more than a passage has.
_PLACE_RANGE = 1 << 20
#: Stands for a missing id.
NO_ID = -(2**63)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each window of `width` values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(text: bytes) -> tuple[np.ndarray, ...]:
    """For each run of neighbouring passages with equal anchors: anchor, first start, passages, anchors' places.

    A periodic text can have one anchor at many places in a run.
    """
    if len(text) < PASSAGE_BYTES:
        return (np.zeros(0, np.int64),) * 4
    hashes = SpanHasher(text).windows(ANCHOR_BYTES)
    low = np.uint64(_PLACE_RANGE - 1)
    placed = (hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low)
    placed = _smallest(placed, PASSAGE_BYTES - ANCHOR_BYTES + 1)
    starts = np.concatenate(([0], np.flatnonzero(placed[1:] != placed[:-1]) + 1))
    places = starts + ((placed[starts] & low).astype(np.int64) - starts) % _PLACE_RANGE
    anchors = hashes[places].view(np.int64)
    first = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1))
    n_places = np.diff(np.append(first, len(anchors)))
    return anchors[first], starts[first], np.diff(np.append(starts[first], len(placed))), n_places


def _anchor_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    anchors, _, _, n_places = anchored_runs(text or b"")
    distinct, owner = np.unique(anchors, return_inverse=True)
    return distinct, np.bincount(owner, n_places, len(distinct)).astype(np.int64)


def _runs_of(text: bytes | None, text_hash: int, wanted: list[int]) -> tuple[np.ndarray, ...]:
    """Anchor, text_hash, start, whether it is periodic, and bytes of each run whose anchor is wanted."""
    anchors, starts, counts, n_places = anchored_runs(text or b"")
    chosen = np.isin(anchors, np.array(wanted, np.int64))
    anchors, starts, ends = anchors[chosen], starts[chosen], (starts + counts)[chosen] + PASSAGE_BYTES - 1
    periodic = n_places[chosen] > 1
    passages = np.empty(len(starts), object)
    passages[:] = [text[s:e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
    return anchors, np.full(len(starts), text_hash, np.int64), starts, periodic, passages


def _runs_within(runs: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the runs, and the offset of each run and of their end."""
    _, offsets, data = runs.buffers()
    offsets = np.frombuffer(offsets, np.int32)[runs.offset : runs.offset + len(runs) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def repeated_in(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Ranges of bytes to remove among whole groups of runs with equal anchors.

    Rows (anchor, id, text_hash, start, periodic, run) are sorted by anchor, id and start.
    """
    anchor, ids, hashes, starts, periodic = (rows.column(i).to_numpy(zero_copy_only=False) for i in range(5))
    data, offsets = _runs_within(rows.column(5))
    hasher = SpanHasher(data)
    opens = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    members = np.diff(np.append(opens, len(anchor)))
    group = np.repeat(opens, members)
    whole = hasher.spans(offsets[:-1], offsets[1:])
    counts = np.diff(offsets) - PASSAGE_BYTES + 1

    # Where all runs of a group are equal and hold each passage once, all but the first go as a whole.
    later = (ids != ids[group]) | (starts != starts[group])
    simple = np.repeat(np.logical_and.reduceat((whole == whole[group]) & ~periodic, opens), members)
    gone = np.flatnonzero(simple & later)
    found = [(gone, np.zeros(len(gone), np.int64), counts[gone])]

    # In all other groups, each passage is ordered.
    mixed = np.flatnonzero(~simple)
    run = np.repeat(mixed, counts[mixed])
    inside = np.arange(len(run)) - np.repeat(np.cumsum(counts[mixed]) - counts[mixed], counts[mixed])
    passages = hasher.windows(PASSAGE_BYTES)[offsets[run] + inside]
    start, document = starts[run] + inside, ids[run]
    order = np.lexsort((start, document, passages))
    opens = np.concatenate((np.ones(min(1, len(order)), bool), np.diff(passages[order]) != 0))
    first = order[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
    repeated = np.zeros(len(run), bool)
    repeated[order] = (document[order] != document[first]) | (start[order] != start[first])
    run, inside = run[repeated], inside[repeated]
    follows = np.zeros(len(run) + 1, bool)
    follows[1:-1] = (run[1:] == run[:-1]) & (inside[1:] == inside[:-1] + 1)
    begin, end = np.flatnonzero(~follows[:-1]), np.flatnonzero(~follows[1:])
    found.append((run[begin], inside[begin], inside[end] + 1))

    run, begin, end = (np.concatenate(c) for c in zip(*found, strict=True))
    columns = ids[run], hashes[run], starts[run] + begin, starts[run] + end + PASSAGE_BYTES - 1
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "text_hash", "start", "end"])


_REMOVED = "id bigint, text_hash bigint, start bigint, end bigint"


def _order_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """repeated_in() over some groups at a time; the rows arrive sorted."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        held = pa.concat_batches([held, batch]) if held else batch
        anchor = held.column(0).to_numpy()
        changes = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        if held.nbytes >= SLICE_BYTES and len(changes):
            yield repeated_in(held.slice(0, changes[-1]))
            held = held.slice(changes[-1])
    if held:
        yield repeated_in(held)


def _passage_hashes(run: bytes) -> np.ndarray:
    return SpanHasher(run).windows(PASSAGE_BYTES).view(np.int64)


def _order_by_rows(runs: DataFrame) -> DataFrame:
    """The same ranges for anchors of any number of occurrences."""
    place = F.struct("id", "start")
    distinct = runs.groupBy("run").agg(F.min(place).alias("first"))
    copies = runs.join(distinct, "run").where(place != F.col("first"))
    whole = copies.select("id", "text_hash", "start", (F.col("start") + F.length("run")).alias("end"))
    hashes = row_function(_passage_hashes, pa.list_(pa.int64()))("run")
    suffixes = distinct.select("first", F.posexplode(hashes).alias("at", "passage")).select(
        "passage", F.col("first.id").alias("id"), (F.col("first.start") + F.col("at")).alias("start"), "first"
    )
    earliest = suffixes.groupBy("passage").agg(F.min(place).alias("earliest"))
    later = suffixes.join(earliest, "passage").where(place != F.col("earliest"))
    owners = runs.select("id", "text_hash", F.struct("id", "start").alias("first")).distinct()
    single = later.select("first", "start").join(owners, "first").select(
        "id", "text_hash", "start", (F.col("start") + PASSAGE_BYTES).alias("end")
    )
    return whole.unionAll(single)


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Ranges of bytes that repeat earlier passages: id, removed (structs of text_hash, start and end).

    `documents` are the texts without later copies, see _prepared().
    """
    anchor = pa.struct([("anchor", pa.int64()), ("n", pa.int64())])
    digits = documents.select("id", F.explode(rows_function(_anchor_counts, anchor)("text")).alias("d"))
    repeated = digits.groupBy("d.anchor").agg(F.sum("d.n").alias("n")).where("n > 1")
    wanted = (
        digits.select("id", "d.anchor")
        .join(repeated, "anchor")
        .groupBy("id")
        .agg(
            F.collect_set(F.when(F.col("n") <= TASK_OCCURRENCES, F.col("anchor"))).alias("few"),
            F.collect_set(F.when(F.col("n") > TASK_OCCURRENCES, F.col("anchor"))).alias("many"),
        )
    )
    numbers = [(n, pa.int64()) for n in ("anchor", "text_hash", "start")]
    run = pa.struct([*numbers, ("periodic", pa.bool_()), ("run", pa.binary())])

    def runs(anchors: str) -> DataFrame:
        found = F.explode(rows_function(_runs_of, run)("text", "text_hash", anchors)).alias("r")
        chosen = documents.join(wanted, "id").where(F.size(anchors) > 0).select("id", found)
        return chosen.select("r.anchor", "id", "r.text_hash", "r.start", "r.periodic", "r.run")

    by_anchor = runs("few").repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    ranges = by_anchor.mapInArrow(_order_in_task, _REMOVED).unionAll(_order_by_rows(runs("many").drop("anchor", "periodic")))
    return ranges.groupBy("id").agg(F.collect_list(F.struct("text_hash", "start", "end")).alias("removed"))


def _kept(text: bytes | None, text_hash: int, is_copy: bool, removed: list[dict] | None) -> tuple[bytes, int, int]:
    """What stays of a text, and the number of bytes and of ranges that go."""
    text = text or b""
    spans = merged([(r["start"], r["end"]) for r in removed or () if r["text_hash"] == text_hash])
    if is_copy:
        spans = [(0, len(text))] if len(text) >= PASSAGE_BYTES else []
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), sum(e - s for s, e in spans), len(spans)


_REPORT = pa.struct(
    [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
)


def _report(text: bytes | None, *marks) -> tuple:
    kept, n_removed, n_spans = _kept(text, *marks)
    return len(text or b""), n_removed, n_spans, hashlib.sha256(kept).hexdigest()


def _prepared(documents: DataFrame) -> DataFrame:
    """Columns id (never null), text_hash, text (bytes) and is_copy (a smaller id has the same text).

    All later joins are on id as well, so the texts are shuffled once.
    """
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id")
    texts = documents.select(key, F.xxhash64(F.col("text").cast("string")).alias("text_hash"), utf8().alias("text"))
    hashes = texts.select("id", "text_hash")
    firsts = hashes.groupBy("text_hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = hashes.join(firsts, "text_hash").where("id > first").groupBy("id").agg(F.collect_set("text_hash").alias("copied"))
    is_copy = F.coalesce(F.array_contains("copied", F.col("text_hash")), F.lit(False))
    return texts.join(copies, "id", "left").select("id", "text_hash", "text", is_copy.alias("is_copy"))


def _marked(documents: DataFrame) -> DataFrame:
    prepared = _prepared(documents)
    joined = prepared.join(repeated_ranges(prepared.where("not is_copy")), "id", "left")
    return joined.withColumn("doc_id", F.nullif("id", F.lit(NO_ID)))


def passage_report(documents: DataFrame) -> DataFrame:
    """For each document what is removed and a digest of what stays.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed ranges),
    kept_sha256 (of the bytes that stay).
    """
    report = row_function(_report, _REPORT)("text", "text_hash", "is_copy", "removed")
    return _marked(documents).select("doc_id", report.alias("r")).select("doc_id", "r.*")


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """For each document doc_id and text without repeated passages, as bytes: a cut may split a character."""
    kept = row_function(lambda *row: _kept(*row)[0], pa.binary())("text", "text_hash", "is_copy", "removed")
    return _marked(documents).select("doc_id", kept.alias("text"))
