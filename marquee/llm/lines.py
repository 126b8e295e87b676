"""Removes runs of lines that repeat across documents.

A rolling hash over the hashes of neighbouring lines is taken at every line. A
chunk goes on as long as the rolling hash is one that the corpus has several
times, and ends where it is not. Its boundaries thus follow from what the lines
say, wherever they stand in a text. Before anything is removed, the lines behind
equal hashes are compared byte by byte; the first occurrence (smallest doc_id,
then first in the text) stays.

Chunks have two lines at least: a single repeated line stays. Blank lines don't
count as lines, and only go together with the lines around them. Where a run of
lines follows on itself, it stays once. Null texts stay null, and a text whose
lines all go becomes empty. Rows that repeat an id and a text are copies of one
document and lose the same lines. Documents without an id come before all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import row_function, rows_function, stored, utf8
from marquee.llm.hashing import SpanHasher, mix
from marquee.llm.spans import merged

#: Lines that the rolling hash sees, which is also the least number of lines that are removed.
ROLLED_LINES = 2
#: Stands for a missing id.
NO_ID = -(2**63)

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ROLLED = pa.struct([("hash", pa.int64()), *_SPAN])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def rolled_lines(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rolling hash at each line that others follow, and the bytes [start, end) that it covers."""
    text = text or b""
    closed = text if text.endswith(b"\n") else text + b"\n"
    codes = np.frombuffer(closed, np.uint8)
    ends = np.flatnonzero(codes == 10) + 1
    starts = np.concatenate(([0], ends[:-1]))
    printed = np.concatenate(([0], np.cumsum((codes != 32) & ((codes < 9) | (codes > 13)))))
    filled = printed[ends] > printed[starts]
    starts, ends = starts[filled], ends[filled]
    n = max(0, len(starts) - ROLLED_LINES + 1)
    lines, rolled = SpanHasher(closed).spans(starts, ends), np.zeros(n, np.uint64)
    for k in range(ROLLED_LINES):
        rolled = rolled * _FACTOR + lines[k : k + n]
    return mix(rolled).view(np.int64), starts[:n], np.minimum(ends[len(ends) - n :], len(text))


def _identified(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """The id (never null) and a hash of the text, which together name a document, and more columns."""
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id")
    return documents.select(key, F.xxhash64(F.col("text").cast("string")).alias("text_hash"), *columns)


def _chunks(spans: list[dict]) -> list[dict]:
    return [{"start": start, "end": end} for start, end in merged([(s["start"], s["end"]) for s in spans])]


def repeated_chunks(documents: DataFrame) -> DataFrame:
    """Chunks whose lines an earlier document or an earlier place in the same document has, too.

    Columns: id, text_hash, removed (array of start and end in bytes, disjoint and in order).
    """
    found = _identified(documents, F.explode(rows_function(rolled_lines, _ROLLED)(utf8())).alias("rolled"))
    found = stored(found.select("id", "text_hash", "rolled.*"), "rolled-lines")
    several = found.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    wanted = (
        found.join(several, "hash").groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )

    def with_lines(span: Column) -> Column:
        cut = F.col("text").substr(span["start"].cast("int") + 1, (span["end"] - span["start"]).cast("int"))
        return F.struct(span.alias("span"), F.rtrim(cut.cast("string"), F.lit("\n")).alias("lines"))

    pieces = (
        _identified(documents, utf8().alias("text"))
        .join(wanted, ["id", "text_hash"])
        .select("id", "text_hash", F.explode(F.transform("spans", with_lines)).alias("piece"))
        .select("id", "text_hash", "piece.*")
    )
    pieces = stored(pieces, "line-pieces")
    firsts = pieces.groupBy("lines").agg(F.min(F.struct("id", "span.start")).alias("first"))
    return (
        pieces.join(firsts, "lines")
        .where(F.struct("id", "span.start") != F.col("first"))
        .groupBy("id", "text_hash")
        .agg(F.collect_set("span").alias("spans"))
        .select("id", "text_hash", row_function(_chunks, pa.list_(_SPAN))("spans").alias("removed"))
    )


def _without(text: bytes | None, removed: list[dict] | None) -> str | None:
    if text is None:
        return None
    kept, at = [], 0
    for span in removed or ():
        kept.append(text[at : span["start"]])
        at = span["end"]
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, their texts without repeated chunks of lines."""
    whole = _identified(documents, F.struct("*").alias("document"))
    joined = whole.join(repeated_chunks(documents), ["id", "text_hash"], "left")
    text = row_function(_without, pa.string())(F.col("document.text").cast("string").cast("binary"), "removed")
    columns = [text.alias("text") if c == "text" else F.col("document")[c].alias(c) for c in documents.columns]
    return joined.select(*columns)


def line_report(documents: DataFrame) -> DataFrame:
    """For each document: n_removed_chunks, n_removed_bytes and the text that stays.

    Columns: doc_id, n_removed_chunks, n_removed_bytes, text.
    """
    joined = _identified(documents, "doc_id", utf8().alias("text")).join(
        repeated_chunks(documents), ["id", "text_hash"], "left"
    )
    n_bytes = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return joined.select(
        "doc_id",
        F.greatest(F.size("removed"), F.lit(0)).cast("bigint").alias("n_removed_chunks"),
        F.coalesce(n_bytes, F.lit(0)).alias("n_removed_bytes"),
        row_function(_without, pa.string())("text", "removed").alias("text"),
    )
