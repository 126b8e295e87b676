"""Shows how five text filters overlap, for every order in which they can run.

Each document becomes a 32-bit word with one bit for each subset of the filters,
set if the document survives all filters of that subset. Positional popcounts of
these words say how many documents survive each subset, and every figure of the
audit is a difference of such counts, so the texts are read once for all 120
orders. The popcounts add three words at a time by carry-save: their exclusive or
keeps its weight, their majority counts double.

Filters, and when a document fails them:
A: fewer than SHORT_WORDS words;
B: fewer than DISTINCT_PERCENT of its words are distinct;
C: more than CAPITAL_PERCENT of its code points are A-Z;
D: it holds one of the MARKS;
E: a document with a smaller id has the same text, whether that one is removed or not.

Words are maximal runs without ASCII white space. Null texts count as empty, null
languages as the empty one. Of rows that repeat a document, id included, one
passes E. If a document has several labels, it has all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marquee.llm.columns import row_function, utf8

FILTERS = "ABCDE"
SHORT_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT = 200, 50, 3
MARKS = b"#$%&*|"

_SUBSETS = 1 << len(FILTERS)
_COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(65, 91))
_MEASURED = pa.struct([("failed", pa.int32()), ("digest", pa.binary())])

#: By the set of filters that a document fails: its word, with bit s set if it fails none of the filters in s.
SURVIVAL_WORDS = np.array(
    [sum(1 << s for s in range(_SUBSETS) if not s & failed) for failed in range(_SUBSETS)], np.uint32
)


def measure(text: bytes | None) -> tuple[int, bytes]:
    """The filters A to D that a text fails, as bits, and a digest of the text."""
    text = text or b""
    words = text.split()
    continued = np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)
    failures = (
        len(words) < SHORT_WORDS,
        100 * len(set(words)) < DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > CAPITAL_PERCENT * (len(text) - continued),
        len(text) > len(text.translate(None, MARKS)),
    )
    return sum(1 << i for i, fails in enumerate(failures) if fails), hashlib.sha256(text).digest()


def positional_counts(words: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For each of 32 bit positions, how many words have it set; words[i] counts copies[i] times."""
    counts = np.zeros(32, np.int64)
    positions = np.arange(32, dtype=np.uint32)
    carried, weight = words[:0], 0
    while len(carried) or (copies >> weight).any():
        rest = np.concatenate((words[(copies >> weight) & 1 == 1], carried))
        doubled = [words[:0]]
        while len(rest) > 2:
            third = len(rest) // 3
            a, b, c = rest[:third], rest[third : 2 * third], rest[2 * third : 3 * third]
            doubled.append(a & b | c & (a ^ b))
            rest = np.concatenate((a ^ b ^ c, rest[3 * third :]))
        counts += (rest[:, None] >> positions & np.uint32(1)).sum(axis=0, dtype=np.int64) << weight
        carried, weight = np.concatenate(doubled), weight + 1
    return counts


_COUNTS = "part string, subset int, documents bigint, good bigint, toxic bigint"


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch["part"].dictionary_encode()
        failed, copies = batch["failed"].to_numpy(), batch["copies"].to_numpy()
        words, place = SURVIVAL_WORDS[failed], parts.indices.to_numpy()
        for number, part in enumerate(parts.dictionary.to_pylist()):
            here = place == number
            labels = [here, *(here & batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
            counts = [positional_counts(words[rows], copies[rows]) for rows in labels]
            columns = [[part] * _SUBSETS, np.arange(_SUBSETS, dtype=np.int32), *counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], ["part", "subset", "documents", "good", "toxic"]
            )


def judged_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by what matters for the audit: part, failed (bits of FILTERS), good, toxic, copies.

    Equal texts meet as counts, one for each language and label, however many there are.
    """
    measured = documents.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        row_function(measure, _MEASURED)(utf8()).alias("measured"),
    )
    has = lambda name: F.coalesce(F.bool_or(F.col(name) == 1), F.lit(False)).alias(name)
    labelled = labels.groupBy("doc_id").agg(has("quality"), has("toxic"))
    rows = measured.select("doc_id", "part", "measured.*").join(labelled, "doc_id", "left")
    flag = lambda name: F.coalesce(F.col(name), F.lit(False))
    alike = rows.groupBy("digest", "failed", "part", flag("quality").alias("good"), flag("toxic").alias("toxic")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least_id")
    )
    order = Window.partitionBy("digest").orderBy(F.col("least_id").asc_nulls_last(), "part", "good", "toxic")
    firsts = F.when(F.row_number().over(order) == 1, 1).otherwise(0).cast("bigint")
    both = F.array(
        F.struct(F.col("failed").alias("failed"), F.col("firsts").alias("copies")),
        F.struct(F.col("failed").bitwiseOR(F.lit(_COPY)).alias("failed"), (F.col("copies") - F.col("firsts")).alias("copies")),
    )
    split = alike.withColumn("firsts", firsts).select("part", "good", "toxic", F.inline(both))
    return split.where("copies > 0")


def surviving_documents(judged: DataFrame) -> DataFrame:
    """For each part, arrays of documents, good and toxic: how many survive each subset of the filters."""
    counts = judged.mapInArrow(_survivors, _COUNTS).groupBy("part", "subset")
    names = ["documents", "good", "toxic"]
    summed = counts.agg(*(F.sum(n).alias(n) for n in names))
    rows = F.array_sort(F.collect_list(F.struct("subset", *names)))
    return summed.groupBy("part").agg(rows.alias("rows")).select("part", *(F.col(f"rows.{n}").alias(n) for n in names))


def _bit(letter: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.ascii(letter) - ord(FILTERS[0]))


def filter_audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each place of every order, by language.

    Columns: part (language), filter_order, step (from 1), and the documents of
    the part that are kept after the step, removed in it, redundant (failing its
    filter, but removed before), unique_fails (failing no other filter), good_lost
    and toxic_lost (removed in it, with that label), and shapley (removed by the
    filter, summed over all orders).
    """
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = F.sequence(F.lit(1), F.lit(len(FILTERS)))
    earlier = F.transform(F.slice(F.split("filter_order", ""), 1, F.col("step") - 1), _bit)
    placed = (
        surviving_documents(judged_documents(documents, labels))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(steps))
        .withColumn("bit", _bit(F.col("filter_order").substr(F.col("step"), F.lit(1))))
        .withColumn("before", F.aggregate(earlier, F.lit(0), lambda a, b: a.bitwiseOR(b)))
    )
    after, every = F.col("before").bitwiseOR(F.col("bit")), F.lit(_SUBSETS - 1)
    of = lambda name, subset: F.get(name, subset)
    lost = lambda name: of(name, F.col("before")) - of(name, after)
    failing = of("documents", F.lit(0)) - of("documents", F.col("bit"))
    by_filter = Window.partitionBy("part", "bit")
    return placed.withColumn("removed", lost("documents")).select(
        "part",
        "filter_order",
        "step",
        of("documents", after).alias("kept"),
        "removed",
        (failing - F.col("removed")).alias("redundant"),
        (of("documents", every.bitwiseXOR(F.col("bit"))) - of("documents", every)).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.sum("removed").over(by_filter).alias("shapley"),
    )
