"""Groups documents whose word shingles are nearly the same, by min-max hashing.

A document is the set of its runs of a few words, four if nothing else is asked
for. Each of a number of random
permutations of all shingles gives two signature values, the smallest and the
largest shingle of the set, so that half as many permutations do. Bands of
smallest values and bands of largest values put similar sets into the same
buckets. Sets that meet in a bucket are compared in full: they are linked if
their intersection is at least 80 % of their union. Linked documents, directly
or over others, form a group.

Equal sets are taken as one before any comparison. All buckets with the same
smallest document form one neighbourhood; a large neighbourhood is dealt in
parts over many tasks, of which each compares two parts and returns a spanning
forest of the links, never all pairs. At a similarity of exactly 0.8, a pair
fails to meet in any bucket about once in 200,000 pairs; more similar pairs fail
far more rarely.

Documents without words are in no group. Null texts have no words. Rows that
repeat an id count as one document. Rows without an id are in no group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import row_function, stored, utf8
from marquee.llm.components import connected_components
from marquee.llm.hashing import mix, shingles

#: Usual words per shingle, and least similarity (intersection by union) in percent.
SHINGLE_WORDS, LEAST_PERCENT = 4, 80
#: Permutations, and signature values per band; each permutation serves one band of minima and one of maxima.
PERMUTATIONS, BAND_VALUES = 120, 6
#: Shingles that one part of a neighbourhood holds; small sets count as LEAST_WEIGHT shingles.
PART_SHINGLES, LEAST_WEIGHT = 250_000, 512
#: Shingles that are permuted at a time, and that are compared at a time.
_SLICE = 4096

_random = np.random.Generator(np.random.PCG64(7))
_SHIFTS = _random.integers(0, 2**32, PERMUTATIONS, dtype=np.uint32)[:, None]
_FACTORS = _random.integers(0, 2**31, PERMUTATIONS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_PLACES = _random.integers(0, 2**63, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's distinct shingles, sorted."""
    return np.unique(shingles((text or b"").lower().split(), width))


def band_keys(members: np.ndarray) -> np.ndarray:
    """One key per band: half of the bands hold minima, half maxima."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(PERMUTATIONS, 2**32 - 1, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for start in range(0, len(short), _SLICE):
        permuted = (short[None, start : start + _SLICE] ^ _SHIFTS) * _FACTORS
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    values = np.concatenate((low, high)).astype(np.uint64).reshape(-1, BAND_VALUES)
    return mix((values * _PLACES).sum(axis=1) + np.arange(len(values), dtype=np.uint64))


def _sketch(text: bytes | None, width: int) -> tuple:
    members = shingle_set(text, width)
    if not len(members):
        return 0, None, None
    return len(members), hashlib.blake2b(members.tobytes(), digest_size=16).digest(), band_keys(members).view(np.int64)


_SKETCH = pa.struct([("n_shingles", pa.int64()), ("content", pa.binary()), ("bands", pa.list_(pa.int64()))])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections between the sets."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    rank = np.cumsum(shared) - 1
    owners, column = owners[shared[column]], rank[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    for start in range(0, int(shared.sum()), _SLICE):
        a, b = np.searchsorted(column, (start, start + _SLICE))
        present = np.zeros((len(sets), _SLICE), np.float32)
        present[owners[a:b], column[a:b] - start] = 1
        common += present @ present.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def smallest_reachable(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the place of the first set that links lead to."""
    common = common_counts(sets).astype(np.int64)
    sizes = np.diagonal(common)
    linked = 100 * common >= LEAST_PERCENT * (sizes[:, None] + sizes[None, :] - common)
    first = np.arange(len(sets))
    while True:
        reached = np.where(linked, first[None, :], len(sets)).min(axis=1)
        if (reached == first).all():
            return first
        first = reached


def _links_in_parts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each pair of parts; rows arrive sorted by hub, low, high and node."""

    def links(nodes: list[int], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        first, names = smallest_reachable(sets), np.array(nodes)
        moved = first != np.arange(len(nodes))
        return names[moved], names[first[moved]]

    key, nodes, sets, found = None, [], [], []

    def written() -> pa.RecordBatch:
        ends = [np.concatenate([pair[end] for pair in found]) for end in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], names=["a", "b"])

    for batch in parts:
        for *own, node, members in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != key:
                if len(nodes) > 1:
                    found.append(links(nodes, sets))
                key, nodes, sets = own, [], []
            nodes.append(node)
            sets.append(np.frombuffer(members, np.uint64))
        if found:
            yield written()
            found.clear()
    if len(nodes) > 1:
        found.append(links(nodes, sets))
        yield written()


def _neighbourhoods(contents: DataFrame) -> DataFrame:
    """Nodes to compare: columns hub, low, high (the pair of parts) and node."""
    banded = contents.select("node", "n_shingles", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    near = stored(banded.join(hubs, "band").select("hub", "node", "n_shingles").distinct(), "neighbours")
    weight = F.sum(F.greatest("n_shingles", F.lit(LEAST_WEIGHT)))
    parts = near.groupBy("hub").agg(F.ceil(weight / PART_SHINGLES).alias("parts"))
    all_parts = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    partners = F.filter(all_parts, lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    return (
        near.join(parts, "hub")
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("other", F.explode(partners))
        .select("hub", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node")
    )


def near_duplicate_groups(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """The group of each document, by shingles of `width` words.

    Columns: doc_id, n_shingles (size of its set), component_id (smallest doc_id
    of its group), kept (whether it is that document).
    """
    sketch = row_function(lambda text: _sketch(text, width), _SKETCH)(utf8())
    key = F.col("doc_id").cast("bigint").alias("doc_id")
    sketches = stored(documents.select(key, sketch.alias("s")).select("doc_id", "s.*"), "sketches")
    contents = (
        sketches.where("content is not null and doc_id is not null")
        .groupBy("content")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    )
    near = stored(_neighbourhoods(contents), "neighbourhoods")
    members = row_function(lambda text: shingle_set(text, width).tobytes(), pa.binary())(utf8())
    sets = documents.select(key, "text").join(near.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    compared = (
        near.join(sets.select(F.col("doc_id").alias("node"), members.alias("members")), "node")
        .select("hub", "low", "high", "node", "members")
        .repartition("hub", "low", "high")
        .sortWithinPartitions("hub", "low", "high", "node")
    )
    links = compared.mapInArrow(_links_in_parts, "a bigint, b bigint")
    copies = sketches.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("node"))
    groups = copies.join(connected_components(links), "node", "left").select(
        "content", F.coalesce("component", "node").alias("component_id")
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.join(groups, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group, with all its columns; documents in no group stay."""
    dropped = near_duplicate_groups(documents, width).where("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
