"""Finds passages of benchmark texts in documents by Wu-Manber multi-pattern search.

Texts are searched as words (digits, letters and non-ASCII characters; A-Z as
a-z). Each run of ten consecutive words of a benchmark item is a pattern, an
item with fewer words is one pattern. The search reads the last block of words
under a window: a shift table says how far the window may move without passing
a pattern; where it may not move, the block's bucket names the patterns that
end in it, and these are compared word by word.

Nulls and texts without words have no words: such an item is never found, such
a document is never hit. Repeated items and repeated documents are each judged
like single ones. An item without an id counts under the empty id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import row_function, stored, utf8
from marquee.llm.spans import merged

#: Words per pattern.
PATTERN_WORDS = 10
#: Words per block of the shift table.
BLOCK_WORDS = 3
#: Benchmark text, in bytes, that one pass over the documents looks for; a larger benchmark takes several passes.
SEARCH_BYTES = 8_000_000

_FOLDED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def words_of(text: bytes | None) -> tuple[bytes, ...]:
    """The words of a text, lower-cased in A-Z."""
    return tuple((text or b"").translate(_FOLDED).split())


class PatternSearch:
    """Wu-Manber search for word patterns of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.block = min(BLOCK_WORDS, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[tuple[bytes, ...], set[str]]]] = defaultdict(list)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                part = pattern[end - self.block : end]
                self.shifts[part] = min(length - end, self.shifts.get(part, self.longest_shift))
            self.buckets[pattern[-self.block :]].append((pattern, items))

    def find(self, words: tuple[bytes, ...]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every pattern that occurs, from left to right."""
        end, size, block = self.length, len(words), self.block
        shift_of, longest = self.shifts.get, self.longest_shift
        while end <= size:
            last = words[end - block : end]
            shift = shift_of(last, longest)
            if shift:
                end += shift
                continue
            window = words[end - self.length : end]
            for pattern, items in self.buckets[last]:
                if pattern == window:
                    yield end - self.length, items
            end += 1


def searches_for(items: list[tuple[str, bytes | None]]) -> list[PatternSearch]:
    """One search for each pattern length that the items have."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(PATTERN_WORDS, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            patterns[length][words[start : start + length]].add(item)
    return [PatternSearch(found, length) for length, found in sorted(patterns.items())]


def _search(searches: list[PatternSearch], text: Column, before: Column) -> Column:
    def found(data: bytes | None, earlier: dict | None) -> tuple:
        words = words_of(data)
        spans = [(s["start"], s["end"]) for s in earlier["spans"]] if earlier else []
        items = set(earlier["items"]) if earlier else set()
        for search in searches:
            for start, owners in search.find(words):
                spans.append((start, start + search.length))
                items |= owners
        return len(words), [{"start": s, "end": e} for s, e in merged(spans)], sorted(items)

    return row_function(found, _FOUND)(text, before)


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[str, bytes | None]]]:
    """The items in lists of about `size` bytes, read one after the other."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), utf8())
    block, held = [], 0
    for item, text in items.toLocalIterator():
        data = None if text is None else bytes(text)
        block.append((item, data))
        held += len(data or b"")
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, search_bytes: int = SEARCH_BYTES) -> DataFrame:
    """What of the benchmark occurs in each document.

    Columns: document (all columns of the document as a struct) and found, a
    struct of n_words, spans (disjoint word ranges, end exclusive) and items
    (ids of the items found).

    The benchmark is searched for in blocks of `search_bytes`, so that neither
    the driver nor a task ever holds more than that. Every block but the last
    is a pass of its own, which stores the few documents it hits; the last pass
    adds them up.
    """
    text = F.col("text").cast("string")
    rows = documents.select(
        F.struct("*").alias("document"),
        utf8().alias("utf8"),
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
        F.xxhash64(text).alias("text_hash"),
    )
    before = F.lit(None).cast("struct<spans:array<struct<start:bigint,end:bigint>>,items:array<string>>")
    blocks = _blocks(benchmark, search_bytes)
    block, hits = next(blocks, []), None
    for following in blocks:
        found = rows.select("id", "text_hash", _search(searches_for(block), F.col("utf8"), before).alias("found"))
        hit = stored(found.where("size(found.spans) > 0").select("id", "text_hash", "found.spans", "found.items"), "hits")
        hits = hit if hits is None else hits.unionAll(hit)
        block = following
    if hits is not None:
        both = F.struct(*(F.flatten(F.collect_set(c)).alias(c) for c in ("spans", "items")))
        rows = rows.join(hits.groupBy("id", "text_hash").agg(both.alias("before")), ["id", "text_hash"], "left")
        before = F.col("before")
    return rows.select("document", _search(searches_for(block), F.col("utf8"), before).alias("found"))


def without_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage occurs, with all their columns."""
    return benchmark_hits(documents, benchmark).where("size(found.spans) = 0").select("document.*")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document: words, words inside benchmark passages, and the items they come from.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids,
    comma-joined), contaminated, spans (word ranges).
    """
    found = benchmark_hits(documents.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "document.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("found.items")), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
        "found.spans",
    )
