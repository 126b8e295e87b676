"""Encodes texts with a byte-level byte-pair vocabulary, and decodes them again.

A text is split into pieces by the vocabulary's pattern. The different pieces of
a batch are encoded together: pieces of similar length form the rows of a
padded matrix of token ids. In each round every row merges its leftmost pair of
least rank, which is looked up in a hash table of pairs, and closes the gap;
finished rows leave the matrix. A piece that is longer than the widest matrix
merges its pairs from a heap, in the same order.

A null text is encoded like an empty one, to no tokens. Special tokens are not
known: their strings are ordinary text. Repeated rows are each encoded.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How texts are split before byte pairs are merged.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Widths, in bytes, of the matrices that pieces are put into; longer pieces are merged from a heap.
WIDTHS = (4, 8, 16, 32, 64, 128)
#: Cells of one matrix, at most.
MATRIX_CELLS = 400_000
#: Texts whose pieces are encoded together.
GROUP_TEXTS = 1000
#: Pieces, and tokens of pieces, that a task remembers between batches.
REMEMBERED_PIECES, REMEMBERED_TOKENS = 200_000, 1_000_000

_NO_RANK = np.int32(2**31 - 1)
_FREE = np.int64(-1)


def merging_pairs(tokens: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that make up another one, each pair as one number, and the ranks that they merge into."""
    pairs = {}
    for token, rank in tokens.items():
        for cut in range(1, len(token)):
            left, right = tokens.get(token[:cut]), tokens.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    return np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)


class PairTable:
    """Ranks of the tokens that two neighbouring tokens merge into, in an open hash table."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        self._pairs = keys, ranks
        self._bits = max(4, (4 * len(keys)).bit_length())
        self._keys = np.full(1 << self._bits, _FREE)
        self._ranks = np.full(1 << self._bits, _NO_RANK)
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] == _FREE
            self._keys[slots[free]] = keys[free]  # of several keys for one slot, the last one stays
            placed = self._keys[slots] == keys
            self._ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], self._next(slots[~placed])

    def __reduce__(self) -> tuple:
        return PairTable, self._pairs

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self._bits) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; _NO_RANK where the two don't merge or one of them is padding (negative)."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        found = self._keys[slots]
        out = np.where(found == keys, self._ranks[slots], _NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != _FREE))
        slots = slots[open_]
        while len(open_):
            slots = self._next(slots)
            found, wanted = self._keys[slots], keys[open_]
            hit = found == wanted
            out[open_[hit]] = self._ranks[slots[hit]]
            more = ~hit & (found != _FREE)
            open_, slots = open_[more], slots[more]
        out[(left < 0) | (right < 0)] = _NO_RANK
        return out


class Vocabulary:
    """Tokens by rank, read from lines of a base64 token and its rank."""

    def __init__(self, lines: bytes):
        pairs = (line.split() for line in lines.splitlines() if line.strip())
        self.tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.pairs = PairTable(*merging_pairs(self.tokens))
        self.of_byte = np.array([self.tokens[bytes([b])] for b in range(256)], np.int32)
        self.by_rank = [b""] * (max(self.tokens.values()) + 1)
        for token, rank in self.tokens.items():
            self.by_rank[rank] = token

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The token ids of each piece."""
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        narrower = 0
        for width in WIDTHS:
            places = np.flatnonzero((sizes > narrower) & (sizes <= width))
            rows = MATRIX_CELLS // width
            for start in range(0, len(places), rows):
                self._merge_rows(pieces, places[start : start + rows], width, out)
            narrower = width
        for place in np.flatnonzero(sizes > narrower):
            out[place] = self._merge_long(pieces[place])
        return out

    def _merge_rows(self, pieces: list[bytes], places: np.ndarray, width: int, out: list[np.ndarray]) -> None:
        padded = np.frombuffer(b"".join(pieces[p].ljust(width, b"\0") for p in places), np.uint8).reshape(-1, width)
        sizes = np.array([len(pieces[p]) for p in places])
        columns = np.arange(width)
        ids = np.where(columns < sizes[:, None], self.of_byte[padded], np.int32(-1))
        ids = np.concatenate((ids, np.full((len(ids), 1), -1, np.int32)), axis=1)
        ranks = self.pairs.ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width)
        while len(ids):
            rows = np.arange(len(ids))
            at = ranks.argmin(axis=1)
            merged = ranks[rows, at]
            done = merged == _NO_RANK
            for place, row, size in zip(places[done], ids[done], sizes[done], strict=True):
                out[place] = row[:size].copy()
            going = ~done
            places, sizes, at, merged = places[going], sizes[going] - 1, at[going], merged[going]
            if not len(places):
                return
            ids, ranks, rows = ids[going], ranks[going], rows[: len(places)]
            # All that stands after the pair moves one place to the left.
            source = columns + (columns > at[:, None])
            ids[:, :-1] = np.take_along_axis(ids, source, axis=1)
            ids[rows, at] = merged
            ranks = np.take_along_axis(ranks, np.minimum(source, width - 1), axis=1)
            ranks[:, -1] = _NO_RANK
            ranks[rows, at] = self.pairs.ranks(merged, ids[rows, at + 1])
            before = np.flatnonzero(at > 0)
            left = at[before] - 1
            ranks[before, left] = self.pairs.ranks(ids[before, left], merged[before])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Merges of one long piece: always the leftmost pair of least rank, found in a heap."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.ranks(ids[:-1], ids[1:]).tolist()
        ids, size = ids.tolist(), len(ids)
        ends = list(range(1, size + 1))  # where the token that starts here ends
        starts = list(range(-1, size))  # where the token before starts
        heap = [(rank, i) for i, rank in enumerate(ranks) if rank != _NO_RANK]
        heapq.heapify(heap)
        ranks.append(int(_NO_RANK))
        rank_of = self.tokens.get

        def renew(start: int) -> None:
            middle = ends[start]
            rank = rank_of(piece[start : ends[middle]]) if middle < size else None
            ranks[start] = int(_NO_RANK) if rank is None else rank
            if rank is not None:
                heapq.heappush(heap, (rank, start))

        while heap:
            rank, start = heapq.heappop(heap)
            if ranks[start] != rank:
                continue  # one of the pair's tokens has been merged since
            gone = ends[start]
            ids[start], ends[start], ranks[gone] = rank, ends[gone], -1
            if ends[start] < size:
                starts[ends[start]] = start
            renew(start)
            if start > 0:
                renew(starts[start])
        kept, at = [], 0
        while at < size:
            kept.append(ids[at])
            at = ends[at]
        return np.array(kept, np.int32)


class _Pieces(dict):
    """Numbers the pieces that it is asked for, in order."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Encoder:
    """Encodes texts in a task; pieces seen before are not merged again."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def __reduce__(self) -> tuple:
        return Encoder, (self.vocabulary,)

    def _forget(self) -> None:
        self._pieces = _Pieces()
        self._sizes, self._starts, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self._sizes) > REMEMBERED_PIECES or len(self._ids) > REMEMBERED_TOKENS:
            self._forget()
        numbers = [self._numbered(self._split(text or "")) for text in texts]
        if len(self._pieces) > len(self._sizes):
            self._learn(list(islice(self._pieces, len(self._sizes), None)))
        return [self._joined(n) for n in numbers]

    def _numbered(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self._pieces.__getitem__, pieces), np.int32, len(pieces))

    def _joined(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self._sizes[numbers]
        first = np.cumsum(sizes) - sizes
        return self._ids[np.repeat(self._starts[numbers] - first, sizes) + np.arange(sizes.sum())]

    def _learn(self, pieces: list[str]) -> None:
        encoded = self.vocabulary.encode_pieces([p.encode() for p in pieces])
        sizes = np.array([len(e) for e in encoded], np.int64)
        self._starts = np.concatenate((self._starts, len(self._ids) + np.cumsum(sizes) - sizes))
        self._sizes = np.concatenate((self._sizes, sizes))
        self._ids = np.concatenate((self._ids, *encoded))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return joined_bytes(self.vocabulary.by_rank, ids)


def joined_bytes(by_rank: list[bytes], ids: Iterable[int]) -> bytes:
    """The bytes of tokens, which `by_rank` lists by id."""
    return b"".join(map(by_rank.__getitem__, ids))


def read_vocabulary(path: str) -> Encoder:
    """An encoder for a rank file on the driver's disk; tasks get its tables with their code."""
    with open(path, "rb") as file:
        return Encoder(Vocabulary(file.read()))


def _grouped(texts: pa.Array, encoder: Encoder) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), GROUP_TEXTS):
        yield from encoder.encode(texts.slice(start, GROUP_TEXTS).to_pylist())


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate((np.zeros(0, np.int32), *rows))))


def encoded(text: Column, encoder: Encoder) -> Column:
    """The token ids of a text column, as an array of integers."""

    def batch(texts: pa.Array) -> pa.Array:
        return _lists(list(_grouped(texts, encoder)))

    # Deterministic functions are run again for each use of their result.
    return F.arrow_udf(batch, "array<int>").asNondeterministic()(text.cast("string"))


def decoded(ids: Column, encoder: Encoder) -> Column:
    """The bytes of a column of token ids; null for null."""
    by_rank = encoder.vocabulary.by_rank

    def batch(rows: pa.Array) -> pa.Array:
        return pa.array([joined_bytes(by_rank, r.values.to_pylist()) if r.is_valid else None for r in rows], pa.binary())

    return F.arrow_udf(batch, "binary")(ids)


def round_trip(text: Column, encoder: Encoder) -> Column:
    """A struct of a text's token ids and of the bytes that these decode to, made by one Python worker."""

    def batch(texts: pa.Array) -> pa.Array:
        ids, data = [], []
        for row in _grouped(texts, encoder):
            ids.append(row)
            data.append(encoder.decode(row))
        return pa.StructArray.from_arrays([_lists(ids), pa.array(data, pa.binary())], ["ids", "bytes"])

    return F.arrow_udf(batch, "ids array<int>, bytes binary").asNondeterministic()(text.cast("string"))


def token_report(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Encodes every document, decodes the ids again, and returns digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by spaces),
    decoded_sha256 (of the decoded bytes).
    """
    both = documents.select("doc_id", round_trip(F.col("text"), encoder).alias("both"))
    return both.select("doc_id", "both.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
