"""Finds license notices in documents, also reworded or wrapped ones.

The known notices are texts of a few words up to some paragraphs. An inverted
index holds their winnowed fingerprints: of every few consecutive word triples,
the one with the smallest hash. A document's own fingerprints that are in the
index name a notice and a diagonal, the distance between the places in both
texts. Along each diagonal with enough of them, a banded alignment of the words
tells how much of the notice is there, and from where to where. The words that
tell related licenses apart, such as versions, "Affero" or "ShareAlike", must be
the same in both.

Words are runs of letters, digits and non-ASCII characters, A-Z as a-z.
Positions are code points with exclusive ends. Null and empty texts hold no
notice. Repeated documents are each scanned. If findings overlap, the one with
more words in common stays, on ties the one of which more is there, then the one
that starts first.
"""

from __future__ import annotations

import re
from bisect import insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import row_function, utf8
from marquee.llm.decontamination import words_of
from marquee.llm.hashing import shingles
from marquee.llm.notices import NOTICES
from marquee.llm.spans import touches

#: Words per fingerprint, and fingerprints of which the smallest is kept.
GRAM_WORDS, WINNOWED = 3, 2
#: Words by which an alignment may leave its diagonal, and the least part of a notice that counts as found.
BAND, LEAST_COVERAGE = 6, 0.8
#: Words of a notice for each fingerprint that a text must share with it. Where one word in five differs, twice as
#: many are shared.
WORDS_PER_SHARED = 20
#: Words that tell related licenses apart, by what they stand for.
TELLING = {
    b"affero": "affero",
    b"lesser": "lesser",
    b"library": "library",
    b"later": "later",
    b"sa": "share alike",
    b"sharealike": "share alike",
    b"alike": "share alike",
    b"nc": "non-commercial",
    b"noncommercial": "non-commercial",
    b"commercial": "non-commercial",
    b"nd": "no derivatives",
    b"noderivatives": "no derivatives",
    b"noderivs": "no derivatives",
    b"derivatives": "no derivatives",
    b"derivs": "no derivatives",
    b"january": "date of a title",
    b"february": "date of a title",
    b"june": "date of a title",
    b"november": "date of a title",
}
#: Words before a version number, besides those of the Creative Commons names.
BEFORE_VERSION = {b"version", b"v", b"by", b"attribution", b"cc0"}

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def fingerprints(words: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the winnowed word triples."""
    grams = shingles(words, GRAM_WORDS)
    if len(grams) <= WINNOWED:
        return grams, np.arange(len(grams))
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINNOWED)
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return grams[places], places


def align(notice: tuple[bytes, ...], words: tuple[bytes, ...], diagonal: int) -> tuple[int, int, int]:
    """Best local alignment near a diagonal: words in common, and start and end in `words`.

    A common word counts 2, a word missing in either text -1.
    """
    best, row = (0, 0, 0, 0), {}
    for i, wanted in enumerate(notice):
        above, row = row, {}
        left = None
        for j in range(max(0, i + diagonal - BAND), min(len(words), i + diagonal + BAND + 1)):
            cells = [(0, 0, j)]
            if wanted == words[j]:
                score, common, start = above.get(j - 1, (0, 0, j))
                cells.append((score + 2, common + 1, start))
            cells += [(c[0] - 1, c[1], c[2]) for c in (above.get(j), left) if c and c[0] > 1]
            left = row[j] = max(cells, key=lambda c: c[0])
            if left[0] > best[0]:
                best = (*left, j + 1)
    return best[1], best[2], best[3]


def telling_words(words: tuple[bytes, ...]) -> list[str]:
    """What tells related licenses apart, in order: names of variants, and version numbers without zeros."""
    found, version_next = [], False
    for word in words:
        if version_next and word.isdigit():
            if word.strip(b"0"):
                found.append(word.decode())
            continue
        if word in TELLING:
            found.append(TELLING[word])
        version_next = word in BEFORE_VERSION or word in TELLING
    return found


class NoticeIndex:
    """Inverted index from fingerprints to the notices and places that have them."""

    def __init__(self, notices: tuple[tuple[str, str], ...]):
        self.notices = [(license, words_of(text.encode())) for license, text in notices]
        self.telling = [telling_words(words) for _, words in self.notices]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, words) in enumerate(self.notices):
            for value, place in zip(*(x.tolist() for x in fingerprints(words)), strict=True):
                self.places[value].append((n, place))
        self.known = np.array(sorted(self.places), np.uint64)

    def candidates(self, words: tuple[bytes, ...]) -> list[tuple[int, int]]:
        """Notices and diagonals near which the words share enough fingerprints with them; near diagonals once."""
        values, places = fingerprints(words)
        diagonals: dict[int, list[int]] = defaultdict(list)
        for k in np.flatnonzero(np.isin(values, self.known)).tolist():
            for n, place in self.places[int(values[k])]:
                diagonals[n].append(int(places[k]) - place)
        out: list[tuple[int, int]] = []
        for n, found in sorted(diagonals.items()):
            ordered = np.sort(found)
            shared = np.searchsorted(ordered, ordered + BAND, "right") - np.searchsorted(ordered, ordered - BAND)
            last = None
            for diagonal in ordered[shared >= len(self.notices[n][1]) // WORDS_PER_SHARED].tolist():
                if last is None or diagonal - last > BAND // 2:
                    out.append((n, diagonal))
                    last = diagonal
        return out

    def find(self, text: bytes | None) -> list[dict]:
        """License, coverage, start and end of each notice in a text."""
        words = words_of(text)
        found = []
        for n, diagonal in self.candidates(words) if words else ():
            license, notice = self.notices[n]
            common, start, end = align(notice, words, diagonal)
            if common >= LEAST_COVERAGE * len(notice) and telling_words(words[start:end]) == self.telling[n]:
                found.append((-common, -common / len(notice), start, end, license))
        if not found:
            return []
        bounds = [m.span() for m in _WORD.finditer(text.decode("utf-8", "replace"))]
        taken: list[tuple[int, int]] = []
        kept = []
        for _, negated, start, end, license in sorted(found):
            if not touches(taken, start, end):
                insort(taken, (start, end))
                kept.append({"license": license, "coverage": -negated, "start": bounds[start][0], "end": bounds[end - 1][1]})
        return sorted(kept, key=lambda f: f["start"])


_NOTICE = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])


def license_report(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """For each document the license notices in it.

    Columns: doc_id, n_notices, notices (structs of license, coverage, start, end).
    """
    find = row_function(NoticeIndex(notices).find, pa.list_(_NOTICE))
    found = documents.select("doc_id", find(utf8()).alias("notices"))
    return found.select("doc_id", F.size("notices").cast("bigint").alias("n_notices"), "notices")
