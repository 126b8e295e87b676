import random

import pytest

from marquee.llm import licenses
from marquee.llm.decontamination import words_of
from tests.llm.rows import ODD_TEXTS, documents, prose

MIT = next(text for license, text in licenses.NOTICES if license == "MIT" and len(text) > 200)


def found(spark, texts):
    rows = licenses.license_report(documents(spark, texts)).collect()
    return [[(n.license, texts[r.doc_id][n.start : n.end], n.coverage) for n in r.notices] for r in sorted(rows)]


def names(text):
    return [f["license"] for f in licenses.NoticeIndex(licenses.NOTICES).find(text.encode())]


def test_every_notice_is_found_within_prose(spark):
    texts = [f"é {prose(i, 40)}. {notice} {prose(i + 99, 40)}" for i, (_, notice) in enumerate(licenses.NOTICES)]
    for (license, notice), spans in zip(licenses.NOTICES, found(spark, texts), strict=True):
        assert [s[0] for s in spans] == [license]
        assert words_of(spans[0][1].encode()) == words_of(notice.encode()) and spans[0][2] == 1


def test_reworded_and_wrapped_notice(spark):
    words = MIT.replace("free of charge", "without any charge").replace("Software", "Program", 1).upper().split()
    text = "// " + "\n// ".join(" ".join(words[i : i + 8]) for i in range(0, len(words), 8))
    ((name, _, coverage),) = found(spark, [text])[0]
    assert name == "MIT" and 0.8 < coverage < 1


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("Licensed under CC BY 2.5.", []),
        ("This work is licensed under a Creative Commons Attribution-Non-Commercial 4.0 License.", ["CC-BY-NC-4.0"]),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under the GNU Library General Public License, version 2.", []),
        ("This work is licensed under the GNU Affero General Public License, version 3.", ["AGPL-3.0"]),
        ("Licensed under the Apache License, Version 1.0.", []),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
            "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
            "(at your option) any later version.",
            ["LGPL-2.1-or-later"],
        ),
        ("secondary licenses are the GNU Lesser General Public License, Version 2.1, and later ones", []),
    ],
)
def test_related_licenses_are_told_apart(text, expected):
    assert names(text) == expected
    assert names(f"{prose(3, 30)}\n{text}\n{prose(4, 30)}") == expected


def test_index_loses_nothing_that_alignment_on_every_diagonal_finds():
    class EveryDiagonal(licenses.NoticeIndex):
        def candidates(self, words):
            return [(n, d) for n, (_, w) in enumerate(self.notices) for d in range(-len(w), len(words))]

    notices = tuple(n for n in licenses.NOTICES if len(n[1]) < 400)[::5]
    indexed, brute = licenses.NoticeIndex(notices), EveryDiagonal(notices)
    draw = random.Random(5)
    hits = 0
    for _, notice in notices:
        words = [w if draw.random() > 0.08 else "changed" for w in notice.split()]
        text = f"{prose(draw.randrange(99), 9)} {' '.join(words)} {prose(draw.randrange(99), 9)}".encode()
        expected = [(f["license"], f["coverage"]) for f in brute.find(text)]
        assert [(f["license"], f["coverage"]) for f in indexed.find(text)] == expected
        hits += len(expected)
    assert hits > len(notices) // 2


def test_several_notices_and_clean_texts(spark):
    apache, released = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    text = f"{apache} {prose(1, 30)} {released} {prose(2, 9)} {apache}"
    clean = [prose(5, 300), "the license of the version", *(t or "" for t in ODD_TEXTS)]
    first, *others = found(spark, [text, *clean])
    assert [f[0] for f in first] == ["Apache-2.0", "MIT", "Apache-2.0"]
    assert others == [[] for _ in clean]
    assert licenses.license_report(documents(spark, [None])).first().n_notices == 0
    assert licenses.license_report(documents(spark, [])).count() == 0
