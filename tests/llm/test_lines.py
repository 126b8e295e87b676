import random
import re
from collections import Counter

from marquee.llm import lines
from tests.llm.rows import ODD_TEXTS, documents, prose


def brute(texts):
    """Texts without the lines that are, with the next or last filled line, in an earlier place."""
    seen, out = set(), []
    for text in texts:
        found = re.findall(r"[^\n]*\n|[^\n]+$", text or "")
        filled = [i for i, line in enumerate(found) if line.strip(" \t\n\r\v\f")]
        gone = set()
        for a, b in zip(filled, filled[1:]):
            pair = "".join(found[a : b + 1]).rstrip("\n")
            if pair in seen:
                gone.update(range(a, b + 1))
            seen.add(pair)
        out.append(None if text is None else "".join(x for i, x in enumerate(found) if i not in gone))
    return out


def corpus():
    picked = random.Random(6)
    shared = [[prose(100 * k + i, 5) + " é" for i in range(n)] for k, n in enumerate((2, 5, 9, 30))]
    texts = []
    for k in range(80):
        own = [prose(9000 + 50 * k + i, 6) for i in range(picked.randrange(12))]
        at = picked.randrange(len(own) + 1)
        texts.append("\n".join(own[:at] + picked.choice(shared) + own[at:]) + picked.choice(["", "\n"]))
    spaced = ["a b\n\nc d\n \ne", "x\na b\n\nc d\n\ny", "a b\nc d", "c d\n\ny\n\n", "r\nr\nr\nr\ns", "\x1c\nq\n\x1c\nq"]
    return texts + ODD_TEXTS + ODD_TEXTS + texts[:3] + spaced


def test_matches_one_pass_in_order(spark):
    texts = corpus()
    frame = documents(spark, texts).selectExpr("*", "1 as id", "2 as removed", "3 as lines")
    kept = lines.without_repeated_lines(frame)
    assert kept.columns == frame.columns
    found = {r.doc_id: r for r in kept.collect()}
    reported = {r.doc_id: r.text for r in lines.line_report(frame).collect()}
    for i, text in enumerate(brute(texts)):
        assert found[i].text == reported[i] == text
        assert (found[i].source, found[i].lines) == (f"s{i % 3}", 3)


def test_shared_passages_go_wherever_they_stand(spark):
    passage = [prose(i, 8) for i in range(3)]
    texts = ["\n".join([prose(500 + k, 4)] * (k % 3) + passage + [prose(600 + k, 4)]) for k in range(20)]
    rows = {r.doc_id: r.text for r in lines.line_report(documents(spark, texts)).collect()}
    left = Counter(line for text in rows.values() for line in text.split("\n"))
    assert rows[0] == texts[0]
    assert all(left[p] == 1 for p in passage)
    assert all(left[prose(600 + k, 4)] == 1 for k in range(20))


def test_missing_and_repeated_ids_and_empty_table(spark):
    text = "\n".join(prose(i, 5) for i in range(12))
    frame = documents(spark, [text] * 3).selectExpr("nullif(doc_id div 2, 0) as doc_id", "text")
    rows = sorted((r.doc_id or 0, len(r.text)) for r in lines.without_repeated_lines(frame).collect())
    assert rows[:2] == [(0, len(text))] * 2 and rows[2][1] < len(text) / 2
    assert lines.without_repeated_lines(documents(spark, [])).count() == 0
