import hashlib
import random

from marquee.llm import repeated_text
from tests.llm.rows import ODD_TEXTS, documents, prose


def brute(texts):
    """Bytes removed from each text, from a dictionary of all 100-byte strings."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            passage = data[start : start + 100]
            if passage in seen:
                gone[start : start + 100] = b"\x01" * 100
            seen.add(passage)
        out.append(gone)
    return out


def check(spark, texts):
    rows = repeated_text.passage_report(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    removed = brute(texts)
    for r in rows:
        data, gone = (texts[r.doc_id] or "").encode(), removed[r.doc_id]
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (r.n_bytes, r.n_removed) == (len(data), sum(gone))
        assert r.n_spans == sum(part != b"" for part in bytes(gone).split(b"\x00"))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def corpus():
    picked = random.Random(8)
    passages = [prose(i, n) + " é漢" for i, n in enumerate((12, 14, 15, 16, 20, 60, 200))]
    texts = []
    for k in range(120):
        parts = []
        for _ in range(picked.randrange(1, 5)):
            passage = picked.choice(passages)
            cut = picked.randrange(len(passage))
            parts.append(picked.choice([passage, passage[cut:], passage[:cut], prose(1000 + k, picked.randrange(20))]))
        texts.append(" ".join(parts))
    return texts + ODD_TEXTS + ["ab" * 300, "x" * 99, "x" * 100, "x" * 101, texts[0], texts[0]]


def test_matches_a_dictionary_of_all_passages(spark):
    check(spark, corpus())


def test_frequent_passages_are_ordered_by_rows(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "TASK_OCCURRENCES", 3)
    check(spark, corpus())


def test_slices_within_a_task(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SLICE_BYTES", 1)
    check(spark, corpus())


def test_text_without_repeats_and_odd_ids(spark):
    text = prose(3, 40)
    frame = documents(spark, [text, text, "short"]).selectExpr("nullif(doc_id, 0) as doc_id", "text", "1 as id", "2 as removed")
    left = {r.doc_id: bytes(r.text) for r in repeated_text.without_repeated_passages(frame).collect()}
    assert left == {None: text.encode(), 1: b"", 2: b"short"}
    assert repeated_text.passage_report(documents(spark, [])).count() == 0
    twice = documents(spark, [text, text]).selectExpr("5L as doc_id", "text")
    assert [r.n_removed for r in repeated_text.passage_report(twice).collect()] == [0, 0]
