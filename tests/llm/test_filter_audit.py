import random
import re
from itertools import permutations

import numpy as np

from marquee.llm.filter_audit import filter_audit, positional_counts
from tests.llm.rows import ODD_TEXTS, documents, prose

LABEL = "doc_id bigint, quality int, toxic int"


def failures(rows):
    """The filters that each document fails, in plain Python; rows are (doc_id, text, lang)."""
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield doc_id, lang or "", {
            name
            for name, fails in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": re.search(r"[#$%&*|]", text) is not None,
                "E": any(other < doc_id and (t or "") == text for other, t, _ in rows),
            }.items()
            if fails
        }


def brute(rows, labels):
    judged = list(failures(rows))
    out, removed_by = {}, {}
    for part in {p for _, p, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(d, f) for d, p, f in judged if p == part]
            for step, name in enumerate(order, 1):
                gone = [(d, f) for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                failing = [f for _, p, f in judged if p == part and name in f]
                out[part, order, step] = [
                    len(left),
                    len(gone),
                    len(failing) - len(gone),
                    sum(len(f) == 1 for f in failing),
                    sum(labels.get(d, (0, 0))[0] == 1 for d, _ in gone),
                    sum(labels.get(d, (0, 0))[1] == 1 for d, _ in gone),
                ]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_matches_running_every_order(spark):
    picked = random.Random(5)
    texts = [*ODD_TEXTS, *ODD_TEXTS, prose(1, 250), prose(1, 250), prose(2, 250) + "|", "AB " * 300]
    texts += [" ".join(picked.choices(["Ab", "c", "D", "e#"] + [f"w{i}" for i in range(400)], k=picked.choice([5, 210]))) for _ in range(60)]
    rows = [(i * 3 % 1009, t, picked.choice(["en", "fr", "", None])) for i, t in enumerate(texts)]
    labels = [(d, picked.choice([0, 1, None]), picked.choice([0, 1, None])) for d, _, _ in rows[::2]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "1 as part", "2 as failed")
    found = filter_audit(docs, spark.createDataFrame(labels, LABEL)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == brute(rows, {d: (q, t) for d, q, t in labels})
    assert len(found) == 3 * 120 * 5


def test_no_documents_give_no_rows_and_no_labels_none_lost(spark):
    labels = spark.createDataFrame([], LABEL)
    assert filter_audit(documents(spark, []), labels).count() == 0
    assert {(r.good_lost, r.toxic_lost) for r in filter_audit(documents(spark, ["a", "a"]), labels).collect()} == {(0, 0)}


def test_counts_equal_plain_sums():
    random_ = np.random.default_rng(3)
    for size in (0, 1, 2, 3, 4, 100, 1001):
        words = random_.integers(0, 2**32, size, dtype=np.uint32)
        copies = random_.integers(0, 1 << random_.integers(1, 40), size)
        plain = [sum(int(c) for w, c in zip(words, copies) if w >> i & 1) for i in range(32)]
        assert positional_counts(words, copies).tolist() == plain
