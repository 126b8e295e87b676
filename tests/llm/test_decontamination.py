import hashlib
import random
import re

from marquee.llm import decontamination
from tests.llm.rows import ODD_TEXTS, WORDS, documents

ITEM = "item_id bigint, text string"


def brute(text, items):
    """Hit words and found items, window by window."""
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = words_of(text), set(), set()
    for item, said in items:
        wanted = words_of(said)
        n = min(10, len(wanted))
        for k in range(len(wanted) - n + 1 if wanted else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == wanted[k : k + n]:
                    hit.update(range(at, at + n))
                    found.add(item)
    return len(words), len(hit), found


def test_matches_a_search_for_every_window(spark):
    picked = random.Random(3)
    few = WORDS[:3]
    items = [(i, " ".join(picked.choices(few, k=picked.choice([1, 4, 9, 10, 14, 30])))) for i in range(12)]
    items += [(20, None), (21, ""), (3, items[3][1]), (22, "É 漢字 2")]
    texts = [", ".join(picked.choices(few, k=picked.randrange(60))).upper() for _ in range(40)] + ODD_TEXTS + ["é É 漢字 2"]
    benchmark = spark.createDataFrame(items, ITEM)
    for block in (200, 8_000_000):
        found = decontamination.benchmark_hits(documents(spark, texts), benchmark, block)
        for row in found.selectExpr("document.doc_id", "found as f").collect():
            n_words, n_hit, names = brute(texts[row.doc_id], items)
            assert row.f.n_words == n_words
            assert sum(s.end - s.start for s in row.f.spans) == n_hit
            assert set(row.f["items"]) == {str(n) for n in names}
    for row in decontamination.contamination_report(documents(spark, texts), benchmark).collect():
        _, n_hit, names = brute(texts[row.doc_id], items)
        listed = ",".join(sorted(map(str, names)))
        assert (row.n_hit, row.n_items, row.contaminated) == (n_hit, len(names), n_hit > 0)
        assert row.items_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_filter_keeps_columns_and_clean_documents(spark):
    passage = " ".join(WORDS[:12])
    frame = documents(spark, [passage, "so " + passage + " it is", WORDS[0], None]).selectExpr("*", "1 as spans", "2 as found")
    kept = decontamination.without_contamination(frame, spark.createDataFrame([(1, passage)], ITEM))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_empty_tables(spark):
    nothing, items = documents(spark, []), spark.createDataFrame([], ITEM)
    assert decontamination.contamination_report(nothing, items).count() == 0
    assert decontamination.without_contamination(documents(spark, ["a b"]), items).count() == 1
