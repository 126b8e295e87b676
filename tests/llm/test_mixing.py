import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marquee.llm import mixing
from tests.llm.rows import ODD_TEXTS, documents, prose


def targets(sizes, weights=(3, 1, 2)):
    """Shares by weight; what exceeds twice a source's size goes to the others, again and again."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    fixed, total = {}, 1.5 * sum(sizes.values())
    while True:
        free = {s: w for s, w in weight.items() if s not in fixed}
        left = total - sum(fixed.values())
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = {s: 2.0 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]}
        if not over:
            return fixed | shares
        fixed |= over


def corpus(spark):
    frame = None
    for k, (source, n) in enumerate(((None, 30), ("", 5), ("b", 200), ("a", 3), ("é", 40), ("z", 0))):
        texts = [prose(100 * k + i, 40 + 7 * i) for i in range(n)] + [None, ""]
        part = documents(spark, texts, first=1000 * k, source=source)
        frame = part if frame is None else frame.unionAll(part)
    return frame


def test_each_source_is_taken_near_its_target(spark):
    frame = corpus(spark)
    sources = {r.doc_id: r.source for r in frame.collect()}
    rows = mixing.mix_report(frame).collect()
    assert sorted(r.doc_id for r in rows) == sorted(sources)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[sources[r.doc_id]] += r["size"]
        taken[sources[r.doc_id]] += r.taken
        assert r.taken <= 2 * r["size"]
    expected = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[sources[r.doc_id]]
        assert abs(r.target - expected[sources[r.doc_id]]) < 1e-6 * max(1, r.target)
    for source, wanted in expected.items():
        assert abs(taken[source] - wanted) <= 2 * mixing.BLOCK_WORDS
    assert sorted(rows) == sorted(mixing.mix_report(frame.repartition(5)).collect())


def test_blocks_hold_the_reported_words(spark):
    frame = corpus(spark).selectExpr("*", "1 as block", "2 as size")
    texts = {r.doc_id: r.text or "" for r in frame.collect()}
    blocks = mixing.mixed_blocks(frame).collect()
    places = [(b.shard, b.position) for b in blocks]
    assert sorted(places) == [(i // mixing.SHARD_SLOTS, i % mixing.SHARD_SLOTS) for i in range(len(places))]
    assert max(Counter((b.source, b.block) for b in blocks).values()) <= 2
    assert sum(len(b.text.split()) for b in blocks) == sum(r.taken for r in mixing.mix_report(frame).collect())
    words = {(i, w) for i, t in texts.items() for w in t.split()}
    assert all(any((i, w) in words for i in b.doc_ids) for b in blocks for w in b.text.split())


def test_permutation_is_one(spark):
    for size in (1, 2, 7, 1000):
        images = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size), F.lit("k")).alias("i")).collect()
        assert sorted(r.i for r in images) == list(range(size))
    assert [r.i for r in images] != list(range(size))


def test_odd_texts_repeated_rows_and_empty_table(spark):
    frame = documents(spark, ODD_TEXTS, source="s")
    rows = mixing.mix_report(frame.unionAll(frame)).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", ODD_TEXTS[r.doc_id] or ""))
    for empty in (documents(spark, []), documents(spark, [None, ""])):
        assert mixing.mixed_blocks(empty).count() == 0
        assert mixing.mix_report(empty).count() == empty.count()
