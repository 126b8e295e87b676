import random
import re
from math import comb

from marquee.llm import quality
from tests.llm.rows import ODD_TEXTS, documents, prose

LABEL = "doc_id bigint, quality int, toxic int"


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_match_plain_counts(spark):
    picked = random.Random(1)
    texts = [" ".join(picked.choices(["a", "b#", "c\n", "é"], k=picked.randrange(40))) for _ in range(60)]
    texts += [t for t in ODD_TEXTS if len(t or "") < 5000] + ["w1 w2 w3 w4 w5 w1 w2 w3 w4 w5"]
    rows = quality.quality_report(documents(spark, texts), spark.createDataFrame([], LABEL)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = brute(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert r.kept == (not r.base_failed)


def test_binomial_test_is_exact():
    for k, n, rate in ((0, 300, 0.01), (2, 400, 0.02), (5, 100, 0.04), (0, 10, 0.01)):
        tail = sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
        assert quality.rate_is_below(k, n, rate, tail * 1.0001) == (k < n * rate)
        assert not quality.rate_is_below(k, n, rate, tail * 0.9999)


def test_certified_rules_reject_bad_documents_and_keep_good_ones(spark):
    good = [prose(i, 30) for i in range(3000)]
    bad = [" ".join(w + "%%%" for w in prose(i, 30).split()) for i in range(5000, 5300)]
    frame = documents(spark, good + bad).selectExpr("*", "1 as kept", "2 as statistics", "'x' as stratum")
    labels = spark.createDataFrame([(i, int(i < 3000), 0) for i in range(3200)] + [(1, None, 0), (2, 1, 1)], LABEL)
    kept = quality.good_documents(frame, labels)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == set(range(3000))


def test_rules_that_reject_many_good_documents_are_not_certified(spark):
    stats = "named_struct('n_words', 100L, 'word_chars', {}, 'n_symbols', {}, 'n_dup_lines', 0L, 'n_repeat_words', 0L, 'n_lines', 9L)"
    wordy = stats.format("if(good and id % 5 > 0, 500L, 1600L)", "if(good, 0L, 90L)")
    labelled = spark.range(4000).selectExpr("id", "id as doc_id", "id % 2 as stratum", "id % 8 > 1 as good")
    rows = quality.certified_cutoffs(labelled.selectExpr("*", f"{wordy} as statistics")).collect()
    assert {r.stratum: r.cutoffs for r in rows} == {s: {"symbols_per_word": 0.7} for s in (0, 1)}
    few = labelled.where("id < 100").selectExpr("*", f"{wordy} as statistics")
    assert quality.certified_cutoffs(few).count() == 0


def test_few_labels_certify_nothing(spark):
    frame = documents(spark, ["## " * 3 + prose(1, 30), prose(2, 30)], lang=None)
    labels = spark.createDataFrame([(0, 0, 0), (1, 1, 0)], LABEL)
    assert quality.good_documents(frame, labels).count() == 2
    assert quality.good_documents(documents(spark, []), labels).count() == 0
