"""Quality rules whose cutoffs are certified on labelled documents.

Two fixed rules reject very short and very repetitive texts. Further rules
compare one measure of a text with a cutoff. Their cutoffs are chosen per
language on one half of the labelled documents, the most useful rule first. The
other half certifies them: rules join one at a time, as long as the exact
binomial test shows that all of them together reject at most a small part of
the language's good documents. Since the first failure ends the sequence, only
the number of languages divides the allowed error. Where too few labels exist
for the test, no rule but the fixed ones rejects anything.

Words are maximal runs without ASCII white space. Null and empty texts have no
words and fail the fixed rules. Documents without a language form a stratum of
their own. If a document has several labels, the worst one counts; labels
without quality are left out. Repeated documents are judged alike.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import row_function, stored, utf8
from marquee.llm.hashing import shingles

#: Least words, and largest percentage of words in repeated windows, of the fixed rules.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
#: Words per window in which repetition is counted.
REPEAT_WINDOW = 5
#: Largest part of a language's good documents that all certified rules together may reject, and the
#: probability that this is broken in any language.
FALSE_REJECTIONS, ERROR_PROBABILITY = 0.05, 0.05
#: Candidate cutoffs of each measure; a document is rejected if its measure is above the cutoff.
CUTOFFS = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0, 1.5, 2.0),
    "repeated_lines": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8),
    "repeated_words": (0.02, 0.05, 0.08, 0.1, 0.12, 0.15, 0.18),
    "word_length": (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0, 30.0),
}
#: Good documents lost count so many times as much as bad documents caught.
LOSS_WEIGHT = 20

_SYMBOLS = b"#*$%&|<>"
_ASCII_SPACE = b" \t\n\r\x0b\x0c"
_STATISTICS = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")]
)


def text_statistics(text: bytes | None) -> tuple[int, ...]:
    """Words, their code points, symbols, repeated lines, words in repeated windows, and lines with a word."""
    text = text or b""
    words = text.split()
    letters = np.frombuffer(text.translate(None, _ASCII_SPACE), np.uint8)
    lines = [line for line in text.split(b"\n") if line.split()]
    n_repeated = 0
    if len(words) > REPEAT_WINDOW:
        windows = shingles(words, REPEAT_WINDOW)
        _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
        opened = np.zeros(len(words) + 1, np.int64)
        starts = np.flatnonzero(count[place] > 1)
        opened[starts] += 1
        opened[starts + REPEAT_WINDOW] -= 1
        n_repeated = int((np.cumsum(opened) > 0).sum())
    return (
        len(words),
        int(((letters & 0xC0) != 0x80).sum()),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeated,
        len(lines),
    )


def statistics_of(text: Column) -> Column:
    """The statistics of a text given as UTF-8 bytes, as a struct."""
    return row_function(text_statistics, _STATISTICS)(text)


def _base_failed(s: Column) -> Column:
    repetitive = 100 * s["n_repeat_words"] > MOST_REPEATED_PERCENT * s["n_words"]
    return (s["n_words"] < LEAST_WORDS) | repetitive


def _measures(s: Column) -> dict[str, Column]:
    words, lines = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["n_lines"], F.lit(1))
    return {
        "symbols_per_word": s["n_symbols"] / words,
        "repeated_lines": s["n_dup_lines"] / lines,
        "repeated_words": s["n_repeat_words"] / words,
        "word_length": s["word_chars"] / words,
    }


def rate_is_below(rejected: int, total: int, rate: float, error: float) -> bool:
    """Exact binomial test: `rejected` of `total` shows, up to `error`, that the true rate is at most `rate`."""
    if not total or rejected >= total * rate:
        return False
    choose = lambda k: lgamma(total + 1) - lgamma(k + 1) - lgamma(total - k + 1)
    return sum(exp(choose(k) + k * log(rate) + (total - k) * log1p(-rate)) for k in range(rejected + 1)) <= error


def _chosen_rules(labelled: DataFrame) -> DataFrame:
    """For each stratum its useful rules, the most useful first: stratum and rules (structs of loss, measure, cutoff)."""
    tests = [F.struct(F.lit(m).alias("measure"), F.lit(c).alias("cutoff")) for m, cs in CUTOFFS.items() for c in cs]
    above = F.col("value") > F.col("test.cutoff")
    counted = (
        labelled.withColumn("test", F.explode(F.array(*tests)))
        .withColumn("value", F.col("measures")[F.col("test.measure")])
        .groupBy("stratum", "test")
        .agg(
            (F.count_if(~F.col("good") & above) / F.greatest(F.count_if(~F.col("good")), F.lit(1))).alias("caught"),
            (F.count_if(F.col("good") & above) / F.greatest(F.count_if("good"), F.lit(1))).alias("lost"),
        )
        .withColumn("gain", F.col("caught") - LOSS_WEIGHT * F.col("lost"))
    )
    best = (
        counted.where("gain > 0")
        .groupBy("stratum", "test.measure")
        .agg(F.max(F.struct("gain", "test.cutoff")).alias("best"))
    )
    rule = F.struct((-F.col("best.gain")).alias("loss"), "measure", "best.cutoff")
    return best.groupBy("stratum").agg(F.array_sort(F.collect_list(rule)).alias("rules"))


def certified_cutoffs(
    labelled: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR_PROBABILITY
) -> DataFrame:
    """The certified cutoff of each rule in each stratum.

    `labelled` has doc_id, stratum, statistics (see statistics_of) and good
    (boolean). Returns stratum and cutoffs, a map from measure to cutoff;
    measures without a certified and useful cutoff are absent.
    """
    measures = F.create_map(*(x for m, v in _measures(F.col("statistics")).items() for x in (F.lit(m), v)))
    halves = labelled.where(~_base_failed(F.col("statistics"))).select(
        "stratum", "good", measures.alias("measures"), F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")
    )
    chosen = stored(_chosen_rules(halves.where("half = 0")), "quality-rules")
    rejects = F.transform("rules", lambda r: F.col("measures")[r["measure"]] > r["cutoff"])
    certified = row_function(
        lambda lost, good, strata: rate_is_below(lost, good, false_rejections, error / strata), pa.bool_()
    )
    joined = (
        halves.where("half = 1 and good")
        .join(chosen, "stratum")
        .withColumn("first", F.array_position(rejects, True))
        .withColumn("n_rules", F.explode(F.sequence(F.lit(1), F.size("rules"))))
        .groupBy("stratum", "rules", "n_rules")
        .agg(F.count_if(F.col("first").between(1, F.col("n_rules"))).alias("lost"), F.count(F.lit(1)).alias("good"))
        .withColumn("strata", F.lit(chosen.count()))
        .withColumn("failed", ~certified("lost", "good", "strata"))
    )
    n_certified = F.coalesce(F.min(F.when(F.col("failed"), F.col("n_rules"))) - 1, F.max("n_rules"))
    kept = F.transform(F.slice("rules", 1, F.col("n")), lambda r: F.struct(r["measure"], r["cutoff"]))
    return (
        joined.groupBy("stratum", "rules")
        .agg(n_certified.alias("n"))
        .where("n > 0")
        .select("stratum", F.map_from_entries(kept).alias("cutoffs"))
    )


def _measured(documents: DataFrame, *columns: Column) -> DataFrame:
    """The given columns with each document's doc_id, stratum and statistics."""
    stratum = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    return documents.select(*columns, "doc_id", stratum.alias("stratum"), statistics_of(utf8()).alias("statistics"))


def _judged(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """The measured documents with base_failed and kept."""
    good = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    labelled = measured.select("doc_id", "stratum", "statistics").join(good, "doc_id")
    cutoffs = stored(certified_cutoffs(stored(labelled, "labelled")), "quality-cutoffs")
    s = F.col("statistics")
    above = [F.coalesce(v > F.col("cutoffs")[m], F.lit(False)) for m, v in _measures(s).items()]
    rejected = F.array_contains(F.array(*above), True)
    return measured.join(cutoffs, "stratum", "left").select(
        *measured.columns, _base_failed(s).alias("base_failed"), (~_base_failed(s) & ~rejected).alias("kept")
    )


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For each document its statistics and whether it is kept.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (a fixed rule rejects it), kept.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = _judged(stored(_measured(documents), "text-statistics"), labels)
    return judged.select("doc_id", *(f"statistics.{n}" for n in names), "base_failed", "kept")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return _judged(_measured(documents, F.struct("*").alias("document")), labels).where("kept").select("document.*")
