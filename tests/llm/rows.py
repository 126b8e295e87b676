"""Small made-up tables for the tests of this folder."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def documents(spark: SparkSession, texts: list[str | None], first: int = 0, **columns) -> DataFrame:
    rows = [
        (i, t, columns.get("lang", "en"), columns.get("source", f"s{i % 3}"), None if t is None else len(t))
        for i, t in enumerate(texts, first)
    ]
    return spark.createDataFrame(rows, DOCUMENT)


def prose(seed: int, n_words: int, words: list[str] = WORDS) -> str:
    """Random words; longer word lists repeat less."""
    picked = random.Random(seed)
    return " ".join(picked.choice(words) + str(picked.randrange(50)) for _ in range(n_words))


#: Texts that no operator may stumble over.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "ı ſ K é 漢字 🙂", "\x00\x01", "x" * 5000, "word " * 3000, "line\nline\nline\n", "\\ [INST] </s>"]
