"""The operators over whole tables: functions of (spark, tables_dir).

`tables_dir` holds the tables documents, benchmark, labels and pages as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import (
    decontamination,
    filter_audit,
    licenses,
    lines,
    mixing,
    near_duplicates,
    quality,
    repeated_text,
    secrets,
    tokens,
    urls,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that earlier documents have."""
    return lines.line_report(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_report(_table(spark, tables_dir, "documents"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_report(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of every document repeats earlier passages."""
    return repeated_text.passage_report(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return urls.url_verdicts(_table(spark, tables_dir, "pages"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with cutoffs certified on the labels."""
    return quality.quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of the benchmark occurs in every document."""
    return decontamination.contamination_report(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's tokens; the vocabulary lies in the folder TOKENIZER_DIR."""
    vocabulary = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokens.token_report(_table(spark, tables_dir, "documents"), vocabulary)


def filter_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from every language, in every order."""
    return filter_audit.filter_audit(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
