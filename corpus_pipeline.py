"""Turns raw documents into a training mix, one stage after the other.

Each stage is a function of (spark, docs, tables_dir) and sees what the stage
before it kept. All but the last return the columns of documents; the last one
returns the mix. `tables_dir` holds the tables documents, labels and benchmark
as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, lines, mixing, near_duplicates, quality
from marquee.llm.columns import stored

#: Words per shingle by which documents of the mix are near duplicates.
SHINGLE_WORDS = 5


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality.good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes runs of lines that earlier documents have, and counts the characters anew.

    Documents of which no word is left go.
    """
    shorter = lines.without_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" not in docs.columns:
        return shorter
    return shorter.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, SHINGLE_WORDS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.without_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mixes the sources to their target weights, in blocks of fixed length."""
    return mixing.mixed_blocks(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table documents; each but the last is written before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
