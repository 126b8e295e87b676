"""Detail documents through files: JSON Lines, manifests and case-insensitive loads.

A run writes its documents as JSON Lines, then records the files it actually
wrote in a manifest (from each written row's ``_metadata.file_path``). The
loader reads exactly the listed files - a listed file that is missing fails
the load, an unlisted file in the same folder is ignored - and matches
top-level keys to columns in any letter case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marquee import schemas
from marquee.sources.landing import write_json_lines
from marquee.sources.storage import path_exists

MANIFEST_SCHEMA = "url string, mandatory boolean"


class ManifestError(RuntimeError):
    """A mandatory manifest entry could not be read."""


@dataclass
class JsonLoad:
    loaded: DataFrame
    rejected: DataFrame


def write_documents(rows: DataFrame, folder: str, manifest: str) -> DataFrame:
    """Write ``rows`` as JSON Lines under ``folder`` and a manifest of the files written.

    The manifest is itself JSON Lines, one ``{"url", "mandatory"}`` entry per
    data file, built from the files the write produced. Returns the manifest.
    """
    write_json_lines(rows, folder)
    spark = rows.sparkSession
    entries = (
        spark.read.text(folder)
        .select(F.col("_metadata.file_path").alias("url"))
        .distinct()
        .withColumn("mandatory", F.lit(True))
    )
    entries.write.mode("errorifexists").json(manifest)
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest)


def load_json_ignorecase(lines: DataFrame, schema: StructType = schemas.RAW_DETAIL, column: str = "value") -> JsonLoad:
    """Parse JSON records (one per row of ``column``) matching top-level keys to ``schema`` in any case.

    A record whose top-level keys collide once lower-cased, or that is not a
    JSON object, is rejected with a reason instead of loaded. Values keep
    their case; nested fields are parsed with the declared types.
    """
    parsed = lines.select(F.col(column).alias("__text"), F.from_json(column, "map<string,string>").alias("__m"))
    keys = F.map_keys("__m")
    collide = F.size(F.array_distinct(F.transform(keys, lambda k: F.lower(k)))) < F.size(keys)
    reason = F.when(F.col("__m").isNull(), F.lit("not a JSON object")).when(collide, F.lit("keys collide when case is ignored"))
    checked = parsed.withColumn("reason", reason)
    good = checked.where("reason IS NULL").withColumn("__m", F.transform_keys("__m", lambda k, v: F.lower(k)))
    cols = []
    for field in schema.fields:
        raw = F.col("__m")[field.name.lower()]
        if isinstance(field.dataType, (ArrayType, StructType)):
            cols.append(F.from_json(raw, field.dataType).alias(field.name))
        else:
            cols.append(raw.cast(field.dataType).alias(field.name))
    loaded = good.select(*cols)
    rejected = checked.where("reason IS NOT NULL").select(F.col("__text").alias("record"), "reason")
    return JsonLoad(loaded, rejected)


def load_manifest(spark: SparkSession, manifest: str, schema: StructType = schemas.RAW_DETAIL) -> JsonLoad | None:
    """Load exactly the files a manifest lists; ``None`` when it lists none.

    Every mandatory entry must exist, otherwise :class:`ManifestError` is raised
    before anything is read. The folders of the listed files are listed once, in
    the cluster, and compared with the manifest there.
    """
    entries = spark.read.schema(MANIFEST_SCHEMA).json(manifest).groupBy("url").agg(F.bool_or("mandatory").alias("mandatory"))
    folders = [r[0] for r in entries.select(F.regexp_extract("url", "^(.*)/[^/]*$", 1)).distinct().collect()]
    if not folders:
        return None
    present = [f for f in folders if path_exists(spark, f)]
    files = spark.createDataFrame([], "url string")
    if present:
        files = spark.read.format("binaryFile").load(present).select(F.col("_metadata.file_path").alias("url"))
    missing = entries.where("mandatory").join(files, "url", "left_anti")
    first = missing.agg(F.count(F.lit(1)), F.min("url")).first()
    if first[0]:
        raise ManifestError(f"{first[0]} mandatory manifest entries are missing, e.g. {first[1]}")
    lines = spark.read.text(present).select("value", F.col("_metadata.file_path").alias("url"))
    return load_json_ignorecase(lines.join(entries, "url", "left_semi").select("value"), schema)
