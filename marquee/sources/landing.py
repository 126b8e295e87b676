"""CSV and JSON landing files.

Chart batches are landed as headed UTF-8 CSV files with a byte-order mark,
one folder per load date; detail documents as JSON Lines that keep explicit
nulls and non-ASCII text. Readers always take the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from marquee import schemas
from marquee.sources.storage import path_exists

BOM = "\ufeff"
LANDING_DATE = "landing_dt"

# Options shared by the CSV writer and reader: doubled quotes, no trimming,
# quoted newlines, empty fields read as NULL.
_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_chart_csv(rows: DataFrame, folder: str, schema: StructType = schemas.RAW_DAILY, max_records_per_file: int = 0,
                    split_large_dates: bool = False) -> None:
    """Land raw chart rows as CSV under ``folder/landing_dt=<date>``, one file per load date.

    Every file starts with a byte-order mark and a header line and keeps all
    columns of ``schema``, ``load_dt`` included. Dates in ``rows`` replace their earlier
    files; other dates keep theirs. Rows with a NULL load date share one folder.
    With ``split_large_dates`` a date holding many rows may be written by
    several tasks (several files in its folder) instead of one.
    """
    cols = schemas.column_names(schema)
    out = rows.select(*cols).withColumn(LANDING_DATE, F.col("load_dt"))
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [LANDING_DATE, "showRange", "movieCd"] if split_large_dates else [LANDING_DATE]
    out = out.repartitionByRange(n, *keys).withColumnRenamed(cols[0], BOM + cols[0])
    writer = (
        out
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_CSV)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(LANDING_DATE)
    )
    writer.csv(folder)


def read_chart_csv(spark: SparkSession, paths: str | list[str], schema: StructType = schemas.RAW_DAILY) -> DataFrame:
    """Read landed chart CSV by position with the declared schema; a bad record fails the read."""
    reader = (
        spark.read.schema(schema)
        .options(**_CSV)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", "true")
    )
    df = reader.csv(paths)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.expr(f"nullif(`{c}`, '')") for c in texts}).select(*schemas.column_names(schema))


def write_json_lines(rows: DataFrame, folder: str) -> None:
    """Write rows as JSON Lines with every column present, nulls included, Hangul unescaped."""
    rows.write.mode("errorifexists").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(folder)


#: Folders that a document store spreads its keys over. It stays the same for the life of a store.
BUCKETS = 64
BUCKET = "bucket"


def store_json_documents(rows: DataFrame, folder: str, staging: str, key: str = "movieCd", buckets: int = BUCKETS) -> None:
    """Write records as JSON Lines to a store that holds one run's records per key.

    All rows of this run stay, repeated ones too, and replace the records that
    earlier runs wrote for their keys. Records lie in folders by a hash of the key;
    only folders with keys of this run are written anew, first to ``staging`` (a new
    folder outside the store) and then over the old ones, so a run that fails while
    records are computed changes nothing.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int").alias(BUCKET)
    fresh = rows.select("*", bucket)
    fresh.write.mode("errorifexists").parquet(f"{staging}/fresh")
    fresh = spark.read.schema(fresh.schema).parquet(f"{staging}/fresh")
    merged = fresh
    if path_exists(spark, folder):
        touched = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
        stored = read_json_documents(spark, folder, rows.schema, keep_bucket=True).where(F.col(BUCKET).isin(touched))
        replaced = fresh.select(F.col(key).alias("new_key")).distinct()
        merged = stored.join(replaced, F.col(key).eqNullSafe(F.col("new_key")), "left_anti").unionByName(fresh)
    merged.write.mode("errorifexists").parquet(f"{staging}/merged")
    merged = spark.read.schema(merged.schema).parquet(f"{staging}/merged").repartition(F.col(BUCKET))
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET)
    writer.option("ignoreNullFields", "false").option("encoding", "UTF-8").json(folder)


def read_json_documents(spark: SparkSession, folder: str, schema: StructType = schemas.RAW_DETAIL,
                        keep_bucket: bool = False) -> DataFrame:
    """All records of a document store; any JSON reader finds the same ones."""
    stored = spark.read.schema(schema).option("mode", "FAILFAST").json(folder)
    return stored if keep_bucket else stored.select(*schema.fieldNames())
