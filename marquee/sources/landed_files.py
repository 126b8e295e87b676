"""Landed daily CSV files delivered as rows (one row per file, its text in ``content``).

Splitting a file into records needs a CSV tokenizer that tracks physical line
numbers, so that step runs in Python per file (``mapInPandas``: Arrow batches,
files spread over tasks). Field counts and every type conversion are checked
afterwards in Spark with the same strict rules as the raw-table loader.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, DateType

from marquee import schemas
from marquee.session import ship_by_value

RECORD_SCHEMA = (
    "file_id bigint, line_no int, raw_line string, fields array<string>, parse_error string"
)
N_FIELDS = len(schemas.RAW_DAILY.fields)


def split_csv_records(content: str) -> Iterator[tuple[int, str, list[str] | None, str | None]]:
    """Yield (line_no, raw_text, fields, error) per record after the header line.

    Quoted fields may hold doubled quotes and line breaks; ``line_no`` is the
    physical line where the record starts (the header is line 1). A quote left
    open swallows the rest of the file and is reported as one bad record.
    Only carriage returns and line feeds end a line, and fields have any length.
    """
    text = content[1:] if content.startswith("\ufeff") else content
    lines = list(io.StringIO(text, newline=""))
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    reader = csv.reader(iter(lines), strict=True)
    start = 0
    while True:
        try:
            fields = next(reader)
            error = None
        except StopIteration:
            return
        except csv.Error as exc:
            fields, error = None, f"malformed CSV: {exc}"
        end = reader.line_num
        raw = "".join(lines[start:end]).rstrip("\r\n")
        if start > 0 and (fields != [] or error):
            yield start + 1, raw, fields, error
        start = end
        if error and end >= len(lines):
            return


def _tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"file_id": [], "line_no": [], "raw_line": [], "fields": [], "parse_error": []}
        for file_id, content in zip(pdf["file_id"], pdf["content"]):
            if content is None:
                continue
            for line_no, raw, fields, error in split_csv_records(content):
                out["file_id"].append(file_id)
                out["line_no"].append(line_no)
                out["raw_line"].append(raw)
                out["fields"].append(fields)
                out["parse_error"].append(error)
        if out["file_id"]:
            yield pd.DataFrame(out)


def _typed(i: int, dtype) -> F.Column:
    v = f"nullif(get(fields, {i}), '')"
    if isinstance(dtype, IntegerType):
        return F.expr(f"CASE WHEN {v} RLIKE '^[+-]?[0-9]+$' THEN try_cast({v} AS int) END")
    if isinstance(dtype, LongType):
        return F.expr(f"CASE WHEN {v} RLIKE '^[+-]?[0-9]+$' THEN try_cast({v} AS bigint) END")
    if isinstance(dtype, DecimalType):
        return F.expr(
            f"CASE WHEN {v} RLIKE '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$' THEN try_cast({v} AS decimal(18,2)) END"
        )
    if isinstance(dtype, DateType):
        return F.expr(f"try_to_date({v}, 'yyyy-MM-dd')")
    return F.expr(v)


def landed_records(files: DataFrame) -> DataFrame:
    """Every record of every landed file, typed, with ``bad`` and ``reason`` per record.

    Columns: file_id, object_key, load_dt (the file's), written_at, line_no,
    raw_line, the 21 raw daily columns prefixed ``c_``, bad, reason.
    """
    meta = files.select("file_id", "object_key", "load_dt", "written_at")
    ship_by_value(__name__)
    records = files.select("file_id", "content").mapInPandas(_tokenize, RECORD_SCHEMA)
    typed = {}
    checks = []
    for i, f in enumerate(schemas.RAW_DAILY.fields):
        col = _typed(i, f.dataType)
        typed[f"c_{f.name}"] = col
        if not isinstance(f.dataType, type(schemas.STR)):
            checks.append(
                F.when(F.expr(f"nullif(get(fields, {i}), '')").isNotNull() & col.isNull(), F.lit(f"bad {f.name} value"))
            )
    count_check = F.when(F.size("fields") != N_FIELDS, F.concat(F.lit("expected 21 fields, found "), F.size("fields")))
    reason = F.coalesce(F.col("parse_error"), count_check, *checks)
    out = records.withColumns(typed).withColumn("reason", reason).withColumn("bad", F.col("reason").isNotNull())
    return out.join(meta, "file_id").select(
        "file_id", "object_key", "load_dt", "written_at", "line_no", "raw_line", *typed.keys(), "bad", "reason"
    )


def file_status(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per file: records, bad records and ``good`` (no bad record and at least one record)."""
    per_file = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("bad"), 1)).alias("bad_records")
    )
    return files.select("file_id", "object_key", "load_dt", "written_at").join(per_file, "file_id", "left").select(
        "file_id",
        "object_key",
        "load_dt",
        "written_at",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("bad_records", F.lit(0)).alias("bad_records"),
        ((F.coalesce("bad_records", F.lit(0)) == 0) & (F.coalesce("records", F.lit(0)) > 0)).alias("good"),
    )


def _raw_rows(records: DataFrame) -> DataFrame:
    """Records as raw daily rows plus file_id, written_at and the file's load date."""
    cols = [F.col(f"c_{n}").alias(n) for n in schemas.column_names(schemas.RAW_DAILY)]
    return records.select("file_id", "written_at", F.col("load_dt").alias("file_load_dt"), *cols)


def good_file_rows(records: DataFrame, status: DataFrame) -> DataFrame:
    """Raw daily rows of files that ``status`` calls good; for records that are kept, as they are read twice."""
    return _raw_rows(records.join(status.where("good").select("file_id"), "file_id", "left_semi"))


def rows_of_sound_files(records: DataFrame) -> DataFrame:
    """Raw daily rows of files with no bad record, in one pass over the files.

    A window per file carries its verdict to its records, so files are
    tokenized once; a file's records were in one task before and spill here.
    """
    broken = F.max("bad").over(Window.partitionBy("file_id"))
    return _raw_rows(records.withColumn("broken", broken).where("NOT broken"))


def load_error_report(records: DataFrame) -> DataFrame:
    """Every bad record with its location: file_id, object_key, line_no, raw_line, reason."""
    return records.where("bad").select("file_id", "object_key", "line_no", "raw_line", "reason")


def error_sample(report: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rejected records by object_key, then line_no."""
    return report.orderBy("object_key", "line_no").limit(n)
