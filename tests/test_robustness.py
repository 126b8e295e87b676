"""Storage layouts, failed writes and odd inputs that must not lose or revive rows. All inputs are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import ingest, jobs
from marquee.sources.http import fetch
from marquee.sources.landed_files import split_csv_records


@pytest.mark.parametrize("job", [jobs.stream_chart_ingest, jobs.incremental_file_ingest, jobs.stream_detail_enrichment])
def test_streams_read_tables_of_several_part_files(spark, small, tmp_path, job):
    for table in ("chart_responses", "landed_csv", "daily_boxoffice", "detail_responses", "movie_details"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    expected, found = job(spark, small), job(spark, str(tmp_path))
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()


def test_only_cr_and_lf_end_csv_lines():
    title = "a b\x0b\x0c\x85c"
    long = "x" * 200_000
    found = list(split_csv_records(f'h1,h2\r\n1,{title}\r\n2,"{long}"\n3,"open {long}\n4,5\n'))
    assert [(n, f) for n, _, f, _ in found[:2]] == [(2, ["1", title]), (3, ["2", long])]
    assert len(found) == 3 and found[2][0] == 4 and found[2][3]


def test_failed_reload_keeps_rows(spark, lake, small):
    details = spark.read.parquet(f"{small}/movie_details.parquet")
    table = ingest.load_raw_details(lake, details)
    broken = details.withColumn("movieNm", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        ingest.load_raw_details(lake, broken)
    assert lake.read(table).count() == details.count()


def test_cleared_dates_stay_cleared_after_an_append(spark, lake, small):
    table = ingest.load_raw_daily(lake, spark.read.parquet(f"{small}/daily_boxoffice.parquet"))
    rows = lake.read(table)
    day = rows.where("load_dt is not null").agg(F.min("load_dt")).first()[0]
    one = spark.createDataFrame(rows.where(F.col("load_dt") == day).limit(1).collect(), rows.schema)
    lake.drop_load_dates(table, [day.isoformat()])
    assert lake.read(table).where(F.col("load_dt") == day).isEmpty()
    lake.append(table, one)
    assert lake.read(table).where(F.col("load_dt") == day).count() == 1


def test_odd_codes_fail_alone_and_errors_hide_the_key(spark):
    requests = spark.createDataFrame([("a b",), ("\n",)], "movie_cd string")
    rows = fetch(requests, "http://127.0.0.1:9/{movie_cd}?key={key}", key="made-up-key", timeout_s=1).collect()
    assert len(rows) == 2 and all(r.error and "made-up-key" not in r.error for r in rows)


def test_report_totals_equal_the_staged_totals(spark, odd):
    staged = jobs.stg_daily_boxoffice(spark, odd).where("dt is not null")
    total = staged.agg(F.sum("sales_amt")).first()[0]
    assert jobs.genre_daily_sales(spark, odd).agg(F.sum("sales_amt")).first()[0] == total
    named = staged.where("movie_cd <> ''").agg(F.sum("sales_amt")).first()[0]
    assert jobs.movie_run_summary(spark, odd).agg(F.sum("total_sales_amt")).first()[0] == named
