"""Raw tables by load date and published versions: loads at the same time, failed loads, copies, old versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from marquee.plans import backfill, ingest, jobs
from marquee.sources import dated
from marquee.sources.storage import path_exists
from marquee.sources.tables import Lake
from tests import brute


def counted(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def daily(spark, lake, odd):
    rows = spark.read.parquet(f"{odd}/daily_boxoffice.parquet")
    return ingest.load_raw_daily(lake, rows.where("load_dt < '2016-03' OR load_dt > '2025-11' OR load_dt IS NULL"))


def days_of(lake, table, n):
    return [r[0] for r in lake.read(table).where("load_dt IS NOT NULL").select("load_dt").distinct().orderBy("load_dt").limit(n).collect()]


def some_rows(lake, table, day, title):
    return lake.read(table).where(F.col("load_dt") == day).limit(2).withColumn("movieNm", F.lit(title))


def test_layer_jobs_at_once_report_all_rows(spark, small):
    expected = {n: len(brute.rows(small, n)) for n in ("daily_boxoffice", "weekly_boxoffice", "movie_details")}
    with ThreadPoolExecutor(3) as pool:
        runs = [pool.submit(lambda: jobs.raw_table_scan(spark, small).collect()) for _ in range(3)]
        found = [{r.table_name: r.row_count for r in run.result()} for run in runs]
    assert found == [expected] * 3


def test_loads_at_once_keep_each_others_dates(lake, daily):
    days = days_of(lake, daily, 6)
    before = counted(lake.read(daily).where(~F.col("load_dt").isin(days) | F.col("load_dt").isNull()))
    batches = {d: lake.spark.createDataFrame(some_rows(lake, daily, d, f"made up {d}").collect(), lake.read(daily).schema) for d in days}
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda d: lake.replace_load_dates(daily, batches[d]), days))
    expected = before + sum((counted(b) for b in batches.values()), Counter())
    assert counted(lake.read(daily)) == expected


def test_failure_while_switching_keeps_the_old_rows(lake, daily, monkeypatch):
    before = counted(lake.read(daily))
    day = days_of(lake, daily, 1)[0]

    def broken(*_):
        raise OSError("made-up failure of the last write")

    monkeypatch.setattr(dated, "write_text", broken)
    for load in (lake.replace_load_dates, lake.overwrite):
        with pytest.raises(OSError, match="made-up"):
            load(daily, some_rows(lake, daily, day, "new"))
    assert counted(lake.read(daily)) == before


def test_copies_share_files_and_change_alone(spark, lake, daily):
    other = Lake.scratch(spark, "t_copy")
    copy = other.copy_table(daily, "daily_boxoffice", lake)
    before = counted(lake.read(daily))
    assert counted(other.read(copy)) == before
    assert set(other.dated(copy).partitions().values()) == set(lake.dated(daily).partitions().values())
    first, second = days_of(lake, daily, 2)
    other.replace_load_dates(copy, spark.createDataFrame(some_rows(lake, daily, first, "new").collect(), lake.read(daily).schema))
    other.drop_load_dates(copy, [second.isoformat()])
    written = set(other.dated(copy).partitions().values()) - set(lake.dated(daily).partitions().values())
    assert {f.rsplit("/", 1)[1] for f in written} == {f"load_dt={first}"}
    assert counted(lake.read(daily)) == before
    assert other.read(copy).where(F.col("load_dt") == second).isEmpty()
    for _ in range(dated.KEPT_VERSIONS + 1):  # the copy outlives the files that its source no longer uses
        ingest.load_raw_daily(lake, lake.read(daily).limit(1))
    assert not other.read(copy).where(F.col("load_dt") > second).isEmpty()


def test_old_loads_are_removed_once_unused(spark, lake, daily):
    row = spark.createDataFrame(lake.read(daily).where("load_dt IS NOT NULL").limit(1).collect(), lake.read(daily).schema)
    folders = []
    for _ in range(dated.KEPT_VERSIONS + 2):
        lake.overwrite(daily, row)
        folders += lake.dated(daily).partitions().values()
    assert [path_exists(spark, f) for f in folders] == [False] * 2 + [True] * dated.KEPT_VERSIONS


def test_ten_rebuilds_leave_three_readable_versions(spark, lake):
    table = lake.mart("numbers")
    for n in range(10):
        lake.publish(table, spark.range(n), f"it's \\ {n}")
        last = lake.versions(table)[-1]
    with pytest.raises(Exception, match="made-up"):
        lake.publish(table, spark.range(3).select(F.raise_error(F.lit("made-up failure")).cast("bigint").alias("id")))
    versions = lake.versions(table)
    assert [v.label for v in versions] == [f"it's \\ {n}" for n in (7, 8, 9)] and versions[-1] == last
    assert [lake.read_version(v).count() for v in versions] == [7, 8, 9]
    assert lake.read(table).count() == 9


def test_deliveries_are_loaded_once(spark, lake, small, tmp_path):
    rows = spark.read.parquet(f"{small}/daily_boxoffice.parquet")
    path = f"{tmp_path}/daily.parquet"
    rows.limit(5).write.parquet(path)
    first = lake.load_delivery("daily_boxoffice", path, spark.read.parquet(path))
    folders = lake.dated(first).partitions()
    assert lake.load_delivery("daily_boxoffice", path, spark.read.parquet(path)) == first
    assert lake.dated(first).partitions() == folders
    rows.limit(7).write.mode("append").parquet(path)
    assert lake.read(lake.load_delivery("daily_boxoffice", path, spark.read.parquet(path))).count() == 12


def test_years_loaded_at_once_equal_one_load(spark, odd):
    report = {r.load_year: tuple(r[1:]) for r in jobs.parallel_backfill(spark, odd).collect()}
    batch = {r.load_dt for r in jobs.ingest_daily_chart(spark, odd).select("load_dt").distinct().collect()}
    before = Counter(d and d.year for r in brute.rows(odd, "daily_boxoffice") for d in [brute.load_date(r["load_dt"])])
    after = Counter(r[0] and r[0].year for r in jobs.replace_load_date(spark, odd).select("load_dt").collect())
    years = Counter(d.year for d in batch)
    assert report == {y: (years[y], before[y], after[y]) for y in before | after}


def test_a_failed_year_keeps_its_rows_and_others_load(lake, daily):
    first, last = days_of(lake, daily, 1)[0], lake.read(daily).agg(F.max("load_dt")).first()[0]
    assert first.year < last.year
    rows = some_rows(lake, daily, first, "new").unionByName(some_rows(lake, daily, last, "new"))
    fails = F.when(F.year("load_dt") == first.year, F.raise_error(F.lit("made-up failure"))).otherwise("new")
    before = counted(lake.read(daily).where(F.col("load_dt") == first))
    with pytest.raises(backfill.BackfillError, match=str(first.year)):
        backfill.load_years_at_once(lake, daily, rows.withColumn("movieNm", fails.cast("string")))
    assert counted(lake.read(daily).where(F.col("load_dt") == first)) == before
    assert {r[0] for r in lake.read(daily).where(F.col("load_dt") == last).select("movieNm").collect()} == {"new"}


def test_missed_days_are_caught_up(spark, odd):
    calendar = {r.run_id: r.target_dt for r in jobs.request_calendar(spark, odd).collect()}
    runs = defaultdict(list)
    for r in brute.rows(odd, "run_log"):
        if r["job"] in backfill.LOADING_JOBS:
            runs[r["job"], dt.datetime.strptime(calendar[r["run_id"]], "%Y%m%d").date()].append(r["state"])
    expected = {}
    for job, chart in backfill.LOADING_JOBS.items():
        days = [d for j, d in runs if j == job]
        before = Counter(brute.load_date(r["load_dt"]) for r in brute.rows(odd, f"{chart}_boxoffice"))
        load = {"daily": jobs.ingest_daily_chart, "weekly": jobs.ingest_weekly_chart}[chart]
        loaded = Counter(r[0] for r in load(spark, odd).select("load_dt").collect())
        for i in range((max(days) - min(days)).days + 1):
            day = min(days) + dt.timedelta(i)
            if "success" not in runs.get((job, day), []):
                expected[job, day] = (len(runs.get((job, day), [])), before[day], loaded[day])
    found = {(r.job, r.load_dt): tuple(r[2:]) for r in jobs.catch_up_missed_runs(spark, odd).collect()}
    assert found == expected


def test_versions_hold_what_was_loaded_by_their_date(spark, odd):
    found = jobs.keep_mart_versions(spark, odd).orderBy("as_of").collect()
    assert [r.as_of for r in found] == list(jobs.VERSION_DATES[-3:])
    whole = jobs.fact_daily_movie_stats(spark, odd)
    latest = max(d for r in brute.rows(odd, "daily_boxoffice") if (d := brute.load_date(r["load_dt"])))
    if latest <= found[-1].as_of:
        assert found[-1][1:] == tuple(whole.agg(F.count("*"), F.sum("sales_amt"), F.sum("audi_cnt")).first())
    assert found[0].fact_rows < found[-1].fact_rows
