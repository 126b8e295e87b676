"""Loads that make up for others: whole years at once, and days that the scheduler missed."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.envelope import chart_rows
from marquee.plans.ingest import store_rows
from marquee.sources.tables import Lake

#: Chart jobs of the scheduler, and the raw table that each one loads.
LOADING_JOBS = {"daily_chart_load": "daily", "weekly_chart_extract_load": "weekly"}


class BackfillError(RuntimeError):
    """Some loads failed; their load dates hold what they held before."""


def load_years_at_once(lake: Lake, table: str, rows: DataFrame) -> None:
    """Replace the load dates of ``rows`` by one load for each calendar year, all at the same time.

    Every load stands on its own: the dates of one that fails keep their rows,
    and the others still count. Failures are reported once all have ended.
    """
    year = F.year("load_dt")
    years = sorted(r[0] for r in rows.select(year).distinct().collect())

    def load(wanted: int) -> None:
        lake.replace_load_dates(table, rows.where(year == wanted))

    with ThreadPoolExecutor(max_workers=max(1, len(years))) as pool:
        loads = {y: pool.submit(inheritable_thread_target(lake.spark)(load), y) for y in years}
    failed = {y: error for y, done in loads.items() if (error := done.exception())}
    if failed:
        raise BackfillError(f"loads of {', '.join(map(str, failed))} failed") from next(iter(failed.values()))


def backfill_by_year(lake: Lake, table: str, responses: DataFrame) -> DataFrame:
    """Reload a raw daily table from stored responses, with a load for each year; report rows by year.

    Columns: load_year (null for rows without a load date), dates_replaced,
    rows_before and rows_after.
    """
    batch = store_rows(lake, chart_rows(responses.where("chart = 'daily'"), "daily"), "backfill")
    year = F.year("load_dt").alias("load_year")
    before = store_rows(lake, lake.read(table).groupBy(year).agg(F.count(F.lit(1)).alias("rows_before")), "before")
    load_years_at_once(lake, table, batch)
    replaced = batch.groupBy(year).agg(F.countDistinct("load_dt").alias("dates_replaced"))
    after = lake.read(table).groupBy(year).agg(F.count(F.lit(1)).alias("rows_after"))
    counts = before.unionByName(replaced, allowMissingColumns=True).unionByName(after, allowMissingColumns=True)
    names = ["dates_replaced", "rows_before", "rows_after"]
    return counts.groupBy("load_year").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names))


def missed_days(runs: DataFrame) -> DataFrame:
    """Days without a successful run, from each job's first run date to its last one.

    ``runs`` has job, target_dt (yyyyMMdd) and state. Columns: job, load_dt, runs
    (that day's unsuccessful ones).
    """
    dated = runs.select("job", F.to_date("target_dt", "yyyyMMdd").alias("load_dt"), "state").where("load_dt IS NOT NULL")
    due = dated.groupBy("job").agg(F.explode(F.sequence(F.min("load_dt"), F.max("load_dt"))).alias("load_dt"))
    by_day = dated.groupBy("job", "load_dt").agg(
        F.count(F.lit(1)).alias("runs"), F.bool_or(F.col("state") == "success").alias("succeeded")
    )
    return (
        due.join(by_day, ["job", "load_dt"], "left")
        .where("succeeded IS NOT TRUE")
        .select("job", "load_dt", F.coalesce("runs", F.lit(0)).alias("runs"))
    )


def catch_up(lake: Lake, runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Load the charts of all days that the chart jobs missed into their raw tables.

    A missed day with a usable response gets its rows; a day without one keeps
    what it has, and so do all days that were not missed. Returns per job and
    missed day: job, load_dt, runs, rows_before and rows_loaded.
    """
    missed = store_rows(lake, missed_days(runs.where(F.col("job").isin(*LOADING_JOBS))), "missed")
    reports = []
    for job, chart in LOADING_JOBS.items():
        table = lake.ensure_raw_table(f"{chart}_boxoffice")
        days = missed.where(F.col("job") == job)
        wanted = responses.where((F.col("chart") == chart) & ((F.col("chart") == "daily") | (F.col("week_mode") == 0)))
        asked = F.date_format("load_dt", "yyyyMMdd").alias("target_dt")
        batch = store_rows(lake, chart_rows(wanted.join(days.select(asked), "target_dt", "left_semi"), chart), f"{chart}-missed")
        count = lambda rows, name: rows.groupBy("load_dt").agg(F.count(F.lit(1)).alias(name))
        report = days.join(count(lake.read(table), "rows_before"), "load_dt", "left")
        report = report.join(count(batch, "rows_loaded"), "load_dt", "left").fillna(0, ["rows_before", "rows_loaded"])
        reports.append(store_rows(lake, report.select("job", "load_dt", "runs", "rows_before", "rows_loaded"), f"{chart}-report"))
        lake.replace_load_dates(table, batch)
    return reports[0].unionByName(reports[1])
