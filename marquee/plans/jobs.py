"""Entry points: one function per job, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the delivered Parquet tables
(``daily_boxoffice.parquet``, ``chart_responses.parquet``, ...). Jobs that
write tables either use the shared databases ``raw_data`` and ``analytics``
in the warehouse (the publishing layers) or a lake of their own in a fresh folder under the
session's checkpoint folder, so jobs never disturb one another.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import (
    coerce_date_sql,
    compact_date_sql,
    iso_date_sql,
    json_text_sql,
    load_date_sql,
    range_end_sql,
    range_start_sql,
    truncate_utf8_sql,
    week_center_sql,
    whole_int_sql,
)
from marquee.operators import detail as detail_ops
from marquee.operators import envelope as env
from marquee.operators import keys as key_ops
from marquee.operators.latest import latest_per_key as _latest_per_key
from marquee.operators.latest import latest_response
from marquee.plans import backfill, current_chart, ingest, layers, models, refresh, reports
from marquee.plans.incremental import append_after_watermark
from marquee.sources import landed_files
from marquee.sources.delivered import read_delivered
from marquee.sources.storage import is_folder
from marquee.sources.landing import read_chart_csv, read_json_documents, store_json_documents, write_chart_csv
from marquee.sources.tables import Lake, as_date_column
from marquee.streaming.ingest import stream_chart_responses, stream_landed_files
from marquee.streaming.ingest import stream_detail_enrichment as run_detail_stream

# Parameters of the scheduled jobs.
RELOAD_MONTH = (_dt.date(2021, 3, 1), _dt.date(2021, 3, 31))
CLEAR_DATES = (_dt.date(2020, 2, 1), _dt.date(2020, 2, 29))
CHART_CALENDAR = (_dt.date(2016, 1, 1), _dt.date(2025, 12, 31))
DAILY_FACT_CUTOFF = _dt.date(2021, 12, 31)
WEEKLY_FACT_CUTOFF = "202152"
LATEST_RUNS = 3
FEED_RUNS = (_dt.date(2022, 1, 1), _dt.date(2024, 1, 1))
VERSION_DATES = tuple(_dt.date(year, 12, 31) for year in range(2021, 2026))
SEOUL = "Asia/Seoul"
CHART_JOBS = ("daily_chart_extract", "daily_chart_load", "weekly_chart_extract_load")


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_delivered(spark, base_dir, name)


# -- staging models and marts ---------------------------------------------
def latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently loaded raw daily row per (showRange, movieCd), unchanged."""
    raw = _read(spark, base_dir, "daily_boxoffice")
    order = [F.expr(load_date_sql("`load_dt`"))] + [c for c in models.DAILY_TIEBREAK if c not in ("showRange", "movieCd")]
    return _latest_per_key(raw, ["showRange", "movieCd"], order)


def stg_daily_boxoffice(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.stg_daily_boxoffice(_read(spark, base_dir, "daily_boxoffice"))


def stg_weekly_boxoffice(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.stg_weekly_boxoffice(_read(spark, base_dir, "weekly_boxoffice"))


def stg_movie_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.stg_movie_info(_read(spark, base_dir, "movie_details"))


def _dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.dim_movie(models.stg_movie_info(_read(spark, base_dir, "movie_details")))


def dim_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the movie dimension and replace ``analytics.dim_movie`` with it."""
    lake = Lake.shared(spark)
    lake.publish_mart("dim_movie", _dim(spark, base_dir))
    return lake.published(lake.mart("dim_movie"))


def _fact_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = models.stg_daily_boxoffice(_read(spark, base_dir, "daily_boxoffice"))
    return models.fact_daily_movie_stats(staged, _dim(spark, base_dir))


def _fact_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = models.stg_weekly_boxoffice(_read(spark, base_dir, "weekly_boxoffice"))
    return models.fact_weekly_movie_stats(staged, _dim(spark, base_dir))


def fact_daily_movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the daily fact and replace ``analytics.fact_daily_movie_stats`` with it."""
    lake = Lake.shared(spark)
    lake.publish_mart("fact_daily_movie_stats", _fact_daily(spark, base_dir))
    return lake.published(lake.mart("fact_daily_movie_stats"))


def fact_weekly_movie_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the weekly fact and replace ``analytics.fact_weekly_movie_stats`` with it."""
    lake = Lake.shared(spark)
    lake.publish_mart("fact_weekly_movie_stats", _fact_weekly(spark, base_dir))
    return lake.published(lake.mart("fact_weekly_movie_stats"))


# -- publishing layers -------------------------------------------------------
def _load_chart(spark: SparkSession, base_dir: str, lake: Lake, table: str) -> str:
    """Let a raw chart table hold the delivered rows; a delivery that was loaded before is not loaded again."""
    shared = Lake.shared(spark)
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    return lake.copy_table(shared.load_delivery(table, path, _read(spark, base_dir, table)), table, shared)


def _load_shared_raw(spark: SparkSession, base_dir: str, lake: Lake) -> None:
    for table in ("daily_boxoffice", "weekly_boxoffice"):
        _load_chart(spark, base_dir, lake, table)
    ingest.load_raw_details(lake, _read(spark, base_dir, "movie_details"))


def raw_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create raw_data tables if absent, load the delivered rows, report counts by name."""
    lake = Lake.shared(spark)
    _load_shared_raw(spark, base_dir, lake)
    return layers.raw_table_counts(lake)


def build_staging_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw tables, then create or replace the three staging views in raw_data."""
    lake = Lake.shared(spark)
    _load_shared_raw(spark, base_dir, lake)
    return layers.build_staging_layer(lake)


def build_mart_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw tables and staging views, then rebuild the three analytics tables."""
    lake = Lake.shared(spark)
    _load_shared_raw(spark, base_dir, lake)
    layers.build_staging_layer(lake)
    return layers.build_mart_layer(lake)


# -- scalar rules over whole tables -------------------------------------------
def parse_iso_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct opening date or week bound text of the weekly chart with its ISO reading."""
    weekly = _read(spark, base_dir, "weekly_boxoffice")
    texts = weekly.select(F.explode(F.array("openDt", "startRange", "endRange")).alias("value"))
    return texts.where("value IS NOT NULL").distinct().withColumn("parsed", F.expr(iso_date_sql("value")))


def safe_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct runtime or production-year text of the details with its integer value."""
    details = _read(spark, base_dir, "movie_details")
    texts = details.select(F.explode(F.array("showTm", "prdtYear")).alias("value"))
    return texts.where("value IS NOT NULL").distinct().withColumn("as_int", F.expr(whole_int_sql("value")))


def week_center(spark: SparkSession, base_dir: str) -> DataFrame:
    weekly = _read(spark, base_dir, "weekly_boxoffice")
    starts = weekly.select(F.expr(iso_date_sql("`startRange`")).alias("start_range")).where("start_range IS NOT NULL")
    return starts.distinct().withColumn("week_center_dt", F.expr(week_center_sql("start_range")))


def serialize_json(spark: SparkSession, base_dir: str) -> DataFrame:
    details = _read(spark, base_dir, "movie_details")
    return details.select(
        F.col("movieCd").alias("movie_cd"),
        F.expr(json_text_sql("nations")).alias("nations_json"),
        F.expr(json_text_sql("genres")).alias("genres_json"),
    )


def truncate_to_width(spark: SparkSession, base_dir: str) -> DataFrame:
    details = _read(spark, base_dir, "movie_details")
    titles = ["movieNm", "movieNmEn", "movieNmOg"]
    over = " OR ".join(f"octet_length(`{t}`) > 256" for t in titles)
    return details.where(over).select(
        F.col("movieCd").alias("movie_cd"),
        F.expr(truncate_utf8_sql("`movieNm`", 256)).alias("movie_nm"),
        F.expr(truncate_utf8_sql("`movieNmEn`", 256)).alias("movie_nm_en"),
        F.expr(truncate_utf8_sql("`movieNmOg`", 256)).alias("movie_nm_og"),
    )


def split_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    weekly = _read(spark, base_dir, "weekly_boxoffice")
    ranges = weekly.select(F.col("showRange").alias("show_range")).where("show_range IS NOT NULL").distinct()
    return ranges.select(
        "show_range", F.expr(range_start_sql("show_range")).alias("start_dt"), F.expr(range_end_sql("show_range")).alias("end_dt")
    )


def coerce_date(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = _read(spark, base_dir, "daily_boxoffice")
    texts = daily.select(F.col("openDt").alias("open_dt_raw")).where("open_dt_raw IS NOT NULL").distinct()
    return texts.withColumn("open_dt", F.expr(coerce_date_sql("open_dt_raw")))


def parse_compact_date(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = _read(spark, base_dir, "daily_boxoffice")
    ranges = daily.select(F.col("showRange").alias("show_range")).where("show_range IS NOT NULL").distinct()
    return ranges.withColumn("dt", F.expr(compact_date_sql("show_range")))


def request_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yyyyMMdd date each scheduler run requests."""
    return _dated_runs(spark, base_dir).select("run_id", "job", "target_dt")


def _dated_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    base = F.coalesce("interval_end_ts", "logical_ts")
    return _read(spark, base_dir, "run_log").withColumn(
        "target_dt",
        F.when(F.col("job").isin(*CHART_JOBS), _compact(_local_date(base, SEOUL)))
        .when(F.col("job") == "detail_enrichment", _compact(F.date_sub(_local_date(base, "UTC"), 1))),
    )


def reconcile_runs_to_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduler runs of the chart jobs beside the responses and rows they should have left."""
    tables = [_read(spark, base_dir, t) for t in ("chart_responses", "daily_boxoffice", "weekly_boxoffice")]
    return reports.reconcile_runs_to_loads(_dated_runs(spark, base_dir), *tables)


def _compact(d: F.Column) -> F.Column:
    return F.date_format(d, "yyyyMMdd")


def _local_date(ts: F.Column, zone: str) -> F.Column:
    # from_utc_timestamp yields the zone's wall clock encoded as a UTC instant;
    # counting whole days of it gives the local calendar date whatever the
    # session time zone is.
    shifted = F.from_utc_timestamp(ts, zone)
    return F.date_from_unix_date(F.floor(F.unix_seconds(shifted) / 86400).cast("int"))


# -- envelopes and keys -----------------------------------------------------
def flatten_daily_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    return env.flatten_daily_envelope(_read(spark, base_dir, "chart_responses"))


def flatten_weekly_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    return env.flatten_weekly_envelope(_read(spark, base_dir, "chart_responses"))


def envelope_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    return env.envelope_guard(_read(spark, base_dir, "chart_responses"))


def coerce_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return env.coerce_numeric(env.flatten_daily_envelope(_read(spark, base_dir, "chart_responses")), "daily")


def extract_chart_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_ops.extract_chart_keys(_read(spark, base_dir, "chart_responses"))


def dedupe_keys_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_ops.dedupe_keys_first_seen(key_ops.extract_chart_keys(_read(spark, base_dir, "chart_responses")))


def known_keys_semi_join(spark: SparkSession, base_dir: str) -> DataFrame:
    candidates = key_ops.candidate_codes(_read(spark, base_dir, "daily_boxoffice"))
    return key_ops.known_keys(candidates, _read(spark, base_dir, "movie_details"))


def new_keys_anti_join(spark: SparkSession, base_dir: str) -> DataFrame:
    first_seen = key_ops.dedupe_keys_first_seen(key_ops.extract_chart_keys(_read(spark, base_dir, "chart_responses")))
    return key_ops.new_keys(first_seen, _read(spark, base_dir, "movie_details"))


def weekly_detail_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every movie code on a daily or weekly chart, and on which."""
    return key_ops.charted_codes(_read(spark, base_dir, "daily_boxoffice"), _read(spark, base_dir, "weekly_boxoffice"))


def distinct_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read(spark, base_dir, "movie_details").distinct()


def project_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    classified = detail_ops.classify_details(_read(spark, base_dir, "detail_responses"))
    accepted = classified.where("accepted").select("response_id", "movie_cd", "body")
    return detail_ops.project_detail(accepted, keep=("response_id",))


def detail_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per requested movie code, its accepted document or a rejection.

    The results are stored once, then split into accepted and rejected tables,
    so later readers never redo the lookup.
    """
    lake = Lake.scratch(spark, "detail_lookup")
    stored = ingest.store_lookup(lake, detail_ops.detail_lookup(_read(spark, base_dir, "detail_responses")), "detail")
    return stored


def _chart_source(responses: DataFrame, chart: str, week_mode: int | None) -> DataFrame:
    rows = responses.where(F.col("chart") == chart)
    if week_mode is not None:
        rows = rows.where(F.col("week_mode") == week_mode)
    latest = latest_response(rows, ["target_dt"])
    cols = [
        "target_dt",
        "status",
        F.when(F.col("status") == 200, F.col("body")).alias("body"),
        "fetched_at",
    ]
    if week_mode is not None:
        cols.insert(1, "week_mode")
    return latest.select(*cols)


def daily_chart_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored daily envelope per requested date: its latest response, body only on status 200."""
    return _chart_source(_read(spark, base_dir, "chart_responses"), "daily", None)


def weekly_chart_source(spark: SparkSession, base_dir: str, week_mode: int = 0) -> DataFrame:
    """One stored weekly envelope per requested date of one week mode (default 0)."""
    return _chart_source(_read(spark, base_dir, "chart_responses"), "weekly", week_mode)


def max_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest periods of both facts, found without building them: no join and no choice of delivery changes a day."""
    days = _read(spark, base_dir, "daily_boxoffice").select(F.expr(compact_date_sql("`showRange`")).alias("dt"))
    return reports.max_watermark(days, stg_weekly_boxoffice(spark, base_dir))


# -- reports ------------------------------------------------------------------
def detail_coverage_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = models.stg_daily_boxoffice(_read(spark, base_dir, "daily_boxoffice"))
    return reports.detail_coverage_gap(staged, _read(spark, base_dir, "movie_details"))


def retry_failed_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.retry_failed_details(_read(spark, base_dir, "detail_responses"), _read(spark, base_dir, "movie_details"))


def fact_grain_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fact_grain_audit(_fact_daily(spark, base_dir))


def raw_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.raw_version_history(_read(spark, base_dir, "daily_boxoffice"))


def reconcile_fact_to_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    staged = models.stg_daily_boxoffice(_read(spark, base_dir, "daily_boxoffice"))
    fact = models.fact_daily_movie_stats(staged, _dim(spark, base_dir))
    return reports.reconcile_fact_to_raw(staged, fact)


def week_key_from_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.week_key_from_dates(_read(spark, base_dir, "weekly_boxoffice"))


def missing_chart_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    start, end = CHART_CALENDAR
    return reports.missing_chart_dates(_read(spark, base_dir, "chart_responses"), start, end)


def ingest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    chart_keys = key_ops.extract_chart_keys(_read(spark, base_dir, "chart_responses"))
    lookup = detail_ops.detail_lookup(_read(spark, base_dir, "detail_responses"))
    return reports.ingest_counts(chart_keys, _read(spark, base_dir, "movie_details"), lookup)


def movie_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's run on the daily chart: days, first and last day, best rank, sales."""
    return reports.movie_run_summary(stg_daily_boxoffice(spark, base_dir))


def genre_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales and admissions per representative genre."""
    return reports.genre_daily_sales(stg_daily_boxoffice(spark, base_dir), _dim(spark, base_dir))


def weekly_daily_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly chart sales against summed daily chart sales of the same ISO week and movie."""
    return reports.weekly_daily_agreement(stg_daily_boxoffice(spark, base_dir), stg_weekly_boxoffice(spark, base_dir))


def people_box_office(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily-chart sales and admissions per director and actor."""
    return reports.people_box_office(stg_daily_boxoffice(spark, base_dir), _read(spark, base_dir, "movie_details"))


def payload_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per chart and entry field, how often the provider sends it, blank or unreadable."""
    return reports.payload_field_profile(_read(spark, base_dir, "chart_responses"))


# -- ingestion ----------------------------------------------------------------
def ingest_daily_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load stored daily chart responses into a fresh raw daily table and return it."""
    lake = Lake.scratch(spark, "ingest_daily_chart")
    result = ingest.ingest_daily_chart(lake, _read(spark, base_dir, "chart_responses"))
    return lake.read(result.table)


def ingest_weekly_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "ingest_weekly_chart")
    result = ingest.ingest_weekly_chart(lake, _read(spark, base_dir, "chart_responses"), 0)
    return lake.read(result.table)


def ingest_weekend_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend (mode 1) and weekday (mode 2) weekly charts, each in its own raw table."""
    lake = Lake.scratch(spark, "ingest_weekend_chart")
    responses = _read(spark, base_dir, "chart_responses")
    parts = []
    for mode in (1, 2):
        result = ingest.ingest_weekly_chart(lake, responses, mode)
        parts.append(lake.read(result.table).select(F.lit(mode).alias("week_mode"), "*"))
    return parts[0].unionByName(parts[1])


def ingest_new_details(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "ingest_new_details")
    ingest.load_raw_details(lake, _read(spark, base_dir, "movie_details"))
    return ingest.ingest_new_details(lake, _read(spark, base_dir, "daily_boxoffice"), _read(spark, base_dir, "detail_responses"))


def ingest_weekly_details(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "ingest_weekly_details")
    ingest.load_raw_details(lake, _read(spark, base_dir, "movie_details"))
    return ingest.ingest_new_details(lake, _read(spark, base_dir, "weekly_boxoffice"), _read(spark, base_dir, "detail_responses"))


def ingest_daily_via_csv_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "ingest_daily_via_csv_landing")
    result = ingest.ingest_via_csv(lake, _read(spark, base_dir, "chart_responses"), lake.path("landing", "daily"))
    return lake.read(result.table)


def ingest_weekly_via_csv_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "ingest_weekly_via_csv_landing")
    result = ingest.ingest_via_csv(lake, _read(spark, base_dir, "chart_responses"), lake.path("landing", "weekly"), "weekly")
    return lake.read(result.table)


def refresh_stored_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored details after each code with an accepted response took its latest one."""
    lake = Lake.scratch(spark, "refresh_stored_details")
    ingest.load_raw_details(lake, _read(spark, base_dir, "movie_details"))
    return ingest.refresh_stored_details(lake, _read(spark, base_dir, "detail_responses"))


def extract_daily_to_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the daily extract job, then read back every published CSV record."""
    lake = Lake.scratch(spark, "extract_daily_to_files")
    published = lake.path("processed", "daily")
    ingest.extract_daily_to_files(lake, _read(spark, base_dir, "chart_responses"), published)
    return read_chart_csv(spark, published)


def staged_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "staged_publish")
    return ingest.staged_publish(lake, _read(spark, base_dir, "chart_responses"), lake.path("processed", "daily"))


def _raw_daily_lake(spark: SparkSession, base_dir: str, name: str) -> tuple[Lake, str]:
    lake = Lake.scratch(spark, name)
    return lake, _load_chart(spark, base_dir, lake, "daily_boxoffice")


def replace_load_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw daily table after replacing the load dates carried by the stored responses."""
    lake, table = _raw_daily_lake(spark, base_dir, "replace_load_date")
    responses = _read(spark, base_dir, "chart_responses").where("chart = 'daily'")
    ingest.stage_and_publish(lake, env.chart_rows(responses, "daily"), table, "replace_load_date")
    return lake.read(table)


def reload_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill one month of raw daily rows from stored responses; return that month."""
    lake, table = _raw_daily_lake(spark, base_dir, "reload_date_range")
    start, end = RELOAD_MONTH
    ingest.reload_date_range(lake, table, _read(spark, base_dir, "chart_responses"), start, end)
    return lake.read(table).where(F.col("load_dt").between(F.lit(start), F.lit(end)))


def clear_load_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    lake, table = _raw_daily_lake(spark, base_dir, "clear_load_dates")
    start, end = CLEAR_DATES
    ingest.clear_load_dates(lake, table, start, end)
    return lake.read(table)


def parallel_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reload the raw daily table from stored responses, all years at the same time; rows by year."""
    lake, table = _raw_daily_lake(spark, base_dir, "parallel_backfill")
    return backfill.backfill_by_year(lake, table, _read(spark, base_dir, "chart_responses"))


def catch_up_missed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the charts of every day without a successful run; what was loaded by job and day."""
    lake, _ = _raw_daily_lake(spark, base_dir, "catch_up_missed_runs")
    _load_chart(spark, base_dir, lake, "weekly_boxoffice")
    return backfill.catch_up(lake, _dated_runs(spark, base_dir), _read(spark, base_dir, "chart_responses"))


def keep_mart_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the daily fact as of several dates; totals of the versions that are still readable."""
    lake = Lake.scratch(spark, "keep_mart_versions")
    lake.publish_mart("dim_movie", _dim(spark, base_dir))
    daily = _read(spark, base_dir, "daily_boxoffice")
    loaded = F.expr(load_date_sql("`load_dt`"))
    for as_of in VERSION_DATES:
        staged = models.stg_daily_boxoffice(daily.where(loaded.isNull() | (loaded <= F.lit(as_of))))
        fact = models.fact_daily_movie_stats(staged, lake.published(lake.mart("dim_movie")))
        lake.publish(lake.mart("fact_daily_movie_stats"), fact, as_of.isoformat())
    return layers.version_totals(lake, "fact_daily_movie_stats")


def daily_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each delivery added to the current daily chart or corrected in it, delivered over several runs."""
    lake = Lake.scratch(spark, "daily_change_feed")
    rows = as_date_column(_read(spark, base_dir, "daily_boxoffice"))
    chart = current_chart.open_chart(lake)
    run = F.size(F.filter(F.array(*map(F.lit, FEED_RUNS)), lambda start: start <= F.col("load_dt")))
    runs = [rows.where(F.coalesce(run, F.lit(0)) == n) for n in range(len(FEED_RUNS) + 1)]
    return reduce(DataFrame.unionByName, [current_chart.apply_deliveries(lake, chart, r) for r in runs])


def _daily_chain_lake(spark: SparkSession, base_dir: str, name: str) -> Lake:
    lake, _ = _raw_daily_lake(spark, base_dir, name)
    ingest.load_raw_details(lake, _read(spark, base_dir, "movie_details"))
    return lake


def nightly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily chain: ingest charts, append new details, refresh staging, rebuild the daily fact."""
    lake = _daily_chain_lake(spark, base_dir, "nightly_refresh")
    return refresh.refresh_daily(lake, _read(spark, base_dir, "chart_responses"), _read(spark, base_dir, "detail_responses"))


def refresh_run_dates(spark: SparkSession, base_dir: str, run_dates: Sequence[str] | None = None) -> DataFrame:
    """The daily chain for some request dates (yyyyMMdd), by default the latest LATEST_RUNS ones."""
    responses = _read(spark, base_dir, "chart_responses")
    if run_dates is None:
        latest = responses.where("chart = 'daily'").select("target_dt").distinct().orderBy(F.desc("target_dt"))
        run_dates = [r["target_dt"] for r in latest.limit(LATEST_RUNS).collect()]
    lake = _daily_chain_lake(spark, base_dir, "refresh_run_dates")
    return refresh.refresh_daily(lake, responses, _read(spark, base_dir, "detail_responses"), run_dates)


def _incremental(spark: SparkSession, name: str, fact: DataFrame, key: str, cutoff) -> DataFrame:
    lake = Lake.scratch(spark, name)
    target = lake.mart(name.replace("incremental_", ""))
    lake.publish(target, fact.where(F.col(key) <= F.lit(cutoff)))
    append_after_watermark(lake, target, fact, key)
    return lake.read(target)


def incremental_fact_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append daily fact rows dated after the stand-in target's latest day."""
    return _incremental(spark, "incremental_fact_daily", _fact_daily(spark, base_dir), "dt", DAILY_FACT_CUTOFF)


def incremental_fact_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append weekly fact rows whose week key sorts after the stand-in target's greatest."""
    return _incremental(spark, "incremental_fact_weekly", _fact_weekly(spark, base_dir), "year_week_time", WEEKLY_FACT_CUTOFF)


# -- landing files -------------------------------------------------------------
def csv_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the raw daily rows as CSV per load date and read every folder back."""
    lake = Lake.scratch(spark, "csv_sink")
    folder = lake.path("landing", "daily")
    write_chart_csv(as_date_column(_read(spark, base_dir, "daily_boxoffice")), folder, split_large_dates=True)
    return read_chart_csv(spark, folder)


def _landed(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_files.landed_records(_read(spark, base_dir, "landed_csv"))


def csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every landed CSV file without a bad record, with their file_id."""
    rows = landed_files.rows_of_sound_files(_landed(spark, base_dir))
    return rows.select("file_id", *schemas.column_names(schemas.RAW_DAILY))


def load_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_files.load_error_report(_landed(spark, base_dir))


def error_sample_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    return landed_files.error_sample(load_error_report(spark, base_dir), 100)


def json_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the detail rows as JSON Lines and read the write back."""
    lake = Lake.scratch(spark, "json_sink")
    folder = lake.path("details", "json")
    store_json_documents(_read(spark, base_dir, "movie_details"), folder, lake.path("_staging", "details"))
    return read_json_documents(spark, folder)


def store_detail_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep one JSON document per movie over several runs of detail responses; what the store holds at the end."""
    lake = Lake.scratch(spark, "store_detail_documents")
    folder = lake.path("details", "current")
    responses = _read(spark, base_dir, "detail_responses")
    thirds = F.percentile_approx(F.unix_micros("fetched_at"), [1 / 3, 2 / 3])
    starts = responses.select(thirds).first()[0] or []
    run = F.size(F.filter(F.array(*map(F.lit, starts)).cast("array<bigint>"), lambda start: start < F.unix_micros("fetched_at")))
    for n in range(len(starts) + 1):
        ingest.store_documents(lake, responses.where(run == n), folder)
    return read_json_documents(spark, folder)


def land_and_load_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """New movies' documents through JSON files and a manifest into the raw detail table."""
    lake = Lake.scratch(spark, "land_and_load_details")
    ingest.load_raw_details(lake, _read(spark, base_dir, "movie_details"))
    return ingest.land_and_load_details(
        lake, _read(spark, base_dir, "daily_boxoffice"), _read(spark, base_dir, "detail_responses")
    )


# -- streams -------------------------------------------------------------------
def _source(spark: SparkSession, base_dir: str, name: str) -> dict:
    """The delivered table as an arriving-files source.

    A table stored as a folder of part files is streamed from that folder; a
    single file can only be streamed from the folder that it lies in.
    """
    table = f"{base_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, table):
        return {"source": table}
    return {"source": base_dir.rstrip("/"), "file_glob": f"{name}.parquet"}


def stream_chart_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored daily chart responses into a fresh raw daily table."""
    lake = Lake.scratch(spark, "stream_chart_ingest")
    return lake.read(stream_chart_responses(lake, chart="daily", **_source(spark, base_dir, "chart_responses")))


def stream_weekly_chart_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, "stream_weekly_chart_ingest")
    return lake.read(stream_chart_responses(lake, chart="weekly", week_mode=0, **_source(spark, base_dir, "chart_responses")))


def incremental_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed CSV files into a fresh raw daily table."""
    lake = Lake.scratch(spark, "incremental_file_ingest")
    return lake.read(stream_landed_files(lake, **_source(spark, base_dir, "landed_csv")))


def resume_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the landed-file stream, stop, and restart it from its checkpoint with no new files."""
    lake = Lake.scratch(spark, "resume_file_ingest")
    source = _source(spark, base_dir, "landed_csv")
    stream_landed_files(lake, max_files_per_trigger=1, **source)
    return lake.read(stream_landed_files(lake, max_files_per_trigger=1, **source))


def stream_detail_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream daily chart rows and append details of first-seen codes; return the appended rows."""
    lake = Lake.scratch(spark, "stream_detail_enrichment")
    table = ingest.load_raw_details(lake, _read(spark, base_dir, "movie_details"))
    run_detail_stream(lake, responses=_read(spark, base_dir, "detail_responses"), chart_schema=schemas.RAW_DAILY_TEXT_DATE,
               **_source(spark, base_dir, "daily_boxoffice"))
    stored = _read(spark, base_dir, "movie_details").select("movieCd").distinct()
    return lake.read(table).join(stored, "movieCd", "left_anti")
