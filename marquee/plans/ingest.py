"""Ingestion pipelines: stored responses -> raw tables, safely on re-runs.

One run covers any number of requested dates. Every load is staged first,
validated with an aggregate, then published by replacing whole load dates,
so a re-run is idempotent, dates it does not carry keep their rows, and a
failed write leaves the previous rows in place.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.detail import detail_lookup, fit_widths, project_detail
from marquee.operators.envelope import chart_rows, chart_rows_from_envelopes, parse_envelopes
from marquee.operators.keys import candidate_codes, new_keys
from marquee.operators.latest import latest_response
from marquee.sources.landing import read_chart_csv, store_json_documents, write_chart_csv
from marquee.sources.storage import remove_own_folder
from marquee.sources.documents import load_manifest, write_documents
from marquee.sources.http import fetch_to_table
from marquee.sources.tables import Lake, as_date_column


class ValidationError(RuntimeError):
    """A staged batch failed validation and was not published."""


@dataclass
class LoadResult:
    """What a load put into a table: the load dates that it replaced, in order, and their rows."""

    table: str
    dates: list[_dt.date]
    staged_rows: int

    @property
    def staged_dates(self) -> int:
        return len(self.dates)


def quarantine_chart_responses(lake: Lake, envelopes: DataFrame, table: str) -> str:
    """Publish rejected chart responses (parsed envelopes) with their reason to ``<raw_db>.<table>``."""
    rejected = envelopes.where("NOT accepted").select(
        "response_id", "chart", "week_mode", "target_dt", "fetched_at", "status", "reason"
    )
    qualified = lake.raw(table)
    publish_with_earlier(lake, qualified, rejected)
    return qualified


def publish_with_earlier(lake: Lake, qualified: str, rejected: DataFrame) -> None:
    """Add rejects to those of earlier runs; the same reject is listed once."""
    if lake.exists(qualified):
        earlier = lake.read(qualified)
        lake.append(qualified, rejected.select(*earlier.columns).subtract(earlier))
    else:
        lake.publish(qualified, rejected.distinct())


def store_envelopes(lake: Lake, responses: DataFrame, name: str) -> DataFrame:
    """Parse every response body once and store the envelopes; return the stored copy.

    The quarantine and the load both read this copy, so bodies are parsed a
    single time and a retried task never reparses or refetches.
    """
    path = lake.path("_envelopes", f"{name}-{uuid.uuid4().hex[:12]}")
    parsed = parse_envelopes(responses)
    parsed.write.mode("errorifexists").parquet(path)
    return lake.spark.read.schema(parsed.schema).parquet(path)


def stage_and_publish(lake: Lake, batch: DataFrame, table: str, name: str) -> LoadResult:
    """Write ``batch`` to a staging folder, validate it, replace its load dates in ``table``.

    Validation is one aggregate over the staged files: every staged row must
    carry a load date. The staged copy is a plain dataset (one file per
    task); only the publish writes one file per load date. The staging folder is removed after
    a successful publish and kept for inspection otherwise.
    """
    spark = lake.spark
    staging = lake.path("_staging", f"{name}-{uuid.uuid4().hex[:12]}")
    batch.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(batch.schema).parquet(staging)
    check = staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("load_dt").alias("dates"),
        F.count(F.when(F.col("load_dt").isNull(), 1)).alias("undated"),
    ).first()
    if check["undated"]:
        raise ValidationError(f"{check['undated']} staged rows of {name} have no load date; kept at {staging}")
    if check["rows"]:
        lake.replace_load_dates(table, staged)
    remove_own_folder(spark, staging)
    return LoadResult(table, sorted(check["dates"]), check["rows"])


def ingest_daily_chart(lake: Lake, responses: DataFrame, table: str = "daily_boxoffice") -> LoadResult:
    """Load stored daily chart responses into the raw daily table.

    Per target_dt the latest accepted response (fetched_at, then response_id)
    gives the rows of load date target_dt; dates without one are untouched.
    Rejected responses are published with their reason.
    """
    qualified = lake.ensure_raw_table("daily_boxoffice", table)
    envelopes = store_envelopes(lake, responses.where("chart = 'daily'"), table)
    quarantine_chart_responses(lake, envelopes, f"{table}_rejects")
    return stage_and_publish(lake, chart_rows_from_envelopes(envelopes, "daily"), qualified, table)


def responses_from_fetch(fetched: DataFrame, chart: str, week_mode: int | None = None) -> DataFrame:
    """Stored live fetches as chart responses (``response_id`` from the date and fetch time)."""
    return fetched.select(
        F.xxhash64("target_dt", "fetched_at", F.lit(chart)).alias("response_id"),
        F.lit(chart).alias("chart"),
        F.lit(week_mode).cast("int").alias("week_mode"),
        "target_dt",
        "fetched_at",
        "status",
        "body",
    )


def fetch_and_ingest_chart(lake: Lake, requests: DataFrame, url_template: str, chart: str = "daily",
                           week_mode: int | None = None, concurrency: int = 4, key: str | None = None,
                           table: str | None = None) -> LoadResult:
    """The live chart chain: request each date's chart on executors, store the responses once, load them.

    ``requests`` has a ``target_dt`` column (yyyyMMdd) and whatever else the
    URL template names; a date is requested once. Weekly charts need their
    ``week_mode``. Responses are kept in ``<raw_db>.<table>_responses``
    (appended), so a re-run or a later stream sees every delivery; the load
    then follows :func:`ingest_daily_chart` or :func:`ingest_weekly_chart`.
    A failed request leaves its load date as it was.
    """
    table = table or (weekly_table(week_mode) if chart == "weekly" else "daily_boxoffice")
    log = lake.path("_fetch_log", f"{table}-{uuid.uuid4().hex[:12]}")
    fetched = fetch_to_table(requests.dropDuplicates(["target_dt"]), url_template, log, concurrency, key=key)
    responses = responses_from_fetch(fetched, chart, week_mode)
    stored = lake.raw(f"{table}_responses")
    if not lake.exists(stored):
        lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.raw_db}")
        lake.spark.sql(
            f"CREATE TABLE {stored} ({schemas.ddl(schemas.CHART_RESPONSES)}) USING parquet "
            f"LOCATION '{lake.path(lake.raw_db, f'{table}_responses')}'"
        )
    lake.append(stored, responses)
    if chart == "weekly":
        return ingest_weekly_chart(lake, responses, week_mode, table)
    return ingest_daily_chart(lake, responses, table)


def weekly_table(week_mode: int) -> str:
    """The raw table of a week mode: 0 (Monday-Sunday), 1 (Friday-Sunday) or 2 (Monday-Thursday)."""
    return "weekly_boxoffice" if week_mode == 0 else f"weekly_boxoffice_mode{week_mode}"


def ingest_weekly_chart(lake: Lake, responses: DataFrame, week_mode: int = 0, table: str | None = None) -> LoadResult:
    """Load stored weekly chart responses of one week mode into its own raw table.

    Mode 0 (Monday-Sunday) goes to ``weekly_boxoffice``; modes 1 (Friday-Sunday)
    and 2 (Monday-Thursday) to ``weekly_boxoffice_mode<n>``, so rows of one mode
    never replace or hide another's. Envelopes lacking showRange or
    yearWeekTime are rejected.
    """
    table = table or weekly_table(week_mode)
    qualified = lake.ensure_raw_table("weekly_boxoffice", table)
    weekly = responses.where((F.col("chart") == "weekly") & (F.col("week_mode") == week_mode))
    envelopes = store_envelopes(lake, weekly, table)
    quarantine_chart_responses(lake, envelopes, f"{table}_rejects")
    return stage_and_publish(lake, chart_rows_from_envelopes(envelopes, "weekly"), qualified, table)


def ingest_via_csv(lake: Lake, responses: DataFrame, landing: str, chart: str = "daily", week_mode: int = 0) -> LoadResult:
    """Chart ingest through landed CSV files.

    The batch is staged as one headed CSV file per load date and read back by
    position with the declared types, failing on any record that doesn't fit.
    Only then do the files go to ``landing``, each replacing its date's earlier
    one, and are loaded from there like a direct load.
    """
    spark = lake.spark
    table = weekly_table(week_mode) if chart == "weekly" else "daily_boxoffice"
    schema = schemas.RAW_WEEKLY if chart == "weekly" else schemas.RAW_DAILY
    qualified = lake.ensure_raw_table(f"{chart}_boxoffice", table)
    wanted = responses.where(F.col("chart") == chart)
    if chart == "weekly":
        wanted = wanted.where(F.col("week_mode") == week_mode)
    envelopes = store_envelopes(lake, wanted, table)
    quarantine_chart_responses(lake, envelopes, f"{table}_rejects")
    staging = lake.path("_staging", f"{table}-{uuid.uuid4().hex[:12]}")
    write_chart_csv(chart_rows_from_envelopes(envelopes, chart), staging, schema)
    staged = read_chart_csv(spark, staging, schema)
    dates = [r["load_dt"] for r in staged.select("load_dt").distinct().collect()]
    if dates:
        write_chart_csv(staged, landing, schema)
    remove_own_folder(spark, staging)
    if not dates:
        return LoadResult(qualified, [], 0)
    paths = [f"{landing}/landing_dt={d.isoformat()}" for d in dates]
    return stage_and_publish(lake, read_chart_csv(spark, paths, schema), qualified, table)


def _stage_validate_promote(lake: Lake, batch: DataFrame, dates: DataFrame, published: str, name: str) -> DataFrame:
    """Land ``batch`` as CSV in a staging folder, count it back, promote dates with rows.

    ``dates`` lists the requested load dates. Returns per date ``load_dt``,
    ``rows_staged`` and ``published``; the summary is written to a table so it
    outlives the staging folder, which is removed after a successful promote.
    """
    spark = lake.spark
    staging = lake.path("_staging", f"{name}-{uuid.uuid4().hex[:12]}")
    write_chart_csv(batch, staging, split_large_dates=True)
    staged = read_chart_csv(spark, staging)
    counts = staged.groupBy("load_dt").agg(F.count(F.lit(1)).alias("rows_staged"))
    summary = (
        dates.join(counts, "load_dt", "left")
        .select("load_dt", F.coalesce("rows_staged", F.lit(0)).cast("bigint").alias("rows_staged"))
        .withColumn("published", F.col("rows_staged") > 0)
    )
    qualified = lake.raw(f"{name}_summary")
    lake.publish(qualified, summary)
    summary = lake.read(qualified)
    if not summary.where("published").isEmpty():
        write_chart_csv(staged, published, split_large_dates=True)
        remove_own_folder(spark, staging)
    return summary


def extract_daily_to_files(lake: Lake, responses: DataFrame, published: str) -> DataFrame:
    """Daily extract job: per requested date, the ingest rows are staged as CSV, validated, promoted.

    A date without a valid response publishes nothing and keeps any earlier
    file. Returns the per-date summary.
    """
    daily = responses.where("chart = 'daily'")
    dates = daily.select(F.to_date("target_dt", "yyyyMMdd").alias("load_dt")).distinct()
    return _stage_validate_promote(lake, chart_rows(daily, "daily"), dates, published, "extract_daily")


def staged_publish(lake: Lake, responses: DataFrame, published: str) -> DataFrame:
    """Stage each date's batch from its latest response, validate, publish only non-empty batches.

    Unlike the extract job, the latest response decides even when it is
    invalid: such a date stages 0 rows and publishes nothing.
    """
    cols = schemas.column_names(schemas.CHART_RESPONSES)
    latest = latest_response(responses.where("chart = 'daily'").select(*cols), ["target_dt"])
    dates = latest.select(F.to_date("target_dt", "yyyyMMdd").alias("load_dt"))
    return _stage_validate_promote(lake, chart_rows(latest, "daily"), dates, published, "staged_publish")


def detail_candidates(chart_table: DataFrame) -> DataFrame:
    return candidate_codes(chart_table, "movieCd")


def store_lookup(lake: Lake, lookup: DataFrame, name: str) -> DataFrame:
    """Write lookup results once; publish ``<name>_accepted`` and ``<name>_rejected``; return the stored rows."""
    spark = lake.spark
    log = lake.path("_fetch_log", f"{name}-{uuid.uuid4().hex[:12]}")
    lookup.write.mode("errorifexists").parquet(log)
    stored = spark.read.schema(lookup.schema).parquet(log)
    lake.publish(lake.raw(f"{name}_accepted"), stored.where("accepted").select("movie_cd", "body"))
    lake.publish(lake.raw(f"{name}_rejected"), stored.where("NOT accepted").select("movie_cd", "error"))
    return stored


def fetch_new_details(candidates: DataFrame, details: DataFrame | None, responses: DataFrame) -> DataFrame:
    """Per new candidate code: its accepted document or a rejection (``movie_cd, accepted, body, error``).

    New means absent from the stored detail rows. A key with no stored
    response at all is rejected as never fetched. Only the responses of new
    codes are parsed.
    """
    new = new_keys(candidates, details)
    lookup = detail_lookup(responses.join(new.select("movie_cd"), "movie_cd", "left_semi"))
    joined = new.join(lookup, "movie_cd", "left")
    return joined.select(
        "movie_cd",
        F.coalesce("accepted", F.lit(False)).alias("accepted"),
        "body",
        F.when(F.col("accepted").isNull(), F.lit("no response for this code")).otherwise(F.col("error")).alias("error"),
    )


AUDIT_COLUMNS = "run_at timestamp, keys_received bigint, keys_new bigint, docs_written bigint"


def record_audit(lake: Lake, table: str, candidates: DataFrame, results: DataFrame) -> None:
    """Append one audit row for a detail run: keys received, keys new, documents written."""
    spark = lake.spark
    received = candidates.agg(F.count(F.lit(1)).alias("keys_received"))
    outcome = results.agg(
        F.count(F.lit(1)).alias("keys_new"), F.count(F.when(F.col("accepted"), 1)).alias("docs_written")
    )
    row = received.unionByName(outcome, allowMissingColumns=True).agg(
        F.max("keys_received").alias("keys_received"), F.max("keys_new").alias("keys_new"), F.max("docs_written").alias("docs_written")
    )
    qualified = lake.raw(table)
    if not lake.exists(qualified):
        spark.sql(f"CREATE TABLE {qualified} ({AUDIT_COLUMNS}) USING parquet LOCATION '{lake.path(lake.raw_db, table)}'")
    lake.append(qualified, row.select(F.current_timestamp().alias("run_at"), "keys_received", "keys_new", "docs_written"))


def ingest_new_details(
    lake: Lake,
    chart_table: DataFrame,
    responses: DataFrame,
    table: str = "movie_details",
) -> DataFrame:
    """Append details for charted movies not yet stored; stored movies are never refreshed.

    The looked-up documents (accepted or not) are written once to a fetch log
    before accepted and rejected keys are split, so a retried task or a second
    action never repeats a request. Returns the rows appended.
    """
    spark = lake.spark
    qualified = lake.ensure_raw_table("movie_details", table)
    stored = lake.read(qualified)
    candidates = detail_candidates(chart_table)
    fetched = fetch_new_details(candidates, stored, responses)
    log = lake.path("_fetch_log", f"{table}-{uuid.uuid4().hex[:12]}")
    fetched.write.mode("errorifexists").parquet(log)
    results = spark.read.parquet(log)
    publish_with_earlier(lake, lake.raw(f"{table}_rejects"), results.where("NOT accepted").select("movie_cd", "error"))
    record_audit(lake, f"{table}_audit", candidates, results)
    rows = fit_widths(project_detail(results.where("accepted")))
    appended = lake.path("_appended", f"{table}-{uuid.uuid4().hex[:12]}")
    rows.write.mode("errorifexists").parquet(appended)
    new_rows = spark.read.schema(schemas.RAW_DETAIL).parquet(appended)
    lake.append(qualified, new_rows)
    return new_rows


def fetch_and_ingest_details(lake: Lake, chart_table: DataFrame, url_template: str, concurrency: int = 4,
                             key: str | None = None, table: str = "movie_details") -> DataFrame:
    """The live detail chain: request documents only for charted codes not yet stored, then append them.

    Requests run on executors (``concurrency`` at a time, each with a
    timeout); the responses are stored once before accepted and rejected
    keys are split. Returns the appended rows.
    """
    qualified = lake.ensure_raw_table("movie_details", table)
    fresh = new_keys(detail_candidates(chart_table), lake.read(qualified))
    log = lake.path("_fetch_log", f"{table}-{uuid.uuid4().hex[:12]}")
    fetched = fetch_to_table(fresh.select("movie_cd"), url_template, log, concurrency, key=key)
    responses = fetched.select(
        F.xxhash64("movie_cd", "fetched_at").alias("response_id"),
        "movie_cd",
        "fetched_at",
        "status",
        "elapsed_ms",
        "body",
    )
    return ingest_new_details(lake, chart_table, responses, table)


def land_and_load_details(
    lake: Lake,
    chart_table: DataFrame,
    responses: DataFrame,
    table: str = "movie_details",
) -> DataFrame:
    """Detail path through files: documents, manifest, case-insensitive load, append.

    New movies' documents are written as JSON Lines with a manifest of the
    files written; the load reads only the listed files, cuts over-wide text
    and appends. An empty manifest skips the load. Returns the appended rows.
    """
    spark = lake.spark
    qualified = lake.ensure_raw_table("movie_details", table)
    fetched = fetch_new_details(detail_candidates(chart_table), lake.read(qualified), responses)
    log = lake.path("_fetch_log", f"{table}-{uuid.uuid4().hex[:12]}")
    fetched.write.mode("errorifexists").parquet(log)
    results = spark.read.parquet(log)
    publish_with_earlier(lake, lake.raw(f"{table}_rejects"), results.where("NOT accepted").select("movie_cd", "error"))
    run = uuid.uuid4().hex[:12]
    manifest = lake.path("_manifests", f"{table}-{run}")
    write_documents(project_detail(results.where("accepted")), lake.path("documents", f"run-{run}"), manifest)
    loaded = load_manifest(spark, manifest)
    if loaded is None:
        return spark.createDataFrame([], schemas.RAW_DETAIL)
    appended = lake.path("_appended", f"{table}-{run}")
    fit_widths(loaded.loaded).write.mode("errorifexists").parquet(appended)
    new_rows = spark.read.schema(schemas.RAW_DETAIL).parquet(appended)
    lake.append(qualified, new_rows)
    return new_rows


def load_raw_daily(lake: Lake, delivered: DataFrame, table: str = "daily_boxoffice") -> str:
    """Replace the raw daily table with delivered rows (text load dates read as dates)."""
    qualified = lake.ensure_raw_table("daily_boxoffice", table)
    lake.overwrite(qualified, as_date_column(delivered))
    return qualified


def load_raw_weekly(lake: Lake, delivered: DataFrame, table: str = "weekly_boxoffice") -> str:
    qualified = lake.ensure_raw_table("weekly_boxoffice", table)
    lake.overwrite(qualified, as_date_column(delivered))
    return qualified


def load_raw_details(lake: Lake, delivered: DataFrame, table: str = "movie_details") -> str:
    qualified = lake.ensure_raw_table("movie_details", table)
    lake.overwrite(qualified, delivered)
    return qualified


def reload_date_range(lake: Lake, table: str, responses: DataFrame, start: _dt.date, end: _dt.date) -> LoadResult:
    """Backfill: replace every load date in [start, end] that has a valid daily response."""
    lo, hi = start.strftime("%Y%m%d"), end.strftime("%Y%m%d")
    in_range = responses.where(
        (F.col("chart") == "daily") & (F.col("target_dt") >= lo) & (F.col("target_dt") <= hi) & (F.length("target_dt") == 8)
    )
    return stage_and_publish(lake, chart_rows(in_range, "daily"), table, f"reload-{lo}-{hi}")


def clear_load_dates(lake: Lake, table: str, start: _dt.date, end: _dt.date) -> None:
    """Drop every load-date partition in [start, end]; dates without rows are fine."""
    days = (end - start).days + 1
    lake.drop_load_dates(table, [(start + _dt.timedelta(days=i)).isoformat() for i in range(days)])


def refresh_stored_details(lake: Lake, responses: DataFrame, table: str = "movie_details") -> DataFrame:
    """Bring stored details up to date from the newest accepted responses; return the whole table.

    All rows of a code with an accepted response become one row made from the
    latest; other rows stay as they are and codes not stored are not added.
    The new version is swapped in only when it is complete.
    """
    qualified = lake.ensure_raw_table("movie_details", table)
    stored = lake.read(qualified)
    known = stored.select(F.col("movieCd").alias("movie_cd"))
    lookup = detail_lookup(responses.join(known, "movie_cd", "left_semi")).where("accepted")
    fresh = store_rows(lake, fit_widths(project_detail(lookup)), f"{table}-refreshed")
    kept = stored.join(fresh.select("movieCd"), "movieCd", "left_anti")
    lake.publish(qualified, kept.select(*stored.columns).unionByName(fresh))
    return lake.published(qualified)


def store_documents(lake: Lake, responses: DataFrame, folder: str) -> None:
    """Replace the stored documents of all movies that have an accepted response; errors remove nothing."""
    documents = project_detail(detail_lookup(responses).where("accepted"))
    store_json_documents(documents, folder, lake.path("_staging", f"documents-{uuid.uuid4().hex[:12]}"))


def store_rows(lake: Lake, rows: DataFrame, name: str) -> DataFrame:
    """Write rows once in the lake and read them back, so that later steps don't compute them anew."""
    path = lake.path("_stored", f"{name}-{uuid.uuid4().hex[:12]}")
    rows.write.mode("errorifexists").parquet(path)
    return lake.spark.read.schema(rows.schema).parquet(path)
