"""Audit reports over the raw tables and marts.

Every report aggregates before it joins: per-key aggregates are combined
map-side, so a movie on every chart costs one row per task in the shuffle,
and the joins that follow see one row per key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import (
    coerce_date_sql,
    decimal_text_sql,
    integer_text_sql,
    iso_date_sql,
    iso_week_key_sql,
    load_date_sql,
    trim_ws_sql,
)
from marquee.operators.detail import classify_details
from marquee.operators.documents import with_document
from marquee.operators.envelope import LIST_FIELD, classify_envelopes
from marquee.operators.keys import stored_codes
from marquee.schemas import DEC, ENTRY_NAMES, STR, entry_fields


def detail_coverage_gap(staged_daily: DataFrame, details: DataFrame) -> DataFrame:
    """Charted movies with no stored detail row, with their chart footprint."""
    per_movie = (
        staged_daily.where("movie_cd IS NOT NULL AND movie_cd <> ''")
        .groupBy("movie_cd")
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.sum("sales_amt").alias("sales_amt"),
        )
    )
    return per_movie.join(stored_codes(details), "movie_cd", "left_anti")


def retry_failed_details(responses: DataFrame, details: DataFrame) -> DataFrame:
    """Requested codes with no accepted detail response and no stored row."""
    classified = classify_details(responses)
    per_key = classified.groupBy("movie_cd").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "response_id", "status")).alias("__last"),
        F.max(F.col("accepted").cast("int")).alias("__any"),
    )
    failed = per_key.where("__any = 0").select(
        "movie_cd",
        "attempts",
        F.col("__last.status").alias("last_status"),
        F.col("__last.fetched_at").alias("last_fetched_at"),
    )
    return failed.join(stored_codes(details), "movie_cd", "left_anti")


def fact_grain_audit(fact_daily: DataFrame) -> DataFrame:
    """(dt, movie_cd) groups of the daily fact holding more than one row."""
    return (
        fact_daily.groupBy("dt", "movie_cd")
        .agg(F.count(F.lit(1)).alias("fact_rows"), F.countDistinct("genre_nm").alias("genres"))
        .where("fact_rows > 1")
    )


def raw_version_history(raw_daily: DataFrame) -> DataFrame:
    """Chart entries delivered under more than one load date, with their versions."""
    dated = raw_daily.withColumn("__ld", F.expr(load_date_sql("`load_dt`")))
    return (
        dated.groupBy(F.col("showRange").alias("show_range"), F.col("movieCd").alias("movie_cd"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.countDistinct("__ld").alias("versions"),
            F.min("__ld").alias("first_load_dt"),
            F.max("__ld").alias("last_load_dt"),
            F.countDistinct("salesAmt").alias("sales_values"),
        )
        .where("versions > 1")
    )


def reconcile_fact_to_raw(staged_daily: DataFrame, fact_daily: DataFrame) -> DataFrame:
    """Per chart day, staged rows and sales against the daily fact's."""
    staged = staged_daily.groupBy("dt").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.sum("sales_amt").alias("staged_sales")
    )
    fact = fact_daily.groupBy(F.col("dt").alias("f_dt")).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("sales_amt").alias("fact_sales")
    )
    joined = staged.join(fact, staged["dt"].eqNullSafe(fact["f_dt"]), "left")
    return joined.select(
        "dt",
        "staged_rows",
        "staged_sales",
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        "fact_sales",
        (
            (F.col("staged_rows") == F.coalesce("fact_rows", F.lit(0)))
            & F.col("staged_sales").eqNullSafe(F.col("fact_sales"))
        ).alias("matches"),
    )


def week_key_from_dates(raw_weekly: DataFrame) -> DataFrame:
    """Stored week keys against the ISO week of each week's start date."""
    starts = (
        raw_weekly.select(F.expr(iso_date_sql("`startRange`")).alias("start_dt"), F.col("yearWeekTime").alias("year_week_time"))
        .where("start_dt IS NOT NULL")
        .distinct()
    )
    derived = starts.withColumn("derived", F.expr(iso_week_key_sql("start_dt")))
    return derived.withColumn("agrees", F.coalesce(F.col("year_week_time") == F.col("derived"), F.lit(False)))


def missing_chart_dates(responses: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Days in [start, end] without an accepted daily chart response."""
    spark = responses.sparkSession
    days = (end - start).days + 1
    calendar = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("missing_dt"))
    daily = classify_envelopes(responses.where("chart = 'daily'"))
    per_day = daily.groupBy("target_dt").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "response_id", "status")).alias("__last"),
        F.max(F.col("accepted").cast("int")).alias("__any"),
    )
    joined = calendar.join(
        per_day, F.date_format("missing_dt", "yyyyMMdd") == F.col("target_dt"), "left"
    )
    return joined.where("__any IS NULL OR __any = 0").select(
        "missing_dt",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("__last.status").alias("last_status"),
    )


def max_watermark(fact_daily: DataFrame, fact_weekly: DataFrame) -> DataFrame:
    """Latest non-NULL dt of daily rows and greatest year_week_time of weekly rows (facts, or what they are made of).

    One aggregate over the union of both columns: no join is needed to put two
    scalars side by side.
    """
    both = fact_daily.select(F.col("dt").alias("max_dt"), F.lit(None).cast("string").alias("max_year_week_time")).unionByName(
        fact_weekly.select(F.lit(None).cast("date").alias("max_dt"), F.col("year_week_time").alias("max_year_week_time"))
    )
    return both.agg(F.max("max_dt").alias("max_dt"), F.max("max_year_week_time").alias("max_year_week_time"))


def ingest_counts(chart_keys: DataFrame, details: DataFrame | None, lookup: DataFrame) -> DataFrame:
    """Audit rows of the daily detail runs, one per chart date in ascending order.

    A code not yet stored is new on every run it appears in until a run writes
    it; it is written on its first run when some response for it is accepted.
    So per code only three facts matter - stored, accepted, first date - and
    every run's counts follow from them without replaying runs one by one.
    """
    first = chart_keys.groupBy("movie_cd").agg(F.min("target_dt").alias("__first"))
    accepted = lookup.where("accepted").select("movie_cd", F.lit(True).alias("__acc"))
    stored = stored_codes(details)
    info = first.join(accepted, "movie_cd", "left")
    if stored is not None:
        info = info.join(stored.distinct().withColumn("__stored", F.lit(True)), "movie_cd", "left")
    else:
        info = info.withColumn("__stored", F.lit(None).cast("boolean"))
    rows = chart_keys.join(info, "movie_cd", "left")
    is_new = F.col("__stored").isNull() & (F.col("__acc").isNull() | (F.col("target_dt") == F.col("__first")))
    written = F.col("__stored").isNull() & F.col("__acc").isNotNull() & (F.col("target_dt") == F.col("__first"))
    return (
        rows.groupBy("target_dt")
        .agg(
            F.count(F.lit(1)).alias("keys_received"),
            F.count(F.when(is_new, 1)).alias("keys_new"),
            F.count(F.when(written, 1)).alias("docs_written"),
        )
        .orderBy("target_dt")
    )


def movie_run_summary(staged_daily: DataFrame) -> DataFrame:
    """Each movie's theatrical run on the daily chart.

    days_on_chart (distinct chart days), first_dt and last_dt, best_rank,
    peak_sales_amt (best single day), total_sales_amt (sum of daily sales) and
    last_sales_acc, the provider's cumulative sales on the movie's latest chart
    day (ties on that day broken by the larger value). Rows without a movie
    code or chart day are left out.
    """
    rows = staged_daily.where("movie_cd IS NOT NULL AND movie_cd <> '' AND dt IS NOT NULL")
    return rows.groupBy("movie_cd").agg(
        F.countDistinct("dt").alias("days_on_chart"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.min("rank").alias("best_rank"),
        F.max("sales_amt").alias("peak_sales_amt"),
        F.sum("sales_amt").alias("total_sales_amt"),
        F.max(F.struct("dt", F.col("sales_acc").alias("acc")))["acc"].alias("last_sales_acc"),
    )


def genre_daily_sales(staged_daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Per chart day and representative genre: movies charted, summed sales and admissions.

    A movie whose detail rows name several genres counts under the first of
    them by name, so that each chart row counts once. A NULL genre (no detail
    row, or no genre listed) is a group of its own.
    """
    genres = dim.groupBy("movie_cd").agg(F.min("genre_nm").alias("genre_nm"))
    return (
        staged_daily.where("dt IS NOT NULL")
        .join(genres, "movie_cd", "left")
        .groupBy("dt", "genre_nm")
        .agg(
            F.countDistinct("movie_cd").alias("movies"),
            F.sum("sales_amt").alias("sales_amt"),
            F.sum("audi_cnt").cast("bigint").alias("audi_cnt"),
        )
    )


def weekly_daily_agreement(staged_daily: DataFrame, staged_weekly: DataFrame) -> DataFrame:
    """Weekly chart sales of each (week, movie) against the sum of its daily chart sales that week.

    Daily rows are summed per ISO week of their chart day first, so the
    comparison is an equi-join on (year_week_time, movie_cd) rather than a
    range join over week bounds. ``matches`` is true when both sums exist and
    are equal.
    """
    daily = (
        staged_daily.where("dt IS NOT NULL AND movie_cd IS NOT NULL")
        .withColumn("year_week_time", F.expr(iso_week_key_sql("dt")))
        .groupBy("year_week_time", "movie_cd")
        .agg(F.count(F.lit(1)).alias("daily_rows"), F.sum("sales_amt").alias("daily_sales_amt"))
    )
    weekly = (
        staged_weekly.where("year_week_time IS NOT NULL AND movie_cd IS NOT NULL")
        .groupBy("year_week_time", "movie_cd")
        .agg(F.sum("sales_amt").alias("weekly_sales_amt"))
    )
    joined = weekly.join(daily, ["year_week_time", "movie_cd"], "left")
    return joined.select(
        "year_week_time",
        "movie_cd",
        "weekly_sales_amt",
        F.coalesce("daily_rows", F.lit(0)).cast("bigint").alias("daily_rows"),
        "daily_sales_amt",
        F.coalesce(F.col("weekly_sales_amt") == F.col("daily_sales_amt"), F.lit(False)).alias("matches"),
    )


def people_box_office(staged_daily: DataFrame, details: DataFrame) -> DataFrame:
    """Daily-chart sales and admissions per director and actor.

    A movie's people are named by any of its detail rows; elements that aren't
    JSON objects with a text ``peopleNm`` are skipped. Chart rows are summed per
    movie before they meet the people, so each counts once per role and person.
    """
    lists = F.create_map(F.lit("director"), "directors", F.lit("actor"), "actors")
    listed = details.where("movieCd <> ''").select(F.col("movieCd").alias("movie_cd"), F.explode(lists).alias("role", "elements"))
    elements = listed.select("movie_cd", "role", F.explode("elements").alias("element"))
    named = with_document(elements, "__doc", "element").withColumn(
        "__name", F.expr("variant_get(__doc, '$.peopleNm')")
    )
    people = (
        named.where("schema_of_variant(__name) = 'STRING'")
        .select("movie_cd", "role", F.expr("variant_get(__name, '$', 'string')").alias("people_nm"))
        .where("people_nm <> ''")
        .distinct()
    )
    movies = (
        staged_daily.where("movie_cd <> ''")
        .groupBy("movie_cd")
        .agg(F.sum("sales_amt").alias("sales_amt"), F.sum("audi_cnt").alias("audi_cnt"))
    )
    return (
        people.join(movies, "movie_cd")
        .groupBy("role", "people_nm")
        .agg(F.count(F.lit(1)).alias("movies"), F.sum("sales_amt").alias("sales_amt"), F.sum("audi_cnt").alias("audi_cnt"))
    )


def _unreadable(value: str) -> F.Column:
    """Whether the load reads the text of a chart's field as NULL; false for fields that stay text."""
    rules = {"openDt": coerce_date_sql(value)}
    arms = []
    for chart in LIST_FIELD:
        for name, kind in entry_fields(chart):
            if kind == DEC:
                rules[name] = decimal_text_sql(value)
            elif kind != STR:
                rules[name] = integer_text_sql(value, kind.simpleString())
            if name in rules:
                arms.append(f"WHEN chart = '{chart}' AND field = '{name}' THEN ({rules[name]}) IS NULL")
    return F.expr(f"CASE {' '.join(arms)} ELSE false END")


def payload_field_profile(responses: DataFrame) -> DataFrame:
    """Per chart and entry field, how often it is sent, blank or unreadable.

    The known fields are always listed, other names where they occur. Names and
    values are counted per distinct pair first, as most values repeat.
    """
    charts = classify_envelopes(responses.where("status = 200")).where("__list IS NOT NULL")
    entries = charts.select("chart", "target_dt", F.explode("__list").alias("entry"))
    totals = charts.groupBy("chart").agg(F.sum("entry_count").alias("entries"))
    fields = entries.select(
        "chart", "target_dt", F.explode(F.expr("try_variant_get(entry, '$', 'map<string,variant>')")).alias("field", "sent")
    ).select("chart", "field", F.expr("try_variant_get(sent, '$', 'string')").alias("value"), "target_dt")
    blank = F.expr(f"value IS NULL OR {trim_ws_sql('value')} = ''")
    values = fields.groupBy("chart", "field", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("target_dt").alias("first_dt"), F.max("target_dt").alias("last_dt")
    )
    counted = (
        values.withColumn("blank", blank)
        .withColumn("unreadable", ~F.col("blank") & _unreadable("value"))
        .groupBy("chart", "field")
        .agg(
            F.sum("n").alias("sent"),
            F.sum(F.when(F.col("blank"), F.col("n"))).alias("blank"),
            F.sum(F.when(F.col("unreadable"), F.col("n"))).alias("unreadable"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
        )
    )
    known = responses.sparkSession.createDataFrame(
        [(chart, name, True) for chart in LIST_FIELD for name in ENTRY_NAMES], "chart string, field string, known boolean"
    )
    zero = F.lit(0).cast("bigint")
    return (
        known.join(counted, ["chart", "field"], "full")
        .join(totals, "chart", "left")
        .select(
            "chart",
            "field",
            F.coalesce("known", F.lit(False)).alias("known"),
            *(F.coalesce(c, zero).alias(c) for c in ("entries", "sent", "blank", "unreadable")),
            "first_dt",
            "last_dt",
        )
    )


def reconcile_runs_to_loads(runs: DataFrame, responses: DataFrame, daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per chart job and date, the scheduler's runs beside the data that they should have left.

    ``runs`` has job, state and target_dt. The extract job leaves accepted chart
    responses, the load jobs leave raw rows. Both sides are counted in one
    aggregate, so a date with only runs or only data is listed, too.
    """

    def results(rows: DataFrame, job: str, day: str) -> DataFrame:
        return rows.select(
            F.lit(job).alias("job"), F.expr(load_date_sql(day)).alias("run_dt"), F.lit(0).alias("run"),
            F.lit(0).alias("success"), F.lit(1).alias("result"),
        )

    jobs = {
        "daily_chart_extract": (classify_envelopes(responses.where("chart = 'daily'")).where("accepted"), "target_dt"),
        "daily_chart_load": (daily, "load_dt"),
        "weekly_chart_extract_load": (weekly, "load_dt"),
    }
    events = runs.where(F.col("job").isin(*jobs)).select(
        "job", F.expr(load_date_sql("target_dt")).alias("run_dt"), F.lit(1).alias("run"),
        F.when(F.col("state") == "success", 1).otherwise(0).alias("success"), F.lit(0).alias("result"),
    )
    for job, (rows, day) in jobs.items():
        events = events.unionAll(results(rows, job, day))
    counted = events.where("run_dt IS NOT NULL").groupBy("job", "run_dt").agg(
        F.sum("run").alias("runs"), F.sum("success").alias("succeeded"), F.sum("result").alias("results")
    )
    return counted.withColumn("agrees", (F.col("succeeded") > 0) == (F.col("results") > 0))
