"""Jobs against independent DuckDB statements of their results, on the delivered tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, spark_rows
from marquee.plans import duckdb_sql as D
from marquee.plans import jobs

FAST = {
    "latest_per_key": D.LATEST_DAILY_DELIVERY,
    "stg_daily_boxoffice": D.STAGED_DAILY_CHART,
    "stg_weekly_boxoffice": D.STAGED_WEEKLY_CHART,
    "stg_movie_info": D.STAGED_MOVIE_INFO,
    "detail_coverage_gap": D.CHARTED_MOVIES_WITHOUT_DETAILS,
    "fact_grain_audit": D.FACT_GRAIN_BREAKS,
    "raw_version_history": D.RAW_DAILY_VERSIONS,
    "reconcile_fact_to_raw": D.DAILY_FACT_RECONCILIATION,
    "week_key_from_dates": D.ISO_WEEK_KEY_CHECK,
    "parse_iso_date": D.ISO_DATE_TEXTS,
    "safe_cast": D.DETAIL_INTEGER_TEXTS,
    "week_center": D.WEEK_CENTERS,
    "split_date_range": D.WEEK_RANGE_BOUNDS,
    "coerce_date": D.OPENING_DATE_TEXTS,
    "parse_compact_date": D.CHART_DAYS,
    "known_keys_semi_join": D.STORED_CHARTED_MOVIES,
    "distinct_rows": D.DISTINCT_DETAIL_ROWS,
    "max_watermark": D.FACT_WATERMARKS,
    "request_calendar": D.REQUESTED_DATES,
    "serialize_json": D.MOVIE_JSON_ARRAYS,
    "movie_run_summary": D.MOVIE_RUNS,
    "genre_daily_sales": D.GENRE_DAY_TOTALS,
    "weekly_daily_agreement": D.WEEKLY_DAILY_SALES_AGREEMENT,
    "missing_chart_dates": D.DAYS_WITHOUT_USABLE_CHART,
}
WRITING = {
    "dim_movie": D.MOVIE_DIMENSION,
    "fact_daily_movie_stats": D.DAILY_MOVIE_FACT,
    "fact_weekly_movie_stats": D.WEEKLY_MOVIE_FACT,
    "incremental_fact_daily": D.DAILY_FACT_AFTER_INCREMENT,
    "incremental_fact_weekly": D.WEEKLY_FACT_AFTER_INCREMENT,
    "clear_load_dates": D.DAILY_ROWS_AFTER_CLEARING,
    "csv_sink": D.DAILY_ROWS_AS_LANDED,
    "json_sink": D.DETAIL_ROWS,
    "raw_table_scan": D.RAW_TABLE_COUNTS,
    "build_staging_layer": D.STAGING_VIEW_COUNTS,
    "build_mart_layer": D.MART_TABLE_COUNTS,
}


def _check(spark, name, sql, base):
    got = spark_rows(getattr(jobs, name)(spark, base))
    want = duckdb_rows(sql, base)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(FAST))
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    _check(spark, name, FAST[name], odd)


@pytest.mark.parametrize("name", sorted(FAST))
def test_matches_duckdb_on_small_tables(spark, small, name):
    _check(spark, name, FAST[name], small)


@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_jobs_match_duckdb(spark, small, name):
    _check(spark, name, WRITING[name], small)
