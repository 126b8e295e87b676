"""Envelope, detail and landed-file jobs against record-by-record Python versions."""

from __future__ import annotations

from collections import Counter

import pytest

import brute as B
from compare import diff, normalize
from marquee import schemas
from marquee.plans import jobs, models


def _same(df, expected):
    got = Counter(tuple(normalize(v) for v in r) for r in df.collect())
    want = Counter(tuple(normalize(v) for v in r) for r in expected)
    assert got == want, diff(got, want)


CASES = {
    "envelope_guard": (lambda s, b: jobs.envelope_guard(s, b).select("response_id", "chart", "accepted", "entry_count"),
                       B.envelope_guard),
    "flatten_daily_envelope": (jobs.flatten_daily_envelope, lambda b: B.flatten(b, "daily")),
    "flatten_weekly_envelope": (jobs.flatten_weekly_envelope, lambda b: B.flatten(b, "weekly")),
    "extract_chart_keys": (jobs.extract_chart_keys, B.chart_keys),
    "detail_lookup": (lambda s, b: jobs.detail_lookup(s, b).select("movie_cd", "accepted", "body"),
                      lambda b: [(k, v[0], v[1]) for k, v in B.detail_lookup(b).items()]),
    "ingest_daily_chart": (jobs.ingest_daily_chart, lambda b: B.ingest_chart(b, "daily")),
    "ingest_weekly_chart": (jobs.ingest_weekly_chart, lambda b: [r[1:] for r in B.ingest_chart(b, "weekly", {0})]),
    "ingest_weekend_chart": (jobs.ingest_weekend_chart, lambda b: B.ingest_chart(b, "weekly", {1, 2})),
    "ingest_new_details": (jobs.ingest_new_details, B.new_details),
    "ingest_weekly_details": (jobs.ingest_weekly_details, lambda b: B.new_details(b, "weekly_boxoffice")),
    "land_and_load_details": (jobs.land_and_load_details, B.new_details),
    "load_error_report": (lambda s, b: jobs.load_error_report(s, b).select("file_id", "object_key", "line_no", "raw_line"),
                          B.bad_records),
    "ingest_daily_via_csv_landing": (jobs.ingest_daily_via_csv_landing, lambda b: B.ingest_chart(b, "daily")),
    "ingest_weekly_via_csv_landing": (jobs.ingest_weekly_via_csv_landing,
                                      lambda b: [r[1:] for r in B.ingest_chart(b, "weekly", {0})]),
    "refresh_stored_details": (jobs.refresh_stored_details, B.refreshed_details),
    "payload_field_profile": (jobs.payload_field_profile, B.field_profile),
    "reconcile_runs_to_loads": (jobs.reconcile_runs_to_loads, B.runs_and_loads),
    "weekly_detail_candidates": (jobs.weekly_detail_candidates, B.charted_codes),
    "extract_daily_to_files": (jobs.extract_daily_to_files, lambda b: B.ingest_chart(b, "daily")),
    "stream_chart_ingest": (jobs.stream_chart_ingest, lambda b: B.ingest_chart(b, "daily")),
    "stream_weekly_chart_ingest": (jobs.stream_weekly_chart_ingest, lambda b: [r[1:] for r in B.ingest_chart(b, "weekly", {0})]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_brute_force_on_odd_rows(spark, odd, name):
    job, expected = CASES[name]
    _same(job(spark, odd), expected(odd))


def test_stream_detail_enrichment_equals_batch_ingest(spark, small):
    _same(jobs.stream_detail_enrichment(spark, small), B.new_details(small))


def test_error_sample_is_first_hundred_in_order(spark, odd):
    report = sorted(B.bad_records(odd), key=lambda r: (r[1], r[2]))[:100]
    got = [tuple(r) for r in jobs.error_sample_limit(spark, odd).select("file_id", "object_key", "line_no", "raw_line").collect()]
    assert sorted(got, key=lambda r: (r[1], r[2])) == report


MORE = {
    "dedupe_keys_first_seen": (jobs.dedupe_keys_first_seen, B.first_seen),
    "new_keys_anti_join": (jobs.new_keys_anti_join, B.new_first_seen),
    "ingest_counts": (jobs.ingest_counts, B.ingest_counts),
    "retry_failed_details": (jobs.retry_failed_details, B.retry_failed),
    "missing_chart_dates": (jobs.missing_chart_dates, B.missing_dates),
    "daily_chart_source": (jobs.daily_chart_source, lambda b: B.chart_source(b, "daily")),
    "weekly_chart_source": (jobs.weekly_chart_source, lambda b: B.chart_source(b, "weekly", 0)),
    "staged_publish": (jobs.staged_publish, B.staged),
    "project_detail": (jobs.project_detail, B.projected),
    "coerce_numeric": (jobs.coerce_numeric, B.numeric),
    "csv_load": (jobs.csv_load, B.good_landed_rows),
    "incremental_file_ingest": (jobs.incremental_file_ingest, B.latest_good_files),
    "resume_file_ingest": (jobs.resume_file_ingest, B.latest_good_files),
}


@pytest.mark.parametrize("name", sorted(MORE))
def test_more_jobs_match_brute_force_on_odd_rows(spark, odd, name):
    job, expected = MORE[name]
    _same(job(spark, odd), expected(odd))


def test_json_sink_reads_back_every_row(spark, odd):
    _same(jobs.json_sink(spark, odd), [tuple(r.values()) for r in B.rows(odd, "movie_details")])


def test_csv_sink_round_trip(spark, small):
    import datetime as dt

    def expected():
        for r in B.rows(small, "daily_boxoffice"):
            vals = [None if v == "" else v for v in list(r.values())[:-1]]
            ld = r["load_dt"]
            d = None
            for fmt in ("%Y-%m-%d", "%Y%m%d"):
                try:
                    d = dt.datetime.strptime(ld, fmt).date() if ld and len(ld) in (8, 10) else None
                    break
                except ValueError:
                    continue
            yield (*vals, d)

    _same(jobs.csv_sink(spark, small), list(expected()))


def test_replace_load_date_matches_brute_force(spark, small):
    _same(jobs.replace_load_date(spark, small), B.replaced(small))


def test_reload_date_range_matches_brute_force(spark, small):
    import datetime as dt

    _same(jobs.reload_date_range(spark, small), B.replaced(small, dt.date(2021, 3, 1), dt.date(2021, 3, 31)))


def test_people_box_office_matches_brute_force(spark, odd):
    staged = jobs.stg_daily_boxoffice(spark, odd).select("movie_cd", "sales_amt", "audi_cnt").collect()
    _same(jobs.people_box_office(spark, odd), B.people(odd, staged))


def _daily_fact(spark, raw_daily, details):
    daily = spark.createDataFrame(raw_daily, schemas.RAW_DAILY)
    dim = models.dim_movie(models.stg_movie_info(spark.createDataFrame(details, schemas.RAW_DETAIL)))
    return [tuple(r) for r in models.fact_daily_movie_stats(models.stg_daily_boxoffice(daily), dim).collect()]


def test_nightly_refresh_equals_its_parts(spark, small):
    raw = B.replaced(small)
    details = B.with_new_details(small, {r[6] for r in raw if r[6]})
    _same(jobs.nightly_refresh(spark, small), _daily_fact(spark, raw, details))


def test_refresh_of_one_run_date_leaves_all_others(spark, small):
    batch = B.ingest_chart(small, "daily")
    day = max(r[-1] for r in batch)
    loaded = [r for r in batch if r[-1] == day]
    raw = [r for r in B.delivered_daily(small) if r[-1] != day] + loaded
    details = B.with_new_details(small, {r[6] for r in loaded if r[6]})
    _same(jobs.refresh_run_dates(spark, small, [day.strftime("%Y%m%d")]), _daily_fact(spark, raw, details))
