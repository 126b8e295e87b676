"""Physical plans of the models: no Python in the hot path, no Cartesian products,
top-1 per key cut before the shuffle, filters and projections pushed to the scan."""

from __future__ import annotations

import pytest

from marquee.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


MODELS = ["stg_daily_boxoffice", "stg_weekly_boxoffice", "stg_movie_info", "latest_per_key", "detail_coverage_gap",
          "reconcile_fact_to_raw", "fact_grain_audit", "max_watermark"]


@pytest.mark.parametrize("name", MODELS)
def test_models_stay_on_the_jvm(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_latest_snapshot_is_cut_before_the_shuffle(spark, small):
    df = jobs.stg_daily_boxoffice(spark, small)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_scan_reads_only_needed_columns(spark, small):
    df = jobs.detail_coverage_gap(spark, small)
    plan = _plan(df)
    detail_scan = [line for line in plan.splitlines() if "movie_details" in line and "FileScan" in line][0]
    assert "ReadSchema: struct<movieCd:string>" in detail_scan
    assert "IsNotNull(movieCd)" in detail_scan


def test_dimension_and_facts_stay_on_the_jvm(spark, small):
    from marquee.plans import models
    from marquee.sources.delivered import read_delivered

    dim = models.dim_movie(models.stg_movie_info(read_delivered(spark, small, "movie_details")))
    daily = models.fact_daily_movie_stats(models.stg_daily_boxoffice(read_delivered(spark, small, "daily_boxoffice")), dim)
    weekly = models.fact_weekly_movie_stats(models.stg_weekly_boxoffice(read_delivered(spark, small, "weekly_boxoffice")), dim)
    for df in (dim, daily, weekly):
        plan = _plan(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan
    assert "LeftOuter" in _plan(daily)


def test_landed_files_are_tokenized_once(spark, small):
    assert jobs.csv_load(spark, small)._jdf.queryExecution().sparkPlan().toString().count("MapInPandas") == 1
