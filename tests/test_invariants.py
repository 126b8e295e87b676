"""Invariants: input order and partitioning never change a result; loading twice equals loading once."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import normalize
from marquee import schemas
from marquee.plans import ingest, models
from marquee.sources.delivered import read_delivered


def _rows(df):
    return Counter(tuple(normalize(v) for v in r) for r in df.collect())


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 12))
def test_staging_ignores_row_order_and_partitioning(spark, odd, seed, parts):
    raw = read_delivered(spark, odd, "daily_boxoffice")
    baseline = _rows(models.stg_daily_boxoffice(raw))
    shuffled = raw.orderBy(F.rand(seed)).repartition(parts)
    assert _rows(models.stg_daily_boxoffice(shuffled)) == baseline


def test_facts_are_unique_on_grain_when_details_are_unique(spark, small):
    raw = read_delivered(spark, small, "daily_boxoffice")
    details = read_delivered(spark, small, "movie_details").dropDuplicates(["movieCd"])
    fact = models.fact_daily_movie_stats(models.stg_daily_boxoffice(raw), models.dim_movie(models.stg_movie_info(details)))
    assert fact.groupBy("dt", "movie_cd").count().where("count > 1").count() == 0


def test_loading_twice_equals_loading_once(spark, small, lake):
    responses = read_delivered(spark, small, "chart_responses")
    first = ingest.ingest_daily_chart(lake, responses)
    once = _rows(lake.read(first.table))
    ingest.ingest_daily_chart(lake, responses)
    assert _rows(lake.read(first.table)) == once
    assert schemas.column_names(schemas.RAW_DAILY) == lake.read(first.table).columns


def test_day_range_filter_before_deduplication_changes_nothing(spark, odd):
    import datetime as dt

    raw = read_delivered(spark, odd, "daily_boxoffice")
    start, end = dt.date(2020, 1, 1), dt.date(2020, 6, 30)
    early = models.stg_daily_boxoffice_between(raw, start, end)
    late = models.stg_daily_boxoffice(raw).where(F.col("dt").between(F.lit(start), F.lit(end)))
    assert _rows(early) == _rows(late) and sum(_rows(early).values()) > 0
