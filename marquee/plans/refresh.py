"""Whole chains: load charts, append missing movie details, rebuild a fact.

Each step starts only after the one before it succeeded, so a failed load
never reaches the facts. Running a chain again over the same input changes
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans import ingest, layers
from marquee.sources.tables import Lake


def refresh_daily(lake: Lake, responses: DataFrame, detail_responses: DataFrame,
                  run_dates: Sequence[str] | None = None) -> DataFrame:
    """The daily chain over stored chart responses; returns the rebuilt daily fact.

    With ``run_dates`` (yyyyMMdd), only these dates are loaded, and details
    are only appended for movies on the charts that were loaded.
    """
    if run_dates is not None:
        responses = responses.where(F.col("target_dt").isin(list(run_dates)))
    loaded = ingest.ingest_daily_chart(lake, responses)
    charts = lake.read(loaded.table)
    if run_dates is not None:
        charts = charts.where(F.col("load_dt").isin(loaded.dates))
    ingest.ingest_new_details(lake, charts, detail_responses)
    return layers.rebuild_fact(lake, "daily")


def refresh_weekly(lake: Lake, requests: DataFrame, url_template: str, detail_responses: DataFrame,
                   week_mode: int = 0, concurrency: int = 4) -> DataFrame:
    """The live weekly chain: request the charts of ``requests`` (target_dt); returns the rebuilt weekly fact."""
    loaded = ingest.fetch_and_ingest_chart(lake, requests, url_template, "weekly", week_mode, concurrency)
    ingest.ingest_new_details(lake, lake.read(loaded.table), detail_responses)
    return layers.rebuild_fact(lake, "weekly")
