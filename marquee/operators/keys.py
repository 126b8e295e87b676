"""Movie-code lists: chart keys, first sightings, and known/new splits.

Keys never travel to the driver. Membership tests are semi and anti joins,
and first-seen order comes from positions carried with each code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.envelope import classify_envelopes, latest_valid_responses


def extract_chart_keys(responses: DataFrame) -> DataFrame:
    """Per target_dt, the movie codes of its latest accepted daily chart, in chart order.

    Entries whose movieCd is absent, NULL or '' are skipped, as are codes seen
    earlier in the same list; ``pos`` numbers the kept codes from 1. The list
    already sits in one row, so de-duplication is an array operation with no
    shuffle.
    """
    classified = classify_envelopes(responses.where("chart = 'daily'"))
    winners = latest_valid_responses(classified, ["target_dt"])
    codes = F.expr(
        "array_distinct(filter(transform(__list, e -> try_variant_get(e, '$.movieCd', 'string')), "
        "c -> c IS NOT NULL AND c <> ''))"
    )
    return winners.select("target_dt", F.posexplode(codes).alias("pos", "movie_cd")).select(
        "target_dt", "movie_cd", (F.col("pos") + 1).cast("int").alias("pos")
    )


def dedupe_keys_first_seen(chart_keys: DataFrame) -> DataFrame:
    """Each movie code once, with the smallest target_dt it appears on and its position there.

    ``min(struct(target_dt, pos))`` is a plain aggregate, so Spark combines it
    map-side and a code on every chart costs one row per task in the shuffle.
    """
    first = chart_keys.groupBy("movie_cd").agg(F.min(F.struct("target_dt", "pos")).alias("__f"))
    return first.select("movie_cd", F.col("__f.target_dt").alias("first_dt"), F.col("__f.pos").alias("first_pos"))


def candidate_codes(chart_rows: DataFrame, column: str = "movieCd") -> DataFrame:
    """Distinct non-NULL, non-empty movie codes of a chart table, as ``movie_cd``."""
    return (
        chart_rows.select(F.col(column).alias("movie_cd"))
        .where("movie_cd IS NOT NULL AND movie_cd <> ''")
        .distinct()
    )


def charted_codes(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Each non-empty movie code of either chart table once: movie_cd, on_daily, on_weekly."""
    listed = daily.select("movieCd", F.lit(True).alias("daily")).unionAll(weekly.select("movieCd", F.lit(False)))
    return (
        listed.where("movieCd <> ''")
        .groupBy(F.col("movieCd").alias("movie_cd"))
        .agg(F.bool_or("daily").alias("on_daily"), F.bool_or(~F.col("daily")).alias("on_weekly"))
    )


def stored_codes(details: DataFrame | None, column: str = "movieCd") -> DataFrame | None:
    if details is None:
        return None
    return details.select(F.col(column).alias("movie_cd")).where("movie_cd IS NOT NULL")


def known_keys(candidates: DataFrame, details: DataFrame | None) -> DataFrame:
    """Candidates (``movie_cd``) that already have a stored detail row; exact comparison."""
    stored = stored_codes(details)
    if stored is None:
        return candidates.where(F.lit(False))
    return candidates.join(stored, "movie_cd", "left_semi")


def new_keys(candidates: DataFrame, details: DataFrame | None) -> DataFrame:
    """Candidates with no stored detail row; all of them when there is no detail table."""
    stored = stored_codes(details)
    if stored is None:
        return candidates
    return candidates.join(stored, "movie_cd", "left_anti")
