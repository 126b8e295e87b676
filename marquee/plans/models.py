"""The star schema as Spark SQL models.

Staging models rename provider columns to snake case, type them and keep the
latest delivery per chart entry; the dimension and facts join them. Each model
is one SQL text with a ``{source}`` placeholder for its input relation, so the
same definition serves a lazy DataFrame (``spark.sql(text, source=df)``) and a
persistent view over a raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import (
    compact_date_sql,
    first_field_sql,
    iso_date_sql,
    load_date_sql,
    week_center_sql,
    whole_int_sql,
)

METRICS = [
    ("salesAmt", "sales_amt"),
    ("salesShare", "sales_share"),
    ("salesInten", "sales_inten"),
    ("salesChange", "sales_change"),
    ("salesAcc", "sales_acc"),
    ("audiCnt", "audi_cnt"),
    ("audiInten", "audi_inten"),
    ("audiChange", "audi_change"),
    ("audiAcc", "audi_acc"),
    ("scrnCnt", "scrn_cnt"),
    ("showCnt", "show_cnt"),
]
RANKS = [("rank", "rank"), ("rankInten", "rank_inten"), ("rankOldAndNew", "rank_old_and_new")]
METRIC_NAMES = [s for _, s in METRICS]
RANK_NAMES = [s for _, s in RANKS]

DAILY_TIEBREAK = [
    "boxofficeType", "showRange", "rnum", "rank", "rankInten", "rankOldAndNew", "movieCd", "movieNm", "openDt",
    "salesAmt", "salesShare", "salesInten", "salesChange", "salesAcc", "audiCnt", "audiInten", "audiChange",
    "audiAcc", "scrnCnt", "showCnt", "load_dt",
]
WEEKLY_TIEBREAK = DAILY_TIEBREAK[:2] + ["yearWeekTime"] + DAILY_TIEBREAK[2:-1] + ["startRange", "endRange", "load_dt"]


def _renamed(pairs: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{a}` AS {b}" for a, b in pairs)


def _latest_order(tiebreak: list[str]) -> str:
    # Greatest load date first (unreadable dates lowest), then every other raw
    # column descending with NULLs last, so the winner never depends on order.
    cols = [f"{load_date_sql('`load_dt`')} DESC NULLS LAST"] + [f"`{c}` DESC NULLS LAST" for c in tiebreak]
    return ", ".join(cols)


# The window ranks raw rows and only the winners are renamed and typed, so the
# shuffle carries the raw columns and no date is parsed for a superseded row.
STG_DAILY_BOXOFFICE = f"""
SELECT `showRange` AS show_range,
       {compact_date_sql('`showRange`')} AS dt,
       `rnum` AS rnum,
       {_renamed(RANKS)},
       `movieCd` AS movie_cd,
       `movieNm` AS movie_nm,
       {iso_date_sql('`openDt`')} AS open_dt,
       {_renamed(METRICS)},
       {load_date_sql('`load_dt`')} AS load_dt
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY `showRange`, `movieCd` ORDER BY {_latest_order(DAILY_TIEBREAK)}) AS __rn
    FROM {{source}}
)
WHERE __rn = 1
"""

STG_WEEKLY_BOXOFFICE = f"""
SELECT `showRange` AS show_range,
       `yearWeekTime` AS year_week_time,
       `rnum` AS rnum,
       {_renamed(RANKS)},
       `movieCd` AS movie_cd,
       `movieNm` AS movie_nm,
       {iso_date_sql('`openDt`')} AS open_dt,
       {_renamed(METRICS)},
       {iso_date_sql('`startRange`')} AS start_range,
       {iso_date_sql('`endRange`')} AS end_range,
       {load_date_sql('`load_dt`')} AS load_dt
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY `yearWeekTime`, `movieCd` ORDER BY {_latest_order(WEEKLY_TIEBREAK)}) AS __rn
    FROM {{source}}
)
WHERE __rn = 1
"""

STG_MOVIE_INFO = f"""
SELECT `movieCd` AS movie_cd,
       `movieNm` AS movie_nm,
       `movieNmEn` AS movie_nm_en,
       `movieNmOg` AS movie_nm_og,
       {whole_int_sql('`prdtYear`')} AS prdt_year,
       {whole_int_sql('`showTm`')} AS show_tm,
       {compact_date_sql('`openDt`')} AS open_dt,
       `prdtStatNm` AS prdt_stat_nm,
       `typeNm` AS type_nm,
       nations, genres, directors, actors,
       {first_field_sql('nations', 'nationNm')} AS nation_nm,
       {first_field_sql('genres', 'genreNm')} AS genre_nm
FROM (
    SELECT DISTINCT `movieCd`, `movieNm`, `movieNmEn`, `movieNmOg`, `showTm`, `prdtYear`, `openDt`,
           `prdtStatNm`, `typeNm`, nations, genres, directors, actors
    FROM {{source}}
)
"""

DIM_MOVIE = """
SELECT movie_cd, movie_nm, movie_nm_en, prdt_year, show_tm, open_dt, prdt_stat_nm, type_nm, genre_nm, nation_nm
FROM {source}
"""

FACT_DAILY_MOVIE_STATS = f"""
SELECT s.dt, s.movie_cd, coalesce(s.movie_nm, d.movie_nm) AS movie_nm,
       {", ".join("s." + c for c in RANK_NAMES)},
       {", ".join("s." + c for c in METRIC_NAMES)},
       d.genre_nm, d.nation_nm
FROM {{staged}} s
LEFT JOIN {{dim}} d ON s.movie_cd = d.movie_cd
"""

FACT_WEEKLY_MOVIE_STATS = f"""
SELECT s.year_week_time, s.movie_cd, coalesce(s.movie_nm, d.movie_nm) AS movie_nm,
       s.start_range AS week_start_dt, s.end_range AS week_end_dt,
       {week_center_sql('s.start_range')} AS week_center_dt,
       {", ".join("s." + c for c in RANK_NAMES)},
       {", ".join("s." + c for c in METRIC_NAMES)},
       d.genre_nm, d.nation_nm
FROM {{staged}} s
LEFT JOIN {{dim}} d ON s.movie_cd = d.movie_cd
"""

STAGING_MODELS = {
    "stg_daily_boxoffice": (STG_DAILY_BOXOFFICE, "daily_boxoffice"),
    "stg_weekly_boxoffice": (STG_WEEKLY_BOXOFFICE, "weekly_boxoffice"),
    "stg_movie_info": (STG_MOVIE_INFO, "movie_details"),
}


def stg_daily_boxoffice(raw_daily: DataFrame) -> DataFrame:
    """Latest delivery of each (showRange, movieCd), renamed and typed; adds ``dt``."""
    return raw_daily.sparkSession.sql(STG_DAILY_BOXOFFICE, source=raw_daily)


def stg_daily_boxoffice_between(raw_daily: DataFrame, start, end) -> DataFrame:
    """Staged daily rows whose chart day lies in [start, end], filtering before deduplication.

    The day comes from showRange, a key of the latest-row window, so keeping or
    dropping raw rows by it keeps or drops whole key groups and never changes
    which delivery wins; the scan and the shuffle then touch only those days.
    """
    lo, hi = start.strftime("%Y%m%d"), end.strftime("%Y%m%d")
    raw = raw_daily.where(F.substring("showRange", 1, 8).between(lo, hi))
    return stg_daily_boxoffice(raw).where(F.col("dt").between(F.lit(start), F.lit(end)))


def stg_weekly_boxoffice(raw_weekly: DataFrame) -> DataFrame:
    """Latest delivery of each (yearWeekTime, movieCd), renamed and typed with week bounds."""
    return raw_weekly.sparkSession.sql(STG_WEEKLY_BOXOFFICE, source=raw_weekly)


def stg_movie_info(raw_details: DataFrame) -> DataFrame:
    """Distinct detail rows, typed, with the first nation and genre as representatives."""
    return raw_details.sparkSession.sql(STG_MOVIE_INFO, source=raw_details)


def dim_movie(staged_info: DataFrame) -> DataFrame:
    """One dimension row per staged detail row, without arrays or original title."""
    return staged_info.sparkSession.sql(DIM_MOVIE, source=staged_info)


def fact_daily_movie_stats(staged_daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged daily rows left-joined to the dimension; chart title first, dimension title as fallback."""
    return staged_daily.sparkSession.sql(FACT_DAILY_MOVIE_STATS, staged=staged_daily, dim=dim)


def fact_weekly_movie_stats(staged_weekly: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged weekly rows with week start, end and center, left-joined to the dimension."""
    return staged_weekly.sparkSession.sql(FACT_WEEKLY_MOVIE_STATS, staged=staged_weekly, dim=dim)


def staging_view_sql(model: str, source_table: str) -> str:
    """The SQL of a staging model over a named table, for a persistent view."""
    text, _ = STAGING_MODELS[model]
    return text.replace("{source}", source_table)
