"""Expected results in DuckDB SQL for the jobs whose result SQL can state.

Each constant is an independent statement of what a job returns, written
against the delivered tables registered as views under their own names
(``daily_boxoffice``, ``weekly_boxoffice``, ``movie_details``, ...). The test
suite runs them in DuckDB and compares with the Spark jobs.

Notes on the dialect: dates are parsed only after a full-text pattern check,
since DuckDB's strptime is more lenient than Spark's patterns; white space is
trimmed with a regular expression because ``trim`` removes spaces only.
"""

from __future__ import annotations


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"


def _date(c: str, pattern: str, fmt: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{pattern}') THEN try_strptime({c}, '{fmt}')::DATE END)"


def _iso(c: str) -> str:
    return _date(_trim(c), "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")


def _compact(c: str) -> str:
    return _date(f"substr({c}, 1, 8)", "[0-9]{8}", "%Y%m%d")


def _load_date(c: str) -> str:
    return f"coalesce({_date(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}', '%Y-%m-%d')}, {_date(c, '[0-9]{8}', '%Y%m%d')})"


def _whole_int(c: str) -> str:
    t = _trim(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


_DAILY_COLS = [
    "boxofficeType", "showRange", "rnum", "rank", "rankInten", "rankOldAndNew", "movieCd", "movieNm", "openDt",
    "salesAmt", "salesShare", "salesInten", "salesChange", "salesAcc", "audiCnt", "audiInten", "audiChange",
    "audiAcc", "scrnCnt", "showCnt", "load_dt",
]
_WEEKLY_COLS = _DAILY_COLS[:2] + ["yearWeekTime"] + _DAILY_COLS[2:-1] + ["startRange", "endRange", "load_dt"]
_METRICS = [
    ("salesAmt", "sales_amt"), ("salesShare", "sales_share"), ("salesInten", "sales_inten"),
    ("salesChange", "sales_change"), ("salesAcc", "sales_acc"), ("audiCnt", "audi_cnt"),
    ("audiInten", "audi_inten"), ("audiChange", "audi_change"), ("audiAcc", "audi_acc"),
    ("scrnCnt", "scrn_cnt"), ("showCnt", "show_cnt"),
]
_M = ", ".join(f'"{a}" AS {b}' for a, b in _METRICS)
_MS = ", ".join(b for _, b in _METRICS)
_RANKS = 'rank, "rankInten" AS rank_inten, "rankOldAndNew" AS rank_old_and_new'


def _order(cols: list[str]) -> str:
    return ", ".join([f"{_load_date('load_dt')} DESC NULLS LAST"] + [f'"{c}" DESC NULLS LAST' for c in cols])


# The latest delivery of every raw daily chart entry, unchanged.
LATEST_DAILY_DELIVERY = f"""
SELECT {", ".join(f'"{c}"' for c in _DAILY_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY "showRange", "movieCd" ORDER BY {_order(_DAILY_COLS)}) AS rn
  FROM daily_boxoffice) WHERE rn = 1
"""

# Latest daily snapshot per (showRange, movieCd), renamed and typed.
STAGED_DAILY_CHART = f"""
SELECT "showRange" AS show_range, {_compact('"showRange"')} AS dt, rnum, {_RANKS},
       "movieCd" AS movie_cd, "movieNm" AS movie_nm, {_iso('"openDt"')} AS open_dt, {_M},
       {_load_date('load_dt')} AS load_dt
FROM (SELECT *, row_number() OVER (PARTITION BY "showRange", "movieCd" ORDER BY {_order(_DAILY_COLS)}) AS rn
      FROM daily_boxoffice) WHERE rn = 1
"""

# Latest weekly snapshot per (yearWeekTime, movieCd), renamed and typed with week bounds.
STAGED_WEEKLY_CHART = f"""
SELECT "showRange" AS show_range, "yearWeekTime" AS year_week_time, rnum, {_RANKS},
       "movieCd" AS movie_cd, "movieNm" AS movie_nm, {_iso('"openDt"')} AS open_dt, {_M},
       {_iso('"startRange"')} AS start_range, {_iso('"endRange"')} AS end_range,
       {_load_date('load_dt')} AS load_dt
FROM (SELECT *, row_number() OVER (PARTITION BY "yearWeekTime", "movieCd" ORDER BY {_order(_WEEKLY_COLS)}) AS rn
      FROM weekly_boxoffice) WHERE rn = 1
"""

# Distinct typed movie details with representative nation and genre.
STAGED_MOVIE_INFO = f"""
SELECT "movieCd" AS movie_cd, "movieNm" AS movie_nm, "movieNmEn" AS movie_nm_en, "movieNmOg" AS movie_nm_og,
       {_whole_int('"prdtYear"')} AS prdt_year, {_whole_int('"showTm"')} AS show_tm,
       {_compact('"openDt"')} AS open_dt, "prdtStatNm" AS prdt_stat_nm, "typeNm" AS type_nm,
       nations, genres, directors, actors,
       CASE WHEN len(nations) > 0 THEN nations[1]."nationNm" END AS nation_nm,
       CASE WHEN len(genres) > 0 THEN genres[1]."genreNm" END AS genre_nm
FROM (SELECT DISTINCT * FROM movie_details)
"""

MOVIE_DIMENSION = f"""
SELECT movie_cd, movie_nm, movie_nm_en, prdt_year, show_tm, open_dt, prdt_stat_nm, type_nm, genre_nm, nation_nm
FROM ({STAGED_MOVIE_INFO})
"""

DAILY_MOVIE_FACT = f"""
SELECT s.dt, s.movie_cd, coalesce(s.movie_nm, d.movie_nm) AS movie_nm, s.rank, s.rank_inten, s.rank_old_and_new,
       {", ".join("s." + b for _, b in _METRICS)}, d.genre_nm, d.nation_nm
FROM ({STAGED_DAILY_CHART}) s LEFT JOIN ({MOVIE_DIMENSION}) d ON s.movie_cd = d.movie_cd
"""

WEEKLY_MOVIE_FACT = f"""
SELECT s.year_week_time, s.movie_cd, coalesce(s.movie_nm, d.movie_nm) AS movie_nm,
       s.start_range AS week_start_dt, s.end_range AS week_end_dt,
       CAST(s.start_range + INTERVAL 3 DAY AS DATE) AS week_center_dt,
       s.rank, s.rank_inten, s.rank_old_and_new,
       {", ".join("s." + b for _, b in _METRICS)}, d.genre_nm, d.nation_nm
FROM ({STAGED_WEEKLY_CHART}) s LEFT JOIN ({MOVIE_DIMENSION}) d ON s.movie_cd = d.movie_cd
"""

CHARTED_MOVIES_WITHOUT_DETAILS = f"""
SELECT movie_cd, count(*) AS staged_rows, min(dt) AS first_dt, max(dt) AS last_dt, CAST(sum(sales_amt) AS BIGINT) AS sales_amt
FROM ({STAGED_DAILY_CHART})
WHERE movie_cd IS NOT NULL AND movie_cd <> ''
  AND movie_cd NOT IN (SELECT "movieCd" FROM movie_details WHERE "movieCd" IS NOT NULL)
GROUP BY movie_cd
"""

FACT_GRAIN_BREAKS = f"""
SELECT dt, movie_cd, count(*) AS fact_rows, count(DISTINCT genre_nm) AS genres
FROM ({DAILY_MOVIE_FACT}) GROUP BY dt, movie_cd HAVING count(*) > 1
"""

RAW_DAILY_VERSIONS = f"""
SELECT "showRange" AS show_range, "movieCd" AS movie_cd, count(*) AS raw_rows,
       count(DISTINCT {_load_date('load_dt')}) AS versions,
       min({_load_date('load_dt')}) AS first_load_dt, max({_load_date('load_dt')}) AS last_load_dt,
       count(DISTINCT "salesAmt") AS sales_values
FROM daily_boxoffice GROUP BY "showRange", "movieCd"
HAVING count(DISTINCT {_load_date('load_dt')}) > 1
"""

DAILY_FACT_RECONCILIATION = f"""
WITH s AS (SELECT dt, count(*) AS n, CAST(sum(sales_amt) AS BIGINT) AS v FROM ({STAGED_DAILY_CHART}) GROUP BY dt),
     f AS (SELECT dt, count(*) AS n, CAST(sum(sales_amt) AS BIGINT) AS v FROM ({DAILY_MOVIE_FACT}) GROUP BY dt)
SELECT s.dt, s.n AS staged_rows, s.v AS staged_sales, coalesce(f.n, 0) AS fact_rows, f.v AS fact_sales,
       (s.n = coalesce(f.n, 0) AND s.v IS NOT DISTINCT FROM f.v) AS matches
FROM s LEFT JOIN f ON s.dt IS NOT DISTINCT FROM f.dt
"""

ISO_WEEK_KEY_CHECK = f"""
SELECT start_dt, year_week_time, strftime(start_dt, '%G%V') AS derived,
       coalesce(year_week_time = strftime(start_dt, '%G%V'), false) AS agrees
FROM (SELECT DISTINCT {_iso('"startRange"')} AS start_dt, "yearWeekTime" AS year_week_time FROM weekly_boxoffice)
WHERE start_dt IS NOT NULL
"""

ISO_DATE_TEXTS = f"""
SELECT value, {_iso('value')} AS parsed FROM (
  SELECT "openDt" AS value FROM weekly_boxoffice UNION SELECT "startRange" FROM weekly_boxoffice
  UNION SELECT "endRange" FROM weekly_boxoffice) WHERE value IS NOT NULL
"""

DETAIL_INTEGER_TEXTS = f"""
SELECT value, {_whole_int('value')} AS as_int FROM (
  SELECT "showTm" AS value FROM movie_details UNION SELECT "prdtYear" FROM movie_details) WHERE value IS NOT NULL
"""

WEEK_CENTERS = f"""
SELECT DISTINCT {_iso('"startRange"')} AS start_range, CAST({_iso('"startRange"')} + INTERVAL 3 DAY AS DATE) AS week_center_dt
FROM weekly_boxoffice WHERE {_iso('"startRange"')} IS NOT NULL
"""

WEEK_RANGE_BOUNDS = f"""
SELECT show_range,
       {_date(_trim("split_part(show_range, '~', 1)"), "[0-9]{8}", "%Y%m%d")} AS start_dt,
       CASE WHEN strpos(show_range, '~') > 0 THEN
         {_date(_trim("substr(show_range, strpos(show_range, '~') + 1)"), "[0-9]{8}", "%Y%m%d")} END AS end_dt
FROM (SELECT DISTINCT "showRange" AS show_range FROM weekly_boxoffice WHERE "showRange" IS NOT NULL)
"""

OPENING_DATE_TEXTS = f"""
SELECT open_dt_raw, coalesce(
  {_date(_trim('open_dt_raw'), "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")},
  {_date(_trim('open_dt_raw'), "[0-9]{8}", "%Y%m%d")},
  {_date(_trim('open_dt_raw'), "[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d")},
  {_date(_trim('open_dt_raw'), "[0-9]{4}[.][0-9]{2}[.][0-9]{2}", "%Y.%m.%d")}) AS open_dt
FROM (SELECT DISTINCT "openDt" AS open_dt_raw FROM daily_boxoffice WHERE "openDt" IS NOT NULL)
"""

CHART_DAYS = f"""
SELECT show_range, {_compact('show_range')} AS dt
FROM (SELECT DISTINCT "showRange" AS show_range FROM daily_boxoffice WHERE "showRange" IS NOT NULL)
"""

STORED_CHARTED_MOVIES = """
SELECT DISTINCT "movieCd" AS movie_cd FROM daily_boxoffice
WHERE "movieCd" IS NOT NULL AND "movieCd" <> ''
  AND "movieCd" IN (SELECT "movieCd" FROM movie_details)
"""

DISTINCT_DETAIL_ROWS = "SELECT DISTINCT * FROM movie_details"

FACT_WATERMARKS = f"""
SELECT (SELECT max(dt) FROM ({DAILY_MOVIE_FACT})) AS max_dt,
       (SELECT max(year_week_time) FROM ({WEEKLY_MOVIE_FACT})) AS max_year_week_time
"""

DAILY_ROWS_AFTER_CLEARING = f"""
SELECT {", ".join(f'"{c}"' for c in _DAILY_COLS[:-1])}, {_load_date('load_dt')} AS load_dt
FROM daily_boxoffice
WHERE {_load_date('load_dt')} IS NULL OR {_load_date('load_dt')} NOT BETWEEN DATE '2020-02-01' AND DATE '2020-02-29'
"""

DAILY_FACT_AFTER_INCREMENT = f"SELECT * FROM ({DAILY_MOVIE_FACT}) WHERE dt IS NOT NULL"

WEEKLY_FACT_AFTER_INCREMENT = f"SELECT * FROM ({WEEKLY_MOVIE_FACT}) WHERE year_week_time IS NOT NULL"

REQUESTED_DATES = """
SELECT run_id, job,
  CASE WHEN job IN ('daily_chart_extract', 'daily_chart_load', 'weekly_chart_extract_load')
         THEN strftime(timezone('Asia/Seoul', coalesce(interval_end_ts, logical_ts)), '%Y%m%d')
       WHEN job = 'detail_enrichment'
         THEN strftime(CAST(timezone('UTC', coalesce(interval_end_ts, logical_ts)) AS DATE) - INTERVAL 1 DAY, '%Y%m%d')
  END AS target_dt
FROM run_log
"""

MOVIE_JSON_ARRAYS = """
SELECT "movieCd" AS movie_cd, CAST(to_json(nations) AS VARCHAR) AS nations_json, CAST(to_json(genres) AS VARCHAR) AS genres_json
FROM movie_details
"""

MOVIE_RUNS = f"""
SELECT movie_cd, count(DISTINCT dt) AS days_on_chart, min(dt) AS first_dt, max(dt) AS last_dt, min(rank) AS best_rank,
       max(sales_amt) AS peak_sales_amt, CAST(sum(sales_amt) AS BIGINT) AS total_sales_amt,
       arg_max_null(sales_acc, (dt, sales_acc IS NOT NULL, sales_acc)) AS last_sales_acc
FROM ({STAGED_DAILY_CHART})
WHERE movie_cd IS NOT NULL AND movie_cd <> '' AND dt IS NOT NULL
GROUP BY movie_cd
"""

GENRE_DAY_TOTALS = f"""
SELECT dt, genre_nm, count(DISTINCT movie_cd) AS movies, CAST(sum(sales_amt) AS BIGINT) AS sales_amt,
       CAST(sum(audi_cnt) AS BIGINT) AS audi_cnt
FROM ({STAGED_DAILY_CHART})
LEFT JOIN (SELECT movie_cd, min(genre_nm) AS genre_nm FROM ({MOVIE_DIMENSION}) GROUP BY movie_cd) USING (movie_cd)
WHERE dt IS NOT NULL GROUP BY dt, genre_nm
"""

WEEKLY_DAILY_SALES_AGREEMENT = f"""
WITH d AS (SELECT strftime(dt, '%G%V') AS year_week_time, movie_cd, count(*) AS daily_rows,
                  CAST(sum(sales_amt) AS BIGINT) AS daily_sales_amt
           FROM ({STAGED_DAILY_CHART}) WHERE dt IS NOT NULL AND movie_cd IS NOT NULL GROUP BY 1, 2),
     w AS (SELECT year_week_time, movie_cd, CAST(sum(sales_amt) AS BIGINT) AS weekly_sales_amt
           FROM ({STAGED_WEEKLY_CHART}) WHERE year_week_time IS NOT NULL AND movie_cd IS NOT NULL GROUP BY 1, 2)
SELECT w.year_week_time, w.movie_cd, w.weekly_sales_amt, coalesce(d.daily_rows, 0) AS daily_rows, d.daily_sales_amt,
       coalesce(w.weekly_sales_amt = d.daily_sales_amt, false) AS matches
FROM w LEFT JOIN d ON w.year_week_time = d.year_week_time AND w.movie_cd = d.movie_cd
"""

_TEXT = {"boxofficeType", "showRange", "rankOldAndNew", "movieCd", "movieNm", "openDt"}

DAILY_ROWS_AS_LANDED = f"""
SELECT {", ".join((f'nullif("{c}", \'\')' if c in _TEXT else f'"{c}"') + f' AS "{c}"' for c in _DAILY_COLS[:-1])},
       {_load_date('load_dt')} AS load_dt
FROM daily_boxoffice
"""

DETAIL_ROWS = "SELECT * FROM movie_details"

RAW_TABLE_COUNTS = """
SELECT 'daily_boxoffice' AS table_name, count(*) AS row_count, 21 AS column_count FROM daily_boxoffice
UNION ALL SELECT 'weekly_boxoffice', count(*), 24 FROM weekly_boxoffice
UNION ALL SELECT 'movie_details', count(*), 13 FROM movie_details
"""

STAGING_VIEW_COUNTS = f"""
SELECT 'stg_daily_boxoffice' AS view_name, count(*) AS row_count FROM ({STAGED_DAILY_CHART})
UNION ALL SELECT 'stg_weekly_boxoffice', count(*) FROM ({STAGED_WEEKLY_CHART})
UNION ALL SELECT 'stg_movie_info', count(*) FROM ({STAGED_MOVIE_INFO})
"""

MART_TABLE_COUNTS = f"""
SELECT 'dim_movie' AS table_name, count(*) AS row_count FROM ({MOVIE_DIMENSION})
UNION ALL SELECT 'fact_daily_movie_stats', count(*) FROM ({DAILY_MOVIE_FACT})
UNION ALL SELECT 'fact_weekly_movie_stats', count(*) FROM ({WEEKLY_MOVIE_FACT})
"""

# DuckDB refuses response bodies cut in the middle of a UTF-8 character, so
# this statement only serves tables without such bodies.
_DAILY_LIST = "json_extract(body, '$.boxOfficeResult.dailyBoxOfficeList')"

DAYS_WITHOUT_USABLE_CHART = f"""
WITH per_day AS (
  SELECT target_dt, count(*) AS attempts,
         arg_max_null(status, (fetched_at, response_id)) AS last_status,
         bool_or(status = 200 AND json_valid(body) AND json_type({_DAILY_LIST}) = 'ARRAY'
                 AND json_array_length({_DAILY_LIST}) > 0) AS usable
  FROM chart_responses WHERE chart = 'daily' GROUP BY target_dt),
calendar AS (
  SELECT CAST(range AS DATE) AS missing_dt FROM range(DATE '2016-01-01', DATE '2026-01-01', INTERVAL 1 DAY))
SELECT c.missing_dt, coalesce(p.attempts, 0) AS attempts, p.last_status
FROM calendar c LEFT JOIN per_day p ON strftime(c.missing_dt, '%Y%m%d') = p.target_dt
WHERE p.usable IS NULL OR NOT p.usable
"""
