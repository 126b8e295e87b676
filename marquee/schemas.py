"""Declared schemas and column lists.

Nothing is ever inferred: every reader and writer in the library takes one of
these schemas, so a drifting payload cannot silently change a table.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DEC = T.DecimalType(18, 2)
DATE = T.DateType()

# The 18 fields of one chart entry, in raw-table load order, with the type each
# takes once coerced. Weekly charts widen the two audience counts to bigint.
ENTRY_FIELDS: list[tuple[str, T.DataType]] = [
    ("rnum", INT),
    ("rank", INT),
    ("rankInten", INT),
    ("rankOldAndNew", STR),
    ("movieCd", STR),
    ("movieNm", STR),
    ("openDt", STR),
    ("salesAmt", LONG),
    ("salesShare", DEC),
    ("salesInten", LONG),
    ("salesChange", DEC),
    ("salesAcc", LONG),
    ("audiCnt", INT),
    ("audiInten", INT),
    ("audiChange", DEC),
    ("audiAcc", LONG),
    ("scrnCnt", INT),
    ("showCnt", INT),
]
ENTRY_NAMES = [n for n, _ in ENTRY_FIELDS]
WEEKLY_WIDENED = {"audiCnt": LONG, "audiInten": LONG}


def entry_fields(chart: str) -> list[tuple[str, T.DataType]]:
    """Entry fields with their coerced types for ``chart`` ('daily' or 'weekly')."""
    if chart == "weekly":
        return [(n, WEEKLY_WIDENED.get(n, t)) for n, t in ENTRY_FIELDS]
    return list(ENTRY_FIELDS)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def raw_daily_fields(load_dt_type: T.DataType = DATE) -> list[tuple[str, T.DataType]]:
    return [("boxofficeType", STR), ("showRange", STR)] + entry_fields("daily") + [("load_dt", load_dt_type)]


def raw_weekly_fields(load_dt_type: T.DataType = DATE) -> list[tuple[str, T.DataType]]:
    return (
        [("boxofficeType", STR), ("showRange", STR), ("yearWeekTime", STR)]
        + entry_fields("weekly")
        + [("startRange", STR), ("endRange", STR), ("load_dt", load_dt_type)]
    )


# Raw chart tables as stored by this library: load_dt is a date and the
# partition column. The delivered tables carry load_dt as text instead.
RAW_DAILY = _struct(raw_daily_fields())
RAW_WEEKLY = _struct(raw_weekly_fields())
RAW_DAILY_TEXT_DATE = _struct(raw_daily_fields(STR))
RAW_WEEKLY_TEXT_DATE = _struct(raw_weekly_fields(STR))

NATIONS = T.ArrayType(T.StructType([T.StructField("nationNm", STR, True)]), True)
GENRES = T.ArrayType(T.StructType([T.StructField("genreNm", STR, True)]), True)
PEOPLE = T.ArrayType(STR, True)

RAW_DETAIL = _struct(
    [
        ("movieCd", STR),
        ("movieNm", STR),
        ("movieNmEn", STR),
        ("movieNmOg", STR),
        ("showTm", STR),
        ("prdtYear", STR),
        ("openDt", STR),
        ("prdtStatNm", STR),
        ("typeNm", STR),
        ("nations", NATIONS),
        ("genres", GENRES),
        ("directors", PEOPLE),
        ("actors", PEOPLE),
    ]
)
DETAIL_SCALARS = ["movieCd", "movieNm", "movieNmEn", "movieNmOg", "showTm", "prdtYear", "openDt", "prdtStatNm", "typeNm"]

# Column widths of the raw detail table, in UTF-8 bytes. Longer text is cut to
# the longest whole-character prefix that fits.
DETAIL_WIDTHS = {
    "movieCd": 20,
    "movieNm": 256,
    "movieNmEn": 256,
    "movieNmOg": 256,
    "showTm": 10,
    "prdtYear": 4,
    "openDt": 8,
    "prdtStatNm": 50,
    "typeNm": 50,
}

# Stored API responses and landed files, as delivered.
CHART_RESPONSES = _struct(
    [
        ("response_id", LONG),
        ("chart", STR),
        ("week_mode", INT),
        ("target_dt", STR),
        ("fetched_at", T.TimestampType()),
        ("status", INT),
        ("body", STR),
    ]
)
DETAIL_RESPONSES = _struct(
    [
        ("response_id", LONG),
        ("movie_cd", STR),
        ("fetched_at", T.TimestampType()),
        ("status", INT),
        ("elapsed_ms", INT),
        ("body", STR),
    ]
)
LANDED_FILES = _struct(
    [
        ("file_id", LONG),
        ("object_key", STR),
        ("load_dt", STR),
        ("written_at", T.TimestampType()),
        ("content", STR),
    ]
)
RUN_LOG = _struct(
    [
        ("run_id", LONG),
        ("job", STR),
        ("logical_ts", T.TimestampType()),
        ("interval_end_ts", T.TimestampType()),
        ("manual", T.BooleanType()),
        ("state", STR),
    ]
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``a STRING, b INT``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
