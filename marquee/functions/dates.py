"""Date parsing rules.

Every parser names its formats and returns NULL for blank, impossible or
foreign text instead of failing the job (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed as surrounding white space: space, tab, line feed,
# carriage return, form feed and vertical tab.
_WS = "' \\t\\n\\r\\u000C\\u000B'"

# Opening dates arrive in these layouts; the first that reads the whole text
# as a real calendar date wins.
OPEN_DATE_FORMATS = ["yyyy-MM-dd", "yyyyMMdd", "yyyy/MM/dd", "yyyy.MM.dd"]


def trim_ws_sql(c: str) -> str:
    return f"trim(BOTH {_WS} FROM {c})"


def load_date_sql(c: str) -> str:
    """Load dates are written as yyyy-MM-dd or yyyyMMdd; both name the same day."""
    return f"coalesce(try_to_date({c}, 'yyyy-MM-dd'), try_to_date({c}, 'yyyyMMdd'))"


def compact_date_sql(c: str) -> str:
    """The first eight characters read as yyyyMMdd (a chart range 'start~end')."""
    return f"try_to_date(substring({c}, 1, 8), 'yyyyMMdd')"


def iso_date_sql(c: str) -> str:
    """Trimmed text read as a whole yyyy-MM-dd date."""
    return f"try_to_date({trim_ws_sql(c)}, 'yyyy-MM-dd')"


def coerce_date_sql(c: str) -> str:
    """Trimmed text read in any of :data:`OPEN_DATE_FORMATS`."""
    t = trim_ws_sql(c)
    return "coalesce(" + ", ".join(f"try_to_date({t}, '{f}')" for f in OPEN_DATE_FORMATS) + ")"


def range_start_sql(c: str) -> str:
    """Start of 'start~end' range text: the part before the first '~', trimmed, as yyyyMMdd."""
    first = f"substring_index({c}, '~', 1)"
    return f"try_to_date({trim_ws_sql(first)}, 'yyyyMMdd')"


def range_end_sql(c: str) -> str:
    """End of 'start~end' range text: everything after the first '~', trimmed, as yyyyMMdd."""
    rest = f"CASE WHEN instr({c}, '~') > 0 THEN substring({c}, instr({c}, '~') + 1) END"
    return f"try_to_date({trim_ws_sql(rest)}, 'yyyyMMdd')"


def week_center_sql(d: str) -> str:
    """Representative day of a chart week: its start plus three days, as a date."""
    return f"date_add({d}, 3)"


def iso_week_key_sql(d: str) -> str:
    """ISO week-based year and two-digit ISO week, e.g. 2015-12-28 -> '201553'."""
    return (
        f"CASE WHEN {d} IS NOT NULL THEN concat(lpad(cast(extract(YEAROFWEEK FROM {d}) AS string), 4, '0'), "
        f"lpad(cast(weekofyear({d}) AS string), 2, '0')) END"
    )


def load_date(c: str) -> Column:
    return F.expr(load_date_sql(c))


def compact_date(c: str) -> Column:
    return F.expr(compact_date_sql(c))


def iso_date(c: str) -> Column:
    return F.expr(iso_date_sql(c))


def coerce_date(c: str) -> Column:
    return F.expr(coerce_date_sql(c))


def range_start(c: str) -> Column:
    return F.expr(range_start_sql(c))


def range_end(c: str) -> Column:
    return F.expr(range_end_sql(c))


def week_center(d: str) -> Column:
    return F.expr(week_center_sql(d))


def iso_week_key(d: str) -> Column:
    return F.expr(iso_week_key_sql(d))
