"""Numeric coercion of provider text.

Chart entries carry every number as text. Integers accept an optional sign
and ASCII digits, optionally followed by '.' and zeros ('12.0'); anything else
- a comma, a dash, a non-zero fraction, an out-of-range value - becomes NULL
rather than a rounded or truncated guess. Decimals round half up to the
column scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.dates import trim_ws_sql

_INT_TEXT = "^[+-]?[0-9]+([.]0*)?$"
_DEC_TEXT = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_WHOLE_TEXT = "^[+-]?[0-9]+$"


def integer_text_sql(c: str, sql_type: str = "int") -> str:
    t = trim_ws_sql(c)
    return (
        f"CASE WHEN {t} RLIKE '{_INT_TEXT}' "
        f"THEN try_cast(regexp_extract({t}, '^[+-]?[0-9]+', 0) AS {sql_type}) END"
    )


def decimal_text_sql(c: str, sql_type: str = "decimal(18,2)") -> str:
    t = trim_ws_sql(c)
    return f"CASE WHEN {t} RLIKE '{_DEC_TEXT}' THEN try_cast({t} AS {sql_type}) END"


def whole_int_sql(c: str, sql_type: str = "int") -> str:
    """Sign and digits only (no fraction at all), within range; else NULL."""
    t = trim_ws_sql(c)
    return f"CASE WHEN {t} RLIKE '{_WHOLE_TEXT}' THEN try_cast({t} AS {sql_type}) END"


def integer_text(c: str, sql_type: str = "int") -> Column:
    return F.expr(integer_text_sql(c, sql_type))


def decimal_text(c: str, sql_type: str = "decimal(18,2)") -> Column:
    return F.expr(decimal_text_sql(c, sql_type))


def whole_int(c: str, sql_type: str = "int") -> Column:
    return F.expr(whole_int_sql(c, sql_type))
