"""Nested values: JSON rendering, first-element access and array caps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_text_sql(c: str) -> str:
    """JSON text of a nested value with NULL fields written out, not dropped."""
    return f"to_json({c}, map('ignoreNullFields', 'false'))"


def first_field_sql(c: str, field: str) -> str:
    """``field`` of the first array element; NULL for an empty or NULL array."""
    return f"get({c}, 0).`{field}`"


def cap_array_sql(c: str, n: int) -> str:
    """The first ``n`` elements; NULL becomes an empty array."""
    return f"coalesce(slice({c}, 1, {n}), array())"


def json_text(c: str) -> Column:
    return F.expr(json_text_sql(c))


def first_field(c: str, field: str) -> Column:
    return F.expr(first_field_sql(c, field))


def cap_array(c: str, n: int) -> Column:
    return F.expr(cap_array_sql(c, n))
