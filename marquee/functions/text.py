"""Text helpers: quoting, empty-to-NULL and byte-width truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """Quote a column name for use inside a SQL template."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null_sql(c: str) -> str:
    return f"nullif({c}, '')"


def empty_to_null(c: str) -> Column:
    """'' becomes NULL; any other text, spaces included, is kept."""
    return F.expr(empty_to_null_sql(c))


def truncate_utf8_sql(c: str, width: int) -> str:
    # A cut at ``width`` bytes can split at most one character of up to four
    # bytes, so the longest valid prefix ends within the last three bytes.
    cuts = ", ".join(
        f"try_validate_utf8(cast(substring(cast({c} AS binary), 1, {w}) AS string))"
        for w in range(width, max(width - 3, 0) - 1, -1)
        if w > 0
    )
    return f"CASE WHEN {c} IS NULL OR octet_length({c}) <= {width} THEN {c} ELSE coalesce({cuts}, '') END"


def truncate_utf8(c: str, width: int) -> Column:
    """Cut text to its longest whole-character prefix of at most ``width`` UTF-8 bytes."""
    return F.expr(truncate_utf8_sql(c, width))
