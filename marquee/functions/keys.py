"""Text keys: compact dates and landing object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_text_sql(d: str) -> str:
    """A date as yyyyMMdd text, the form requests and file names use."""
    return f"date_format({d}, 'yyyyMMdd')"


def landing_key_sql(prefix: str, d: str, name: str) -> str:
    """``<prefix>/load_dt=<yyyy-MM-dd>/<name>.csv`` for a load date and a file name."""
    return f"format_string('%s/load_dt=%s/%s.csv', '{prefix}', date_format({d}, 'yyyy-MM-dd'), {name})"


def document_key_sql(prefix: str, code: str) -> str:
    """``<prefix>/<movie code>.json`` for one detail document."""
    return f"format_string('%s/%s.json', '{prefix}', {code})"


def compact_text(d: str) -> Column:
    return F.expr(compact_text_sql(d))


def landing_key(prefix: str, d: str, name: str) -> Column:
    return F.expr(landing_key_sql(prefix, d, name))


def document_key(prefix: str, code: str) -> Column:
    return F.expr(document_key_sql(prefix, code))
