"""Helpers to compare a Spark result with a DuckDB statement of it, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

import duckdb

TABLES = [
    "daily_boxoffice",
    "weekly_boxoffice",
    "movie_details",
    "chart_responses",
    "detail_responses",
    "landed_csv",
    "run_log",
]


def normalize(value):
    """A hashable, type-insensitive form: dates as ISO text, numbers as Decimal, nested as JSON."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return decimal.Decimal(value).normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, float):
        return decimal.Decimal(repr(value)).normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return json.dumps([_plain(v) for v in value], ensure_ascii=False, sort_keys=True)
    if isinstance(value, dict):
        return json.dumps({k: _plain(v) for k, v in value.items()}, ensure_ascii=False, sort_keys=True)
    if hasattr(value, "asDict"):
        return json.dumps(_plain(value), ensure_ascii=False, sort_keys=True)
    return value


def _plain(value):
    if hasattr(value, "asDict"):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if isinstance(value, (dt.date, decimal.Decimal)):
        return str(value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, base_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark ({sum((left - right).values())}): {only_left}\nonly in DuckDB ({sum((right - left).values())}): {only_right}"
