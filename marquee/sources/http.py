"""Live requests to the chart and detail API, run on executors.

Requests are rows of a DataFrame; the URL of each is a template filled from
the row's columns. ``repartition(concurrency)`` bounds how many requests are
in flight at once (one per task), every request has a timeout, and a failed
request becomes a row with an error instead of failing the job. The API key
is passed to the tasks in the closure and filled into the URL on the
executor; it never appears in a row or a log line.

Fetching is a side effect, so callers write the result to a table once
(:func:`fetch_to_table`) before splitting accepted from rejected rows; a
retried task or a second action then never repeats the requests.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from marquee.session import ship_by_value

KEY_CONF = "spark.marquee.provider.key"
FETCH_SCHEMA = "status int, body string, error string, elapsed_ms int, fetched_at timestamp"
DEFAULT_TIMEOUT_S = 20.0


def provider_key(spark: SparkSession) -> str:
    """The API key from the session configuration ('' when unset)."""
    return spark.conf.get(KEY_CONF, "")


def _request(url: str, timeout_s: float) -> tuple[int | None, str | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return exc.code, body, f"http status {exc.code}"
    except (http.client.HTTPException, OSError, ValueError) as exc:
        # Only the kinds of the errors are named: their messages can hold the URL, and with it the key.
        kinds = [type(e).__name__ for e in (exc, getattr(exc, "reason", None)) if isinstance(e, Exception)]
        return None, None, f"request failed: {': '.join(kinds)}"


def _filled(template: str, values: dict) -> str:
    """The template's URL with all values quoted."""
    return template.format(**{name: urllib.parse.quote(str(value), safe="") for name, value in values.items()})


def _fetcher(template: str, key: str, timeout_s: float, columns: list[str]):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf[columns].itertuples(index=False):
                fields = dict(zip(columns, row))
                start = time.perf_counter()
                status, body, error = _request(_filled(template, {"key": key, **fields}), timeout_s)
                elapsed = int((time.perf_counter() - start) * 1000)
                out.append((*row, status, body, error, elapsed, pd.Timestamp.now(tz="UTC")))
            if out:
                yield pd.DataFrame(out, columns=[*columns, "status", "body", "error", "elapsed_ms", "fetched_at"])

    return fetch


def fetch(requests: DataFrame, url_template: str, concurrency: int = 4, timeout_s: float = DEFAULT_TIMEOUT_S,
          key: str | None = None) -> DataFrame:
    """One row per request row: its columns plus status, body, error, elapsed_ms, fetched_at.

    ``url_template`` uses ``{column}`` placeholders for request columns and
    ``{key}`` for the API key (default: the session's ``spark.marquee.provider.key``).
    """
    spark = requests.sparkSession
    key = provider_key(spark) if key is None else key
    columns = requests.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields) + ", " + FETCH_SCHEMA
    ship_by_value(__name__)
    return requests.repartition(concurrency).mapInPandas(_fetcher(url_template, key, timeout_s, columns), schema)


def fetch_to_table(requests: DataFrame, url_template: str, path: str, concurrency: int = 4,
                   timeout_s: float = DEFAULT_TIMEOUT_S, key: str | None = None) -> DataFrame:
    """Fetch once and store the responses at ``path``; return the stored responses."""
    fetched = fetch(requests, url_template, concurrency, timeout_s, key)
    fetched.write.mode("errorifexists").parquet(path)
    return requests.sparkSession.read.parquet(path)
