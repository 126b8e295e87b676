"""A Spark data source over the chart API: one row per requested date.

``spark.read.format("boxoffice_charts")`` requests the daily (or weekly, per
week mode) chart for every date in ``start``..``end``. Dates are grouped into
input partitions of ``dates_per_partition``, so the number of partitions
bounds how many requests run at once, and each request has a timeout. An
error status or a failed request is a row with ``error`` set, never a failed
job. A filter on ``target_dt`` limits the dates that are requested.

``spark.readStream.format("boxoffice_charts")`` requests every date from ``start``
on once it is over (``end`` is optional). A restarted stream goes on after the last
date that it requested.

The API token is an option (``api_token``) that is filled into the URL
on the executor and never appears in a row.

Options: start, end (yyyyMMdd), chart ('daily' or 'weekly'), week_mode
(default 0), url_template (placeholders {target_dt}, {week_mode}, {key}),
api_token, dates_per_partition (default 31), timeout_s (default 20).
"""

from __future__ import annotations

import datetime as _dt
import operator
import time
from collections.abc import Iterable, Iterator
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
    StringStartsWith,
)

from marquee.session import ship_by_value
from marquee.sources.http import DEFAULT_TIMEOUT_S, _request

SCHEMA = (
    "target_dt string, week_mode int, status int, body string, error string, elapsed_ms int, fetched_at timestamp"
)


#: Where a chart's day begins and ends.
CHART_ZONE = "Asia/Seoul"


class DatesPartition(InputPartition):
    def __init__(self, dates: list[str]):
        super().__init__(dates)
        self.dates = dates


class ChartRequests:
    """What the options say about requests, shared by the batch and the streaming reader."""

    def __init__(self, options: dict[str, str]):
        self.start = _date(options["start"])
        self.chart = options.get("chart", "daily")
        self.week_mode = int(options.get("week_mode", "0")) if self.chart == "weekly" else None
        self.template = options["url_template"]
        self.token = options.get("api_token", "")
        self.per_partition = int(options.get("dates_per_partition", "31"))
        self.timeout_s = float(options.get("timeout_s", str(DEFAULT_TIMEOUT_S)))

    def grouped(self, dates: list[str]) -> list[InputPartition]:
        """Input partitions for these dates; without dates, one that requests nothing."""
        starts = range(0, max(1, len(dates)), self.per_partition)
        return [DatesPartition(dates[i : i + self.per_partition]) for i in starts]

    def read(self, partition: DatesPartition) -> Iterator[tuple]:
        for target_dt in partition.dates:
            url = self.template.format(target_dt=target_dt, week_mode=self.week_mode, key=self.token)
            started = time.perf_counter()
            status, body, error = _request(url, self.timeout_s)
            elapsed = int((time.perf_counter() - started) * 1000)
            yield (target_dt, self.week_mode, status, body, error, elapsed, _dt.datetime.now(_dt.timezone.utc))


def _date(text: str) -> _dt.date:
    return _dt.datetime.strptime(text, "%Y%m%d").date()


def _dates(start: _dt.date, end: _dt.date) -> list[str]:
    """All dates from ``start`` to ``end``, both included, as yyyyMMdd."""
    return [(start + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((end - start).days + 1)]


#: Filters on ``target_dt`` that decide which dates are requested.
_DATE_TESTS = {
    EqualTo: operator.eq,
    GreaterThan: operator.gt,
    GreaterThanOrEqual: operator.ge,
    LessThan: operator.lt,
    LessThanOrEqual: operator.le,
    In: lambda date, wanted: date in wanted,
    StringStartsWith: str.startswith,
}


class ChartApiReader(ChartRequests, DataSourceReader):
    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.dates = _dates(self.start, _date(options["end"]))

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Drop the dates that a filter on ``target_dt`` excludes; other filters are left to Spark."""
        for f in filters:
            if type(f) in _DATE_TESTS and f.attribute == ("target_dt",):
                self.dates = [d for d in self.dates if _DATE_TESTS[type(f)](d, f.value)]
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        return self.grouped(self.dates)


class ChartApiStreamReader(ChartRequests, DataSourceStreamReader):
    """Requests each date once it is over; the stream's offset is the last date that was requested."""

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.end = _date(options["end"]) if "end" in options else None

    def initialOffset(self) -> dict:
        return {"requested": (self.start - _dt.timedelta(days=1)).strftime("%Y%m%d")}

    def latestOffset(self) -> dict:
        yesterday = _dt.datetime.now(ZoneInfo(CHART_ZONE)).date() - _dt.timedelta(days=1)
        last = max(min(self.end or yesterday, yesterday), self.start - _dt.timedelta(days=1))
        return {"requested": last.strftime("%Y%m%d")}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.grouped(_dates(_date(start["requested"]) + _dt.timedelta(days=1), _date(end["requested"])))


class ChartApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "boxoffice_charts"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ChartApiReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return ChartApiStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("boxoffice_charts")`` available in this session, and let it see filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    ship_by_value(__name__)
    ship_by_value("marquee.sources.http")
    spark.dataSource.register(ChartApiDataSource)
