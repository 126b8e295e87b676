"""The current chart and its change feed, against a replay in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marquee.plans import current_chart, jobs
from marquee.plans.models import DAILY_TIEBREAK
from marquee.sources.tables import as_date_column
from tests import brute

VALUES = DAILY_TIEBREAK[:-1]


def order(row):
    return [(row[c] is not None, row[c].encode() if isinstance(row[c], str) else row[c]) for c in ("day", *VALUES)]


def replayed(rows):
    """Changes and final rows when every load date is delivered in order."""
    deliveries = defaultdict(list)
    for r in rows:
        deliveries[brute.load_date(r["load_dt"])].append(r | {"day": brute.load_date(r["load_dt"])})
    current, changes = {}, Counter()
    for day in sorted(deliveries, key=lambda d: (d is not None, d)):
        before = dict(current)
        for r in deliveries[day]:
            key = r["showRange"], r["movieCd"]
            current[key] = max(r, current.get(key, r), key=order)
        for key in {(r["showRange"], r["movieCd"]) for r in deliveries[day]}:
            old, new = before.get(key), current[key]
            changed = tuple(c for c in VALUES if old and old[c] != new[c])
            if old is None or changed:
                amounts = [x and x[c] for c in ("salesAmt", "audiCnt") for x in (old, new)]
                changes[day, *key, "corrected" if old else "new", changed, *amounts] += 1
    return changes, current


def test_feed_matches_a_replay(spark, odd):
    changes, _ = replayed(brute.rows(odd, "daily_boxoffice"))
    found = Counter((*r[:4], tuple(r[4]), *r[5:]) for r in jobs.daily_change_feed(spark, odd).collect())
    assert found == changes
    assert {c for _, _, _, c, *_ in changes} == {"new", "corrected"}


def test_chart_is_the_same_in_any_order_and_twice(spark, lake, odd):
    rows = as_date_column(spark.read.parquet(f"{odd}/daily_boxoffice.parquet"))
    rows = rows.where("showRange < '20160301' OR showRange IS NULL").cache()
    expected = Counter(map(tuple, jobs.latest_per_key(spark, odd).where("showRange < '20160301' OR showRange IS NULL").drop("load_dt").collect()))
    chart = current_chart.open_chart(lake)
    late = rows.where("load_dt >= '2016-02-01'")
    current_chart.apply_deliveries(lake, chart, late)
    current_chart.apply_deliveries(lake, chart, rows.where("load_dt < '2016-02-01' OR load_dt IS NULL"))
    assert current_chart.apply_deliveries(lake, chart, late).count() == 0
    assert Counter(map(tuple, lake.read(chart.qualified).select(*rows.drop("load_dt").columns).collect())) == expected


def test_deliveries_write_only_the_days_they_name(spark, lake, odd):
    rows = as_date_column(spark.read.parquet(f"{odd}/daily_boxoffice.parquet")).where("showRange < '20160201'").cache()
    chart = current_chart.open_chart(lake)
    current_chart.apply_deliveries(lake, chart, rows)
    before = chart.partitions()
    correction = lake.read(chart.qualified).where("movieCd <> ''").orderBy("showRange", "movieCd").limit(1).drop("chart_dt")
    correction = correction.withColumns({"load_dt": F.lit("2030-01-01").cast("date"), "salesAmt": F.lit(5).cast("bigint")})
    change = current_chart.apply_deliveries(lake, chart, correction).first()
    assert (change.change, change.changed_columns, change.sales_amt_after) == ("corrected", ["salesAmt"], 5)
    after = chart.partitions()
    assert len([d for d in after if after[d] != before[d]]) == 1 and after.keys() == before.keys()
