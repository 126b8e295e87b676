"""The current daily chart, kept up to date delivery by delivery.

The chart holds the latest delivered row of every chart entry (``showRange`` and
``movieCd``) and is kept by chart day, so a delivery reads and writes only the days
that it names. Rows compete as in :mod:`marquee.plans.models`: by load date, then by
their other columns. The outcome doesn't depend on the order in which deliveries
arrive, nor on how often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas
from marquee.functions import compact_date_sql
from marquee.operators.latest import latest_per_key
from marquee.plans.ingest import store_rows
from marquee.plans.models import DAILY_TIEBREAK
from marquee.sources.dated import DatedTable
from marquee.sources.tables import Lake

ENTRY = ["showRange", "movieCd"]
CHART_DAY = "chart_dt"
SCHEMA = T.StructType([*schemas.RAW_DAILY.fields, T.StructField(CHART_DAY, T.DateType())])

_VALUES = [c for c in schemas.column_names(schemas.RAW_DAILY) if c != "load_dt"]
_RIVALS = [c for c in DAILY_TIEBREAK if c not in (*ENTRY, "load_dt")]


def open_chart(lake: Lake, name: str = "daily_boxoffice_current") -> DatedTable:
    """The current chart's table, created empty if absent."""
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.raw_db}")
    chart = lake.dated(lake.raw(name), CHART_DAY)
    chart.create(SCHEMA)
    return chart


def apply_deliveries(lake: Lake, chart: DatedTable, rows: DataFrame) -> DataFrame:
    """Update the chart with delivered raw rows (``load_dt`` as a date); return what each delivery changed.

    One row per delivery (load date) and entry whose current row became another
    one: load_dt, show_range, movie_cd, change (new or corrected), changed_columns,
    and sales and admissions before and after.
    """
    delivered = latest_per_key(rows, ["load_dt", *ENTRY], _RIVALS).withColumn(CHART_DAY, F.expr(compact_date_sql("`showRange`")))
    delivered = delivered.select(*SCHEMA.fieldNames())
    both = delivered.withColumn("stored", F.lit(False)).unionByName(chart.rows_of_dates(delivered).withColumn("stored", F.lit(True)))
    rivals = store_rows(lake, both, "deliveries")
    changes = store_rows(lake, _changes(rivals), "changes")
    chart.replace_dates(latest_per_key(rivals, ENTRY, ["load_dt", *_RIVALS]))
    return changes


def _changes(rivals: DataFrame) -> DataFrame:
    """The deliveries that beat the stored row of their entry, each compared with the one before."""
    entry = Window.partitionBy(*ENTRY)
    rising = entry.orderBy(*(F.col(c).asc_nulls_first() for c in ("load_dt", *_RIVALS)), "stored")
    late = F.max("stored").over(entry) & ~F.max("stored").over(rising)
    before = F.lag(F.struct(*_VALUES)).over(rising)
    compared = rivals.select("*", late.alias("late"), before.alias("before")).where("NOT stored AND NOT late")
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in _VALUES]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    return compared.withColumn("changed_columns", changed).where("before IS NULL OR size(changed_columns) > 0").select(
        "load_dt",
        F.col("showRange").alias("show_range"),
        F.col("movieCd").alias("movie_cd"),
        F.when(F.col("before").isNull(), "new").otherwise("corrected").alias("change"),
        "changed_columns",
        F.col("before.salesAmt").alias("sales_amt_before"),
        F.col("salesAmt").alias("sales_amt_after"),
        F.col("before.audiCnt").alias("audi_cnt_before"),
        F.col("audiCnt").alias("audi_cnt_after"),
    )
