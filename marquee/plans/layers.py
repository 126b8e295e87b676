"""Publishing layers: raw tables, staging views and marts.

Staging results are persistent views in the raw database, so they read the raw
tables lazily and later loads show through without a rebuild. Marts are
rebuilt tables in the mart database; the dimension is written once and read
back for both facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans import models
from marquee.sources.tables import Lake

LAYER_SCHEMA = T.StructType([T.StructField("view_name", T.StringType()), T.StructField("row_count", T.LongType())])
MART_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
RAW_SCAN_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
    ]
)


def raw_table_counts(lake: Lake) -> DataFrame:
    """Create the typed raw tables if absent; report their rows and columns, read by name."""
    rows = []
    for qualified in lake.ensure_raw_tables():
        table = lake.read(qualified)
        rows.append(Row(table_name=qualified.split(".", 1)[1], row_count=table.count(), column_count=len(table.columns)))
    return lake.spark.createDataFrame(rows, RAW_SCAN_SCHEMA)


def refresh_staging_view(lake: Lake, view: str) -> DataFrame:
    """Create or replace one staging view over its raw table; return its rows."""
    source = lake.ensure_raw_table(models.STAGING_MODELS[view][1])
    lake.spark.sql(f"CREATE OR REPLACE VIEW {lake.raw(view)} AS {models.staging_view_sql(view, source)}")
    return lake.spark.table(lake.raw(view))


def build_staging_layer(lake: Lake) -> DataFrame:
    """Create or replace the three staging views over the raw tables; report their row counts."""
    rows = [Row(view_name=v, row_count=refresh_staging_view(lake, v).count()) for v in models.STAGING_MODELS]
    return lake.spark.createDataFrame(rows, LAYER_SCHEMA)


def rebuild_fact(lake: Lake, chart: str) -> DataFrame:
    """Refresh the staging views of one chart ('daily' or 'weekly'), then the dimension and that chart's fact.

    Returns the published fact.
    """
    lake.publish_mart("dim_movie", models.dim_movie(refresh_staging_view(lake, "stg_movie_info")))
    build = {"daily": models.fact_daily_movie_stats, "weekly": models.fact_weekly_movie_stats}[chart]
    staged = refresh_staging_view(lake, f"stg_{chart}_boxoffice")
    fact = f"fact_{chart}_movie_stats"
    lake.publish_mart(fact, build(staged, lake.published(lake.mart("dim_movie"))))
    return lake.published(lake.mart(fact))


def build_mart_layer(lake: Lake) -> DataFrame:
    """Rebuild dim_movie, then both facts from it, as tables in the mart database.

    Each table is written as a new version and swapped in only after the
    write succeeds, so a failed rebuild leaves the previous version readable.
    """
    spark = lake.spark
    for view in models.STAGING_MODELS:
        if not lake.exists(lake.raw(view)):
            build_staging_layer(lake)
            break
    counts = []
    dim_rows = models.dim_movie(spark.table(lake.raw("stg_movie_info")))
    counts.append(Row(table_name="dim_movie", row_count=lake.publish_mart("dim_movie", dim_rows)))
    dim = spark.table(lake.mart("dim_movie"))
    daily = models.fact_daily_movie_stats(spark.table(lake.raw("stg_daily_boxoffice")), dim)
    counts.append(Row(table_name="fact_daily_movie_stats", row_count=lake.publish_mart("fact_daily_movie_stats", daily)))
    weekly = models.fact_weekly_movie_stats(spark.table(lake.raw("stg_weekly_boxoffice")), dim)
    counts.append(Row(table_name="fact_weekly_movie_stats", row_count=lake.publish_mart("fact_weekly_movie_stats", weekly)))
    return spark.createDataFrame(counts, MART_SCHEMA)


def version_totals(lake: Lake, fact: str) -> DataFrame:
    """Rows, sales and admissions of every readable version of a fact that is labelled with its date."""
    totals = [
        lake.read_version(version).agg(
            F.lit(version.label).cast("date").alias("as_of"),
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("sales_amt").alias("sales_amt"),
            F.sum("audi_cnt").alias("audi_cnt"),
        )
        for version in lake.versions(lake.mart(fact))
    ]
    return reduce(DataFrame.unionByName, totals)
