"""Read the delivered Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee import schemas

DELIVERED: dict[str, StructType] = {
    "daily_boxoffice": schemas.RAW_DAILY_TEXT_DATE,
    "weekly_boxoffice": schemas.RAW_WEEKLY_TEXT_DATE,
    "movie_details": schemas.RAW_DETAIL,
    "chart_responses": schemas.CHART_RESPONSES,
    "detail_responses": schemas.DETAIL_RESPONSES,
    "landed_csv": schemas.LANDED_FILES,
    "run_log": schemas.RUN_LOG,
}


def read_delivered(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` read with the declared schema (never inferred)."""
    return spark.read.schema(DELIVERED[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
