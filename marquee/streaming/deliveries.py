"""Latest-delivery bookkeeping shared by the streaming loaders.

A small log table holds, per load date, the delivery currently loaded
(``source_id`` and ``delivered_at``). A micro-batch's best delivery for a date
replaces the loaded one only when it is later, so replaying a batch after a
failure finds nothing newer and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.latest import latest_per_key
from marquee.sources.tables import Lake

LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_dt", T.DateType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)


def current_log(lake: Lake, log_table: str) -> DataFrame:
    if lake.exists(log_table):
        return lake.read(log_table)
    return lake.spark.createDataFrame([], LOG_SCHEMA)


def newer_deliveries(lake: Lake, log_table: str, candidates: DataFrame) -> DataFrame:
    """Per load date, the batch's best candidate when it beats the loaded delivery.

    ``candidates`` has ``load_dt``, ``source_id``, ``delivered_at`` and any others;
    the result has the same columns, one row per date to reload.
    """
    best = latest_per_key(candidates, ["load_dt"], ["delivered_at", "source_id"])
    log = current_log(lake, log_table).select(
        "load_dt", F.col("source_id").alias("__cur_id"), F.col("delivered_at").alias("__cur_at")
    )
    joined = best.join(log, "load_dt", "left")
    newer = F.col("__cur_id").isNull() | (F.struct("delivered_at", "source_id") > F.struct("__cur_at", "__cur_id"))
    return joined.where(newer).select(*candidates.columns)


def record_deliveries(lake: Lake, log_table: str, winners: DataFrame) -> None:
    """Publish the log with ``winners`` replacing the entries of their dates."""
    kept = current_log(lake, log_table).join(winners.select("load_dt"), "load_dt", "left_anti")
    lake.publish(log_table, kept.unionByName(winners.select(*LOG_SCHEMA.fieldNames())))
