"""Latest row per key.

Both the staging models and the response pickers keep one row per key: the
greatest by an ordering with every tie broken on further columns, so input
order never decides. ``row_number() ... = 1`` lets Catalyst insert a
``WindowGroupLimit`` on both sides of the shuffle, so a hot key is cut to one
row per map task before anything crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.desc_nulls_last()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep, per ``keys`` (NULL is a key value of its own), the row greatest on ``order``.

    ``order`` is compared descending with NULLs lowest; list enough columns to
    make the choice deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*[_desc(c) for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def latest_response(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The response with the latest ``fetched_at``, then the greater ``response_id``, per key."""
    return latest_per_key(df, keys, ["fetched_at", "response_id"])
