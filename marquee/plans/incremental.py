"""High-watermark appends to fact tables.

An incremental run appends only candidates whose period sorts strictly after
the greatest period already in the target. The watermark is an uncorrelated
scalar subquery, evaluated once and inlined into the filter, so the
candidates are never joined against the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import Lake


def rows_after_watermark(target: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Candidates with ``key`` strictly greater than the target's maximum.

    A NULL key never qualifies; an empty target (no non-NULL key) admits every
    candidate. Corrections to periods at or before the watermark are not
    applied - rebuild the table to pick those up.
    """
    watermark = target.select(F.max(key)).scalar()
    return candidates.where(watermark.isNull() | (F.col(key) > watermark))


def append_after_watermark(lake: Lake, target: str, candidates: DataFrame, key: str) -> None:
    """Append the rows after the watermark to table ``target``; existing rows are not rewritten."""
    new_rows = rows_after_watermark(lake.read(target), candidates, key)
    lake.append(target, new_rows)
