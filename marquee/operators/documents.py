"""Whole JSON documents in text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import scoped_conf

#: Of a name that an object repeats, the last value counts.
_LAST_VALUE_COUNTS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def with_document(rows: DataFrame, name: str, text: str = "body") -> DataFrame:
    """Add the variant column ``name``: the JSON document in ``text``, or NULL if the text is not exactly one.

    The parser stops at the end of the first value and ignores what follows.
    The text is therefore read as the first of two list elements: anything
    after the document then breaks the list or displaces its last element.
    ``text`` is an SQL expression.
    """
    with scoped_conf(rows.sparkSession, _LAST_VALUE_COUNTS):
        listed = rows.withColumn("__listed", F.expr(f"""try_parse_json(concat('[', {text}, ',"end"]'))"""))
    whole = (
        "size(try_variant_get(__listed, '$', 'array<variant>')) = 2 AND try_variant_get(__listed, '$[1]', 'string') = 'end'"
    )
    return listed.withColumn(name, F.expr(f"CASE WHEN {whole} THEN variant_get(__listed, '$[0]') END")).drop("__listed")
