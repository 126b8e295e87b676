"""Movie-detail documents: acceptance, lookup and projection to the raw record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import truncate_utf8_sql
from marquee.operators.documents import with_document
from marquee.operators.latest import latest_per_key
from marquee.schemas import DETAIL_SCALARS, DETAIL_WIDTHS, column_names, RAW_DETAIL

ACTORS_KEPT = 10


def classify_details(responses: DataFrame) -> DataFrame:
    """Add ``__info`` (the movieInfo object), ``accepted`` and ``error`` to detail responses.

    Accepted: status 200 and a JSON body whose movieInfoResult.movieInfo is a
    non-empty object. Timeouts, other statuses, HTML pages and empty objects
    are rejected with a reason.
    """
    parsed = with_document(responses, "__doc", "CASE WHEN status = 200 THEN body END")
    parsed = parsed.withColumn("__info", F.expr("variant_get(__doc, '$.movieInfoResult.movieInfo')")).withColumn(
        "__keys", F.expr("size(try_variant_get(__info, '$', 'map<string,variant>'))")
    )
    error = F.expr(
        """CASE
            WHEN status IS NULL THEN 'no response (timeout)'
            WHEN status <> 200 THEN concat('http status ', status)
            WHEN __doc IS NULL THEN 'body is not valid JSON'
            WHEN __info IS NULL THEN 'no movieInfoResult.movieInfo'
            WHEN __keys IS NULL THEN 'movieInfo is not an object'
            WHEN __keys = 0 THEN 'empty movieInfo'
        END"""
    )
    return parsed.withColumn("error", error).withColumn("accepted", F.col("error").isNull()).drop("__keys")


def detail_lookup(responses: DataFrame) -> DataFrame:
    """Per requested movie_cd: accepted, the latest accepted body, else an error.

    The latest accepted response wins; without one, the latest response's
    reason is reported. One bad key never affects another.
    """
    classified = classify_details(responses).select("movie_cd", "accepted", "fetched_at", "response_id", "body", "error")
    best = latest_per_key(classified, ["movie_cd"], ["accepted", "fetched_at", "response_id"])
    return best.select(
        "movie_cd",
        "accepted",
        F.when(F.col("accepted"), F.col("body")).alias("body"),
        F.when(~F.col("accepted"), F.col("error")).alias("error"),
    )


def _array_or_empty(path: str, sql_type: str) -> F.Column:
    # Absent -> [], JSON null -> NULL, otherwise the typed array.
    return F.expr(
        f"CASE WHEN variant_get(__info, '$.{path}') IS NULL THEN array() "
        f"WHEN is_variant_null(variant_get(__info, '$.{path}')) THEN NULL "
        f"ELSE try_variant_get(__info, '$.{path}', '{sql_type}') END"
    )


def _is_array(field: str) -> str:
    return f"try_variant_get(__info, '$.{field}', 'array<variant>') IS NOT NULL"


def _raw_elements(field: str) -> str:
    # Elements as compact JSON text in the provider's key order (a variant
    # would sort object keys).
    return f"from_json(get_json_object(body, '$.movieInfoResult.movieInfo.{field}'), 'array<string>')"


def _people(field: str) -> F.Column:
    # Absent -> [], JSON null -> NULL, a list -> its elements as JSON text.
    return F.expr(
        f"CASE WHEN variant_get(__info, '$.{field}') IS NULL THEN array() "
        f"WHEN is_variant_null(variant_get(__info, '$.{field}')) THEN NULL "
        f"WHEN {_is_array(field)} THEN {_raw_elements(field)} END"
    )


def project_detail(accepted: DataFrame, key: str = "movie_cd", keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape accepted detail documents into the 13-field raw detail record.

    ``accepted`` holds ``body`` and the requested code in ``key``; the record's
    movieCd is always the requested code. Scalars are copied as sent (absent:
    NULL); nations, genres and directors become [] when absent and stay NULL
    when JSON null; actors keep their first ten elements when a list, else [].
    People are kept as compact JSON object text.
    """
    df = with_document(accepted, "__doc").withColumn("__info", F.expr("variant_get(__doc, '$.movieInfoResult.movieInfo')"))
    cols = [F.col(key).alias("movieCd")]
    for name in DETAIL_SCALARS[1:]:
        cols.append(F.expr(f"try_variant_get(__info, '$.{name}', 'string')").alias(name))
    cols += [
        _array_or_empty("nations", "array<struct<nationNm:string>>").alias("nations"),
        _array_or_empty("genres", "array<struct<genreNm:string>>").alias("genres"),
        _people("directors").alias("directors"),
        F.expr(
            f"CASE WHEN {_is_array('actors')} THEN slice({_raw_elements('actors')}, 1, {ACTORS_KEPT}) ELSE array() END"
        ).alias("actors"),
    ]
    return df.select(*keep, *cols)


def fit_widths(details: DataFrame) -> DataFrame:
    """Cut over-wide text columns of raw detail records to their byte widths."""
    return details.withColumns({c: F.expr(truncate_utf8_sql(f"`{c}`", w)) for c, w in DETAIL_WIDTHS.items()}).select(
        *column_names(RAW_DETAIL)
    )
