"""Chart envelopes: validation, flattening and typing.

A stored response body is parsed once into a variant, which both proves that the whole body is JSON and gives typed access to the
header and the entry list. All of it is column expressions over the response
rows, so the work is narrow and spreads with the input partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import (
    coerce_date_sql,
    decimal_text_sql,
    empty_to_null_sql,
    integer_text_sql,
    range_end_sql,
    range_start_sql,
)
from marquee.operators.documents import with_document
from marquee.operators.latest import latest_response
from marquee.schemas import ENTRY_NAMES, LONG, DEC, STR, entry_fields

LIST_FIELD = {"daily": "dailyBoxOfficeList", "weekly": "weeklyBoxOfficeList"}
_ENTRY_STRUCT = "struct<" + ", ".join(f"`{n}`: string" for n in ENTRY_NAMES) + ">"


def _list_path_sql() -> str:
    # The entry list sits under a chart-specific key; any other chart has none.
    arms = " ".join(
        f"WHEN '{chart}' THEN try_variant_get(__doc, '$.boxOfficeResult.{field}', 'array<variant>')"
        for chart, field in LIST_FIELD.items()
    )
    return f"CASE chart {arms} END"


def classify_envelopes(responses: DataFrame) -> DataFrame:
    """Add envelope columns to chart responses (``chart``, ``status``, ``body``).

    Added: ``__doc`` (parsed body), ``__list`` (the chart's entry list, also
    counted for error responses that carry one), header fields
    ``hdr_boxofficeType``, ``hdr_showRange``, ``hdr_yearWeekTime``, and
    ``accepted``, ``entry_count``, ``reason``.
    A response is accepted when status is 200, the body is JSON, the chart's
    list exists with at least one element and, for weekly charts, the header
    carries showRange and yearWeekTime.
    """
    parsed = with_document(responses, "__doc").withColumns(
        {
            "__list": F.expr(_list_path_sql()),
            "hdr_boxofficeType": F.expr("try_variant_get(__doc, '$.boxOfficeResult.boxofficeType', 'string')"),
            "hdr_showRange": F.expr("try_variant_get(__doc, '$.boxOfficeResult.showRange', 'string')"),
            "hdr_yearWeekTime": F.expr("try_variant_get(__doc, '$.boxOfficeResult.yearWeekTime', 'string')"),
        }
    )
    reason = F.expr(
        """CASE
            WHEN status IS NULL THEN 'no response (timeout)'
            WHEN status <> 200 THEN concat('http status ', status)
            WHEN __doc IS NULL THEN 'body is not valid JSON'
            WHEN chart NOT IN ('daily', 'weekly') OR chart IS NULL THEN 'unknown chart type'
            WHEN __list IS NULL THEN 'no chart list in boxOfficeResult'
            WHEN size(__list) = 0 THEN 'empty chart list'
            WHEN chart = 'weekly' AND hdr_showRange IS NULL THEN 'missing showRange'
            WHEN chart = 'weekly' AND hdr_yearWeekTime IS NULL THEN 'missing yearWeekTime'
        END"""
    )
    return parsed.withColumns(
        {
            "entry_count": F.when(F.col("__list").isNotNull(), F.size("__list")).cast("int"),
            "reason": reason,
        }
    ).withColumn("accepted", F.col("reason").isNull())


def envelope_guard(responses: DataFrame) -> DataFrame:
    """One row per response: response_id, chart, accepted, entry_count, reason."""
    return classify_envelopes(responses).select("response_id", "chart", "accepted", "entry_count", "reason")


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Responses with their envelope parsed once into plain columns.

    Keeps every response column except ``body`` and adds ``accepted``,
    ``entry_count``, ``reason``, the three header fields and ``entries``
    (array of structs holding the 18 entry fields as text). Storing this
    instead of the bodies lets the quarantine and the load share one parse.
    """
    keep = [c for c in responses.columns if c not in ("body",)]
    classified = classify_envelopes(responses)
    entries = F.expr(f"transform(__list, e -> try_variant_get(e, '$', '{_ENTRY_STRUCT}'))")
    return classified.select(
        *keep, "accepted", "entry_count", "reason", "hdr_boxofficeType", "hdr_showRange", "hdr_yearWeekTime",
        entries.alias("entries"),
    )


def _explode_entries(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per list element with ``entry_pos`` (1-based) and the 18 fields as sent."""
    rows = parsed.select(*keep, F.posexplode("entries").alias("__pos", "__entry"))
    return rows.select(
        *keep, (F.col("__pos") + 1).cast("int").alias("entry_pos"), *[F.col("__entry")[n].alias(n) for n in ENTRY_NAMES]
    )


def flatten_daily_envelope(responses: DataFrame) -> DataFrame:
    """Every daily status-200 JSON body with a list: one row per entry, text as sent.

    Header boxofficeType and showRange default to '' when absent.
    """
    parsed = parse_envelopes(responses.where("chart = 'daily' AND status = 200"))
    parsed = parsed.where("entries IS NOT NULL").withColumns(
        {
            "boxofficeType": F.coalesce("hdr_boxofficeType", F.lit("")),
            "showRange": F.coalesce("hdr_showRange", F.lit("")),
        }
    )
    return _explode_entries(parsed, ["response_id", "target_dt", "boxofficeType", "showRange"]).select(
        "response_id", "target_dt", "entry_pos", "boxofficeType", "showRange", *ENTRY_NAMES
    )


def flatten_weekly_envelope(responses: DataFrame) -> DataFrame:
    """Every weekly status-200 JSON body with a list, any week mode; header copied without defaults."""
    parsed = parse_envelopes(responses.where("chart = 'weekly' AND status = 200"))
    parsed = parsed.where("entries IS NOT NULL").withColumns(
        {
            "boxofficeType": F.col("hdr_boxofficeType"),
            "showRange": F.col("hdr_showRange"),
            "yearWeekTime": F.col("hdr_yearWeekTime"),
        }
    )
    keep = ["response_id", "target_dt", "week_mode", "boxofficeType", "showRange", "yearWeekTime"]
    return _explode_entries(parsed, keep).select(
        "response_id", "target_dt", "week_mode", "entry_pos", "boxofficeType", "showRange", "yearWeekTime", *ENTRY_NAMES
    )


def coerce_entry_columns(chart: str) -> dict[str, F.Column]:
    """Typed expressions for the 14 numeric entry fields of ``chart``."""
    out = {}
    for name, dtype in entry_fields(chart):
        if dtype == STR:
            continue
        if dtype == DEC:
            out[name] = F.expr(decimal_text_sql(f"`{name}`"))
        else:
            sql_type = "bigint" if dtype == LONG else "int"
            out[name] = F.expr(integer_text_sql(f"`{name}`", sql_type))
    return out


def coerce_numeric(flat: DataFrame, chart: str = "daily") -> DataFrame:
    """response_id, entry_pos and the 14 numeric fields typed; bad text becomes NULL."""
    typed = coerce_entry_columns(chart)
    return flat.select("response_id", "entry_pos", *[typed[n].alias(n) for n in ENTRY_NAMES if n in typed])


def latest_valid_responses(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Accepted responses only, the latest per ``keys``."""
    return latest_response(classified.where("accepted"), keys)


def _raw_text_columns(chart: str) -> dict[str, F.Column]:
    cols = {n: F.expr(empty_to_null_sql(f"`{n}`")) for n, t in entry_fields(chart) if t == STR and n != "openDt"}
    cols["openDt"] = F.date_format(F.expr(coerce_date_sql("`openDt`")), "yyyy-MM-dd")
    cols.update(coerce_entry_columns(chart))
    return cols


def chart_rows(responses: DataFrame, chart: str, keys: list[str] | None = None) -> DataFrame:
    """Raw-table rows from stored chart responses of one chart type.

    Per ``keys`` (default ``target_dt``) the latest accepted response is used;
    each of its entries becomes one row typed as in the raw table, with
    ``load_dt`` the requested date. Empty text becomes NULL everywhere.
    """
    return chart_rows_from_envelopes(parse_envelopes(responses.where(F.col("chart") == chart)), chart, keys)


def chart_rows_from_envelopes(envelopes: DataFrame, chart: str, keys: list[str] | None = None) -> DataFrame:
    """:func:`chart_rows` over envelopes already parsed by :func:`parse_envelopes`."""
    keys = keys or ["target_dt"]
    winners = latest_valid_responses(envelopes.where(F.col("chart") == chart), keys)
    hdr = {
        "boxofficeType": F.expr("nullif(hdr_boxofficeType, '')"),
        "showRange": F.expr("nullif(hdr_showRange, '')"),
    }
    if chart == "weekly":
        hdr["yearWeekTime"] = F.expr("nullif(hdr_yearWeekTime, '')")
    winners = winners.withColumns(hdr).withColumn("load_dt", F.to_date("target_dt", "yyyyMMdd"))
    extra = [k for k in keys if k != "target_dt"]
    flat = _explode_entries(winners, extra + list(hdr) + ["load_dt"])
    typed = _raw_text_columns(chart)
    if chart == "weekly":
        ranges = {
            "startRange": F.date_format(F.expr(range_start_sql("showRange")), "yyyy-MM-dd"),
            "endRange": F.date_format(F.expr(range_end_sql("showRange")), "yyyy-MM-dd"),
        }
        head = ["boxofficeType", "showRange", "yearWeekTime"]
        tail = ["startRange", "endRange", "load_dt"]
    else:
        ranges = {}
        head = ["boxofficeType", "showRange"]
        tail = ["load_dt"]
    out = flat.withColumns(typed).withColumns(ranges)
    return out.select(*extra, *head, *ENTRY_NAMES, *tail)
