"""Column rules on small literal rows made up for the tests, malformed text included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from marquee import functions as M


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(expr).collect()]


def test_compact_date_reads_first_eight_characters(spark):
    got = _one(spark, ["20251001~20251001", "20250631", "", "2019053~", None, "20250229~x"], M.compact_date("c"))
    assert got == [dt.date(2025, 10, 1), None, None, None, None, None]


def test_iso_date_trims_and_rejects_impossible_dates(spark):
    got = _one(spark, [" 2014-11-27 ", "2019-02-30", "", "20251001", "2025-1-01", "\t2020-02-29\n"], M.iso_date("c"))
    assert got == [dt.date(2014, 11, 27), None, None, None, None, dt.date(2020, 2, 29)]


def test_coerce_date_accepts_the_known_layouts(spark):
    got = _one(spark, ["2025-10-01", "20251001", "2025/10/01", "2025.10.01", "2019-02-30", "10/01/2025", ""], M.coerce_date("c"))
    assert got[:4] == [dt.date(2025, 10, 1)] * 4
    assert got[4:] == [None, None, None]


def test_load_date_accepts_both_forms(spark):
    got = _one(spark, ["20251001", "2025-10-01", "2025-10-1", None], M.load_date("c"))
    assert got == [dt.date(2025, 10, 1), dt.date(2025, 10, 1), None, None]


def test_split_range_and_week_center(spark):
    df = spark.createDataFrame([("20250929~20251005",), ("20250929",), (" 20250929 ~ 20251005 ",), ("x~20251005",)], "c string")
    rows = df.select(M.range_start("c").alias("s"), M.range_end("c").alias("e")).collect()
    assert rows[0] == (dt.date(2025, 9, 29), dt.date(2025, 10, 5))
    assert rows[1] == (dt.date(2025, 9, 29), None)
    assert rows[2] == (dt.date(2025, 9, 29), dt.date(2025, 10, 5))
    assert rows[3] == (None, dt.date(2025, 10, 5))
    d = spark.createDataFrame([(dt.date(2025, 9, 29),), (None,)], "d date")
    assert [r[0] for r in d.select(M.week_center("d")).collect()] == [dt.date(2025, 10, 2), None]


def test_iso_week_key_across_a_year_end(spark):
    d = spark.createDataFrame([(dt.date(2015, 12, 28),), (dt.date(2021, 1, 3),), (dt.date(2019, 12, 30),)], "d date")
    assert [r[0] for r in d.select(M.iso_week_key("d")).collect()] == ["201553", "202053", "202001"]


def test_integer_text(spark):
    values = ["12", "12.0", "-3", "12.5", "", "1,000", "3000000000", "-", " 7 ", None]
    assert _one(spark, values, M.integer_text("c")) == [12, 12, -3, None, None, None, None, None, 7, None]
    assert _one(spark, ["3000000000"], M.integer_text("c", "bigint")) == [3000000000]


def test_decimal_text_rounds_half_up(spark):
    got = _one(spark, ["12.345", "12.344", "-0.005", "n/a", "1e3", "", "7"], M.decimal_text("c"))
    assert got == [Decimal("12.35"), Decimal("12.34"), Decimal("-0.01"), None, None, None, Decimal("7.00")]


def test_whole_int_rejects_units_and_fractions(spark):
    assert _one(spark, ["120", " 95 ", "120분", "", "12.0", "+4", "99999999999"], M.whole_int("c")) == [
        120, 95, None, None, None, 4, None,
    ]


def test_truncate_utf8_keeps_whole_characters(spark):
    got = _one(spark, ["가" * 86, "abc", None, "a" + "😀" * 64, "가" * 85], M.truncate_utf8("c", 256))
    assert got[0] == "가" * 85
    assert got[1] == "abc"
    assert got[2] is None
    assert got[3] == "a" + "😀" * 63
    assert got[4] == "가" * 85


def test_nested_helpers(spark):
    df = spark.createDataFrame(
        [([{"genreNm": "드라마"}, {"genreNm": "액션"}],), ([],), (None,), ([{"genreNm": None}],)],
        "g array<struct<genreNm:string>>",
    )
    assert [r[0] for r in df.select(M.first_field("g", "genreNm")).collect()] == ["드라마", None, None, None]
    texts = [r[0] for r in df.select(M.json_text("g")).collect()]
    assert texts == ['[{"genreNm":"드라마"},{"genreNm":"액션"}]', "[]", None, '[{"genreNm":null}]']
    capped = spark.createDataFrame([(list("abcdefghijkl"),), (None,)], "a array<string>").select(M.cap_array("a", 10))
    assert [r[0] for r in capped.collect()] == [list("abcdefghij"), []]


def test_empty_to_null_keeps_spaces(spark):
    assert _one(spark, ["", " ", "x", None], M.empty_to_null("c")) == [None, " ", "x", None]


def test_text_keys(spark):
    d = spark.createDataFrame([(dt.date(2025, 10, 1), "20159001")], "d date, code string")
    row = d.select(M.compact_text("d"), M.landing_key("processed/daily", "d", "code"), M.document_key("details", "code")).first()
    assert tuple(row) == ("20251001", "processed/daily/load_dt=2025-10-01/20159001.csv", "details/20159001.json")
