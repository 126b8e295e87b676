"""Edge cases on literal rows built here (all payloads are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import detail as D
from marquee.operators import envelope as E
from marquee.operators import keys as K
from marquee.plans import ingest, jobs, models
from marquee.plans.incremental import rows_after_watermark
from marquee.session import shared_dir
from marquee.sources import landed_files
from marquee.sources.documents import ManifestError, load_json_ignorecase, load_manifest, write_documents
from marquee.sources.landing import read_chart_csv, read_json_documents, store_json_documents, write_chart_csv
from marquee.sources.tables import Lake

T0 = dt.datetime(2025, 10, 1, 12, 0, 0)


def entry(code, nm="가", sales="100", **extra):
    e = {"rnum": "1", "rank": "1", "rankInten": "0", "rankOldAndNew": "OLD", "movieCd": code, "movieNm": nm,
         "openDt": "2025-09-01", "salesAmt": sales, "salesShare": "1.00", "salesInten": "0", "salesChange": "0",
         "salesAcc": sales, "audiCnt": "10", "audiInten": "0", "audiChange": "0", "audiAcc": "10", "scrnCnt": "5",
         "showCnt": "7"}
    e.update(extra)
    return e


def daily_body(entries, **header):
    hdr = {"boxofficeType": "일별", "showRange": "20251001~20251001"}
    hdr.update(header)
    hdr["dailyBoxOfficeList"] = entries
    return json.dumps({"boxOfficeResult": hdr}, ensure_ascii=False)


def responses(spark, rows):
    """rows: (response_id, chart, week_mode, target_dt, fetched_at, status, body)."""
    return spark.createDataFrame(rows, schemas.CHART_RESPONSES)


def test_envelope_guard_rejects_empty_missing_and_invalid(spark):
    df = responses(spark, [
        (1, "daily", None, "20251001", T0, 200, daily_body([])),
        (2, "daily", None, "20251001", T0, 200, json.dumps({"other": {}})),
        (3, "daily", None, "20251001", T0, 200, '{"boxOfficeResult": {"dailyBoxOfficeList": [{"rnum": "1"'),
        (4, "daily", None, "20251001", T0, 500, daily_body([entry("A")])),
        (5, "daily", None, "20251001", T0, None, None),
        (6, "daily", None, "20251001", T0, 200, daily_body([entry("A")])),
        (7, "weekly", 0, "20251001", T0, 200, json.dumps({"boxOfficeResult": {"yearWeekTime": "202540", "weeklyBoxOfficeList": [entry("A")]}})),
        (8, "weekly", 0, "20251001", T0, 200, json.dumps({"boxOfficeResult": {"showRange": "x", "weeklyBoxOfficeList": [entry("A")]}})),
    ])
    got = {r.response_id: (r.accepted, r.entry_count, r.reason) for r in E.envelope_guard(df).collect()}
    assert got[1][:2] == (False, 0)
    assert got[2][:2] == (False, None)
    assert got[3][:2] == (False, None)
    assert got[4][0] is False and got[5][0] is False
    assert got[6] == (True, 1, None)
    assert got[7][0] is False and got[8][0] is False
    assert all(v[2] for k, v in got.items() if k != 6)
    assert E.chart_rows(df, "daily").count() == 1


def test_flatten_defaults_missing_header_and_drops_unknown_fields(spark):
    e = entry("A", unknownField="x")
    del e["scrnCnt"]
    body = json.dumps({"boxOfficeResult": {"dailyBoxOfficeList": [e]}})
    df = responses(spark, [(1, "daily", None, "20251001", T0, 200, body)])
    row = E.flatten_daily_envelope(df).first()
    assert row.boxofficeType == "" and row.showRange == ""
    assert row.scrnCnt is None and "unknownField" not in row.asDict()
    raw = E.chart_rows(df, "daily").first()
    assert raw.boxofficeType is None and raw.scrnCnt is None


def test_latest_valid_response_wins_per_date(spark):
    df = responses(spark, [
        (1, "daily", None, "20251001", T0, 200, daily_body([entry("A", sales="100")])),
        (2, "daily", None, "20251001", T0 + dt.timedelta(days=1), 200, daily_body([entry("A", sales="90")])),
        (3, "daily", None, "20251001", T0 + dt.timedelta(days=2), 500, None),
        (4, "daily", None, "20251002", T0, 200, daily_body([entry("B"), entry("C", nm="")])),
    ])
    got = sorted((r.load_dt, r.movieCd, r.salesAmt, r.movieNm) for r in E.chart_rows(df, "daily").collect())
    assert got == [(dt.date(2025, 10, 1), "A", 90, "가"), (dt.date(2025, 10, 2), "B", 100, "가"), (dt.date(2025, 10, 2), "C", 100, None)]


def test_chart_keys_in_first_seen_order(spark):
    entries = [entry("B"), entry("A"), entry(""), entry("B"), entry(None), entry("C")]
    df = responses(spark, [(1, "daily", None, "20251001", T0, 200, daily_body(entries))])
    assert [(r.movie_cd, r.pos) for r in K.extract_chart_keys(df).orderBy("pos").collect()] == [("B", 1), ("A", 2), ("C", 3)]


def test_first_seen_keeps_earliest_date_and_position(spark):
    keys = spark.createDataFrame([("20251002", "A", 1), ("20251001", "A", 3), ("20251001", "B", 1)], "target_dt string, movie_cd string, pos int")
    got = sorted(tuple(r) for r in K.dedupe_keys_first_seen(keys).collect())
    assert got == [("A", "20251001", 3), ("B", "20251001", 1)]


def test_new_keys_with_and_without_a_detail_table(spark):
    cands = spark.createDataFrame([("A",), ("B",)], "movie_cd string")
    stored = spark.createDataFrame([("A",), ("A",)], "movieCd string")
    assert [r[0] for r in K.new_keys(cands, stored).collect()] == ["B"]
    assert sorted(r[0] for r in K.new_keys(cands, None).collect()) == ["A", "B"]
    assert [r[0] for r in K.known_keys(cands, stored).collect()] == ["A"]


def _detail(spark, rows):
    return spark.createDataFrame(rows, schemas.DETAIL_RESPONSES)


def test_project_detail_absent_null_and_requested_code(spark):
    info = {"movieCd": "OTHER", "movieNm": "가", "nations": None, "actors": "a plain string",
            "directors": [{"peopleNm": "x", "peopleNmEn": ""}]}
    body = json.dumps({"movieInfoResult": {"movieInfo": info}}, ensure_ascii=False)
    twelve = {"movieNm": "나", "genres": [{"genreNm": "드라마"}], "actors": [{"peopleNm": str(i)} for i in range(12)]}
    body2 = json.dumps({"movieInfoResult": {"movieInfo": twelve}}, ensure_ascii=False)
    df = _detail(spark, [(1, "REQ", T0, 200, 5, body), (2, "REQ2", T0, 200, 5, body2)])
    rows = {r.movieCd: r for r in D.project_detail(D.classify_details(df).where("accepted")).collect()}
    r = rows["REQ"]
    assert r.genres == [] and r.nations is None and r.actors == []
    assert [json.loads(x) for x in r.directors] == [{"peopleNm": "x", "peopleNmEn": ""}]
    r2 = rows["REQ2"]
    assert [json.loads(a)["peopleNm"] for a in r2.actors] == [str(i) for i in range(10)]
    assert r2.directors == [] and r2.genres[0].genreNm == "드라마"


def test_detail_lookup_one_bad_key_never_stops_others(spark):
    ok = json.dumps({"movieInfoResult": {"movieInfo": {"movieNm": "가"}}})
    df = _detail(spark, [
        (1, "A", T0, 200, 5, ok), (2, "B", T0, None, 20000, None), (3, "C", T0, 200, 5, ok),
        (4, "D", T0, 200, 5, json.dumps({"movieInfoResult": {"movieInfo": {}}})), (5, "E", T0, 404, 5, "<html></html>"),
    ])
    got = {r.movie_cd: (r.accepted, r.error is None) for r in D.detail_lookup(df).collect()}
    assert got == {"A": (True, True), "B": (False, False), "C": (True, True), "D": (False, False), "E": (False, False)}


def test_latest_per_key_and_ties(spark):
    base = ["일별", "20251001~20251001", 1, 1, 0, "OLD", "A", "가", "2025-09-01"]
    tail = [None, 0, None, 0, 1, 1, None, 1, 1, 1]
    rows = [
        base + [100] + tail + ["2025-10-01"],
        base + [90] + tail + ["2025-10-02"],
        base + [100] + tail + ["20251003"],
        base + [90] + tail + ["2025-10-03"],
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_DAILY_TEXT_DATE)
    got = models.stg_daily_boxoffice(raw).collect()
    assert len(got) == 1 and got[0].sales_amt == 100 and got[0].load_dt == dt.date(2025, 10, 3)
    reversed_rows = spark.createDataFrame(list(reversed(rows)), schemas.RAW_DAILY_TEXT_DATE)
    assert models.stg_daily_boxoffice(reversed_rows).first().sales_amt == 100


def test_fact_left_join_keeps_unmatched_and_prefers_chart_title(spark):
    staged = spark.createDataFrame(
        [(dt.date(2025, 10, 1), "A", None, 100), (dt.date(2025, 10, 1), "Z", "Zed", 5), (dt.date(2025, 10, 1), None, "", 1)],
        "dt date, movie_cd string, movie_nm string, sales_amt bigint",
    )
    for c in models.RANK_NAMES + [m for m in models.METRIC_NAMES if m != "sales_amt"]:
        staged = staged.withColumn(c, F.lit(None).cast("string" if c == "rank_old_and_new" else "int"))
    dim = spark.createDataFrame([("A", "Dim title", "드라마", "한국")], "movie_cd string, movie_nm string, genre_nm string, nation_nm string")
    got = {r.movie_cd: (r.movie_nm, r.genre_nm) for r in models.fact_daily_movie_stats(staged, dim).collect()}
    assert got == {"A": ("Dim title", "드라마"), "Z": ("Zed", None), None: ("", None)}


def test_distinct_details_keep_differing_copies(spark):
    row = ("A", "가", "En", "", "100", "2020", "20200101", "개봉", "장편", [{"nationNm": "한국"}], [], [], [])
    other = row[:2] + ("Other",) + row[3:]
    df = spark.createDataFrame([row, row, other], schemas.RAW_DETAIL)
    assert models.stg_movie_info(df).count() == 2
    assert models.dim_movie(models.stg_movie_info(df)).count() == 2


def test_watermark_filter(spark):
    target = spark.createDataFrame([(dt.date(2025, 10, 2),)], "dt date")
    cands = spark.createDataFrame([(dt.date(2025, 10, d),) for d in (1, 2, 3)] + [(None,)], "dt date")
    assert [r.dt for r in rows_after_watermark(target, cands, "dt").collect()] == [dt.date(2025, 10, 3)]
    assert rows_after_watermark(target.limit(0), cands, "dt").count() == 4


def test_csv_round_trip_keeps_text(spark, tmp_path):
    title = ' a, "quoted"\nline 한글 '
    row = ["일별", "20251001~20251001", 1, 1, 0, "OLD", "A", title, "", 1, None, 2, None, 3, 4, 5, None, 6, 7, 8, dt.date(2025, 10, 1)]
    df = spark.createDataFrame([row], schemas.RAW_DAILY)
    folder = str(tmp_path / "landing")
    write_chart_csv(df, folder)
    files = list((tmp_path / "landing").glob("landing_dt=*/*.csv"))
    assert len(files) == 1 and files[0].read_bytes().startswith("﻿".encode())
    back = read_chart_csv(spark, folder).first()
    assert back.movieNm == title and back.openDt is None and back.salesAmt == 1


def test_landed_files_reject_whole_file_and_report_lines(spark):
    header = "﻿" + ",".join(schemas.column_names(schemas.RAW_DAILY))
    good = "일별,20251001~20251001,1,1,0,OLD,A,\"t, \"\"q\"\"\",2025-01-01,1,1.5,2,0.1,3,4,5,0.2,6,7,8,2025-10-01"
    bad = [f"일별,20251001~20251001,{i}.5,1,0,OLD,A,t,,1,1,2,0,3,4,5,0,6,7,8,2025-10-01" for i in range(150)]
    files = spark.createDataFrame([
        (1, "k/1.csv", "20251001", T0, "\n".join([header, good, good]) + "\n"),
        (2, "k/2.csv", "20251002", T0, "\n".join([header, good] + bad) + "\n"),
        (3, "k/3.csv", "20251003", T0, header + "\n"),
        (4, "k/4.csv", "20251004", T0, "\n".join([header, good, 'x,"unterminated']) + "\n"),
    ], schemas.LANDED_FILES)
    records = landed_files.landed_records(files)
    status = {r.file_id: r.good for r in landed_files.file_status(records, files).collect()}
    assert status == {1: True, 2: False, 3: False, 4: False}
    report = landed_files.load_error_report(records)
    assert report.where("file_id = 2").count() == 150
    assert landed_files.error_sample(report).count() == 100
    lines = {r.line_no for r in report.where("file_id = 2").collect()}
    assert min(lines) == 3 and max(lines) == 152
    assert report.where("file_id = 4").first().line_no == 3
    rows = landed_files.good_file_rows(records, status=landed_files.file_status(records, files)).collect()
    assert len(rows) == 2 and rows[0].movieNm == 't, "q"'


def test_json_ignorecase_and_collisions(spark):
    lines = spark.createDataFrame([
        ('{"MOVIECD": "A", "movieNm": "가"}',),
        ('{"moviecd": "B"}',),
        ('{"movieCd": "C", "MOVIECD": "D"}',),
        ("not json",),
    ], "value string")
    res = load_json_ignorecase(lines)
    assert sorted(r.movieCd for r in res.loaded.collect()) == ["A", "B"]
    assert res.rejected.count() == 2


def test_manifest_lists_only_written_files(spark, tmp_path):
    details = spark.createDataFrame([("A", "가", None, None, None, "2020", None, None, None, [], None, [], [])], schemas.RAW_DETAIL)
    write_documents(details, str(tmp_path / "docs" / "run"), str(tmp_path / "manifest"))
    details.write.json(str(tmp_path / "docs" / "other"))
    loaded = load_manifest(spark, str(tmp_path / "manifest"))
    assert [r.movieCd for r in loaded.loaded.collect()] == ["A"]
    assert loaded.loaded.first().genres is None
    spark.createDataFrame([("file:/nowhere/missing.json", True)], "url string, mandatory boolean").write.json(str(tmp_path / "m2"))
    with pytest.raises(ManifestError):
        load_manifest(spark, str(tmp_path / "m2"))
    spark.createDataFrame([], "url string, mandatory boolean").write.json(str(tmp_path / "m3"))
    assert load_manifest(spark, str(tmp_path / "m3")) is None


def test_reload_replaces_only_touched_dates_and_is_idempotent(spark, lake):
    raw = spark.createDataFrame(
        [["일별", "r", 1, 1, 0, "OLD", c, "n", None, 1, None, None, None, None, None, None, None, None, None, None, d]
         for c, d in [("A", "2025-10-01"), ("B", "2025-10-02"), ("C", "20251002")]],
        schemas.RAW_DAILY_TEXT_DATE,
    )
    table = ingest.load_raw_daily(lake, raw)
    batch = E.chart_rows(responses(spark, [(1, "daily", None, "20251002", T0, 200, daily_body([entry("Z")]))]), "daily")
    ingest.stage_and_publish(lake, batch, table, "reload")
    ingest.stage_and_publish(lake, batch, table, "reload")
    got = sorted((r.load_dt, r.movieCd) for r in lake.read(table).collect())
    assert got == [(dt.date(2025, 10, 1), "A"), (dt.date(2025, 10, 2), "Z")]
    ingest.stage_and_publish(lake, batch.limit(0), table, "empty")
    assert lake.read(table).count() == 2


def test_failed_reload_keeps_old_rows(spark, lake):
    raw = spark.createDataFrame(
        [["일별", "r", 1, 1, 0, "OLD", "A", "n", None, 1, None, None, None, None, None, None, None, None, None, None, "2025-10-01"]],
        schemas.RAW_DAILY_TEXT_DATE,
    )
    table = ingest.load_raw_daily(lake, raw)
    failing = spark.createDataFrame(
        [["일별", "r", 1, 1, 0, "OLD", "Z", "n", None, 1, None, None, None, None, None, None, None, None, None, None, dt.date(2025, 10, 1)]],
        schemas.RAW_DAILY,
    ).withColumn("salesAmt", F.expr("CAST(raise_error('storage failure') AS BIGINT)"))
    with pytest.raises(Exception):
        lake.replace_load_dates(table, failing)
    assert [r.movieCd for r in lake.read(table).collect()] == ["A"]


def test_clear_load_dates_drops_named_partitions_only(spark, lake):
    raw = spark.createDataFrame(
        [["일별", "r", 1, 1, 0, "OLD", c, "n", None, 1, None, None, None, None, None, None, None, None, None, None, d]
         for c, d in [("A", "2020-02-01"), ("B", "2020-03-01"), ("C", None), ("D", "bad")]],
        schemas.RAW_DAILY_TEXT_DATE,
    )
    table = ingest.load_raw_daily(lake, raw)
    ingest.clear_load_dates(lake, table, dt.date(2020, 2, 1), dt.date(2020, 2, 29))
    ingest.clear_load_dates(lake, table, dt.date(2020, 2, 1), dt.date(2020, 2, 29))
    assert sorted(r.movieCd for r in lake.read(table).collect()) == ["B", "C", "D"]


def test_stored_documents_keep_nulls_and_later_runs_replace_keys(spark, tmp_path):
    def rows(*named):
        return spark.createDataFrame([(c, n, None, "", None, "2020", None, None, None, [], None, [], []) for c, n in named], schemas.RAW_DETAIL)

    folder = str(tmp_path / "docs")
    first = rows(("A", "가"), ("A", "가2"), ("B/=%", "나"), *((f"K{i}", "old") for i in range(200)))
    store_json_documents(first, folder, str(tmp_path / "s1"))
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "docs").rglob("*.json"))
    assert '"movieNmEn":null' in text and "가" in text
    back = read_json_documents(spark, folder)
    assert sorted(map(str, back.collect())) == sorted(map(str, first.collect()))
    store_json_documents(rows(("A", "다"), ("C", "라")), folder, str(tmp_path / "s2"))
    plain = spark.read.json(folder)
    assert {r.movieCd: r.movieNm for r in plain.where("movieCd NOT LIKE 'K%'").collect()} == {"A": "다", "B/=%": "나", "C": "라"}
    assert plain.count() == 203
    broken = rows(("A", "마")).withColumn("movieNm", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up"):
        store_json_documents(broken, folder, str(tmp_path / "s3"))
    assert spark.read.json(folder).count() == 203


def test_documents_dont_depend_on_how_responses_are_split(spark, lake, odd):
    responses = spark.read.parquet(f"{odd}/detail_responses.parquet")
    once, expected = lake.path("once"), lambda frame: sorted(map(str, frame.collect()))
    ingest.store_documents(lake, responses, once)
    stored = expected(read_json_documents(spark, once))
    assert expected(jobs.store_detail_documents(spark, odd)) == stored
    ingest.store_documents(lake, responses, once)
    assert expected(read_json_documents(spark, once)) == stored
    latest = D.project_detail(D.detail_lookup(responses).where("accepted"))
    assert expected(latest) == stored


def test_detail_run_appends_an_audit_row(spark, lake):
    details = spark.createDataFrame([("A", "가", None, None, None, None, None, None, None, [], [], [], [])], schemas.RAW_DETAIL)
    ingest.load_raw_details(lake, details)
    chart = spark.createDataFrame([("A",), ("B",), ("C",), ("",), (None,)], "movieCd string")
    ok = json.dumps({"movieInfoResult": {"movieInfo": {"movieNm": "나"}}})
    responses = spark.createDataFrame([(1, "B", T0, 200, 5, ok), (2, "C", T0, 500, 5, None)], schemas.DETAIL_RESPONSES)
    appended = ingest.ingest_new_details(lake, chart, responses)
    assert [r.movieCd for r in appended.collect()] == ["B"]
    audit = lake.read(lake.raw("movie_details_audit")).first()
    assert (audit.keys_received, audit.keys_new, audit.docs_written) == (3, 2, 1)
    assert ingest.ingest_new_details(lake, chart, responses).count() == 0
    assert lake.read(lake.raw("movie_details")).count() == 2


def test_only_whole_json_documents_are_accepted(spark):
    good = daily_body([entry("A")])
    bodies = [good, good + " trailing", good + "," + good, f" {good}\n", good.replace('{"boxOfficeResult"', '{"x": 1, "x": 2, "boxOfficeResult"', 1)]
    rows = [(i, "daily", None, "20251001", dt.datetime(2025, 10, 2), 200, body) for i, body in enumerate(bodies)]
    got = {r.response_id: r.accepted for r in E.envelope_guard(responses(spark, rows)).collect()}
    assert got == {0: True, 1: False, 2: False, 3: True, 4: True}


def test_detail_documents_may_repeat_names_but_not_trail(spark):
    info = '{"movieInfoResult": {"movieInfo": {"movieNm": "old", "movieNm": "new"}}}'
    rows = [(1, "A", dt.datetime(2025, 1, 1), 200, 5, info), (2, "B", dt.datetime(2025, 1, 1), 200, 5, info + "x")]
    found = D.detail_lookup(spark.createDataFrame(rows, schemas.DETAIL_RESPONSES))
    assert {r.movie_cd: r.accepted for r in found.collect()} == {"A": True, "B": False}
    assert [r.movieNm for r in D.project_detail(found.where("accepted")).collect()] == ["new"]


def test_shared_tables_do_not_lie_in_the_checkpoint_folder(spark):
    assert not Lake.shared(spark).path("x").startswith(shared_dir(spark))
