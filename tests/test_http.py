"""The executor-side fetcher against file:// URLs (bodies made up for the test)."""

from __future__ import annotations

import pytest

from marquee.sources.chart_api import register
from marquee.sources.http import fetch, fetch_to_table


def test_one_failing_key_never_stops_the_rest(spark, tmp_path):
    folder = tmp_path / "provider"
    folder.mkdir()
    (folder / "A.json").write_text('{"movieInfoResult": {"movieInfo": {"movieNm": "가"}}}', encoding="utf-8")
    (folder / "C.json").write_text('{"movieInfoResult": {"movieInfo": {}}}', encoding="utf-8")
    keys = spark.createDataFrame([("A",), ("B",), ("C",)], "movie_cd string")
    template = f"file://{folder}/{{movie_cd}}.json"
    got = {r.movie_cd: r for r in fetch_to_table(keys, template, str(tmp_path / "log"), concurrency=2).collect()}
    assert got["A"].status == 200 and "가" in got["A"].body and got["A"].error is None
    assert got["B"].status is None and got["B"].body is None and got["B"].error
    assert got["C"].status == 200


def test_key_is_filled_on_executors_and_not_stored(spark, tmp_path):
    folder = tmp_path / "p"
    folder.mkdir()
    (folder / "secret-20251001.json").write_text("{}", encoding="utf-8")
    dates = spark.createDataFrame([("20251001",)], "target_dt string")
    # The key below is made up for the test.
    rows = fetch(dates, f"file://{folder}/{{key}}-{{target_dt}}.json", key="secret").collect()
    assert rows[0].status == 200
    assert all("secret" not in str(v) for v in rows[0].asDict().values())


def test_chart_api_source_partitions_dates_and_reports_failures(spark, tmp_path):
    folder = tmp_path / "charts"
    folder.mkdir()
    for d in ("20251001", "20251003"):
        (folder / f"{d}.json").write_text('{"boxOfficeResult": {"dailyBoxOfficeList": []}}', encoding="utf-8")
    register(spark)
    df = (
        spark.read.format("boxoffice_charts")
        .option("start", "20251001")
        .option("end", "20251004")
        .option("url_template", f"file://{folder}/{{target_dt}}.json")
        .option("dates_per_partition", "2")
        .load()
    )
    assert df.rdd.getNumPartitions() == 2
    got = {r.target_dt: (r.status, r.error is None) for r in df.collect()}
    assert got == {"20251001": (200, True), "20251002": (None, False), "20251003": (200, True), "20251004": (None, False)}


@pytest.mark.parametrize(
    "condition, wanted",
    [
        ("target_dt = '20251003'", [3]),
        ("target_dt IN ('20251002', '20251009', '20251101')", [2, 9]),
        ("target_dt >= '20251004' AND target_dt < '20251007' AND status = 200", [4, 5, 6]),
        ("target_dt > '20251028' AND target_dt <= '20251030'", [29, 30]),
        ("target_dt LIKE '2025102%'", list(range(20, 30))),
        ("target_dt = '20240101'", []),
    ],
)
def test_filters_limit_the_requested_dates(spark, condition, wanted):
    register(spark)
    source = spark.read.format("boxoffice_charts").options(start="20251001", end="20251031", dates_per_partition="1")
    rows = source.option("url_template", "data:,{target_dt}").load().where(condition)
    assert rows.rdd.getNumPartitions() == max(1, len(wanted))
    assert sorted(r.body for r in rows.collect()) == [f"202510{d:02}" for d in wanted]


def test_restarted_stream_requests_no_date_twice(spark, tmp_path):
    register(spark)
    requested = []

    def run(end: str) -> None:
        source = spark.readStream.format("boxoffice_charts").options(start="20251001", end=end, dates_per_partition="2")
        query = (
            source.option("url_template", "data:,{target_dt}")
            .load()
            .writeStream.foreachBatch(lambda batch, _: requested.extend(r.body for r in batch.collect()))
            .option("checkpointLocation", str(tmp_path / "progress"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    for end in ("20251003", "20251003", "20251005"):
        run(end)
    assert sorted(requested) == [f"2025100{d}" for d in range(1, 6)]


def test_live_daily_chain_loads_fetched_charts(spark, tmp_path, lake):
    import datetime as dt
    import json

    from marquee.plans import ingest

    folder = tmp_path / "daily"
    folder.mkdir()
    entry = {"rnum": "1", "rank": "1", "movieCd": "A", "movieNm": "가", "salesAmt": "1,000", "openDt": "2025-09-01"}
    body = {"boxOfficeResult": {"boxofficeType": "일별", "showRange": "20251001~20251001", "dailyBoxOfficeList": [entry]}}
    (folder / "20251001.json").write_text(json.dumps(body, ensure_ascii=False), encoding="utf-8")
    dates = spark.createDataFrame([("20251001",), ("20251002",)], "target_dt string")
    result = ingest.fetch_and_ingest_chart(lake, dates, f"file://{folder}/{{target_dt}}.json")
    rows = lake.read(result.table).collect()
    assert [(r.movieCd, r.salesAmt, r.load_dt) for r in rows] == [("A", None, dt.date(2025, 10, 1))]
    assert lake.read(lake.raw("daily_boxoffice_responses")).count() == 2
    assert lake.read(lake.raw("daily_boxoffice_rejects")).count() == 1


def test_live_detail_chain_fetches_only_new_codes(spark, tmp_path, lake):
    import json

    from marquee import schemas
    from marquee.plans import ingest

    folder = tmp_path / "movie"
    folder.mkdir()
    for code in ("A", "B"):
        doc = {"movieInfoResult": {"movieInfo": {"movieCd": code, "movieNm": f"title {code}", "genres": [{"genreNm": "드라마"}]}}}
        (folder / f"{code}.json").write_text(json.dumps(doc, ensure_ascii=False), encoding="utf-8")
    stored = spark.createDataFrame([("A", "old", None, None, None, None, None, None, None, [], [], [], [])], schemas.RAW_DETAIL)
    ingest.load_raw_details(lake, stored)
    chart = spark.createDataFrame([("A",), ("B",), ("C",)], "movieCd string")
    appended = ingest.fetch_and_ingest_details(lake, chart, f"file://{folder}/{{movie_cd}}.json")
    assert [(r.movieCd, r.movieNm) for r in appended.collect()] == [("B", "title B")]
    names = {r.movieCd: r.movieNm for r in lake.read(lake.raw("movie_details")).collect()}
    assert names == {"A": "old", "B": "title B"}
    assert [r.movie_cd for r in lake.read(lake.raw("movie_details_rejects")).collect()] == ["C"]
