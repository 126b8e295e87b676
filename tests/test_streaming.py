"""Streams equal the batch result whatever the micro-batch boundaries and restarts.

The stored responses and landed files are split into several arriving files
here; the stream then reads one file per micro-batch.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import normalize
from marquee import schemas
from marquee.operators.envelope import chart_rows
from marquee.sources.delivered import read_delivered
from marquee.sources.tables import Lake
from marquee.streaming import ingest
from marquee.streaming.ingest import stream_chart_responses, stream_landed_files


def _rows(df):
    return Counter(tuple(normalize(v) for v in r) for r in df.collect())


def _land_in_parts(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files, oldest ``order_col`` first, so arrival order follows time."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(folder)


def test_chart_stream_equals_batch_across_restarts(spark, odd, tmp_path):
    responses = read_delivered(spark, odd, "chart_responses")
    arriving = str(tmp_path / "arriving")
    first = responses.where("fetched_at < timestamp'2021-01-01'")
    later = responses.where("fetched_at >= timestamp'2021-01-01'")
    _land_in_parts(first, arriving, "fetched_at", 3)
    lake = Lake.scratch(spark, "t_chart_stream")
    stream_chart_responses(lake, arriving, "daily", max_files_per_trigger=1)
    _land_in_parts(later, arriving, "fetched_at", 2)
    stream_chart_responses(lake, arriving, "daily", max_files_per_trigger=1)
    table = stream_chart_responses(lake, arriving, "daily", max_files_per_trigger=1)
    assert _rows(lake.read(table)) == _rows(chart_rows(responses, "daily"))


def test_landed_file_stream_restart_and_redelivery(spark, odd, tmp_path):
    files = read_delivered(spark, odd, "landed_csv")
    arriving = str(tmp_path / "files")
    _land_in_parts(files, arriving, "written_at", 4)
    once = Lake.scratch(spark, "t_files_once")
    stream_landed_files(once, arriving)
    expected = _rows(once.read(once.raw("daily_boxoffice")))

    staged = str(tmp_path / "files_staged")
    lake = Lake.scratch(spark, "t_files_restart")
    _land_in_parts(files.where("file_id % 2 = 0"), staged, "written_at", 2)
    stream_landed_files(lake, staged, max_files_per_trigger=1)
    _land_in_parts(files.where("file_id % 2 = 1"), staged, "written_at", 2)
    stream_landed_files(lake, staged, max_files_per_trigger=1)
    before = _rows(lake.read(lake.raw("daily_boxoffice")))
    stream_landed_files(lake, staged, max_files_per_trigger=1)
    after = _rows(lake.read(lake.raw("daily_boxoffice")))
    assert before == expected and after == expected


def _content(code):
    header = "﻿" + ",".join(schemas.column_names(schemas.RAW_DAILY))
    return header + f"\n일별,20251001~20251001,1,1,0,OLD,{code},t,,1,1,1,1,1,1,1,1,1,1,1,2025-10-01\n"


def _land_one_by_one(spark, folder, contents):
    """Land made-up files of one date, an hour apart, each as an arriving file of its own."""
    for i, content in enumerate(contents, 1):
        row = (i, f"{i}.csv", "20251001", dt.datetime(2025, 10, 1, i), content)
        spark.createDataFrame([row], schemas.LANDED_FILES).coalesce(1).write.mode("append").parquet(folder)


def test_a_run_writes_a_date_once_however_many_batches_deliver_it(spark, lake, tmp_path, monkeypatch):
    folder = str(tmp_path / "many")
    _land_one_by_one(spark, folder, [_content("A"), "no records", _content("B"), "a\nbad record", _content("C")])
    loads = []
    load = Lake.replace_load_dates
    monkeypatch.setattr(Lake, "replace_load_dates", lambda *args: (loads.append(args[1]), load(*args)))
    table = stream_landed_files(lake, folder, max_files_per_trigger=1)
    assert [r.movieCd for r in lake.read(table).collect()] == ["C"]
    assert loads == [table]
    # The rejects of every micro-batch are reported, not only the last one's.
    assert sorted(r.file_id for r in lake.read(lake.raw("landed_file_rejects")).collect()) == [2, 4]


def test_files_parsed_before_a_stop_are_loaded_by_the_next_run(spark, lake, tmp_path, monkeypatch):
    folder = str(tmp_path / "stopped")
    _land_one_by_one(spark, folder, [_content("A"), _content("B")])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "stage_and_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            stream_landed_files(lake, folder, max_files_per_trigger=1)
    assert lake.read(lake.raw("daily_boxoffice")).isEmpty()
    for _ in range(2):
        table = stream_landed_files(lake, folder, max_files_per_trigger=1)
        assert [r.movieCd for r in lake.read(table).collect()] == ["B"]


def test_redelivered_file_replaces_its_date(spark, tmp_path):
    t0 = dt.datetime(2025, 10, 1, 9)
    first = spark.createDataFrame([(1, "a.csv", "20251001", t0, _content("A"))], schemas.LANDED_FILES)
    again = spark.createDataFrame([(2, "b.csv", "20251001", t0 + dt.timedelta(hours=1), _content("B"))], schemas.LANDED_FILES)
    folder = str(tmp_path / "redelivery")
    first.write.parquet(folder)
    lake = Lake.scratch(spark, "t_redelivery")
    table = stream_landed_files(lake, folder)
    assert [r.movieCd for r in lake.read(table).collect()] == ["A"]
    again.write.mode("append").parquet(folder)
    stream_landed_files(lake, folder)
    assert [r.movieCd for r in lake.read(table).collect()] == ["B"]
