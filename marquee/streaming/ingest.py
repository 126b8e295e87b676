"""Streaming loaders: stored chart responses, landed CSV files and detail enrichment."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import schemas
from marquee.operators.detail import detail_lookup, fit_widths, project_detail
from marquee.operators.envelope import chart_rows_from_envelopes, parse_envelopes
from marquee.operators.keys import candidate_codes, new_keys
from marquee.plans.ingest import stage_and_publish
from marquee.sources import landed_files
from marquee.session import scoped_conf
from marquee.sources.storage import remove_own_folder
from marquee.sources.tables import DYNAMIC, Lake
from marquee.streaming.deliveries import newer_deliveries, record_deliveries

#: Raw-database table of the rows of parsed files that are not loaded yet.
WAITING_ROWS = "landed_file_rows"


@dataclass
class StreamRun:
    """Where a stream keeps its progress and what it reads.

    ``source`` is a folder that files arrive in; ``file_glob`` limits the
    stream to matching file names in it.
    """

    lake: Lake
    name: str
    source: str
    max_files_per_trigger: int | None = None
    file_glob: str | None = None

    @property
    def checkpoint(self) -> str:
        return self.lake.path("_streams", self.name)


def _read_stream(spark: SparkSession, run: StreamRun, schema: StructType) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if run.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", run.max_files_per_trigger)
    if run.file_glob:
        reader = reader.option("pathGlobFilter", run.file_glob)
    return reader.parquet(run.source)


def _run_available(stream: DataFrame, run: StreamRun, handler) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .queryName(run.name)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _keep_by_batch(lake: Lake, table: str, kept: DataFrame, batch_id: int) -> None:
    """Replace this micro-batch's partition of a table of rejects or waiting rows (idempotent on replay)."""
    qualified = lake.raw(table)
    # Few rows go to few files, whatever the number of shuffle partitions.
    rows = kept.hint("rebalance").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if not lake.exists(qualified):
        lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.raw_db}")
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        lake.spark.sql(
            f"CREATE TABLE {qualified} ({ddl}) USING parquet PARTITIONED BY (batch_id) "
            f"LOCATION '{lake.path(lake.raw_db, table)}'"
        )
    # A micro-batch has a session of its own, whose settings hold for its writes.
    with scoped_conf(rows.sparkSession, DYNAMIC):
        rows.select(*lake.read(qualified).columns).write.insertInto(qualified, overwrite=True)


def stream_chart_responses(lake: Lake, source: str, chart: str = "daily", week_mode: int = 0,
                           max_files_per_trigger: int | None = None, file_glob: str | None = None) -> str:
    """Stream stored chart responses of one chart into its raw table; return the table name.

    Each micro-batch quarantines its invalid responses and reloads the load
    dates whose best valid response in the batch is newer than the one loaded.
    """
    spark = lake.spark
    table = "daily_boxoffice" if chart == "daily" else "weekly_boxoffice"
    qualified = lake.ensure_raw_table(table)
    log_table = lake.raw(f"{table}_deliveries")
    run = StreamRun(lake, f"{table}_responses", source, max_files_per_trigger, file_glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("chart") == chart)
        if chart == "weekly":
            rows = rows.where(F.col("week_mode") == week_mode)
        classified = parse_envelopes(rows).cache()
        _keep_by_batch(lake, f"{table}_rejects", classified.where("NOT accepted").select(
            "response_id", "target_dt", "fetched_at", "status", "reason"), batch_id)
        candidates = classified.where("accepted").select(
            F.to_date("target_dt", "yyyyMMdd").alias("load_dt"),
            F.col("response_id").alias("source_id"),
            F.col("fetched_at").alias("delivered_at"),
        )
        winners = newer_deliveries(lake, log_table, candidates).cache()
        if not winners.isEmpty():
            chosen = classified.join(winners.select(F.col("source_id").alias("response_id")), "response_id", "left_semi")
            stage_and_publish(lake, chart_rows_from_envelopes(chosen, chart), qualified, f"{table}-batch{batch_id}")
            record_deliveries(lake, log_table, winners)
        winners.unpersist()
        classified.unpersist()

    _run_available(_read_stream(spark, run, schemas.CHART_RESPONSES), run, handle)
    return qualified


def stream_landed_files(lake: Lake, source: str, max_files_per_trigger: int | None = None,
                        file_glob: str | None = None) -> str:
    """Stream landed daily CSV files into the raw daily table; return the table name.

    A file is good when every record parses into the 21 typed columns and it
    has at least one record. Per load date the good file with the latest
    written_at (then file_id) wins; bad and header-only files change nothing
    and are reported in ``<raw_db>.landed_file_rejects``.

    Each micro-batch parses its files and keeps the rows of the good ones in
    ``<raw_db>.landed_file_rows``. The run then loads them all at once, so a
    load date is written once however many micro-batches deliver it. Rows that
    a stopped run leaves there are loaded by the next run.
    """
    spark = lake.spark
    qualified = lake.ensure_raw_table("daily_boxoffice")
    run = StreamRun(lake, "landed_files", source, max_files_per_trigger, file_glob)
    parsed: set[int] = set()
    cores = spark.sparkContext.defaultParallelism

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(*schemas.column_names(schemas.LANDED_FILES))
        # One arriving file holds many landed ones, which all cores then parse.
        spread = files if files.rdd.getNumPartitions() >= cores else files.repartition(cores)
        records = landed_files.landed_records(spread).cache()
        status = landed_files.file_status(records, files)
        _keep_by_batch(lake, "landed_file_rejects", status.where("NOT good").select(
            "file_id", "object_key", "load_dt", "records", "bad_records"), batch_id)
        _keep_by_batch(lake, WAITING_ROWS, landed_files.good_file_rows(records, status), batch_id)
        parsed.add(batch_id)
        records.unpersist()

    try:
        _run_available(_read_stream(spark, run, schemas.LANDED_FILES), run, handle)
    finally:
        _load_waiting_files(lake, qualified, parsed)
    return qualified


def _load_waiting_files(lake: Lake, qualified: str, parsed: set[int]) -> None:
    """Load each date's latest waiting file if it is newer than the loaded one; then no file waits.

    Files of the micro-batches ``parsed`` in this run are removed; those of earlier runs are only forgotten.
    """
    waiting = lake.raw(WAITING_ROWS)
    batches = [r[0] for r in lake.spark.sql(f"SHOW PARTITIONS {waiting}").collect()] if lake.exists(waiting) else []
    if not batches:
        return
    log_table = lake.raw("daily_boxoffice_files")
    lake.spark.catalog.refreshTable(waiting)
    rows = lake.read(waiting).withColumn("load_dt", F.to_date("file_load_dt", "yyyyMMdd"))
    # A file that arrives again in a later micro-batch counts once.
    candidates = rows.groupBy("load_dt", F.col("file_id").alias("source_id"), F.col("written_at").alias("delivered_at")).agg(
        F.min("batch_id").alias("batch_id")
    )
    winners = newer_deliveries(lake, log_table, candidates).cache()
    if not winners.isEmpty():
        chosen = rows.join(winners.select("batch_id", F.col("source_id").alias("file_id")), ["batch_id", "file_id"], "left_semi")
        stage_and_publish(lake, chosen.select(*schemas.column_names(schemas.RAW_DAILY)), qualified, "files")
        record_deliveries(lake, log_table, winners)
    winners.unpersist()
    lake.spark.sql(f"ALTER TABLE {waiting} DROP IF EXISTS {', '.join(f'PARTITION ({b})' for b in batches)}")
    for batch_id in parsed:
        remove_own_folder(lake.spark, lake.path(lake.raw_db, WAITING_ROWS, f"batch_id={batch_id}"))


def stream_detail_enrichment(lake: Lake, source: str, responses: DataFrame, chart_schema: StructType,
                             max_files_per_trigger: int | None = None, file_glob: str | None = None) -> str:
    """Stream chart rows; append details for codes not yet stored, each appended once.

    ``responses`` holds the stored detail responses the lookup reads. A code
    appended by an earlier micro-batch is stored, so a replayed batch finds it
    and appends nothing again.
    """
    spark = lake.spark
    qualified = lake.ensure_raw_table("movie_details")
    run = StreamRun(lake, "detail_enrichment", source, max_files_per_trigger, file_glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_keys(candidate_codes(batch, "movieCd"), lake.read(qualified))
        # Only the responses of new codes are parsed.
        lookup = detail_lookup(responses.join(fresh.select("movie_cd"), "movie_cd", "left_semi"))
        accepted = fresh.join(lookup.where("accepted"), "movie_cd")
        rows = fit_widths(project_detail(accepted))
        staged = lake.path("_appended", f"details-batch{batch_id}-{uuid.uuid4().hex[:8]}")
        rows.write.mode("errorifexists").parquet(staged)
        lake.append(qualified, spark.read.schema(schemas.RAW_DETAIL).parquet(staged))

    _run_available(_read_stream(spark, run, chart_schema), run, handle)
    return qualified
