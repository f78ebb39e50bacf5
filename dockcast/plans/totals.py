"""Sliding-window bike totals: streaming jobs per sink type, replays and historical batch jobs."""

from dataclasses import replace
from datetime import datetime
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.defaults import LOCAL_ZONE, MUNICIPALITY, STUDY_CUTOFF
from dockcast.functions.times import utc_week
from dockcast.maintenance.backfill import backfill_totals, load_totals, get_totals_table
from dockcast.operators.windows import compute_municipal_bike_totals, with_window_bounds
from dockcast.sinks import fan_out
from dockcast.sinks.console import print_batch
from dockcast.sinks.documents import FolderCollection, make_document_sink
from dockcast.sinks.result_log import ResultLog, get_latest_versions
from dockcast.sources import tables
from dockcast.storage.scratch import resolve_work_folder
from dockcast.streaming.bike_totals import (
    TOTALS_KEY,
    TOTALS_SCHEMA,
    BikeTotals,
    totals_table,
)
from dockcast.streaming.replay import WeeklyReplay
from dockcast.streaming.runner import (
    DISABLE_NO_DATA_BATCHES,
    Run,
    simulate_crash_before_commit,
)


def bike_totals_to_console(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Print all bike totals after each batch of the station topic; return the last batch."""
    folder = resolve_work_folder(spark, "bike-totals-console", output)
    log = ResultLog(join(folder, "printed"), TOTALS_SCHEMA, "parquet")
    job = BikeTotals(tables.station_topic(data_dir), municipality)
    sink = fan_out(print_batch, log.append)
    job.start_complete(spark, sink, Run.inside(folder)).awaitTermination()
    return with_window_bounds(log.last_batch(spark))


def bike_totals_to_json_lines(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Append updated bike totals to a JSON Lines log; return the latest record per key."""
    folder = resolve_work_folder(spark, "bike-totals-log", output)
    log = ResultLog(join(folder, "log"), TOTALS_SCHEMA)
    job = BikeTotals(tables.station_topic(data_dir), municipality)
    job.start_changed(spark, log.append, Run.inside(folder)).awaitTermination()
    return with_window_bounds(get_latest_versions(log.read(spark), TOTALS_KEY))


def bike_totals_to_documents(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Insert updated bike totals into a collection; return the latest document per key."""
    folder = resolve_work_folder(spark, "bike-totals-documents", output)
    collection = FolderCollection(folder, "documents", "bike_totals")
    job = BikeTotals(tables.station_topic(data_dir), municipality)
    sink = make_document_sink(collection, TOTALS_KEY)
    job.start_changed(spark, sink, Run.inside(folder)).awaitTermination()
    return with_window_bounds(
        get_latest_versions(collection.read(spark, TOTALS_SCHEMA), TOTALS_KEY)
    )


def bike_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Upsert the current total per window into a table, with a simulated crash and restart.

    The job crashes after writing the batch for the topic's first file but before committing it.
    The restart replays that batch idempotently and then processes the remaining files.
    """
    folder = resolve_work_folder(spark, "bike-totals-table", output)
    table = totals_table(join(folder, "table"), "messages")
    topic = tables.station_topic(data_dir)
    run = Run.inside(folder)
    per_file_job = BikeTotals(replace(topic, files_per_batch=1), municipality)
    simulate_crash_before_commit(
        lambda sink: per_file_job.start_current(spark, sink, run), table.amend
    )
    BikeTotals(topic, municipality).start_current(
        spark, table.amend, run
    ).awaitTermination()
    return with_window_bounds(
        table.read(spark).select(*TOTALS_KEY, "messages", "num_bikes_available")
    )


def bike_totals_update_log(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Replay the station topic in weekly batches and log updated totals, dropping late messages."""
    folder = resolve_work_folder(spark, "bike-totals-updates", output)
    log = ResultLog(join(folder, "log"), f"batch_week DATE, {TOTALS_SCHEMA}")
    replay = WeeklyReplay(spark, join(folder, "replay"), tables.station_topic(data_dir))
    # Weeks are replayed in order, so an updated total's latest message is from the current batch.
    batch_week = utc_week(F.max("received_at")).alias("batch_week")
    job = BikeTotals(replay.topic, municipality)
    run = Run.inside(folder, continuous=True)
    replay.play(
        job.start_changed(spark, log.append, run, also=[batch_week]), replay.waiting()
    )
    return with_window_bounds(log.read(spark)).select(
        "batch_week", "window_start", "window_end", "date", "num_bikes_available"
    )


def bike_totals_closed_windows(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Replay the station topic in weekly batches and write each total once its window closes."""
    folder = resolve_work_folder(spark, "bike-totals-closed", output)
    log = ResultLog(join(folder, "table"), TOTALS_SCHEMA, "parquet")
    replay = WeeklyReplay(spark, join(folder, "replay"), tables.station_topic(data_dir))
    job = BikeTotals(replay.topic, municipality)
    weeks = replay.waiting()
    # Each batch emits the windows closed by the previous batch's watermark, so only the last week
    # needs a trailing no-data batch. The job is restarted for that week.
    data_only_run = Run.inside(
        folder, continuous=True, settings=DISABLE_NO_DATA_BATCHES
    )
    replay.play(job.start_closed(spark, log.append, data_only_run), weeks[:-1])
    replay.deliver(weeks[-1:])
    job.start_closed(spark, log.append, Run.inside(folder)).awaitTermination()
    return with_window_bounds(log.read(spark).drop("batch"))


def stream_dedup_bike_totals(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Compute streaming bike totals over deduplicated station updates."""
    folder = resolve_work_folder(spark, "bike-totals-distinct", output)
    table = totals_table(join(folder, "table"), "updates")
    job = BikeTotals(tables.station_topic(data_dir), municipality)
    job.start_deduplicated(spark, table.amend, Run.inside(folder)).awaitTermination()
    return with_window_bounds(
        table.read(spark).select(*TOTALS_KEY, "updates", "num_bikes_available")
    )


def bike_totals_by_municipality(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute sliding-window bike totals per municipality from the history, in local time."""
    return compute_municipal_bike_totals(
        tables.station_readings(spark, data_dir), zone=zone
    )


def bike_totals_backfill(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = STUDY_CUTOFF,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Backfill the totals table with readings received since ``cutoff``; return the changes.

    If the table does not exist, it is first initialized from readings received before ``cutoff``.
    """
    table = get_totals_table(
        join(resolve_work_folder(spark, "bike-totals-backfill", output), "table")
    )
    history = tables.station_readings(spark, data_dir)
    is_new = F.col("received_at") >= cutoff
    if not table.exists(spark):
        load_totals(table, history.filter(~is_new), municipality)
    return backfill_totals(table, history, history.filter(is_new), municipality)
