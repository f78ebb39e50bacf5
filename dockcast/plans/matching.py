"""Event-time joins of bike and weather data, from stored history and from the topics."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.defaults import MUNICIPALITY
from dockcast.functions.measures import in_municipality
from dockcast.functions.times import utc_day
from dockcast.operators import joins
from dockcast.operators.ordered import get_first_per_key
from dockcast.operators.windows import with_window_bounds
from dockcast.plans.inputs import load_hourly_weather, load_updates
from dockcast.schemas import BIKES
from dockcast.sinks import fan_out
from dockcast.sinks.console import print_batch
from dockcast.sinks.exports import export_table
from dockcast.sinks.result_log import ResultLog
from dockcast.sources import tables
from dockcast.storage.files import generate_unique_name
from dockcast.storage.frames import cached
from dockcast.storage.scratch import resolve_work_folder
from dockcast.streaming.combined import (
    PAIRED_WINDOWS_SCHEMA,
    BikesWithWeather,
    get_hourly_join_table,
)
from dockcast.streaming.runner import Run


def _load_station_and_weather_readings(
    spark: SparkSession, data_dir: str, municipality: str
) -> tuple[DataFrame, DataFrame]:
    readings = tables.station_readings(spark, data_dir).filter(
        in_municipality(municipality)
    )
    return readings, tables.weather_readings(spark, data_dir)


def _build_bike_weather_jobs(data_dir: str, municipality: str) -> BikesWithWeather:
    station_topic = tables.station_topic(data_dir)
    weather_topic = tables.weather_topic(data_dir)
    return BikesWithWeather(station_topic, weather_topic, municipality)


def bikes_weather_exact_join(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Join station readings to weather readings on exact event time."""
    return joins.join_on_event_time(
        *_load_station_and_weather_readings(spark, data_dir, municipality)
    ).select(
        "reading_id",
        "observation_id",
        "stationcode",
        "duedate",
        BIKES,
        "temperature",
        "wind",
    )


def bikes_weather_windows(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Compute sliding-window bike totals and weather averages from history joined on event time."""
    readings, weather = _load_station_and_weather_readings(
        spark, data_dir, municipality
    )
    # Few readings match an observation time, so semi-join first to avoid shuffling the rest.
    matched = readings.join(weather, F.col("duedate") == F.col("date"), "left_semi")
    return with_window_bounds(joins.aggregate_matched_windows(matched, weather))


def join_coverage(
    spark: SparkSession, data_dir: str, municipality: str = MUNICIPALITY
) -> DataFrame:
    """Count readings per day that an exact-time join drops or duplicates, versus an hourly join."""
    return joins.compute_join_coverage(
        *_load_station_and_weather_readings(spark, data_dir, municipality)
    )


def bikes_weather_hourly_join(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Export deduplicated updates joined to hourly weather, partitioned by day."""
    hourly_weather = load_hourly_weather(spark, data_dir)
    joined = joins.with_hourly_weather(
        load_updates(spark, data_dir, municipality), hourly_weather, "left"
    )
    analysis = joined.select(
        "stationcode",
        "duedate",
        "hour_start",
        BIKES,
        "capacity",
        *hourly_weather.drop("hour_start").columns,
        utc_day("duedate").alias("day"),
    )
    folder = resolve_work_folder(spark, "analysis-table", output)
    return export_table(analysis, folder, partition_by="day").drop("day")


def bikes_weather_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join station updates to the latest weather observation, with a three-hour lookback."""
    updates = load_updates(spark, data_dir).select("stationcode", "duedate", BIKES)
    return joins.with_latest_weather(updates, tables.weather_readings(spark, data_dir))


def bikes_weather_to_console(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Join both topics on event time, print each window once and return its last printed version.

    Windows still open after the backlog is processed are also printed, but are not finalized. A
    later run with the same ``output`` reprints one only if on-time messages have updated it.
    """
    folder = resolve_work_folder(spark, "bikes-weather-console", output)
    printed_log = ResultLog(join(folder, "printed"), PAIRED_WINDOWS_SCHEMA, "parquet")
    job = _build_bike_weather_jobs(data_dir, municipality)
    key_columns = ["window", "date"]

    def print_changed_windows(windows: DataFrame, batch_id: str) -> None:
        already_printed = printed_log.read(windows.sparkSession)
        changed_windows = windows.join(
            already_printed, [*key_columns, "pairs"], "left_anti"
        )
        if not changed_windows.isEmpty():
            fan_out(print_batch, printed_log.append)(changed_windows, batch_id)

    run = Run.inside(folder)
    job.start_windows(spark, print_changed_windows, run).awaitTermination()
    with cached(job.open_windows(spark, run)) as open_windows:
        print_changed_windows(open_windows, f"{generate_unique_name()}-open")
    latest_windows = get_first_per_key(
        printed_log.read(spark), key_columns, [F.desc("pairs")]
    )
    return latest_windows.drop("window", "pairs", "batch")


def stream_hourly_bikes_weather(
    spark: SparkSession,
    data_dir: str,
    municipality: str = MUNICIPALITY,
    output: str | None = None,
) -> DataFrame:
    """Join both topics by hour, deduplicating repeated polls, and return the hourly table."""
    folder = resolve_work_folder(spark, "bikes-weather-hours", output)
    table_path = join(folder, "table")
    job = _build_bike_weather_jobs(data_dir, municipality)
    job.start_hours(spark, table_path, Run.inside(folder)).awaitTermination()
    return get_hourly_join_table(table_path).read(spark)
