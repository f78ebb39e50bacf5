"""Weather feed plans: sliding-window averages, hourly values and forecast error."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.payloads import weather_event_time
from dockcast.operators.messages import WEATHER_FEED, decode
from dockcast.operators.quality import compute_forecast_errors
from dockcast.operators.snapshots import flatten_weather_entries
from dockcast.operators.windows import weather_averages, with_window_bounds
from dockcast.plans.inputs import load_hourly_weather
from dockcast.sinks import fan_out
from dockcast.sinks.console import print_batch
from dockcast.sinks.documents import FolderCollection, make_document_sink
from dockcast.sinks.result_log import ResultLog
from dockcast.sources import tables
from dockcast.storage.scratch import resolve_work_folder
from dockcast.streaming.runner import Run
from dockcast.streaming.weather import (
    AVERAGES_SCHEMA,
    LABELLED_AVERAGES_KEY,
    LABELLED_AVERAGES_SCHEMA,
    get_hourly_weather_table,
    start_averages,
    start_hourly,
)


def weather_averages_to_console(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Print all weather averages after each batch of the topic; return the last batch."""
    folder = resolve_work_folder(spark, "weather-averages-console", output)
    log = ResultLog(join(folder, "printed"), AVERAGES_SCHEMA, "parquet")
    topic = tables.weather_topic(data_dir)
    sink = fan_out(print_batch, log.append)
    start_averages(spark, topic, sink, Run.inside(folder)).awaitTermination()
    return with_window_bounds(log.last_batch(spark))


def weather_averages_to_json_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append all weather averages to a JSON Lines log after each batch; return the last batch."""
    folder = resolve_work_folder(spark, "weather-averages-log", output)
    log = ResultLog(join(folder, "log"), LABELLED_AVERAGES_SCHEMA)
    topic = tables.weather_topic(data_dir)
    start_averages(
        spark, topic, log.append, Run.inside(folder), labelled=True
    ).awaitTermination()
    return log.last_batch(spark).drop("window")


def weather_averages_to_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert all weather averages into a collection after each batch; return the last batch."""
    folder = resolve_work_folder(spark, "weather-averages-documents", output)
    collection = FolderCollection(folder, "documents", "weather_averages")
    topic = tables.weather_topic(data_dir)
    sink = make_document_sink(collection, LABELLED_AVERAGES_KEY)
    start_averages(
        spark, topic, sink, Run.inside(folder), labelled=True
    ).awaitTermination()
    return collection.last_batch(spark, LABELLED_AVERAGES_SCHEMA).drop("window")


def weather_averages_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average weather over sliding windows; date-only messages use their hour, not midnight."""
    messages = decode(tables.weather_topic(data_dir).read(spark), WEATHER_FEED)
    events = messages.withColumn("event_time", weather_event_time())
    extra_aggs = [F.count("*").alias("messages")]
    return with_window_bounds(
        weather_averages(events, time="event_time", also=extra_aggs)
    )


def weather_hourly_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest weather message for each hour into a table and return the table."""
    folder = resolve_work_folder(spark, "weather-hours", output)
    topic = tables.weather_topic(data_dir)
    table_path = join(folder, "table")
    start_hourly(spark, topic, table_path, Run.inside(folder)).awaitTermination()
    return get_hourly_weather_table(table_path).read(spark)


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error against observed weather, by factor and lead time in hours."""
    entries = flatten_weather_entries(tables.weather_responses(spark, data_dir))
    return compute_forecast_errors(entries, load_hourly_weather(spark, data_dir))
