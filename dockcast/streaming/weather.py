"""Consumers of the weather topic."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockcast.functions.times import utc_month
from dockcast.operators.latest import get_latest_per_hour
from dockcast.operators.messages import WEATHER_FEED
from dockcast.operators.windows import (
    DEFAULT_WINDOWS,
    SlidingWindows,
    weather_averages,
    with_text_labels,
)
from dockcast.sinks import Sink
from dockcast.sinks.keyed_table import KeyedTable
from dockcast.sources.topics import Topic
from dockcast.streaming.runner import Run, consume, start

AVERAGES_SCHEMA = (
    "window STRUCT<start: TIMESTAMP, end: TIMESTAMP>, meteo_date DATE, avg_temperature DOUBLE,"
    " avg_wind DOUBLE"
)
LABELLED_AVERAGES_KEY = ("window", "date_only")
LABELLED_AVERAGES_SCHEMA = (
    "window STRUCT<start: TIMESTAMP, end: TIMESTAMP>, window_start STRING, window_end STRING,"
    " date_only STRING, avg_temperature DOUBLE, avg_wind DOUBLE"
)


def start_averages(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    run: Run,
    windows: SlidingWindows = DEFAULT_WINDOWS,
    labelled: bool = False,
) -> StreamingQuery:
    """Emit all sliding-window averages after each batch (complete mode), including late data.

    If ``labelled`` is true, the output uses the storage schema, with text labels.
    """
    messages_df = consume(spark, topic, WEATHER_FEED.only("temperature", "wind"), run)
    averages_df = weather_averages(messages_df, windows)
    return start(
        with_text_labels(averages_df) if labelled else averages_df,
        sink,
        "complete",
        run,
    )


def get_hourly_weather_table(path: str) -> KeyedTable:
    """Return the table maintained by :func:`start_hourly`."""
    schema = "hour_start TIMESTAMP, message_id BIGINT, temperature INT, wind INT, messages BIGINT"
    return KeyedTable(path, schema, ["hour_start"], "month", utc_month("hour_start"))


def start_hourly(
    spark: SparkSession, topic: Topic, output: str, run: Run
) -> StreamingQuery:
    """Upsert the latest weather for each hour. An older message never overwrites a newer one."""
    hourly_df = get_latest_per_hour(consume(spark, topic, WEATHER_FEED, run))
    return start(hourly_df, get_hourly_weather_table(output).amend, "update", run)
