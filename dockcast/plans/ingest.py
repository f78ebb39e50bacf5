"""Ingestion plans that decode, flatten, publish and archive feed data."""

from functools import reduce
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.defaults import LOCAL_ZONE, PUBLISHED_POSITION
from dockcast.functions.times import format_utc_date
from dockcast.maintenance.quarantine import REJECTED, quarantine_invalid_messages
from dockcast.maintenance.republish import republish_readings
from dockcast.operators import snapshots
from dockcast.operators.messages import (
    STATION_FEED,
    WEATHER_FEED,
    decode_with_raw_time,
    decode,
)
from dockcast.schemas import BIKES, STATION_MESSAGE, WEATHER_MESSAGE
from dockcast.sources import tables
from dockcast.sources.topics import FolderTopic
from dockcast.storage.scratch import resolve_work_folder
from dockcast.streaming.archive import read_archive, start_archive
from dockcast.streaming.producers import start_station_producer, start_weather_producer
from dockcast.streaming.runner import Run


def station_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode station messages into six typed columns; unparseable values become null."""
    messages = decode(tables.station_topic(data_dir).read(spark), STATION_FEED)
    return messages.select("message_id", *STATION_MESSAGE.names)


def weather_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode weather messages into typed columns, adding epoch seconds and the UTC date."""
    return decode(tables.weather_topic(data_dir).read(spark), WEATHER_FEED).select(
        "message_id",
        *WEATHER_MESSAGE.names,
        F.unix_seconds("date").alias("epoch_seconds"),
        format_utc_date("date").alias("date_only"),
    )


def station_snapshots_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten station responses to one typed row per record, with all of its fields."""
    return snapshots.flatten_station_records(tables.station_responses(spark, data_dir))


def weather_snapshots_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten weather responses to one typed row per hourly entry, with its full event time."""
    return snapshots.flatten_weather_entries(tables.weather_responses(spark, data_dir))


def station_feed_publish(
    spark: SparkSession,
    data_dir: str,
    position: int | None = PUBLISHED_POSITION,
    output: str | None = None,
) -> DataFrame:
    """Run the station producer on the raw responses and return the contents of its topic."""
    folder = resolve_work_folder(spark, "station-producer", output)
    topic = FolderTopic(join(folder, "topic")).create(spark)
    responses = tables.station_responses(spark, data_dir, streaming=True)
    start_station_producer(
        responses, topic, Run.inside(folder), position
    ).awaitTermination()
    return decode_with_raw_time(topic.read(spark), STATION_FEED).select(
        *STATION_MESSAGE.names
    )


def station_feed_publish_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every record in the raw station responses instead of one per response."""
    return station_feed_publish(spark, data_dir, position=None, output=output)


def weather_feed_publish(
    spark: SparkSession,
    data_dir: str,
    position: int | None = PUBLISHED_POSITION,
    output: str | None = None,
) -> DataFrame:
    """Run the weather producer on the raw responses and return the contents of its topic."""
    folder = resolve_work_folder(spark, "weather-producer", output)
    topic = FolderTopic(join(folder, "topic")).create(spark)
    responses = tables.weather_responses(spark, data_dir, streaming=True)
    start_weather_producer(
        responses, topic, Run.inside(folder), position
    ).awaitTermination()
    return decode_with_raw_time(topic.read(spark), WEATHER_FEED).select(
        *WEATHER_MESSAGE.names
    )


def station_history_republish(
    spark: SparkSession,
    data_dir: str,
    zone: str = LOCAL_ZONE,
    output: str | None = None,
) -> DataFrame:
    """Replay the stored station history to a topic; return each payload and its decoded fields."""
    topic = FolderTopic(join(resolve_work_folder(spark, "republish", output), "topic"))
    republish_readings(
        tables.station_readings(spark, data_dir), topic, zone, batch="history"
    )
    return decode_with_raw_time(topic.read(spark), STATION_FEED).select(
        F.col("message_id").alias("reading_id"),
        F.col("value").cast("string"),
        *STATION_MESSAGE.names,
    )


def message_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split both topics into typed rows and quarantined messages; return the rejection reasons."""
    folder = resolve_work_folder(spark, "quarantine", output)
    feeds = [
        (STATION_FEED, tables.station_topic(data_dir)),
        (WEATHER_FEED, tables.weather_topic(data_dir)),
    ]
    rejections = [
        quarantine_invalid_messages(topic.read(spark), feed, join(folder, feed.name))
        .filter(F.col("verdict") == REJECTED)
        .select(
            F.lit(feed.name).alias("feed"),
            "message_id",
            "reason",
            F.octet_length("value").alias("payload_bytes"),
        )
        for feed, topic in feeds
    ]
    return reduce(DataFrame.unionByName, rejections)


def station_topic_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the station topic by day and return counts for each day and for the quarantine."""
    folder = resolve_work_folder(spark, "archive", output)
    topic = tables.station_topic(data_dir)
    archive_path = join(folder, "archive")
    start_archive(spark, topic, archive_path, Run.inside(folder)).awaitTermination()
    return (
        read_archive(spark, archive_path)
        .groupBy("destination")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("stationcode").alias("stations"),
            F.sum(BIKES).alias("bikes"),
        )
    )
