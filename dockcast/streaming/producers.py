"""Producers that publish a stream of landed API responses as keyless JSON messages.

By default, one record per response is published. Pass ``position=None`` to publish all records.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockcast.defaults import PUBLISHED_POSITION
from dockcast.operators.snapshots import station_messages, weather_messages
from dockcast.sources.topics import Topic
from dockcast.streaming.runner import Run, start_single_pass


def start_station_producer(
    responses: DataFrame,
    topic: Topic,
    run: Run,
    position: int | None = PUBLISHED_POSITION,
) -> StreamingQuery:
    """Publish each station response's record at ``position``; skip responses that lack it."""
    return start_single_pass(station_messages(responses, position), topic.write, run)


def start_weather_producer(
    responses: DataFrame,
    topic: Topic,
    run: Run,
    position: int | None = PUBLISHED_POSITION,
) -> StreamingQuery:
    """Publish each weather response's forecast for ``position`` hours ahead, if present."""
    return start_single_pass(weather_messages(responses, position), topic.write, run)
